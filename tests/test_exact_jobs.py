"""Tests that every job expressible in SQL matches its reference query."""

import pytest

from platepick.plain_sql import plain_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "name", [pytest.param(name, marks=pytest.mark.job(name)) for name in plain_sql()]
)
def test_job_matches_reference_sql(run, tables, name):
    assert_matches_sql(run.result, name, tables)
