"""Tests that jobs that number rows, iterate or write tables give the same result after stage retries."""

from functools import partial

import pytest

from platepick.jobs import discover_jobs
from tests.losses import collect_with_shuffle_loss, sorted_rows
from tests.support import get_sample_data_path


@pytest.mark.parametrize(
    "name",
    [
        "encode_ratings",
        "export_taste_factors",
        "merge_reviews",
        "rating_graph_components",
    ],
)
def test_result_is_unchanged_after_shuffle_loss(spark, name):
    job = partial(discover_jobs()[name], spark, get_sample_data_path("sf0.01"))
    assert collect_with_shuffle_loss(spark, job) == sorted_rows(job())
