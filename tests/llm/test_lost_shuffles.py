"""Tests that operators return the same result when shuffle output is lost and stages are retried."""

from functools import partial

import pytest

import corpus_pipeline
from platepick.llm import queries
from tests.llm.corpus import tokenizer_file
from tests.losses import collect_with_shuffle_loss, sorted_rows
from tests.support import get_sample_data_path


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.embedding_components,
        queries.stored_token_ids,
        queries.toxicity_scores,
    ],
)
def test_result_is_unchanged_after_shuffle_loss(spark, query):
    tokenizer_file(queries.PACKING_TOKENIZER)
    job = partial(query, spark, get_sample_data_path("sf0.01"))
    assert collect_with_shuffle_loss(spark, job) == sorted_rows(job())
