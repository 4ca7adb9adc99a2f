"""Tests for source mixing, using manually calculated word budgets as the reference."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit

from platepick.errors import InvalidArgumentError
from platepick.llm.mixing import mix_sources, plan_mix
from platepick.llm.running_totals import with_exclusive_running_totals
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    sorted_rows,
    edge_case_documents,
    make_prose,
    table,
    with_conflicting_columns,
    words_of,
)


def documents(**words_per_source: int) -> list[tuple]:
    sources = [
        source
        for source, word_count in words_per_source.items()
        for _ in range(word_count // 10)
    ]
    return [
        (doc_id, make_prose(doc_id, 10), source)
        for doc_id, source in enumerate(sources)
    ]


def test_exclusive_running_totals_span_range_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = table(
            spark, "key bigint, amount bigint", [(-n, n % 7) for n in range(500)]
        )
        actual = with_exclusive_running_totals(
            df, [desc("key")], before=col("amount"), rank=lit(1)
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = accumulate((n % 7 for n in range(499)), initial=0)
    assert sorted((row.rank, row.before) for row in actual) == list(enumerate(expected))


def test_redistributes_excess_budget_until_no_source_exceeds_max_epochs(spark):
    # Allocate 1,950 words in the ratio 5:2:1:5. Source a is capped at 200, then d at 1,000; b and c split the other 750 at 2:1.
    docs = table(spark, DOCUMENT_SCHEMA, documents(a=100, b=300, c=400, d=500))
    plan = plan_mix(docs, (5, 2, 1), share=1.5, max_epochs=2).toPandas()
    by_source = plan.groupby("source")
    assert by_source.target.first().to_dict() == pytest.approx(
        {"a": 200, "b": 500, "c": 250, "d": 1000}
    )
    assert by_source.taken.sum().to_dict() == {"a": 200, "b": 500, "c": 250, "d": 1000}
    assert by_source.taken.agg(set).to_dict() == {
        "a": {20},
        "b": {10, 20},
        "c": {0, 10},
        "d": {20},
    }
    sampled_ids = plan[(plan.source == "c") & (plan.taken > 0)].doc_id
    assert sampled_ids.max() - sampled_ids.min() > len(sampled_ids)


def test_meets_exact_budgets_with_edge_cases_regardless_of_partitioning(spark):
    rows = documents(web=700, news=330) + edge_case_documents()
    weights = {"web": 3, "books": 4, None: 0.5}
    docs = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows), "size", "taken", "left", "start", "_place"
    )
    plan = plan_mix(docs, weights, share=0.07).collect()
    repartitioned_plan = plan_mix(
        table(spark, DOCUMENT_SCHEMA, rows[::-1], partitions=5), weights, share=0.07
    ).collect()
    assert sorted_rows(plan) == sorted_rows(repartitioned_plan)
    assert sorted_rows((row.doc_id, row.size) for row in plan) == sorted_rows(
        (row[0], len(words_of(row[1]))) for row in rows
    )
    planned_words = Counter()
    for row in plan:
        planned_words[row.source] += row.taken
        assert 0 <= row.taken <= 2 * row.size
    assert planned_words == {row.source: round(row.target) for row in plan}
    assert planned_words["news"] == 0 and planned_words.total() == pytest.approx(
        0.07 * sum(row.size for row in plan), abs=2
    )

    mixed_df = mix_sources(docs, weights, share=0.07)
    assert mixed_df.columns == docs.columns
    mixed_words = Counter()
    truncated_counts = Counter()
    for row in mixed_df.collect():
        mixed_words[row.source] += len(words_of(row.text))
        truncated_counts[row.source] += (row.doc_id, row.text, row.source) not in rows
        assert row["size"] == "clutter"
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text)
            for doc_id, text, _ in rows
        )
    assert mixed_words == +planned_words and max(truncated_counts.values()) == 1


def test_empty_input_and_null_text(spark):
    assert mix_sources(table(spark, DOCUMENT_SCHEMA, []), (1,)).count() == 0
    assert sorted_rows(
        plan_mix(table(spark, DOCUMENT_SCHEMA, [(1, None, None)]), (1,)).collect()
    ) == [(1, 0, 0, 0.0, 0, None)]


def test_rejects_negative_weights(spark):
    with pytest.raises(InvalidArgumentError):
        plan_mix(table(spark, DOCUMENT_SCHEMA, []), (1, -1))
