"""Tests for fingerprint sketches, using full shingle sets as the reference."""

import pytest
from pyspark.sql.functions import col

from platepick.llm import fingerprints
from platepick.llm.fingerprints import (
    compare_texts,
    containment_in_corpus,
    fingerprint_documents,
    sketch,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    edge_case_documents,
    make_prose,
    shingles,
    table,
    with_conflicting_columns,
)

PAIR_SCHEMA = "name string, text string, other string"


def test_sketch_keeps_hashes_below_threshold_or_falls_back_to_minimum(spark):
    docs = with_conflicting_columns(
        table(
            spark,
            DOCUMENT_SCHEMA,
            edge_case_documents() + [(1, make_prose(1, 500), "a")],
        ),
        "sketch",
    )
    rows = (
        fingerprint_documents(docs)
        .withColumn("hashes", fingerprints.shingle_hashes(col("text")))
        .collect()
    )
    assert len(rows) == len(edge_case_documents()) + 1
    for row in rows:
        assert len(set(row.hashes)) == len(shingles(row.text))
        assert row.sketch == (
            sorted({value for value in row.hashes if value < 2**60})
            or sorted(row.hashes)[:1]
        )


def test_similarity_estimates_are_accurate_for_very_different_text_lengths(spark):
    short_text = make_prose(1, 1500)
    long_text = make_prose(2, 30_000)
    pairs = [
        ("inside", short_text, f"{long_text} {short_text}"),
        (
            "half inside",
            f"{short_text} {make_prose(3, 1500)}",
            f"{short_text} {long_text}",
        ),
        (
            "overlapping",
            f"{short_text} {make_prose(4, 700)}",
            f"{make_prose(5, 700)} {short_text}",
        ),
        ("apart", short_text, long_text),
    ]
    for row in compare_texts(table(spark, PAIR_SCHEMA, pairs), ["other"]).collect():
        text_shingles = shingles(row.text)
        other_shingles = shingles(row.other)
        assert row.within_other == pytest.approx(
            len(text_shingles & other_shingles) / len(text_shingles), abs=0.07
        ), row.name
        assert row.near_other == pytest.approx(
            len(text_shingles & other_shingles) / len(text_shingles | other_shingles),
            abs=0.07,
        ), row.name


def test_short_and_null_texts_match_only_when_equal_after_normalisation(spark):
    pairs = [
        ("1", None, ""),
        ("1", "Ka  mi", "ka mi\n"),
        ("0", "ka mi", "ka su"),
        ("0", None, make_prose(1, 99)),
    ]
    compared_df = compare_texts(
        with_conflicting_columns(
            table(spark, PAIR_SCHEMA, pairs), "near_other", "sketch_0"
        ),
        ["other"],
    )
    for row in compared_df.collect():
        assert (
            row.near_other
            == float(row.name)
            == (row.fingerprint == row.other_fingerprint)
        )
        assert row.sketch_0 == "clutter"


def test_sketches_merge_and_round_trip_through_hex(spark):
    rows = []
    for length in (7, 9, 400):
        words = make_prose(length, length).split()
        # The two parts overlap by four words, so the union of their shingles equals the full text's shingles.
        rows.append((" ".join(words), " ".join(words[:6]), " ".join(words[2:])))
    full_sketch = sketch(col("name"))
    merged_sketch = fingerprints.merge(sketch(col("text")), sketch(col("other")))
    checks_df = table(spark, PAIR_SCHEMA, rows).select(
        merged_sketch == full_sketch,
        fingerprints.sketch_from_hex(fingerprints.sketch_to_hex(full_sketch))
        == full_sketch,
    )
    assert [tuple(row) for row in checks_df.collect()] == [(True, True)] * 3


def test_containment_uses_union_of_corpus_documents(spark):
    corpus = fingerprint_documents(
        table(
            spark,
            DOCUMENT_SCHEMA,
            [(n, make_prose(n % 3, 2000), "a") for n in range(6)],
        )
    )
    rows = [
        (1, f"{make_prose(0, 2000)} {make_prose(1, 2000)}", "b"),
        (2, make_prose(9, 2000), "b"),
        (3, None, "b"),
    ]
    actual = dict(
        containment_in_corpus(
            fingerprint_documents(table(spark, DOCUMENT_SCHEMA, rows)), corpus
        ).collect()
    )
    assert actual == pytest.approx({1: 1.0, 2: 0.0}, abs=0.01)


def test_plan_has_no_python_udf_or_shuffle(spark):
    compared_df = compare_texts(
        spark.range(0).selectExpr("string(id) AS text", "string(-id) AS other"),
        ["other"],
    )
    plan = compared_df._jdf.queryExecution().executedPlan().toString()
    assert (
        not any(node in plan for node in ("Python", "Arrow", "Exchange"))
        and compared_df.count() == 0
    )
