"""Tests for the token store's lossless round trip and ORC file layout."""

from itertools import accumulate

import pyarrow.orc
import pytest

from platepick.llm.token_store import (
    read_token_store,
    build_token_manifest,
    write_token_store,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    crc_of,
    sorted_rows,
    edge_case_documents,
    reference_token_ids,
    make_prose,
    table,
    tokenizer_file,
    with_conflicting_columns,
)

ROWS = [(2 * n, make_prose(n, 40), "web") for n in range(4200)] + edge_case_documents()


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def store(spark, tokenizer, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "store"
    docs = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, ROWS), "ids", "n_tokens"
    )
    write_token_store(docs, str(path), tokenizer, end_id=2, stripe_bytes=64 << 10)
    return path


def stored_rows(store) -> list[dict]:
    return [
        row
        for file in sorted(store.glob("*.orc"))
        for row in pyarrow.orc.read_table(file).to_pylist()
    ]


def test_pyarrow_reads_all_token_ids_in_doc_id_order(store, tokenizer):
    rows = stored_rows(store)
    assert [row["doc_id"] for row in rows] == [None] * 3 + sorted(
        row[0] for row in ROWS if row[0] is not None
    )
    expected = [
        (doc_id, reference_token_ids(tokenizer, text, 2)) for doc_id, text, _ in ROWS
    ]
    assert sorted_rows((row["doc_id"], row["ids"]) for row in rows) == sorted_rows(
        expected
    )


def test_manifest_is_correct_when_stripes_are_read_by_separate_tasks(spark, store):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    try:
        num_partitions = (
            read_token_store(spark, str(store))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
        )
        manifest = build_token_manifest(spark, str(store)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert num_partitions > len(list(store.glob("*.orc")))
    rows = stored_rows(store)
    offsets = accumulate((len(row["ids"]) for row in rows), initial=0)
    expected = [
        (row["doc_id"], offset, row["n_tokens"], crc_of(row["ids"]))
        for row, offset in zip(rows, offsets)
    ]
    assert sorted_rows(manifest) == sorted_rows(expected)


@pytest.mark.parametrize(
    ("doc_id", "found", "most_read"), [(3000, 1, 1000), (3001, 0, 0)]
)
def test_lookup_is_pruned_by_row_index_and_bloom_filter(
    spark, store, doc_id, found, most_read
):
    lookup_df = read_token_store(spark, str(store), [doc_id])
    assert len(lookup_df.collect()) == found
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= most_read


def test_empty_store(spark, tokenizer, tmp_path):
    write_token_store(
        table(spark, DOCUMENT_SCHEMA, []), str(tmp_path / "store"), tokenizer, end_id=2
    )
    assert build_token_manifest(spark, str(tmp_path / "store")).count() == 0
