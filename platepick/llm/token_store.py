"""Store token ids in ORC files, sorted by ascending ``doc_id``.

Each row is a document: ``doc_id``, ``n_tokens`` and ``ids``. ORC run-length encodes integers and stores them in
stripes that tasks can read independently. Each stripe has a row index with min/max statistics and a Bloom filter
on ``doc_id`` per row group, so a lookup reads little more than the matching rows.
"""

import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    monotonically_increasing_id,
    regexp_extract,
    size,
    xxhash64,
)

from platepick.llm.batches import chunks, to_list_array, lengths_to_offsets
from platepick.llm.columns import sanitize_utf8_text
from platepick.llm.running_totals import with_exclusive_running_totals
from platepick.llm.tokenizing import ENCODE_BYTES, distribute_encoder
from platepick.sources.scratch import materialize

SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"
STRIPE_BYTES = 16 << 20
INDEX_ROWS = 1000


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Encode each full text using ``tokenizer_path``, append ``end_id``, and write a new store at ``path``.

    Null or empty text encodes to just ``end_id``. Each row is a separate document: null ids sort first, and rows with
    the same id are ordered by text hash. Other columns are ignored, and empty input produces an empty store.
    Sorting happens before encoding because the texts are smaller than their token ids.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, ENCODE_BYTES):
            ids, offsets = get_encoder().encode(chunk["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": offsets[1:] - offsets[:-1],
                    "ids": to_list_array(ids, offsets),
                }
            )

    sorted_df = docs.select(col("doc_id").cast("bigint"), "text").orderBy(
        "doc_id", xxhash64("text")
    )
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": INDEX_ROWS,
        "orc.create.index": "true",
        "orc.row.index.stride": INDEX_ROWS,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    sorted_df.select("doc_id", sanitize_utf8_text()).mapInArrow(
        encode_batches, SCHEMA
    ).write.options(**orc_options).orc(path)


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read a token store, optionally filtered to ``doc_ids`` using the ORC indexes to skip other rows."""
    store_df = spark.read.schema(SCHEMA).orc(path)
    return (
        store_df
        if doc_ids is None
        else store_df.filter(col("doc_id").isin(list(doc_ids)))
    )


def _crc32(ids: Column) -> Column:
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy()).tolist()
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in pairwise(offsets)],
            pa.int64(),
        )

    return arrow_udf(compute_checksums, "bigint")(ids)


def build_token_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids_crc32`` for each stored document.

    Values are computed from the stored token ids, ordered by file and then by row within each file.
    """
    manifest_df = read_token_store(spark, path).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
        .cast("int")
        .alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("number"),
    )
    manifest_df = materialize(
        manifest_df.withColumn("ids_crc32", _crc32(col("ids"))).drop("ids")
    )
    offsets_df = with_exclusive_running_totals(
        manifest_df, ["file", "split", "number"], start=col("n_tokens")
    )
    return offsets_df.select("doc_id", "start", "n_tokens", "ids_crc32")
