"""Tests for row numbering, ranking and tiling on heavily skewed groups."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from platepick.operators.ordinals import with_group_ordinals, with_ordinals
from platepick.operators.partitions import repartition_small_scan
from platepick.operators.ranking import latest_per_key, top_overall
from platepick.operators.tiles import join_tiles, search_tiles
from tests.support import assert_rows_equal, create_dataframe

SKEWED_ROWS = [(i, "hot" if i % 3 == 0 else f"cold{i % 50}") for i in range(600)]


def test_ordinals_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids = ["", "B", "a", "é", "\N{FULLWIDTH TILDE}", "🍜", *map(str, range(300))]
    numbered_df = with_ordinals(
        create_dataframe(session, "id string", zip(ids)), ["id"], start=7
    )
    assert_rows_equal(
        numbered_df,
        [
            (value, ordinal)
            for ordinal, value in enumerate(sorted(ids, key=str.encode), 7)
        ],
    )

    grouped_df = with_group_ordinals(
        create_dataframe(session, "id int, cell string", SKEWED_ROWS), ["cell"], ["id"]
    )
    expected = [
        (cell, i, sum(cell == other_cell for _, other_cell in SKEWED_ROWS[: i + 1]))
        for i, cell in SKEWED_ROWS
    ]
    assert_rows_equal(grouped_df, expected)


def test_with_ordinals_handles_empty_input(spark):
    assert with_ordinals(spark.range(0), ["id"]).isEmpty()


def test_latest_per_key_ranks_nulls_last_and_keeps_entire_row(spark):
    df = create_dataframe(
        spark,
        "key string, day int, text string",
        [("a", None, "x"), ("a", 1, None), ("b", None, "y")],
    )
    assert_rows_equal(
        latest_per_key(df, ["key"], ["day"]), [("a", 1, None), ("b", None, "y")]
    )


def test_top_overall(spark):
    assert_rows_equal(
        top_overall(spark.range(1000), [desc("id")], 2), [(999, 1), (998, 2)]
    )


def test_join_tiles_emits_each_pair_in_a_cell_exactly_once(spark):
    df = create_dataframe(spark, "id int, cell string", SKEWED_ROWS)
    pairs_df = join_tiles(df, df.filter("id < 300"), ["cell"], tile_rows=16).select(
        "left.id", "right.id"
    )
    assert_rows_equal(
        pairs_df,
        [
            (left_id, right_id)
            for left_id, left_cell in SKEWED_ROWS
            for right_id, right_cell in SKEWED_ROWS[:300]
            if left_cell == right_cell
        ],
    )


def test_search_tiles_splits_hot_cell_across_tiles(spark):
    def get_tile_sizes(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.table({"size": [len(left), len(right)]})

    df = create_dataframe(spark, "id int, cell string", SKEWED_ROWS)
    assert (
        search_tiles(df, df, ["cell"], get_tile_sizes, "size bigint", 25, 25)
        .agg(F.max("size"))
        .first()[0]
        < 50
    )


def test_only_small_scans_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    small_df = spark.range(100, numPartitions=1)
    large_df = spark.range(100, numPartitions=parallelism + 1)
    assert repartition_small_scan(small_df, "id").rdd.getNumPartitions() == parallelism
    assert repartition_small_scan(large_df, "id") is large_df
