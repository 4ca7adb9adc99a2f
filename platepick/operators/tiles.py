"""Skew-resistant joins and cogroups that split each join key into tiles of bounded size.

A key with too many rows is salted into a grid of tiles: each left row is hashed to one grid row and each right
row to one grid column, so every pair lands in exactly one tile and nothing is dropped. Both inputs need an
``id`` column to derive the salt from. They are scanned several times and should be cheap to read.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from platepick.sources.scratch import materialize

ROWS_PER_TASK = 100_000


def _task_count(num_tiles: int, num_rows: int, num_cores: int) -> int:
    """Choose the task count explicitly, as the work per row is too heavy to coalesce partitions by byte size.

    A small number of tiles is over-partitioned to make hash collisions between tiles unlikely.
    """
    return max(
        4 * num_tiles - 3 if num_tiles <= 2 * num_cores else 2 * num_cores,
        num_rows // ROWS_PER_TASK,
    )


def _compute_tile_grids(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    left_rows: int,
    right_rows: int,
) -> DataFrame:
    """Return the grid size (``_rows``, ``_columns``) and shuffled row count (``_sent``) of each key on both sides."""
    all_keys = left.select(*join_keys, lit(True).alias("_left")).union(
        right.select(*join_keys, lit(False))
    )
    left_count = count_if("_left")
    right_count = count_if(~col("_left"))
    height = ceil(left_count / left_rows)
    width = ceil(right_count / right_rows)
    grids = all_keys.groupBy(*join_keys).agg(
        height.alias("_rows"),
        width.alias("_columns"),
        (left_count * width + right_count * height).alias("_sent"),
    )
    return grids.filter(col("_sent") > 0)


def _partition_by_tile(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    left_rows: int,
    right_rows: int,
    extra_left: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Repartition both sides by tile and return them with the tile key columns."""
    grids, tile_keys = _compute_tile_grids(
        left, right, join_keys, left_rows, right_rows
    ), [*join_keys, "_row", "_column"]
    agg_exprs = [
        F.sum(col("_rows") * col("_columns")),
        F.sum("_sent"),
        F.max("_rows"),
        F.max("_columns"),
    ]
    num_tiles, shuffled_rows, max_height, max_width = (
        value or 1 for value in grids.agg(*agg_exprs).first()
    )
    num_tasks = _task_count(
        num_tiles, shuffled_rows, left.sparkSession.sparkContext.defaultParallelism
    )
    is_uniform_grid = not join_keys or max_height == max_width == 1
    if not is_uniform_grid:
        grids = materialize(grids)
    if extra_left is not None:
        left = left.unionByName(extra_left, allowMissingColumns=True)

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        if is_uniform_grid:
            with_grid = df.withColumns(
                {"_rows": lit(max_height), "_columns": lit(max_width)}
            )
        else:
            with_grid = df.join(grids, join_keys)
        return (
            with_grid.withColumn(salt_col, pmod(xxhash64("id"), f"{salt_col}s"))
            .withColumn(
                replica_col,
                explode(sequence(lit(0).cast("bigint"), col(f"{replica_col}s") - 1)),
            )
            # Re-alias the columns to avoid ambiguous references in a self-join.
            .select(
                *[col(name).alias(name) for name in [*df.columns, "_row", "_column"]]
            )
            .repartition(num_tasks, *tile_keys)
        )

    return (
        assign_tiles(left, "_row", "_column"),
        assign_tiles(right, "_column", "_row"),
        tile_keys,
    )


def join_tiles(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], tile_rows: int = 512
) -> DataFrame:
    """Run a skew-resistant many-to-many join on ``join_keys``. The sides are aliased ``left`` and ``right``."""
    left, right, tile_keys = _partition_by_tile(
        left, right, list(join_keys), tile_rows, tile_rows
    )
    return left.alias("left").join(right.hint("shuffle_hash").alias("right"), tile_keys)


def search_tiles(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    left_rows: int,
    right_rows: int,
    extra_left: DataFrame | None = None,
) -> DataFrame:
    """Apply ``search`` to each tile that has rows on both sides.

    This is for searches that keep a few results per left row, where a join would emit every pair first.
    ``extra_left`` rows go to the same tiles as the left row with their join key and ``id``, and add no tiles.
    """

    def search_if_nonempty(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        return (
            search(left_table, right_table)
            if len(left_table) and len(right_table)
            else pa.table({})
        )

    left, right, tile_keys = _partition_by_tile(
        left, right, list(join_keys), left_rows, right_rows, extra_left
    )
    return (
        left.groupBy(*tile_keys)
        .cogroup(right.groupBy(*tile_keys))
        .applyInArrow(search_if_nonempty, schema)
    )
