"""Consecutive row numbers without a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from platepick.sources.scratch import materialize

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def with_ordinals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "ordinal",
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``. ``order_by`` must define a total order.

    The rows are range-partitioned, sorted and materialized, which keeps their positions stable across task retries.
    A row's number is its offset within its partition plus the sizes of all preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [start]
    for i in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(i, 0))
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[partition_id]
    return sorted_df.withColumn(
        output_col, offset + col(output_col).bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    )


def with_group_ordinals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "ordinal",
) -> DataFrame:
    """Add 1-based row numbers within each group. Large groups span multiple tasks; keys must not be null."""
    numbered = with_ordinals(df, [*keys, *order_by], output_col)
    if not keys:
        return numbered
    group_starts = materialize(
        numbered.groupBy(*keys).agg(F.min(output_col).alias("_first"))
    )
    return (
        numbered.join(group_starts, list(keys))
        .withColumn(output_col, col(output_col) - col("_first") + 1)
        .drop("_first")
    )
