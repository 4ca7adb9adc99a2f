"""Global prefix sums computed over range partitions, avoiding a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from platepick.sources.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33


def with_exclusive_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **value_cols: Column
) -> DataFrame:
    """Add a column per keyword argument with the sum of its values over all preceding rows. Values must not be null.

    Rows are sorted into range partitions and materialized, so their positions are stable across task retries. Only
    per-partition sums are collected to the driver. Sorting evaluates ``df`` twice, so it should be cheap to compute.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn(
        "_range", shiftright("_place", _ROW_INDEX_BITS).cast("int")
    )
    sums = sorted_df.groupBy("_range").agg(
        *[F.sum(value_col).alias(name) for name, value_col in value_cols.items()]
    )
    sums = {row["_range"]: row for row in sums.collect()}
    window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def build_prefix_sum(name: str, value_col: Column) -> Column:
        partition_sums = (
            sums[idx][name] if idx in sums else 0 for idx in range(max(sums, default=0))
        )
        offsets = expr(
            f"array({', '.join(f'{total}L' for total in accumulate(partition_sums, initial=0))})"
        )
        return offsets[col("_range")] + F.sum(value_col).over(window) - value_col

    totals = {
        name: build_prefix_sum(name, value_col)
        for name, value_col in value_cols.items()
    }
    return sorted_df.withColumns(totals).drop("_place", "_range")
