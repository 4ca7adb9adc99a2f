"""Per-group and global top-k selection.

Every operator here reduces its input map-side before the shuffle, so a skewed group costs no more than any
other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    max_by,
    monotonically_increasing_id,
    rint,
    row_number,
)


def desc_rounded(score_col: str) -> Column:
    """Return a descending sort key rounded to nine decimals, so floating-point error does not break ties."""
    return rint(col(score_col) * 1e9).desc()


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``rank``. Spark limits before the shuffle for k <= 1000."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def top_overall(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank``. Only those rows are coalesced into one partition."""
    top_rows = (
        df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.withColumn("rank", (monotonically_increasing_id() + 1).cast("int"))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values. Nulls rank lowest."""
    return top_per_group(
        df, keys, [desc_nulls_last(name) for name in order_by], 1
    ).drop("rank")


def last_write_per_key(
    df: DataFrame, keys: Sequence[str], write_id_col: str
) -> DataFrame:
    """Return the latest row per key of a log in which rows with the same ``write_id_col`` are duplicates.

    Unlike ``latest_per_key``, this aggregates each column separately, so Spark can prune unused columns and use
    hash aggregation instead of sorting when only numeric columns remain.
    """
    latest_values = [
        max_by(name, write_id_col).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)
