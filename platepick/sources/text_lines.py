"""Read text files in parallel while preserving line order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    lpad,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    unix_millis,
    xxhash64,
)

from platepick.operators.ordinals import with_ordinals
from platepick.sources.schemas import ARRIVAL_ORDER

TIME_DIGITS = 15

_ROW_BITS = 32
_MIN_SPLIT_BITS = 9


def delivery_sort_key(metadata: Column) -> Column:
    """Build a string key that sorts files by modification time, then name, with a path and size hash as tiebreaker."""
    modified_at = lpad(
        unix_millis(metadata.file_modification_time).cast("string"), TIME_DIGITS, "0"
    )
    return concat_ws(
        " ",
        modified_at,
        metadata.file_name,
        F.hex(xxhash64(metadata.file_path, metadata.file_size)),
    )


def with_origin(text_df: DataFrame) -> DataFrame:
    """Add source file metadata to each line of a batch or streaming text source."""
    metadata = col("_metadata")
    return text_df.select(
        delivery_sort_key(metadata).alias("delivery"),
        metadata.file_block_start.alias("split_start"),
        metadata.file_name.alias("file_name"),
        col("value").alias("line"),
    )


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` to the output of ``with_origin``. IDs increase within each file but are not consecutive.

    The ID combines the split offset with the row's index in its partition, so large files stay splittable.
    """
    split_prefix = shiftleft(shiftright("split_start", _MIN_SPLIT_BITS), _ROW_BITS)
    row_index = monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    return lines.select(
        "delivery", (split_prefix + row_index).alias("line_id"), "file_name", "line"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file or directory, with ``delivery``, ``line_id`` and ``file_name`` columns."""
    return with_line_ids(with_origin(spark.read.text(path)))


def read_post_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one post per line into the posts schema, with IDs starting at 1 and a null author and timestamp."""
    return with_ordinals(read_lines(spark, path), ARRIVAL_ORDER, "post_id").select(
        "post_id",
        lit(None).cast("string").alias("user_id"),
        lit(None).cast("timestamp_ntz").alias("posted_at"),
        "line",
    )
