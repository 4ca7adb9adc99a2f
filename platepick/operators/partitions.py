"""Partitioning helpers for parallelising expensive per-row work."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when

SALT_COLUMN = "_part"

# Keys with at least this fraction of the rows are salted. At most 1 / fraction hot keys are detected.
_HOT_KEY_FRACTION = 0.01


def target_partition_count(scan: DataFrame) -> int:
    """Return the scan's partition count, with a minimum of one partition per core."""
    return max(
        scan.rdd.getNumPartitions(), scan.sparkSession.sparkContext.defaultParallelism
    )


def repartition_small_scan(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores by a nearly unique ``key``.

    Spark splits scans by byte size, so a compact file of JSON lines or check-in maps runs on a single core.
    A scan with more partitions than cores is returned unchanged, so only small inputs are shuffled.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan
        if scan.rdd.getNumPartitions() > num_cores
        else scan.repartition(num_cores, key)
    )


def salted_semi_join(
    scan: DataFrame, keys_df: DataFrame, key: str, subkey: str
) -> DataFrame:
    """Semi-join ``scan`` to ``keys_df`` on ``key``, adding a ``SALT_COLUMN`` that splits hot keys by ``subkey``.

    Grouping the result by key, subkey and salt needs no extra shuffle, unlike with Spark's own skew join handling.
    Detecting hot keys costs one pass over the key column.
    """
    is_hot_key = col(key).isin(
        scan.dropna(subset=key).freqItems([key], _HOT_KEY_FRACTION).first()[0]
    )
    num_salts = when(
        is_hot_key, int(scan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).otherwise(1)
    salted_keys = keys_df.select(
        key, explode(sequence(lit(0), num_salts - 1)).alias(SALT_COLUMN)
    )
    return scan.withColumn(SALT_COLUMN, pmod(F.hash(subkey), num_salts)).join(
        salted_keys, [key, SALT_COLUMN], "left_semi"
    )
