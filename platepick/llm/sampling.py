"""Bounded-size sampling for models that are fitted on a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, crc32, lit, pmod, xxhash64

_HASH_BUCKETS = 1 << 48


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample up to ``max_rows`` rows deterministically by hashing a unique ``key``.

    Rows are prefiltered so the final sort and limit see about twice ``max_rows``, regardless of the partition count.
    """
    bucket = pmod(xxhash64(lit(seed), key), lit(_HASH_BUCKETS))
    return (
        df.filter(bucket < 2.0 * max_rows / max(df.count(), 1) * _HASH_BUCKETS)
        .orderBy(bucket, key)
        .limit(max_rows)
    )


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``, true if any of its labels is 1. Null ids and labels are dropped."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(label_col).isNotNull())
    return valid_labels.groupBy("doc_id").agg(
        bool_or(col(label_col) == 1).alias("label")
    )


def join_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Inner join a bounded id sample to ``docs``, keeping one ``text`` per row. Only matched documents are shuffled."""
    matched = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return matched.groupBy(*sample.columns).agg(F.max("text").alias("text"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
