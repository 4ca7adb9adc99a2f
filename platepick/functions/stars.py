"""Derive training labels and review polarity from star ratings."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, when

GOOD_STARS_THRESHOLD = 3


def star_label(stars: Column) -> Column:
    """Round a star rating to the nearest integer, rounding half down: 3.5 becomes 3 and 3.6 becomes 4."""
    return ceil(stars - lit(Decimal("0.5"))).cast("int")


def polarity(stars: Column, threshold: float = GOOD_STARS_THRESHOLD) -> Column:
    """Return ``good`` for ratings at or above the threshold, ``bad`` below it, and null for null ratings."""
    return when(stars >= threshold, "good").when(stars < threshold, "bad")


def good_bad_counts(
    stars: Column, weight: Column | int = 1, threshold: float = GOOD_STARS_THRESHOLD
) -> list[Column]:
    """Return the ``good_count`` and ``bad_count`` aggregates. A weight of -1 retracts a review."""
    return [
        F.sum(when(stars >= threshold, weight).otherwise(0)).alias("good_count"),
        F.sum(when(stars < threshold, weight).otherwise(0)).alias("bad_count"),
    ]


def has_good_and_bad_reviews() -> Column:
    """Return whether a row's ``good_count`` and ``bad_count`` are both positive."""
    return (col("good_count") > 0) & (col("bad_count") > 0)
