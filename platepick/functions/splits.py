"""Deterministic, hash-based dataset splits."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

TRAIN_TEST = {"train": 80, "test": 20}
TRAIN_VALIDATION_TEST = {"train": 60, "validation": 20, "test": 20}


def hash_split(
    key_cols: Sequence[str], weights: Mapping[str, int], seed: int = 0
) -> Column:
    """Assign each row to a named split by hashing its key columns.

    Unlike ``randomSplit``, the result does not depend on partitioning, row order, task retries or other rows.
    """
    bucket = pmod(xxhash64(lit(seed), *key_cols), lit(sum(weights.values())))
    upper_bounds = zip(weights, accumulate(weights.values()))
    return coalesce(
        *[when(bucket < upper_bound, name) for name, upper_bound in upper_bounds]
    )


def is_training() -> Column:
    """Return whether a row's ``split`` is the training set."""
    return col("split") == "train"
