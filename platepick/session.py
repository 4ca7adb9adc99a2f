"""Spark session setup, required configuration, and helpers for running independent actions concurrently."""

import contextvars
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

REQUIRED_SETTINGS = {
    # Restaurant, user and word join keys can be heavily skewed. Force AQE to split skewed
    # partitions even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep the last value of a duplicate JSON key instead of treating the line as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Cap Arrow batch size; rows with long text would otherwise reach Python in batches four times as large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Let IN filters on up to this many key buckets skip Parquet pages as well as whole row groups.
    "spark.sql.parquet.pushdown.inFilterThreshold": "256",
}

CONCURRENT_ACTIONS = 4


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required runtime settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def create_session(
    app_name: str = "platepick", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Options such as master and memory come from ``settings`` or spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Recording the Python call site of every column expression makes plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Iterative and streaming jobs reuse more generated classes than the 100 that Spark caches by default.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return configure(builder.getOrCreate())


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each action in the block finishes, instead of waiting for garbage collection."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    was_enabled = spark.conf.get(config_key) == "true"
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.unset(config_key)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(action),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the given Spark actions concurrently and return their results in argument order."""
    return map_concurrently(spark, lambda action: action(), actions)
