"""Store intermediate results in the shared checkpoint directory so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from platepick.errors import InvalidArgumentError
from platepick.session import map_concurrently
from platepick.sources.files import ManagedFolder

_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without one gets a folder until it exits."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise InvalidArgumentError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="platepick-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path under the checkpoint directory."""
    scope = _scope.get()
    parent = (
        scope.path
        if scope
        else f"{checkpoint_root(spark)}/platepick-{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. DataFrames that read them must be used within the block."""
    folder = ManagedFolder(spark, checkpoint_root(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to Parquet and read it back, computing it once and truncating its lineage.

    This is preferred to ``checkpoint()`` because it allows downstream column pruning and gives Spark accurate
    size statistics when choosing broadcast joins.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(path, partitionBy=list(partition_by) or None)
    materialized = spark.read.schema(df.schema).parquet(path)
    return materialized.select(*df.columns) if partition_by else materialized


def materialize_all(
    *dfs: DataFrame, partition_by: Sequence[str] = ()
) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return map_concurrently(
        dfs[0].sparkSession, lambda df: materialize(df, partition_by), dfs
    )
