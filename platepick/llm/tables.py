"""Read the input tables of a training corpus, each stored as plain Parquet at ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from platepick.errors import MissingInput
from platepick.session import configure
from platepick.sources import files


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``conversations``, including any extra columns."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if not files.exists(spark, path):
        raise MissingInput(f"{tables_dir} has no table {name}")
    return configure(spark).read.parquet(path)
