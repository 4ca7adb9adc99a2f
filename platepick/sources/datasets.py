"""Versioned outputs with atomic commits.

A dataset is a directory of numbered versions: ``v00001``, ``v00002`` and so on. A version becomes visible once
its ``_COMMIT`` file exists. As a result, a failed job leaves the previous version current, a job can read the
dataset it is overwriting, and overwriting an output never deletes data.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from platepick.errors import ConcurrentWriteError, MissingInput
from platepick.session import configure
from platepick.sources import files
from platepick.sources.scratch import scratch_path

COMMIT_FILE = "_COMMIT"
REPORT_FILE = "report.txt"

# Published tables are mostly free text and IDs, which zstd compresses much better than Spark's default codec.
TABLE_CODEC = "zstd"


@dataclass(frozen=True)
class Version:
    """One version of a dataset. ``notes`` holds the commit metadata recorded by its writer."""

    number: int
    path: str
    notes: dict[str, Any]

    @property
    def schema(self) -> StructType:
        """The schema of a version that holds a table."""
        return StructType.fromJson(self.notes["schema"])


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Arrow embeds them in the plan, so no Python worker is started."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(dict(zip(struct_type.names, zip(*rows)))), struct_type
    )


def read_parquet(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet files recursively with an explicit schema. Return an empty DataFrame if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        if paths
        else empty_dataframe(spark, schema)
    )


class Dataset:
    """A versioned output: a table, text files, a report or a model. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._highest_seen: int | None = None

    def version_path(self, number: int) -> str:
        """Return the directory of the given version."""
        return f"{self.path}/v{number:05d}"

    def _highest_number(self) -> int:
        """Return the highest version number, committed or not.

        Streaming jobs create many versions, so the directory is listed once and later versions are probed in sequence.
        """
        max_version = self._highest_seen
        if max_version is None:
            names = files.list_names(self.spark, self.path)
            max_version = max(
                (int(name[1:]) for name in names if re.fullmatch("v[0-9]+", name)),
                default=0,
            )
        while files.exists(self.spark, self.version_path(max_version + 1)):
            max_version += 1
        self._highest_seen = max_version
        return max_version

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for number in range(self._highest_number(), 0, -1):
            path = self.version_path(number)
            if files.exists(self.spark, f"{path}/{COMMIT_FILE}"):
                yield Version(
                    number,
                    path,
                    json.loads(files.read_text(self.spark, f"{path}/{COMMIT_FILE}")),
                )

    @property
    def version(self) -> int:
        """The latest committed version number, or 0 if there is none."""
        return next((version.number for version in self.history()), 0)

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata of the latest commit, or an empty dict if there is none."""
        return next((version.notes for version in self.history()), {})

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version > 0

    def current(self) -> Version:
        """Return the latest committed version."""
        for version in self.history():
            return version
        raise MissingInput(
            f"{self.path} has no finished version; run the job that writes it first"
        )

    @contextmanager
    def publish(self, **notes: Any) -> Iterator[Version]:
        """Yield a staged version to write to, and commit it if the block exits without an error."""
        base_version = self.version
        number = self._highest_number() + 1
        staged = Version(number, self.version_path(number), notes)
        yield staged
        if self.version != base_version:
            raise ConcurrentWriteError(
                f"{self.path} changed while version {number} was being written"
            )
        files.create_text(
            self.spark, f"{staged.path}/{COMMIT_FILE}", json.dumps(staged.notes)
        )

    def write_table(
        self, df: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        """Publish ``df`` as Parquet and return a DataFrame that reads the written files."""
        with self.publish(schema=df.schema.jsonValue(), **notes) as staged:
            df.write.partitionBy(*partition_by).parquet(
                staged.path, compression=TABLE_CODEC
            )
        return self.read_table()

    def read_table(self, version: Version | None = None) -> DataFrame:
        """Read a version written by ``write_table``, defaulting to the latest."""
        version = version or self.current()
        return (
            self.spark.read.schema(version.schema)
            .parquet(version.path)
            .select(*version.schema.names)
        )

    def write_lines(self, lines: DataFrame) -> str:
        """Publish a single string column as text files and return their directory."""
        with self.publish() as staged:
            lines.write.text(staged.path)
        return staged.path

    def write_listing(self, ranked_df: DataFrame, headers: Mapping[str, str]) -> None:
        """Publish a top-k list as one CSV file sorted by ``rank``; ``headers`` maps column names to CSV headers."""
        sorted_df = ranked_df.repartition(1).sortWithinPartitions("rank")
        renamed_df = sorted_df.select(*headers).toDF(*headers.values())
        with self.publish() as staged:
            renamed_df.write.csv(
                staged.path,
                header=True,
                escape='"',
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
            )

    def write_report(self, metrics: Mapping[str, Any]) -> None:
        """Publish metrics as one text file. They can be read back through ``notes``."""
        text = "".join(f"{name} = {value}\n" for name, value in metrics.items())
        with self.publish(**metrics) as staged:
            files.create_text(self.spark, f"{staged.path}/{REPORT_FILE}", text)


class Folder:
    """A job's output directory, where ``folder[name]`` returns a dataset. Defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = configure(spark)
        self.path = path.rstrip("/") if path else scratch_path(spark)
        self._datasets: dict[str, Dataset] = {}

    def __getitem__(self, name: str) -> Dataset:
        return self._datasets.setdefault(
            name, Dataset(self.spark, f"{self.path}/{name}")
        )

    def require(self, *names: str) -> dict[str, int]:
        """Return the current version number of each named dataset. Raise if any has no committed version."""
        return {name: self[name].current().number for name in names}
