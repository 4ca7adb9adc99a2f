"""A table partitioned by city, so that each city can be read or overwritten independently."""

from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, regexp_replace, sha1, substring, when

from platepick.functions.places import city_key
from platepick.operators.partitions import target_partition_count
from platepick.sources import files
from platepick.sources.datasets import Dataset, read_parquet
from platepick.sources.scratch import materialize

_PARTITION_COLUMN = "city"
_MAX_READABLE_LENGTH = 60


def _partition_name(key: Column) -> Column:
    """Build a partition value that is safe on any file system. The original key is preserved in the rows."""
    sanitized = substring(
        regexp_replace(key, "[^a-z0-9]", "_"), 1, _MAX_READABLE_LENGTH
    )
    return when(sanitized == key, key).otherwise(
        concat_ws("-", sanitized, substring(sha1(key), 1, 16))
    )


class CityTable:
    """A table with ``city_key`` and ``business_id`` columns. Commit metadata maps each partition to its version."""

    def __init__(self, dataset: Dataset):
        self.dataset = dataset

    @staticmethod
    def folders_of(cities: DataFrame) -> set[str]:
        """Return the partition directory names for the non-null ``city_key`` values."""
        partition_values = cities.filter(col("city_key").isNotNull()).select(
            _partition_name(col("city_key"))
        )
        return {
            f"{_PARTITION_COLUMN}={name}"
            for (name,) in partition_values.distinct().collect()
        }

    def write(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the whole table. Cities without rows have no partition."""
        self._publish(df, {}, notes)

    def rewrite(self, partitions: Collection[str], df: DataFrame, **notes: Any) -> None:
        """Overwrite ``partitions`` with ``df``, dropping any that get no rows. Other partitions are unchanged."""
        versions = self.dataset.current().notes["folders"]
        self._publish(
            df,
            {
                name: number
                for name, number in versions.items()
                if name not in partitions
            },
            notes,
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        version = self.dataset.current()
        paths = [
            f"{self.dataset.version_path(number)}/{name}"
            for name, number in version.notes["folders"].items()
            if partitions is None or name in partitions
        ]
        return read_parquet(self.dataset.spark, version.schema, paths)

    def read_city(self, city: str) -> DataFrame:
        """Read one city, normalizing case and whitespace in its name. An unknown city returns no rows."""
        city_df = self.dataset.spark.sql(
            "VALUES (:city) AS asked(city)", {"city": city}
        )
        return self.read(
            self.folders_of(city_df.select(city_key(col("city")).alias("city_key")))
        )

    def _publish(
        self,
        df: DataFrame,
        retained_partitions: Mapping[str, int],
        notes: Mapping[str, Any],
    ) -> None:
        # Range partitioning writes a small city to one file and splits a large one across tasks. Sampling
        # the range boundaries takes an extra pass over the input, so materialize it first.
        materialized = materialize(df)
        repartitioned = materialized.repartitionByRange(
            target_partition_count(materialized), "city_key", "business_id"
        )
        with self.dataset.publish(schema=df.schema.jsonValue(), **notes) as staged:
            output_df = repartitioned.withColumn(
                _PARTITION_COLUMN, _partition_name(col("city_key"))
            )
            output_df.write.partitionBy(_PARTITION_COLUMN).parquet(staged.path)
            names = files.list_names(self.dataset.spark, staged.path)
            written_partitions = {
                name: staged.number
                for name in names
                if name.startswith(f"{_PARTITION_COLUMN}=")
            }
            staged.notes["folders"] = {**retained_partitions, **written_partitions}
