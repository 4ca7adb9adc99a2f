"""Access to the tables at a location and the common views shared by most jobs."""

from copy import copy
from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from platepick.errors import InvalidArgumentError, MissingInput
from platepick.functions.places import city_key, has_category
from platepick.functions.stars import star_label
from platepick.operators.ordinals import with_ordinals
from platepick.operators.partitions import (
    SALT_COLUMN,
    salted_semi_join,
    repartition_small_scan,
)
from platepick.operators.ranking import last_write_per_key
from platepick.sources import files
from platepick.sources.datasets import Folder
from platepick.sources.dump import ORIGIN, STORED_DELIVERY
from platepick.sources.schemas import ARRIVAL_ORDER, KEYS, SCHEMAS, WRITE_ID_COLUMNS
from platepick.sources.tables import KeyedTable
from platepick.sources.text_lines import read_post_lines

MAX_STOP_WORDS = 50_000


def keyed_table(folder: Folder, name: str) -> KeyedTable:
    """Return the keyed table that the ingestion jobs maintain under ``name``."""
    return KeyedTable(folder[name], KEYS[name], order=ARRIVAL_ORDER)


def filter_restaurants(businesses: DataFrame) -> DataFrame:
    """Filter businesses to restaurants and add ``city_key``."""
    restaurants = businesses.filter(has_category(col("categories")))
    return restaurants.withColumn("city_key", city_key(col("city")))


def as_ratings(reviews: DataFrame) -> DataFrame:
    """Drop reviews with null stars and add the whole number of stars as ``rating``."""
    return reviews.filter(col("stars").isNotNull()).withColumn(
        "rating", star_label(col("stars"))
    )


class Catalog:
    """A directory of tables. Each is either plain Parquet at ``<name>.parquet`` or a keyed table at ``<name>``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self._extracted_reviews: DataFrame | None = None

    def with_extract(self, restaurant_reviews: DataFrame) -> "Catalog":
        """Return a copy of the catalog that uses a precomputed extract of the latest restaurant reviews."""
        catalog = copy(self)
        catalog._extracted_reviews = restaurant_reviews
        return catalog

    def parquet_path(self, name: str) -> str:
        """Return the path of the table when stored as plain Parquet."""
        return f"{self._folder.path}/{name}.parquet"

    def _is_keyed(self, name: str) -> bool:
        return name in KEYS and self._folder[name].exists()

    def has(self, name: str) -> bool:
        """Return whether the table exists as a keyed table or as plain Parquet."""
        return self._is_keyed(name) or files.exists(self.spark, self.parquet_path(name))

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint for detecting changes to the table."""
        if self._is_keyed(name):
            return self._folder[name].current().path
        return files.fingerprint(self.spark, self.parquet_path(name))

    def table(self, name: str, write_ids: bool = False) -> DataFrame:
        """Read all rows of a table, including superseded rows and duplicates.

        Keyed tables do not store ``review_id`` or ``tip_id``; set ``write_ids`` to generate them.
        """
        if self._is_keyed(name):
            df = keyed_table(self._folder, name).read()
            if write_ids and name in WRITE_ID_COLUMNS:
                df = with_ordinals(
                    df, [*ARRIVAL_ORDER, *KEYS[name]], WRITE_ID_COLUMNS[name]
                )
            return df.drop(*ORIGIN)
        if not files.exists(self.spark, self.parquet_path(name)):
            raise MissingInput(f"{self._folder.path} has no table {name}")
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.parquet_path(name))

    def current(
        self, name: str, write_ids: bool = False, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally restricted to the businesses in ``only``."""
        df = self.table(name, write_ids)
        if only is not None:
            df = df.join(only, "business_id", "left_semi")
        if name in WRITE_ID_COLUMNS and not self._is_keyed(name):
            return last_write_per_key(df, KEYS[name], WRITE_ID_COLUMNS[name])
        return df

    def stored_rows(self, name: str, superseded: bool = False) -> DataFrame:
        """Return the current rows in the keyed table schema, with an arrival order that precedes any dump.

        Callers that deduplicate by key themselves can avoid a shuffle by setting ``superseded``, which also
        returns superseded rows and duplicates.
        """
        if self._is_keyed(name):
            df = keyed_table(self._folder, name).read()
            return df.withColumn("delivery", lit(STORED_DELIVERY))
        df, write_id_col = (
            self.table(name) if superseded else self.current(name)
        ), WRITE_ID_COLUMNS.get(name)
        return df.select(
            *[column for column in df.columns if column != write_id_col],
            lit(STORED_DELIVERY).alias("delivery"),
            (col(write_id_col) if write_id_col else lit(0))
            .cast("bigint")
            .alias("line_id"),
            lit(None).cast("string").alias("file_name"),
        )

    def restaurants(self) -> DataFrame:
        """Return all restaurants with their ``city_key``."""
        return filter_restaurants(self.table("businesses"))

    def located_restaurants(self) -> DataFrame:
        """Return the restaurants whose city is not blank."""
        return self.restaurants().filter(col("city_key").isNotNull())

    def restaurant_reviews(self, write_ids: bool = False) -> DataFrame:
        """Return the latest review per user and restaurant."""
        if self._extracted_reviews is not None and not write_ids:
            return self._extracted_reviews
        return self.current("reviews", write_ids, only=self.restaurants())

    def reviews_with_texts(self) -> DataFrame:
        """Return ``restaurant_reviews`` for jobs that read the text. Salting avoids shuffling it twice under skew."""
        if self._extracted_reviews is not None or self._is_keyed("reviews"):
            return self.restaurant_reviews()
        df = salted_semi_join(
            self.table("reviews"), self.restaurants(), "business_id", "user_id"
        )
        return last_write_per_key(
            df, [*KEYS["reviews"], SALT_COLUMN], WRITE_ID_COLUMNS["reviews"]
        ).drop(SALT_COLUMN)

    def ratings(self, write_ids: bool = False) -> DataFrame:
        """Return the latest restaurant reviews that have stars, with the whole number of stars as ``rating``."""
        return as_ratings(self.restaurant_reviews(write_ids))

    def checkins(self) -> DataFrame:
        """Return the serialized check-in maps, repartitioned for parallel parsing."""
        return repartition_small_scan(self.table("checkins"), "business_id")

    def posts(self, text_path: str | None = None) -> DataFrame:
        """Return deduplicated posts from the posts table, or from files at ``text_path`` with one post per line."""
        if text_path:
            return read_post_lines(self.spark, text_path)
        return self.table("posts").dropDuplicates(["post_id"])

    def visit_requests(self) -> DataFrame:
        """Return visit requests deduplicated by ``request_id``."""
        return self.table("visit_requests").dropDuplicates(["request_id"])

    @cached_property
    def stop_words(self) -> list[str]:
        """The stop words, defaulting to Spark's English list if the table does not exist.

        The list is embedded in the query plan as a literal, so its size is limited.
        """
        if not self.has("stop_words"):
            return StopWordsRemover.loadDefaultStopWords("english")
        words = sorted(
            row.word for row in self.table("stop_words").take(MAX_STOP_WORDS + 1)
        )
        if len(words) > MAX_STOP_WORDS:
            raise InvalidArgumentError(
                f"the stop list has more than {MAX_STOP_WORDS} words"
            )
        return words
