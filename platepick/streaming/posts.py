"""Streaming jobs for posts. Duplicate posts are dropped and untagged posts are quarantined."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from platepick.plans.posts.tags import (
    TagMatchCache,
    filter_tagged_posts,
    filter_untagged_posts,
)
from platepick.plans.text.predictor import rate_by_words, word_predictor
from platepick.sources.catalog import Catalog
from platepick.sources.datasets import Folder
from platepick.sources.tables import AppendTable, KeyedTable
from platepick.streaming.runner import (
    Batch,
    Pace,
    for_each_batch,
    once_per_id,
    table_stream,
)


def _process_new_posts(
    catalog: Catalog,
    folder: Folder,
    name: str,
    pace: Pace,
    handler: Callable[[Batch], None],
) -> None:
    def quarantine_and_process(batch: Batch) -> None:
        batch.write_once(
            AppendTable(folder[f"{name}_untagged"]), filter_untagged_posts(batch.rows)
        )
        handler(batch)

    dedup_and_process = once_per_id(
        AppendTable(folder[f"{name}_seen"]), ["post_id"], quarantine_and_process
    )
    for_each_batch(
        table_stream(catalog, "posts", pace), folder, name, pace, dedup_and_process
    )


def stream_post_ratings(
    spark: SparkSession, tables: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Rate incoming posts with the saved text model and append each rating exactly once."""
    catalog = Catalog(spark, tables)
    folder = Folder(spark, output)
    predictor = word_predictor(catalog, folder)
    ratings = AppendTable(folder["rated_posts"])

    def process_batch(batch: Batch) -> None:
        batch.write_once(
            ratings,
            rate_by_words(filter_tagged_posts(batch.rows), "body", predictor).select(
                "post_id", "tag", "rating"
            ),
        )

    _process_new_posts(catalog, folder, "post_ratings", pace, process_batch)
    return ratings.read()


def stream_post_mentions(
    spark: SparkSession, tables: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Count daily mentions and distinct authors per restaurant in incoming posts."""
    catalog = Catalog(spark, tables)
    folder = Folder(spark, output)
    tag_cache = TagMatchCache(catalog.restaurants(), folder["resolved_tags"])
    daily = KeyedTable(
        folder["daily_mentions"],
        ["business_id", "day"],
        sums=["mentions", "exact_mentions", "authors"],
    )
    counted_authors = AppendTable(folder["daily_authors"], [*daily.keys, "user_id"])

    def process_batch(batch: Batch) -> None:
        dated_posts = filter_tagged_posts(
            batch.rows.filter(col("posted_at").isNotNull())
        )
        mentions = tag_cache.with_restaurant(dated_posts).withColumn(
            "day", col("posted_at").cast("date")
        )
        authors = mentions.select(*daily.keys, "user_id").dropna().distinct()
        if counted_authors.exists():
            authors = authors.join(
                counted_authors.read(only=authors), authors.columns, "left_anti"
            )
        increments = (
            mentions.groupBy(*daily.keys)
            .agg(
                count("*").alias("mentions"),
                count_if(col("distance") == 0).alias("exact_mentions"),
            )
            .join(
                authors.groupBy(*daily.keys).agg(count("*").alias("authors")),
                daily.keys,
                "left",
            )
        )
        # Write the counts first so that a retried batch still treats its authors as new until they are counted.
        batch.write_once(daily, increments.fillna(0, "authors"))
        batch.write_once(counted_authors, authors)

    _process_new_posts(catalog, folder, "post_mentions", pace, process_batch)
    return daily.read()
