"""Streaming jobs for review events, which may be duplicated or arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from platepick.functions.stars import good_bad_counts, has_good_and_bad_reviews
from platepick.sources.catalog import Catalog
from platepick.sources.datasets import Folder
from platepick.sources.schemas import BUSINESS_USER_KEY
from platepick.sources.tables import AppendTable, KeyedTable, refresh_aggregates
from platepick.streaming.runner import (
    Batch,
    Pace,
    for_each_batch,
    once_per_id,
    table_stream,
)


def stream_review_upsert(
    spark: SparkSession, tables: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert the latest review per business and user. A late-arriving older review never overwrites a newer one."""
    catalog = Catalog(spark, tables)
    folder = Folder(spark, output)
    latest_reviews = KeyedTable(
        folder["current_reviews"], BUSINESS_USER_KEY, order=["review_id"]
    )
    stream = table_stream(catalog, "reviews", pace)
    for_each_batch(
        stream,
        folder,
        "review_upsert",
        pace,
        lambda batch: batch.write_once(latest_reviews, batch.rows),
    )
    return latest_reviews.read().select(
        *BUSINESS_USER_KEY, "review_id", "stars", "text", "review_date"
    )


def stream_good_bad_counts(
    spark: SparkSession, tables: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain good and bad review counts per restaurant, retracting reviews that are superseded.

    Returns the restaurants that have both good and bad reviews.
    """
    catalog = Catalog(spark, tables)
    folder = Folder(spark, output)
    restaurants = catalog.restaurants()
    latest_stars = KeyedTable(
        folder["current_stars"], BUSINESS_USER_KEY, order=["review_id"]
    )
    totals = KeyedTable(
        folder["live_good_bad"], ["business_id"], sums=["good_count", "bad_count"]
    )

    def aggregate_changes(changes: DataFrame) -> DataFrame:
        return changes.groupBy("business_id").agg(
            *good_bad_counts(col("stars"), col("sign"))
        )

    def process_batch(batch: Batch) -> None:
        batch.write_once(
            latest_stars, batch.rows.join(restaurants, "business_id", "left_semi")
        )
        refresh_aggregates(totals, latest_stars, ["stars"], aggregate_changes)

    stream = table_stream(catalog, "reviews", pace).select(
        *BUSINESS_USER_KEY, "review_id", "stars"
    )
    for_each_batch(stream, folder, "good_bad", pace, process_batch)
    return totals.read().filter(has_good_and_bad_reviews())


def stream_monthly_review_trend(
    spark: SparkSession, tables: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Count good and bad reviews per restaurant and month. Late reviews count toward their event-time month."""
    catalog = Catalog(spark, tables)
    folder = Folder(spark, output)
    restaurants = catalog.restaurants()
    sum_cols = ["good_count", "bad_count", "star_tenths"]
    monthly = KeyedTable(
        folder["monthly_reviews"], ["business_id", "month"], sums=sum_cols
    )

    def process_batch(batch: Batch) -> None:
        increments = (
            batch.rows.groupBy(
                "business_id",
                trunc(col("review_date").cast("date"), "month").alias("month"),
            )
            .agg(
                *good_bad_counts(col("stars")),
                F.sum((col("stars") * 10).cast("int")).alias("star_tenths")
            )
            .join(restaurants, "business_id", "left_semi")
        )
        batch.write_once(monthly, increments)

    reviews = table_stream(catalog, "reviews", pace).select(
        "review_id", "business_id", "stars", "review_date"
    )
    dedup_and_process = once_per_id(
        AppendTable(folder["monthly_reviews_seen"]), ["review_id"], process_batch
    )
    for_each_batch(reviews.dropna(), folder, "monthly_reviews", pace, dedup_and_process)
    mean_stars = col("star_tenths") / (10 * (col("good_count") + col("bad_count")))
    return monthly.read().withColumn("mean_stars", mean_stars).drop("star_tenths")
