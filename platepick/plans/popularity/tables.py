"""Popularity metrics: good and bad review counts, and check-ins per weekday."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from platepick.functions.checkins import weekday_totals
from platepick.functions.stars import good_bad_counts, has_good_and_bad_reviews
from platepick.session import run_concurrently
from platepick.sources.catalog import Catalog
from platepick.sources.city_table import CityTable
from platepick.sources.datasets import Folder

GOOD_BAD = "good_bad"
CITY_CHECKINS = "city_checkins"


def review_counts(reviews: DataFrame) -> DataFrame:
    """Return ``good_count`` and ``bad_count`` for each reviewed business."""
    return reviews.groupBy("business_id").agg(*good_bad_counts(col("stars")))


def two_sided_review_counts(catalog: Catalog) -> DataFrame:
    """Return review counts for restaurants with both good and bad reviews. Only these can be recommended."""
    return review_counts(catalog.restaurant_reviews()).filter(
        has_good_and_bad_reviews()
    )


def weekday_checkins(restaurants: DataFrame, checkins: DataFrame) -> DataFrame:
    """Return check-in totals per restaurant and weekday, excluding null cities and weekdays without entries."""
    with_city = restaurants.filter(col("city_key").isNotNull()).join(
        checkins, "business_id"
    )
    totals = posexplode(weekday_totals(col("checkin_info"))).alias(
        "weekday", "checkins"
    )
    daily = with_city.select("business_id", "city_key", totals).filter(
        col("checkins").isNotNull()
    )
    return daily.select("business_id", "weekday", "city_key", "checkins")


def write_popularity_tables(catalog: Catalog, folder: Folder) -> None:
    """Write the two-sided review counts and the weekday check-ins, partitioning the latter by city."""
    checkins = weekday_checkins(catalog.restaurants(), catalog.checkins())
    run_concurrently(
        catalog.spark,
        lambda: folder[GOOD_BAD].write_table(two_sided_review_counts(catalog)),
        lambda: CityTable(folder[CITY_CHECKINS]).write(checkins),
    )


def build_popularity_tables(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the review counts and per-city check-in totals used to rank recommendations.

    Returns the totals joined with the counts, which are null for restaurants that lack good or bad reviews.
    """
    folder = Folder(spark, output)
    write_popularity_tables(Catalog(spark, tables), folder)
    return (
        CityTable(folder[CITY_CHECKINS])
        .read()
        .join(folder[GOOD_BAD].read_table(), "business_id", "left")
    )


def good_bad_review_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count good and bad reviews for all restaurants, including one-sided and unreviewed ones (never recommended)."""
    catalog = Catalog(spark, tables)
    restaurants = catalog.restaurants().select("business_id")
    counts = restaurants.join(
        review_counts(catalog.current("reviews")), "business_id", "left"
    )
    return counts.fillna(0).withColumn("two_sided", has_good_and_bad_reviews())
