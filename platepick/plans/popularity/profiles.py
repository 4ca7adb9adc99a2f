"""Restaurant, cuisine and user summaries displayed alongside recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_position,
    avg,
    col,
    count,
    explode,
    lit,
    posexplode,
    regr_slope,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from platepick.functions.checkins import hourly_totals, total_checkins
from platepick.functions.places import parse_categories
from platepick.plans.popularity.tables import review_counts
from platepick.sources.catalog import Catalog, as_ratings

DAYS_PER_YEAR = 365.25


def _checkin_totals(catalog: Catalog) -> DataFrame:
    return catalog.checkins().select(
        "business_id", total_checkins(col("checkin_info")).alias("checkins")
    )


def restaurant_peak_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Find each restaurant's peak check-in hour per weekday, breaking ties by the earliest hour."""
    catalog = Catalog(spark, tables)
    checkins = catalog.checkins().join(
        catalog.restaurants(), "business_id", "left_semi"
    )
    daily = checkins.select(
        "business_id",
        posexplode(hourly_totals(col("checkin_info"))).alias("weekday", "hours"),
    )
    peak_checkins = array_max("hours")
    return daily.filter(peak_checkins.isNotNull()).select(
        "business_id",
        "weekday",
        aggregate(
            array_compact("hours"), lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("checkins"),
        (array_position("hours", peak_checkins) - 1).cast("int").alias("peak_hour"),
        peak_checkins.alias("peak_checkins"),
    )


def category_popularity(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate popularity metrics by city and category. A restaurant counts fully in each of its categories."""
    catalog = Catalog(spark, tables)
    restaurant_metrics = (
        catalog.located_restaurants()
        .join(review_counts(catalog.current("reviews")), "business_id", "left")
        .join(_checkin_totals(catalog), "business_id", "left")
        .withColumn("category", explode(parse_categories(col("categories"))))
    )
    totals = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("good_count", "bad_count", "checkins")
    ]
    return restaurant_metrics.groupBy("city_key", "category").agg(
        count("*").alias("restaurants"), *totals
    )


def restaurant_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per restaurant with its review statistics, tip count, most-liked tip and total check-ins."""
    catalog = Catalog(spark, tables)
    review_stats = (
        catalog.current("reviews")
        .groupBy("business_id")
        .agg(
            count("*").alias("reviews"),
            avg(col("stars").cast("double")).alias("mean_stars"),
            F.max("review_date").alias("last_review_date"),
        )
    )
    top_tip = F.max(
        when(col("text").isNotNull(), struct("likes", "tip_id", "text"))
    ).text
    tip_stats = (
        catalog.current("tips", write_ids=True)
        .groupBy("business_id")
        .agg(count("*").alias("tips"), top_tip.alias("top_tip"))
    )
    scorecard = catalog.restaurants().select("business_id", "name")
    for summary in (review_stats, tip_stats, _checkin_totals(catalog)):
        scorecard = scorecard.join(summary, "business_id", "left")
    return scorecard.fillna(0, ["reviews", "tips", "checkins"])


def restaurant_rating_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each restaurant's rating trend, which all-time review counts do not capture.

    ``stars_per_year`` is the least-squares slope of the current reviews' stars against review date.
    """
    ratings = (
        Catalog(spark, tables)
        .ratings()
        .withColumn("day", col("review_date").cast("date"))
        .dropna(subset="day")
    )
    stars = col("stars").cast("double")
    trends = ratings.groupBy("business_id").agg(
        count("*").alias("reviews"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        avg(stars).alias("mean_stars"),
        (regr_slope(stars, unix_date("day")) * DAYS_PER_YEAR).alias("stars_per_year"),
    )
    return trends.filter(col("first_day") < col("last_day"))


def reviewer_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return each user's rating count, mean rating and most-rated city, including unregistered users."""
    catalog = Catalog(spark, tables)
    per_city = (
        as_ratings(catalog.current("reviews"))
        .join(catalog.restaurants().select("business_id", "city_key"), "business_id")
        .groupBy("user_id", "city_key")
        .agg(count("*").alias("ratings"), F.sum("rating").alias("total"))
    )
    city_sort_key = when(
        col("city_key").isNotNull(), struct(-col("ratings"), "city_key")
    )
    per_user = per_city.groupBy("user_id").agg(
        F.sum("ratings").alias("ratings"),
        (F.sum("total") / F.sum("ratings")).alias("mean_rating"),
        F.min(city_sort_key).city_key.alias("home_city"),
    )
    registered_users = catalog.table("reviewers").select(
        "user_id", lit(True).alias("registered"), "fans"
    )
    return registered_users.join(per_user, "user_id", "full").fillna(
        {"registered": False, "ratings": 0}
    )
