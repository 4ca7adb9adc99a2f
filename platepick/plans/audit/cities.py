"""Audits of the supported cities and their recommendation coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, posexplode, struct

from platepick.functions.checkins import weekday_totals
from platepick.functions.places import city_key
from platepick.functions.stars import has_good_and_bad_reviews
from platepick.operators.nearest_name import nearest_names
from platepick.plans.popularity.tables import review_counts
from platepick.sources.catalog import Catalog
from platepick.sources.scratch import materialize_all


def city_keys(spark: SparkSession, tables: str) -> DataFrame:
    """List the cities that have restaurants, each with its number of spelling variants and the most frequent one."""
    spellings = (
        Catalog(spark, tables).located_restaurants().groupBy("city_key", "city").count()
    )
    return spellings.groupBy("city_key").agg(
        F.sum("count").alias("restaurants"),
        count("*").alias("spellings"),
        F.min(struct(-col("count"), "city")).city.alias("display_name"),
    )


def answer_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count the eligible restaurants per city and weekday, and those that meet each eligibility condition.

    A restaurant is ``eligible`` if it has check-ins on that weekday and both good and bad reviews.
    """
    catalog = Catalog(spark, tables)
    restaurant_weekdays = (
        catalog.located_restaurants()
        .join(catalog.checkins(), "business_id", "left")
        .join(review_counts(catalog.current("reviews")), "business_id", "left")
        .select(
            "city_key",
            has_good_and_bad_reviews().alias("two_sided"),
            posexplode(weekday_totals(col("checkin_info"))).alias(
                "weekday", "checkins"
            ),
        )
    )
    return restaurant_weekdays.groupBy("city_key", "weekday").agg(
        count("*").alias("restaurants"),
        count("checkins").alias("with_checkins"),
        count_if("two_sided").alias("two_sided"),
        count_if(col("two_sided") & col("checkins").isNotNull()).alias("eligible"),
    )


def suggest_request_cities(spark: SparkSession, tables: str) -> DataFrame:
    """List the requested cities that have no restaurants, each with the closest matching known city name.

    A small ``distance`` suggests a typo, and a large one a city worth covering.
    """
    catalog = Catalog(spark, tables)
    known_cities = catalog.located_restaurants().select("city_key").distinct()
    requested_cities = (
        catalog.visit_requests()
        .groupBy(city_key(col("city")).alias("city_key"))
        .count()
        .dropna()
    )
    unmatched_cities, candidates = materialize_all(
        requested_cities.join(known_cities, "city_key", "left_anti").toDF(
            "text", "requests"
        ),
        known_cities.select("city_key", "city_key").toDF("id", "name"),
    )
    matches = unmatched_cities.join(nearest_names(unmatched_cities, candidates), "text")
    return matches.select(
        col("text").alias("city_key"),
        "requests",
        col("name").alias("suggestion"),
        "distance",
    )
