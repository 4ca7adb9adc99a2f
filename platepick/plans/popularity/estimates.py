"""City-level estimates from fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from platepick.plans.popularity.tables import weekday_checkins
from platepick.sources.catalog import Catalog
from platepick.sources.datasets import Folder
from platepick.sources.schemas import BUSINESS_USER_KEY

# 2 ** 14 registers give a standard error below 1%.
SKETCH_BITS = 14

PERCENTILES = (50, 90, 99)
PERCENTILE_ACCURACY = 1000


def approx_city_audience(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct users with restaurant reviews or tips, per city and overall (``ALL``).

    A HyperLogLog sketch is saved per city, so any set of cities can be merged later without rescanning the reviews.
    """
    catalog = Catalog(spark, tables)
    restaurant_cities = catalog.located_restaurants().select("business_id", "city_key")
    visits = (
        catalog.table("reviews")
        .select(*BUSINESS_USER_KEY)
        .union(catalog.table("tips").select(*BUSINESS_USER_KEY))
    )
    # The ids are hashed because a sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), SKETCH_BITS)
    sketches = (
        visits.join(restaurant_cities, "business_id")
        .groupBy("city_key")
        .agg(sketch.alias("sketch"))
    )
    visited_restaurants = restaurant_cities.join(
        visits.select("business_id").distinct(), "business_id"
    )
    restaurant_counts = visited_restaurants.groupBy("city_key").agg(
        count("*").alias("restaurants")
    )

    per_city = Folder(spark, output)["audience_sketches"].write_table(
        restaurant_counts.join(sketches, "city_key")
    )
    overall = per_city.groupBy(lit("ALL")).agg(
        F.sum("restaurants"), hll_union_agg("sketch")
    )
    return per_city.union(overall).select(
        "city_key", "restaurants", hll_sketch_estimate("sketch").alias("audience")
    )


def approx_checkin_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of restaurant check-in counts per city and weekday."""
    catalog = Catalog(spark, tables)
    estimates = percentile_approx(
        "checkins", [percent / 100 for percent in PERCENTILES], PERCENTILE_ACCURACY
    )
    percentile_cols = [
        estimates[i].alias(f"p{percent}") for i, percent in enumerate(PERCENTILES)
    ]
    totals = weekday_checkins(catalog.restaurants(), catalog.checkins())
    return totals.groupBy("city_key", "weekday").agg(
        count("*").alias("restaurants"), *percentile_cols
    )
