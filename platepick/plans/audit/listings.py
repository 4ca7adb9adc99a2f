"""Detection of duplicate restaurant listings, which split reviews and make hashtag matching ambiguous.

Names are deduplicated within each city before fuzzy matching, so a large chain is compared only once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    lower,
    min_by,
)

from platepick.operators.components import connected_components
from platepick.operators.edit_join import edit_distance_join
from platepick.operators.tiles import join_tiles
from platepick.sources.catalog import Catalog
from platepick.sources.scratch import materialize

MAX_NAME_DISTANCE = 2


def _city_name_key(name_col: str) -> Column:
    """Build a composite key of city and lowercase name, or null if either is null. City keys contain no spaces."""
    return concat("city_key", lit(" "), name_col)


def _load_listings(catalog: Catalog) -> DataFrame:
    return (
        catalog.restaurants()
        .withColumn("text", lower("name"))
        .withColumn("spelling", _city_name_key("text"))
    )


def _find_similar_name_pairs(listings: DataFrame, max_distance: int) -> DataFrame:
    """Return unique pairs of similar names per city, including self-pairs, as ``source``, ``target``, ``distance``."""
    names = materialize(listings.select("city_key", "text").dropna().distinct())
    pairs = edit_distance_join(names, names, max_distance, scope=["city_key"])
    return pairs.filter(col("left_text") <= col("right_text")).select(
        _city_name_key("left_text").alias("source"),
        _city_name_key("right_text").alias("target"),
        "distance",
    )


def duplicate_listings(
    spark: SparkSession, tables: str, max_distance: int = MAX_NAME_DISTANCE
) -> DataFrame:
    """List pairs of restaurants in the same city whose names, ignoring case, are within ``max_distance`` edits."""
    listings = _load_listings(Catalog(spark, tables))
    name_pairs = materialize(_find_similar_name_pairs(listings, max_distance))

    def join_listings(join_key: str) -> DataFrame:
        listing_details = listings.select(
            "spelling", "business_id", "city_key", "full_address"
        )
        return name_pairs.join(
            listing_details.toDF(join_key, "id", "city_key", "address"), join_key
        )

    left_id = col("left.id")
    right_id = col("right.id")
    listing_pairs = join_tiles(
        join_listings("source"), join_listings("target"), ["source", "target"]
    )
    return listing_pairs.filter(
        (col("left.distance") > 0) | (left_id < right_id)
    ).select(
        least(left_id, right_id).alias("business_id"),
        greatest(left_id, right_id).alias("other_id"),
        "left.city_key",
        "left.distance",
        coalesce(col("left.address") == col("right.address"), lit(False)).alias(
            "same_address"
        ),
    )


def listing_clusters(
    spark: SparkSession, tables: str, max_distance: int = MAX_NAME_DISTANCE
) -> DataFrame:
    """Assign each restaurant a canonical listing: the smallest id in its connected component of similar names."""
    listings = _load_listings(Catalog(spark, tables))
    components = connected_components(
        _find_similar_name_pairs(listings, max_distance)
    ).toDF("spelling", "component")
    singleton_key = concat(lit(" "), "business_id")
    clustered = listings.join(components, "spelling", "left").select(
        "business_id",
        "name",
        coalesce("component", "spelling", singleton_key).alias("cluster"),
    )
    clusters = materialize(
        clustered.groupBy("cluster").agg(
            F.min("business_id").alias("canonical_id"),
            min_by("name", "business_id").alias("canonical_name"),
            count("*").alias("listings"),
        )
    )
    return clustered.join(clusters, "cluster").select(
        "business_id", "canonical_id", "canonical_name", "listings"
    )
