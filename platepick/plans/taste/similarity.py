"""Item-item restaurant similarity based on collaborative filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from platepick.functions.arrays import collect_ranked
from platepick.models.taste import RESTAURANT
from platepick.operators.co_rating import most_similar_items
from platepick.operators.neighbours import DEFAULT_PROBES, cosine_neighbours
from platepick.plans.taste.ratings import materialize_ratings
from platepick.plans.taste.training import load_or_fit
from platepick.sources.catalog import Catalog

NUM_NEIGHBOURS = 10


def similar_restaurants_by_ratings(
    spark: SparkSession, tables: str, num_neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Find each restaurant's nearest neighbours by cosine similarity of ratings, requiring two users in common."""
    ratings = materialize_ratings(Catalog(spark, tables)).withColumnRenamed(
        "business_id", "item_id"
    )
    return most_similar_items(ratings, num_neighbours).withColumnRenamed(
        "item_id", "business_id"
    )


def approx_taste_neighbours(
    spark: SparkSession,
    tables: str,
    model_dir: str | None = None,
    num_neighbours: int = NUM_NEIGHBOURS,
    num_probes: int = DEFAULT_PROBES,
) -> DataFrame:
    """Find each restaurant's approximate nearest neighbours by cosine similarity of factors, avoiding an all-pairs search."""
    model = load_or_fit(Catalog(spark, tables), model_dir)
    neighbours = cosine_neighbours(model.side(RESTAURANT), num_neighbours, num_probes)
    neighbour_lists = neighbours.groupBy(col("query_id").alias("id")).agg(
        collect_ranked("item_id").alias("neighbours")
    )
    restaurants = model.vectors.filter(col("side") == RESTAURANT).join(
        neighbour_lists, "id", "left"
    )
    return restaurants.select(
        col("id").alias("business_id"),
        "ratings",
        "factors",
        coalesce("neighbours", array()).alias("neighbours"),
    )
