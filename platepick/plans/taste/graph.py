"""Analysis of the user-restaurant rating graph to show where a taste model has enough data to learn from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from platepick.operators.components import connected_components
from platepick.operators.core import bipartite_core
from platepick.plans.taste.ratings import materialize_ratings
from platepick.sources.catalog import Catalog
from platepick.sources.schemas import BUSINESS_USER_KEY
from platepick.sources.scratch import materialize

MIN_CORE_RATINGS = 5


def rating_core(
    spark: SparkSession, tables: str, min_ratings: int = MIN_CORE_RATINGS
) -> DataFrame:
    """Return the rating graph's k-core, in which every user and restaurant has at least ``min_ratings`` ratings."""
    core = bipartite_core(
        Catalog(spark, tables).ratings().select(*BUSINESS_USER_KEY, "rating"),
        BUSINESS_USER_KEY,
        min_ratings,
    )
    degrees = [
        col("user_id_degree").alias("user_ratings"),
        col("business_id_degree").alias("restaurant_ratings"),
    ]
    return core.select(*BUSINESS_USER_KEY, "rating", *degrees)


def rating_graph_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find each restaurant's connected component. Predictions across components are not meaningful."""
    ratings = materialize_ratings(Catalog(spark, tables))
    # Represent each user by their lowest business_id to get a smaller, restaurant-only graph.
    anchors = materialize(
        ratings.groupBy("user_id").agg(F.min("business_id").alias("anchor"))
    )
    edges = ratings.join(anchors, "user_id")
    components = connected_components(
        edges.select("anchor", "business_id").toDF("source", "target")
    )

    vertices = materialize(
        edges.groupBy("business_id")
        .agg(
            count_if(col("anchor") == col("business_id")).alias("users"),
            count("*").alias("ratings"),
        )
        .join(components.toDF("business_id", "component_id"), "business_id", "left")
        .withColumn("component_id", coalesce("component_id", "business_id"))
    )
    totals = materialize(
        vertices.groupBy("component_id").agg(
            count("*").alias("restaurants"),
            F.sum("users").alias("users"),
            F.sum("ratings").alias("ratings"),
        )
    )
    return (
        vertices.drop("users", "ratings")
        .join(totals, "component_id")
        .select("business_id", *totals.columns)
    )
