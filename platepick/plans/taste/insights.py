"""Recommendation explanations and per-restaurant exposure metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, when

from platepick.functions.arrays import cosine_similarity
from platepick.models.taste import RESTAURANT, USER
from platepick.operators.ranking import desc_rounded, top_per_group
from platepick.plans.taste.ratings import materialize_ratings
from platepick.plans.taste.recommendations import RECOMMENDATIONS, best_restaurants
from platepick.plans.taste.training import load_or_fit
from platepick.sources.catalog import Catalog
from platepick.sources.scratch import materialize

MIN_LIKED_RATING = 4


def explain_recommendations(
    spark: SparkSession,
    tables: str,
    saved_model: str | None = None,
    size: int = RECOMMENDATIONS,
) -> DataFrame:
    """Explain each recommendation with the most similar restaurant that the user liked.

    ``because_id`` and ``similarity`` (the cosine similarity of the two factor vectors) are null for users with no
    rating of four stars or more.
    """
    catalog = Catalog(spark, tables)
    ratings = materialize_ratings(catalog)
    model = load_or_fit(catalog, saved_model, ratings)
    recommendations = materialize(
        best_restaurants(model.side(USER), model, size, rated=ratings)
    )
    # Materialize the factors so that Spark knows their size and can broadcast them if they are small enough.
    recommended_factors = materialize(
        model.with_factors(recommendations.select("business_id").distinct(), RESTAURANT)
    )
    liked_factors = model.with_factors(
        ratings.filter(col("rating") >= MIN_LIKED_RATING), RESTAURANT
    ).select(
        "user_id",
        col("business_id").alias("because_id"),
        col("restaurant_factors").alias("liked_factors"),
    )
    # A null placeholder row, which sorts last, keeps users with no liked restaurants in the inner join.
    placeholders = model.side(USER).select(col("id").alias("user_id"))
    similarity = when(
        col("because_id").isNotNull(),
        cosine_similarity("restaurant_factors", "liked_factors"),
    )
    # Each liked rating joins only to that user's few recommendations, so the join scales linearly with the ratings.
    pairs = (
        recommendations.join(recommended_factors, "business_id")
        .join(
            liked_factors.unionByName(placeholders, allowMissingColumns=True), "user_id"
        )
        .select(*recommendations.columns, "because_id", similarity.alias("similarity"))
        .withColumnRenamed("rank", "place")
    )
    explanations = top_per_group(
        pairs, ["user_id", "place"], [desc_rounded("similarity"), "because_id"], 1
    )
    return explanations.drop("rank").withColumnRenamed("place", "rank")


def recommendation_exposure(
    spark: SparkSession,
    tables: str,
    saved_model: str | None = None,
    size: int = RECOMMENDATIONS,
) -> DataFrame:
    """Count how often each restaurant is recommended to check whether a few sparsely rated ones dominate."""
    catalog = Catalog(spark, tables)
    ratings = materialize_ratings(catalog)
    model = load_or_fit(catalog, saved_model, ratings)
    exposure = (
        best_restaurants(model.side(USER), model, size, rated=ratings)
        .groupBy("business_id")
        .agg(
            count("*").alias("lists"), count_if(col("rank") == 1).alias("first_places")
        )
    )
    stats = ratings.groupBy("business_id").agg(
        count("*").alias("ratings"), avg("rating").alias("mean_rating")
    )
    return stats.join(exposure, "business_id", "left").fillna(
        0, ["lists", "first_places"]
    )
