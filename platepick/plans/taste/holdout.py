"""Leave-last-out evaluation of the taste model's ranking quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, max_by, zeroifnull

from platepick.functions.arrays import dot
from platepick.models.taste import RESTAURANT, USER, TasteModel
from platepick.operators.dot_products import count_higher_ranked, ranks_before
from platepick.operators.ordinals import with_ordinals
from platepick.plans.taste.guest import LIST_SIZE
from platepick.session import run_concurrently
from platepick.sources.catalog import Catalog
from platepick.sources.schemas import BUSINESS_USER_KEY
from platepick.sources.scratch import materialize


def holdout_ranking_quality(
    spark: SparkSession, tables: str, list_size: int = LIST_SIZE
) -> DataFrame:
    """Hold out each user's latest rating and rank that restaurant among those they have not rated.

    ``model_rank`` is its rank by predicted rating and ``popular_rank`` its rank by rating count. Each
    is null if it exceeds ``list_size``. A user's only rating is not held out.
    """
    ratings = materialize(
        Catalog(spark, tables)
        .ratings(write_ids=True)
        .select("review_id", *BUSINESS_USER_KEY, "rating")
    )
    latest_cols = [
        max_by(name, "review_id").alias(name)
        for name in ("review_id", "business_id", "rating")
    ]
    per_user = ratings.groupBy("user_id").agg(*latest_cols, count("*").alias("ratings"))
    held_out = materialize(per_user.filter(col("ratings") > 1).drop("ratings"))
    training = materialize(
        ratings.join(held_out, "review_id", "left_anti").drop("review_id")
    )
    return rank_held_out(held_out, training, TasteModel.fit(training), list_size)


def rank_held_out(
    held_out: DataFrame, training: DataFrame, model: TasteModel, list_size: int
) -> DataFrame:
    """Compute popularity and model ranks for one held-out rating per user of a ``model`` fitted on ``training``.

    Instead of building recommendation lists, this counts higher-ranked restaurants and subtracts those the user has
    already rated. A target ranked beyond ``enough`` (``list_size`` plus the user's rating count) cannot be in the
    list regardless of which restaurants they rated, so these users are pruned before joining their ratings.
    """
    rating_counts = model.with_factors(
        training.groupBy("business_id").count(), RESTAURANT
    )
    popularity_ranks = with_ordinals(
        rating_counts, [desc("count"), "business_id"], "place"
    )
    users = model.vectors.filter(col("side") == USER).withColumnRenamed("id", "user_id")
    targets = materialize(
        held_out.join(popularity_ranks, "business_id", "left")
        .join(users, "user_id")
        .select(
            "user_id",
            col("factors").alias("vector"),
            (users["ratings"] + list_size).alias("enough"),
            col("business_id").alias("target_id"),
            col("rating").alias("target_rating"),
            col("place").alias("target_place"),
            dot("factors", "restaurant_factors").alias("floor"),
        )
    )
    by_popularity, by_prediction = run_concurrently(
        training.sparkSession,
        lambda: _rank_by_popularity(targets, training, popularity_ranks),
        lambda: _rank_by_prediction(targets, training, popularity_ranks),
    )
    result = targets.select("user_id", "target_id", "target_rating").toDF(
        "user_id", "business_id", "rating"
    )
    for name, ranks in {
        "popular_rank": by_popularity,
        "model_rank": by_prediction,
    }.items():
        top_ranks = ranks.filter(col("rank") <= list_size).select(
            "user_id", col("rank").cast("int").alias(name)
        )
        result = result.join(top_ranks, "user_id", "left")
    return result


def _rank_by_popularity(
    targets: DataFrame, training: DataFrame, popularity_ranks: DataFrame
) -> DataFrame:
    """Return ``user_id`` and ``rank`` by popularity for targets within the ``enough`` cutoff."""
    candidates = materialize(
        targets.filter(col("target_place") <= col("enough")).select(
            "user_id", "target_place"
        )
    )
    max_rank = candidates.agg(F.max("target_place")).first()[0] or 0
    top_restaurants = materialize(
        popularity_ranks.filter(col("place") < max_rank).select("business_id", "place")
    )
    pairs = training.join(top_restaurants, "business_id").join(candidates, "user_id")
    already_rated_counts = (
        pairs.filter(col("place") < col("target_place")).groupBy("user_id").count()
    )
    rank = col("target_place") - zeroifnull("count")
    return candidates.join(already_rated_counts, "user_id", "left").select(
        "user_id", rank.alias("rank")
    )


def _rank_by_prediction(
    targets: DataFrame, training: DataFrame, popularity_ranks: DataFrame
) -> DataFrame:
    """Return ``user_id`` and ``rank`` by predicted rating for targets within the ``enough`` cutoff."""
    queries = targets.select(
        col("user_id").alias("id"), "vector", "target_id", "floor", "enough"
    ).dropna()
    restaurants = popularity_ranks.select("business_id", "restaurant_factors")
    higher_ranked_counts = count_higher_ranked(
        queries, restaurants.toDF("id", "vector")
    ).toDF("user_id", "ahead")
    candidates = materialize(
        targets.join(higher_ranked_counts, "user_id").filter(
            col("ahead") < col("enough")
        )
    )
    pairs = training.join(candidates, "user_id").join(restaurants, "business_id")
    outranks_target = ranks_before(
        dot("vector", "restaurant_factors"),
        col("business_id"),
        col("floor"),
        col("target_id"),
    )
    return pairs.groupBy("user_id", "ahead").agg(
        (col("ahead") - count_if(outranks_target) + 1).alias("rank")
    )
