"""Top-k item-item cosine similarity, limited to item pairs co-rated by at least two users.

A self-join on user is quadratic in each user's rating count, so the few heaviest users are excluded from it. Their
ratings are pivoted into a short *profile* array per item and added to the pairs generated by the other users. Pairs
co-rated only by heavy users are generated from the profiles: among items with the same profile, only the few with
the smallest rating norms can be in another item's top k. No ratings are sampled out, so the result is exact.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sqrt,
    stack,
    when,
    zeroifnull,
)

from platepick.operators.ranking import desc_rounded, top_per_group
from platepick.operators.tiles import join_tiles
from platepick.sources.scratch import materialize

# Maximum number of users in a profile. Any remaining heavy users go through the tiled self-join.
MAX_HEAVY_USERS = 32


def _find_heavy_users(ratings: DataFrame) -> list[str]:
    """Return the most active users among those who would each generate more item pairs than there are ratings."""
    num_ratings, min_rating = ratings.agg(count("*"), F.min("rating")).first()
    # A profile gives a lower bound on similarity only if other users cannot contribute negative terms.
    if not num_ratings or min_rating < 0:
        return []
    heavy_users = (
        ratings.groupBy("user_id")
        .count()
        .filter(col("count") > math.sqrt(2 * num_ratings))
    )
    return [
        row.user_id
        for row in heavy_users.orderBy(desc("count"), "user_id").take(MAX_HEAVY_USERS)
    ]


def _profile_overlap(
    left: Column, right: Column, num_users: int
) -> tuple[Column, Column]:
    """Return the number of users common to two profiles and the dot product of their ratings."""
    products = [left[i] * right[i] for i in range(num_users)]
    common_count = sum(
        (product.isNotNull().cast("int") for product in products), lit(0)
    )
    return common_count, sum(map(zeroifnull, products), lit(0))


def _find_profile_candidates(items: DataFrame, num_users: int, k: int) -> DataFrame:
    """Return candidate pairs of numeric item ids that include each item's top ``k`` matches based on heavy users."""
    # Over-fetch to allow for self-matches and for scores that tie only after rounding.
    limit = 2 * k + 1
    items = items.filter(size(array_compact("profile")) > 1)
    # When the dot product is 0, scores tie regardless of norm, so also keep the smallest ids.
    candidates = [
        top_per_group(items, ["profile"], order, limit)
        for order in (["square", "item_id"], ["item_id"])
    ]
    candidates = materialize(candidates[0].union(candidates[1]).drop("rank").distinct())
    profiles = materialize(items.groupBy("profile").agg(F.min("id").alias("id")))

    common_count, dot_product = _profile_overlap(
        col("left.profile"), col("right.profile"), num_users
    )
    scored = join_tiles(profiles, candidates, []).filter(common_count > 1)
    scored = scored.select(
        "left.id", "right.id", "right.item_id", dot_product / sqrt("right.square")
    )
    order = [desc_rounded("score"), "item_id"]
    top_matches = top_per_group(
        scored.toDF("kind", "partner", "item_id", "score"), ["kind"], order, limit
    )
    profile_matches = materialize(
        top_matches.join(profiles.toDF("profile", "kind"), "kind").select(
            "profile", "partner"
        )
    )
    pairs = items.join(profile_matches, "profile").filter(col("id") != col("partner"))
    return pairs.select(least("id", "partner"), greatest("id", "partner"))


def most_similar_items(ratings: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` most similar items for each item by cosine similarity.

    ``ratings`` is read several times. It must be unique on ``item_id`` and ``user_id``, with an integer ``rating``.
    Returns ``item_id``, ``rank``, ``other_id``, ``common_users`` and ``similarity``; ties go to the smaller id.
    """
    heavy_users = _find_heavy_users(ratings)
    rating = col("rating").cast("bigint")
    profile = array(
        *[F.max(when(col("user_id") == user, rating)) for user in heavy_users]
    ).cast("array<bigint>")
    items = ratings.groupBy("item_id").agg(count("*"), F.sum(rating * rating), profile)
    items = (
        items.toDF("item_id", "ratings", "square", "profile")
        .filter("ratings > 1 AND square > 0")
        .drop("ratings")
    )
    # Pairs far outnumber ratings, so use numeric surrogate keys to keep them compact.
    items = materialize(items.withColumn("id", monotonically_increasing_id()))
    users = (
        ratings.filter(~col("user_id").isin(heavy_users))
        .groupBy("user_id")
        .count()
        .filter(col("count") > 1)
    )
    users = materialize(
        users.select("user_id", monotonically_increasing_id().alias("user"))
    )
    edges = materialize(
        ratings.join(users, "user_id")
        .join(items, "item_id")
        .select("id", "user", rating)
    )

    pairs = join_tiles(edges, edges, ["user"]).filter("left.id < right.id")
    pairs = pairs.selectExpr(
        "left.id AS first",
        "right.id AS second",
        "left.rating * right.rating AS product",
    )
    if len(heavy_users) > 1:
        pairs = pairs.union(
            _find_profile_candidates(items, len(heavy_users), k).withColumn(
                "product", lit(None)
            )
        )
    pair_stats = pairs.groupBy("first", "second").agg(
        count("product").alias("common"), F.sum("product").alias("product")
    )
    for side in ("first", "second"):
        pair_stats = pair_stats.join(
            items.toDF(f"{side}_id", f"{side}_square", f"{side}_profile", side), side
        )

    heavy_count, heavy_product = _profile_overlap(
        col("first_profile"), col("second_profile"), len(heavy_users)
    )
    similarity = (zeroifnull("product") + heavy_product) / (
        sqrt("first_square") * sqrt("second_square")
    )
    scored = pair_stats.withColumns(
        {"common_users": col("common") + heavy_count, "similarity": similarity}
    )
    symmetric_pairs = stack(
        lit(2), "first_id", "second_id", "second_id", "first_id"
    ).alias("item_id", "other_id")
    scored = scored.filter(col("common_users") > 1).select(
        symmetric_pairs, "common_users", "similarity"
    )
    top_k = top_per_group(
        scored, ["item_id"], [desc_rounded("similarity"), "other_id"], k
    )
    return top_k.select("item_id", "rank", "other_id", "common_users", "similarity")
