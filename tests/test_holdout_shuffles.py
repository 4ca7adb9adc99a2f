"""Tests for pruning training ratings when ranking held-out restaurants."""

from platepick.models.taste import TasteModel, TasteSettings
from platepick.plans.taste import holdout
from platepick.sources.scratch import materialize
from tests.support import assert_rows_equal, measuring, without_broadcasts


def test_ratings_are_pruned_before_vector_join_when_target_cannot_reach_top_k(spark):
    num_users = 400
    num_common = 50
    num_restaurants = 200
    top_k = 3
    # Scores decrease with restaurant ID. Every user has rated the top restaurants; the rest have 2-3 ratings each.
    rated_by_user = {
        user: [
            *range(num_common),
            num_restaurants - 1 - user % (num_restaurants - num_common),
        ]
        for user in range(num_users)
    }
    targets = {
        user: num_common + user if user < 10 else 100 + user % 2 * 2
        for user in range(num_users)
    }
    targets = {
        user: target
        for user, target in targets.items()
        if target not in rated_by_user[user]
    }

    def make_ratings(pairs: list[tuple]):
        rows = [(str(user), f"{restaurant:03d}", 4) for user, restaurant in pairs]
        return materialize(
            spark.createDataFrame(
                rows, "user_id string, business_id string, rating int"
            ).coalesce(1)
        )

    def get_expected_rank(user: int, ranking: list[int]) -> int | None:
        rank = [
            restaurant
            for restaurant in ranking
            if restaurant not in rated_by_user[user]
        ].index(targets[user]) + 1
        return rank if rank <= top_k else None

    train_pairs = [
        (user, restaurant)
        for user, rated in rated_by_user.items()
        for restaurant in rated
    ]
    rating_counts = [
        sum(restaurant in rated for rated in rated_by_user.values())
        for restaurant in range(num_restaurants)
    ]
    vectors = [
        ("user", str(user), len(rated), [1.0]) for user, rated in rated_by_user.items()
    ]
    vectors += [
        ("restaurant", f"{i:03d}", count, [float(num_restaurants - i)])
        for i, count in enumerate(rating_counts)
    ]
    vectors = spark.createDataFrame(
        vectors, "side string, id string, ratings bigint, factors array<double>"
    )
    model = TasteModel(materialize(vectors), TasteSettings(rank=1))
    held_out_df = make_ratings(list(targets.items()))
    train_df = make_ratings(train_pairs)
    rankings = sorted(range(num_restaurants), key=lambda i: -rating_counts[i]), list(
        range(num_restaurants)
    )
    expected = [
        (
            str(user),
            f"{target:03d}",
            4,
            *(get_expected_rank(user, ranking) for ranking in rankings),
        )
        for user, target in targets.items()
    ]

    with without_broadcasts(spark), measuring(spark) as metrics:
        # Broadcast only tiny tables, to simulate large numbers of users and restaurants.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
        assert_rows_equal(
            holdout.rank_held_out(held_out_df, train_df, model, top_k), expected
        )
    assert metrics["shuffled"] < len(train_pairs) / 2
