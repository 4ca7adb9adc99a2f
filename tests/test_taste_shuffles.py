"""Tests for the shuffle and write volume of taste model jobs when no table is small enough to broadcast."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from platepick.plans.loading.extracts import extract_restaurants_and_reviews
from platepick.plans.taste.training import fold_in_new_users, score_tipped_pairs
from platepick.sources.catalog import Catalog
from platepick.sources.scratch import materialize
from tests.support import measuring, without_broadcasts

USERS, RESTAURANTS = 3000, 30


@pytest.fixture
def diners(spark, tmp_path) -> str:
    """Write a dataset with many users, a few restaurants and one review per user."""
    tables_dir = tmp_path / "tables"
    key_exprs = [f"string(id % {RESTAURANTS}) AS business_id", "string(id) AS user_id"]
    reviews_df = spark.range(USERS).selectExpr(
        "id AS review_id", *key_exprs, "cast(id % 5 + 1 AS decimal(3,1)) AS stars"
    )
    reviews_df.write.parquet(f"{tables_dir}/reviews.parquet")
    businesses_df = spark.range(RESTAURANTS).selectExpr(
        "string(id) AS business_id",
        "if(id % 2 = 0, 'Place ' || id, NULL) AS name",
        "'Restaurants' AS categories",
    )
    businesses_df.write.parquet(f"{tables_dir}/businesses.parquet")
    return str(tables_dir)


def test_review_texts_are_shuffled_once_and_evenly_despite_restaurant_skew(
    spark, tmp_path
):
    session = spark.newSession()
    num_reviews = 60_000
    num_users = 48_000
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.files.minPartitionNum", "16")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    key_exprs = [
        "string(if(id % 3 = 0, 0, id % 1000)) AS business_id",
        f"string(id % {num_users}) AS user_id",
    ]
    reviews_df = session.range(num_reviews, numPartitions=16).selectExpr(
        "id AS review_id", *key_exprs, "string(id) AS text"
    )
    reviews_df.write.parquet(f"{tmp_path}/reviews.parquet")
    businesses_df = session.range(900).selectExpr(
        "string(id) AS business_id", "'Restaurants' AS categories"
    )
    businesses_df.write.parquet(f"{tmp_path}/businesses.parquet")

    with without_broadcasts(session):
        with measuring(session) as metrics:
            extract_df = extract_restaurants_and_reviews(session, str(tmp_path))
        assert metrics["shuffled"] < 1.25 * num_reviews
        partitioned_df = (
            Catalog(session, str(tmp_path))
            .reviews_with_texts()
            .withColumn("task", spark_partition_id())
        )
        max_partition_rows = (
            materialize(partitioned_df)
            .groupBy("task")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    expected_ids = [
        i
        for i in range(num_reviews - num_users, num_reviews)
        if i % 3 == 0 or i % 1000 < 900
    ]
    assert sorted(int(row.text) for row in extract_df.collect()) == expected_ids
    assert max_partition_rows < len(expected_ids) / 10


def test_saved_model_is_written_only_once(spark, diners):
    tips_df = spark.range(10).selectExpr(
        "id AS tip_id", "'0' AS business_id", "string(id) AS user_id"
    )
    tips_df.write.parquet(f"{diners}/tips.parquet")
    with measuring(spark) as metrics:
        assert score_tipped_pairs(spark, diners).count() == 10
    # Expect four rows per user: one each in the ratings, counts, matrix entries and saved vectors.
    assert metrics["written"] < 4.5 * USERS


def test_fold_in_identifies_new_users_without_rewriting_model_users(spark, diners):
    review_expr = "to_json(named_struct('type', 'review', 'business_id', '0', 'user_id', string(id), 'stars', 4))"
    lines_df = spark.range(USERS - 3, USERS + 3).selectExpr(
        "id AS line_id", "'a.json' AS file_name", f"{review_expr} AS line"
    )
    lines_df.write.parquet(f"{diners}/dump_lines.parquet")
    with measuring(spark) as metrics:
        new_user_ids = sorted(
            int(row.user_id) for row in fold_in_new_users(spark, diners).collect()
        )
    assert new_user_ids == [USERS, USERS + 1, USERS + 2]
    assert metrics["written"] < 4.5 * USERS
