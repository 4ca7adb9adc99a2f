"""Tests that physical plans include the optimizations needed for large and skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from platepick.operators.ranking import top_overall, top_per_group
from platepick.plans.popularity.tables import good_bad_review_counts
from platepick.plans.text.vocabulary import clean_review_text
from platepick.sources.catalog import Catalog
from platepick.sources.dump import REVIEW, Dump, parse_records, route_lines
from platepick.sources.scratch import materialize


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_review_counts_prune_text_column_and_push_down_filter(spark, town, plan_of):
    plan = plan_of(good_bad_review_counts(spark, town), "formatted")
    assert "text" not in " ".join(re.findall("ReadSchema: .*", plan))
    assert "StringContains(categories,Restaurants)" in plan


def test_text_and_json_are_parsed_once_without_python_udfs(spark, town, plan_of):
    lines_df = Dump(spark, town).lines()
    for df in (
        route_lines(lines_df),
        parse_records(lines_df, REVIEW),
        clean_review_text(spark, town),
    ):
        plan = plan_of(df)
        assert "Python" not in plan and "Arrow" not in plan
        assert plan.count("StructField(pair,") <= 1


def test_rankings_apply_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("key", col("id") % 3)
    pre_shuffle_plan = plan_of(top_per_group(df, ["key"], ["id"], 20)).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert "TakeOrderedAndProject" in plan_of(top_overall(df, [desc("key")], 20))


def test_restaurant_join_splits_skewed_partition_when_broadcast_is_disabled(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    reviews_df = session.range(90_000, numPartitions=16).selectExpr(
        "id AS review_id",
        "string(if(id % 3 = 0, 0, id % 1000)) AS business_id",
        "string(id) AS user_id",
    )
    reviews_df.write.parquet(f"{tmp_path}/reviews.parquet")
    businesses_df = session.range(1000).selectExpr(
        "string(id) AS business_id", "'Restaurants' AS categories"
    )
    businesses_df.write.parquet(f"{tmp_path}/businesses.parquet")
    session.conf.set("spark.sql.files.minPartitionNum", "16")

    restaurant_reviews_df = Catalog(session, str(tmp_path)).restaurant_reviews()
    partition_counts_df = (
        materialize(restaurant_reviews_df.withColumn("task", spark_partition_id()))
        .groupBy("task")
        .count()
    )
    total_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 90_000 and max_partition_rows < total_rows / 10
