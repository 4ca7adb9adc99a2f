"""Tests for how often the recommenders scan and shuffle the review log, by far their largest input."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit, sequence

from platepick.plans.taste.guest import recommend_top_2000
from platepick.plans.workflow import run_all_steps
from platepick.sources.catalog import Catalog
from tests.support import assert_matches_sql, measuring, without_broadcasts

NUM_COPIES = 1_000_000


@pytest.fixture
def long_log(spark, town, tmp_path) -> str:
    """Copy the town dataset, duplicating one review enough times to dominate the row count."""
    catalog = Catalog(spark, town)
    tables_dir = tmp_path / "tables"
    reviews_df = catalog.table("reviews")
    duplicates_df = (
        catalog.ratings()
        .limit(1)
        .withColumn("copy", explode(sequence(lit(1), lit(NUM_COPIES))))
    )
    reviews_df.union(duplicates_df.select(*reviews_df.columns)).write.parquet(
        f"{tables_dir}/reviews.parquet"
    )
    for name in ("businesses", "checkins", "posts", "visit_requests", "stop_words"):
        catalog.table(name).write.parquet(f"{tables_dir}/{name}.parquet")
    return str(tables_dir)


def test_guest_recommendations_shuffle_review_log_once_for_texts_and_ratings(
    spark, long_log
):
    with without_broadcasts(spark), measuring(spark) as metrics:
        assert recommend_top_2000(spark, long_log).count()
    assert metrics["shuffled"] < 1.5 * NUM_COPIES


def test_full_pipeline_extracts_restaurant_reviews_once(spark, town, tmp_path):
    num_rows = 200_000
    tables_dir = str(shutil.copytree(town, tmp_path / "tables"))
    work_dir = str(tmp_path / "work")
    extra_df = spark.range(num_rows).selectExpr(
        "-1 - id AS review_id", "'far away' AS business_id", "string(id) AS user_id"
    )
    stored_df = Catalog(spark, town).table("reviews")
    rated_df = extra_df.withColumn("stars", lit(4).cast("decimal(3,1)"))
    blank_review_df = spark.sql(
        f"SELECT {-2 * num_rows}L AS review_id, 'b003' AS business_id, 'silent' AS user_id"
    )
    reviews_df = stored_df.union(stored_df).unionByName(
        rated_df, allowMissingColumns=True
    )
    pq.write_table(
        reviews_df.unionByName(blank_review_df, allowMissingColumns=True).toArrow(),
        f"{tables_dir}/reviews.parquet",
    )
    run_all_steps(spark, tables_dir, work_dir, stop_after="load")
    with without_broadcasts(spark), measuring(spark) as metrics:
        result_df = run_all_steps(spark, tables_dir, work_dir)
    assert metrics["read"] < 1.5 * num_rows and metrics["shuffled"] < 1.5 * num_rows
    assert_matches_sql(result_df, "run_all_steps", tables_dir)
