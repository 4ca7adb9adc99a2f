"""Tests for how often rows are shuffled when writing to a keyed table."""

from platepick.plans.loading.merge import (
    get_or_seed_table,
    sync_from_catalog,
    seed_and_upsert,
)
from platepick.plans.workflow import run_all_steps
from platepick.sources.catalog import Catalog, keyed_table
from platepick.sources.datasets import Folder
from platepick.sources.dump import REVIEW, Dump, parse_records
from platepick.sources.scratch import materialize
from tests.support import assert_rows_equal, measuring, collect_sorted_tuples


def test_seeding_without_range_partitioning_shuffles_once(spark, town, tmp_path):
    catalog = Catalog(spark, town)
    with measuring(spark) as metrics:
        table = get_or_seed_table(
            catalog, Folder(spark, str(tmp_path)), "reviews", ranged=False
        )
    assert metrics["shuffled"] <= catalog.table("reviews").count()
    assert_rows_equal(
        table.read(), collect_sorted_tuples(catalog.stored_rows("reviews"))
    )


def test_sync_and_compaction_each_shuffle_once(spark, town, tmp_path):
    catalog = Catalog(spark, town)
    folder = Folder(spark, str(tmp_path))
    with measuring(spark) as sync_metrics:
        sync_from_catalog(catalog, folder, "reviews")
    table = keyed_table(folder, "reviews")
    stored_rows = collect_sorted_tuples(table.read())
    table.write(table.read().limit(10))
    with measuring(spark) as compaction_metrics:
        table.compact()
    assert sync_metrics["shuffled"] <= catalog.table("reviews").count()
    assert compaction_metrics["shuffled"] == len(stored_rows) + 10
    assert_rows_equal(table.read(), stored_rows)


def test_pipeline_load_step_shuffles_stored_reviews_once(spark, town, tmp_path):
    num_rows = 100_000
    tables_dir = f"{tmp_path}/stored"
    work_dir = f"{tmp_path}/work"
    extra_df = spark.range(num_rows).selectExpr(
        "-1 - id AS review_id", "'far away' AS business_id", "string(id) AS user_id"
    )
    reviews_df = (
        Catalog(spark, town)
        .table("reviews")
        .unionByName(extra_df, allowMissingColumns=True)
    )
    reviews_df.write.parquet(f"{tables_dir}/reviews.parquet")
    with measuring(spark) as metrics:
        run_all_steps(
            spark, town, work_dir, tables=tables_dir, post_files=town, stop_after="load"
        )
    assert metrics["shuffled"] < 1.5 * num_rows
    assert (
        Catalog(spark, work_dir)
        .table("reviews")
        .filter("business_id = 'far away'")
        .count()
        == num_rows
    )


def test_initial_upsert_and_read_shuffle_once(spark, town, tmp_path):
    catalog = Catalog(spark, town)
    changes_df = materialize(parse_records(Dump(spark, town).lines(), REVIEW))
    with measuring(spark) as metrics:
        upserted_rows = collect_sorted_tuples(
            seed_and_upsert(
                catalog, Folder(spark, f"{tmp_path}/at_once"), "reviews", changes_df
            ).read()
        )
    assert metrics["shuffled"] <= catalog.table("reviews").count() + changes_df.count()
    two_step_table = get_or_seed_table(
        catalog, Folder(spark, f"{tmp_path}/in_turn"), "reviews"
    )
    two_step_table.write(changes_df)
    assert_rows_equal(two_step_table.read(), upserted_rows)
