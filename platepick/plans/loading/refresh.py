"""Jobs that incrementally refresh derived tables from a dump instead of rebuilding them.

The first run in an output folder builds the derived table from the stored rows. Every run then upserts the dump
and applies only the changes, so rerunning with the same dump is idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, inline, lit

from platepick.functions.arrays import count_terms
from platepick.functions.stars import good_bad_counts
from platepick.operators.ordinals import with_ordinals
from platepick.operators.partitions import repartition_small_scan
from platepick.plans.loading.merge import get_or_seed_table
from platepick.plans.popularity.tables import CITY_CHECKINS, weekday_checkins
from platepick.plans.taste.ratings import assign_user_ordinals
from platepick.plans.text.vocabulary import review_words
from platepick.session import map_concurrently, run_concurrently
from platepick.sources.catalog import Catalog, as_ratings, filter_restaurants
from platepick.sources.city_table import CityTable
from platepick.sources.datasets import Folder
from platepick.sources.dump import BUSINESS, CHECKIN, REVIEW, Dump, parse_records
from platepick.sources.scratch import materialize
from platepick.sources.tables import AppendTable, KeyedTable, refresh_aggregates


def _apply_dump_reviews(
    catalog: Catalog,
    folder: Folder,
    dump: str,
    totals: KeyedTable,
    columns: Sequence[str],
    aggregate_changes: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert the dump's reviews and refresh ``totals`` by applying ``aggregate_changes`` to restaurant reviews."""

    def aggregate_restaurant_changes(changes: DataFrame) -> DataFrame:
        return aggregate_changes(
            changes.join(catalog.restaurants(), "business_id", "left_semi")
        )

    reviews = get_or_seed_table(catalog, folder, REVIEW.table)
    refresh_aggregates(totals, reviews, columns, aggregate_restaurant_changes)
    reviews.write(parse_records(Dump(catalog.spark, dump).lines(), REVIEW))
    refresh_aggregates(totals, reviews, columns, aggregate_restaurant_changes)


def refresh_good_bad_counts(
    spark: SparkSession, tables: str, output: str | None = None, dump: str | None = None
) -> DataFrame:
    """Update each restaurant's good and bad review counts from a dump, retracting the reviews it replaces.

    ``good_before`` and ``bad_before`` keep the baseline counts of the stored reviews for comparison.
    """
    folder = Folder(spark, output)
    sum_cols = ["good_before", "bad_before", "good_count", "bad_count"]
    totals = KeyedTable(folder["good_bad_totals"], ["business_id"], sums=sum_cols)

    def aggregate_changes(changes: DataFrame) -> DataFrame:
        deltas = changes.groupBy("business_id").agg(
            *good_bad_counts(col("stars"), col("sign"))
        )
        baseline_cols = (
            [lit(0).cast("bigint")] * 2
            if totals.exists()
            else ["good_count", "bad_count"]
        )
        return deltas.select(
            "business_id", *baseline_cols, "good_count", "bad_count"
        ).toDF("business_id", *sum_cols)

    _apply_dump_reviews(
        Catalog(spark, tables),
        folder,
        dump or tables,
        totals,
        ["stars"],
        aggregate_changes,
    )
    return totals.read().filter(greatest(*sum_cols) > 0)


def refresh_label_word_counts(
    spark: SparkSession, tables: str, output: str | None = None, dump: str | None = None
) -> DataFrame:
    """Update the word counts per star label, processing only the reviews that a dump changes."""
    catalog = Catalog(spark, tables)
    folder = Folder(spark, output)
    totals = KeyedTable(
        folder["label_word_counts"], ["label", "word"], sums=["occurrences", "reviews"]
    )

    def aggregate_changes(changes: DataFrame) -> DataFrame:
        return (
            as_ratings(changes)
            .select(
                col("rating").alias("label"),
                "sign",
                inline(count_terms(review_words(catalog), "word")),
            )
            .groupBy("label", "word")
            .agg(
                F.sum(col("sign") * col("occurrences")).alias("occurrences"),
                F.sum("sign").alias("reviews"),
            )
        )

    _apply_dump_reviews(
        catalog, folder, dump or tables, totals, ["stars", "text"], aggregate_changes
    )
    return totals.read().filter(col("reviews") > 0)


def refresh_city_checkins(
    spark: SparkSession, tables: str, output: str | None = None, dump: str | None = None
) -> DataFrame:
    """Upsert a dump's businesses and check-in maps, and rewrite only the affected city partitions.

    A restaurant that changes city is removed from its old partition, and empty partitions are dropped.
    """
    catalog = Catalog(spark, tables)
    folder = Folder(spark, output)
    lines = Dump(spark, dump or tables).lines()
    table_names = (BUSINESS.table, CHECKIN.table)
    businesses, checkins = map_concurrently(
        spark, lambda name: get_or_seed_table(catalog, folder, name), table_names
    )
    city_table = CityTable(folder[CITY_CHECKINS])
    _refresh_city_partitions(city_table, businesses, checkins)
    run_concurrently(
        spark,
        lambda: businesses.write(parse_records(lines, BUSINESS)),
        lambda: checkins.write(parse_records(lines, CHECKIN)),
    )
    _refresh_city_partitions(city_table, businesses, checkins)
    return city_table.read()


def _refresh_city_partitions(
    city_table: CityTable, businesses: KeyedTable, checkins: KeyedTable
) -> None:
    applied_versions = city_table.dataset.notes.get("sources")
    latest_versions = [businesses.dataset.version, checkins.dataset.version]
    if applied_versions is None:
        checkin_maps = repartition_small_scan(checkins.read(), "business_id")
        city_table.write(
            weekday_checkins(filter_restaurants(businesses.read()), checkin_maps),
            sources=latest_versions,
        )
    elif applied_versions != latest_versions:
        business_changes = materialize(
            businesses.changes(applied_versions[0], ["city", "categories"])
        )
        checkin_changes = checkins.changes(applied_versions[1], ["checkin_info"])
        changed_ids = materialize(
            business_changes.select("business_id").union(
                checkin_changes.select("business_id")
            )
        )
        restaurants = materialize(
            filter_restaurants(businesses.read(only=changed_ids)).select(
                "business_id", "city_key"
            )
        )
        affected_partitions = city_table.folders_of(
            restaurants.union(
                filter_restaurants(business_changes).select(*restaurants.columns)
            )
        )
        unchanged = city_table.read(affected_partitions).join(
            changed_ids, "business_id", "left_anti"
        )
        recomputed = weekday_checkins(restaurants, checkins.read(only=changed_ids))
        city_table.rewrite(
            affected_partitions,
            unchanged.unionByName(recomputed),
            sources=latest_versions,
        )


def extend_user_ordinals(
    spark: SparkSession, tables: str, output: str | None = None, dump: str | None = None
) -> DataFrame:
    """Append ordinals for a dump's new restaurant reviewers. Existing ordinals stay fixed, as models depend on them."""
    catalog = Catalog(spark, tables)
    mapping = AppendTable(Folder(spark, output)["growing_user_ordinals"])
    if not mapping.exists():
        mapping.write(assign_user_ordinals(catalog).withColumn("is_new", lit(False)))
    existing_users = mapping.read()
    new_users = materialize(
        parse_records(Dump(spark, dump or tables).lines(), REVIEW)
        .join(catalog.restaurants(), "business_id", "left_semi")
        .select("user_id")
        .distinct()
        .join(existing_users, "user_id", "left_anti")
    )
    if not new_users.isEmpty():
        mapping.write(
            with_ordinals(
                new_users, ["user_id"], start=existing_users.count() + 1
            ).withColumn("is_new", lit(True))
        )
    return mapping.read()
