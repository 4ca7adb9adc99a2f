"""Jobs that load deliveries sequentially and publish every city's rankings after each one."""

from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    lit,
    substring_index,
    xxhash64,
)

from platepick.functions.stars import good_bad_counts, has_good_and_bad_reviews
from platepick.operators.ranking import top_per_group
from platepick.plans.loading.ingest import upsert_lines
from platepick.plans.loading.merge import get_or_seed_table
from platepick.plans.popularity.rankings import ANSWER_SIZE, popularity_order
from platepick.plans.popularity.requests import CITY_DAY
from platepick.plans.popularity.tables import weekday_checkins
from platepick.session import map_concurrently
from platepick.sources.catalog import Catalog, keyed_table
from platepick.sources.datasets import Folder
from platepick.sources.dump import FILE_KEY, LOADED_TYPES, REVIEW, Dump, parse_records
from platepick.sources.scratch import materialize, scratch_scope
from platepick.sources.tables import PartialSnapshot, KeyedTable, refresh_aggregates

RANKINGS = "delivery_rankings"

_REVIEW_KEYS = replace(REVIEW, values={})


@dataclass(frozen=True)
class _DumpContext:
    """State shared by a dump's deliveries: a single file listing, plus any precomputed checksums and snapshot."""

    source: Dump
    offered: DataFrame
    lines: DataFrame
    digests: dict[str, int] = field(default_factory=dict)
    replaceable: PartialSnapshot | None = None


def _create_dump_context(source: Dump) -> _DumpContext:
    return _DumpContext(source, source.delivered_files(), source.lines())


def _delivery_name() -> Column:
    return substring_index("file_name", "_", 1)


def _files_checksum() -> Column:
    return bit_xor(xxhash64(*FILE_KEY))


def _refresh_review_counts(
    folder: Folder, snapshot: PartialSnapshot | None = None
) -> KeyedTable:
    """Incrementally refresh each business's good and bad review counts from changes to the folder's reviews."""

    def aggregate_changes(changes: DataFrame) -> DataFrame:
        return changes.groupBy("business_id").agg(
            *good_bad_counts(col("stars"), col("sign"))
        )

    # All businesses are counted, since a later delivery may reclassify any of them as a restaurant.
    counts = KeyedTable(
        folder["business_good_bad"], ["business_id"], sums=["good_count", "bad_count"]
    )
    refresh_aggregates(
        counts,
        keyed_table(folder, REVIEW.table),
        ["stars"],
        aggregate_changes,
        snapshot,
    )
    return counts


def _replaceable_reviews(lines: DataFrame, folder: Folder) -> PartialSnapshot:
    """Snapshot the star ratings of the stored reviews that ``lines`` could overwrite."""
    # A partial snapshot does not cover earlier changes, so apply those to the counts first.
    _refresh_review_counts(folder)
    incoming_keys = materialize(parse_records(lines, _REVIEW_KEYS).select(*REVIEW.keys))
    return keyed_table(folder, REVIEW.table).excerpt(incoming_keys, ["stars"])


def _compute_rankings(folder: Folder, snapshot: PartialSnapshot | None) -> DataFrame:
    """Rank the top restaurants per city and weekday. Reviews, by far the largest table, are read incrementally."""
    counts = _refresh_review_counts(folder, snapshot)
    catalog = Catalog(folder.spark, folder.path)
    checkins = weekday_checkins(catalog.restaurants(), catalog.table("checkins"))
    eligible = checkins.join(
        counts.read().filter(has_good_and_bad_reviews()), "business_id"
    )
    rankings = top_per_group(eligible, CITY_DAY, popularity_order(), ANSWER_SIZE)
    return rankings.select(
        *CITY_DAY, "rank", "business_id", "checkins", "good_count", "bad_count"
    )


def load_delivery(
    spark: SparkSession,
    dump: str,
    output: str,
    delivery: str | None = None,
    *,
    opened: _DumpContext | None = None
) -> DataFrame:
    """Upsert one delivery into the keyed tables at ``output``, and publish each city's top 20 for each weekday.

    A delivery is either the whole dump or the files whose prefix before the first underscore equals ``delivery``.
    Deliveries within a dump are ordered by name, and each counts as loaded once its rankings are published.
    The load is idempotent: rerunning it changes nothing and returns the published rankings.
    """
    opened = opened or _create_dump_context(Dump(spark, dump))
    folder = Folder(spark, output)
    source, lines, source_files = opened.source, opened.lines, opened.offered
    if delivery is not None:
        lines, source_files = (
            df.filter(_delivery_name() == delivery) for df in (lines, source_files)
        )
        lines = lines.withColumn(
            "delivery", concat_ws("\0", source.arrival(), lit(delivery), "delivery")
        )
        # Redundant filter for predicate pushdown: Parquet can skip other deliveries by prefix but not by substring.
        lines = lines.filter(col("file_name").startswith(delivery))
    digest = (
        opened.digests[delivery]
        if delivery in opened.digests
        else source_files.agg(_files_checksum()).first()[0]
    )
    for version in folder[RANKINGS].history():
        if version.notes["files"] == digest:
            return folder[RANKINGS].read_table(version)
    with scratch_scope(spark):
        upsert_lines(lines, folder)
        rankings = _compute_rankings(folder, opened.replaceable)
        delivery_rankings = rankings.select(
            lit(dump if delivery is None else delivery).alias("delivery"), "*"
        )
        return folder[RANKINGS].write_table(delivery_rankings, files=digest)


def refresh_rankings_per_delivery(
    spark: SparkSession, tables: str, output: str | None = None, dump: str | None = None
) -> DataFrame:
    """Load a dump's deliveries in order on top of the stored tables, and return the rankings published after each.

    The stored reviews are scanned once for all deliveries, rather than once per delivery.
    """
    catalog, folder, dump = (
        Catalog(spark, tables),
        Folder(spark, output),
        dump or tables,
    )
    existing_tables = [
        record_type.table
        for record_type in LOADED_TYPES
        if catalog.has(record_type.table)
    ]
    map_concurrently(
        spark, lambda name: get_or_seed_table(catalog, folder, name), existing_tables
    )
    context = _create_dump_context(Dump(spark, dump))
    digests = dict(
        context.offered.groupBy(_delivery_name().alias("name"))
        .agg(_files_checksum())
        .dropna()
        .collect()
    )
    if not digests:
        return load_delivery(spark, dump, folder.path).limit(0)
    pending_digests = set(digests.values()) - {
        version.notes["files"] for version in folder[RANKINGS].history()
    }
    with scratch_scope(spark):
        context = replace(context, digests=digests)
        if len(pending_digests) > 1 and folder[REVIEW.table].exists():
            context = replace(
                context, replaceable=_replaceable_reviews(context.lines, folder)
            )
        rankings = [
            load_delivery(spark, dump, folder.path, name, opened=context)
            for name in sorted(digests)
        ]
    return reduce(DataFrame.union, rankings)
