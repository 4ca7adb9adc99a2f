"""Jobs that upsert a new dump into existing tables and maintain those tables.

A merge is atomic and appends only the dump's rows to the target. It returns the full table
with a ``change`` column: ``inserted``, ``replaced`` (even by identical values) or ``kept``.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    flatten,
    lit,
    size,
    transform,
    zeroifnull,
)

from platepick.errors import MissingInput
from platepick.functions.checkins import entries, hourly_totals, map_status
from platepick.operators.ranking import latest_per_key
from platepick.session import map_concurrently
from platepick.sources.catalog import Catalog, keyed_table
from platepick.sources.datasets import Folder
from platepick.sources.dump import (
    BUSINESS,
    REVIEW,
    STORED_DELIVERY,
    TIP,
    USER,
    Dump,
    RecordType,
    parse_records,
)
from platepick.sources.schemas import KEYS, BUSINESS_USER_KEY
from platepick.sources.tables import KeyedTable


def get_or_seed_table(
    catalog: Catalog, folder: Folder, name: str, ranged: bool = True
) -> KeyedTable:
    """Return a keyed table in ``folder``, seeding it from the catalog if it does not exist."""
    table = keyed_table(folder, name)
    if not table.exists():
        table.replace(catalog.stored_rows(name), ranged)
    return table


def seed_and_upsert(
    catalog: Catalog, folder: Folder, name: str, updates: DataFrame
) -> KeyedTable:
    """Upsert ``updates``. A new table is seeded and deduplicated with them in one shuffle, so reads are plain scans."""
    table = keyed_table(folder, name)
    if table.exists():
        table.write(updates)
    else:
        table.rebuild(updates.unionByName(catalog.stored_rows(name, superseded=True)))
    return table


def sync_from_catalog(catalog: Catalog, folder: Folder, name: str) -> None:
    """Like ``get_or_seed_table``, but reseed when the catalog table changes. Dump rows are kept and take precedence.

    The catalog's log and the dump rows are deduplicated together, so the table needs no compaction afterwards.
    """
    table = keyed_table(folder, name)
    fingerprint = catalog.fingerprint(name)
    if table.dataset.notes.get("stored") != fingerprint:
        df = catalog.stored_rows(name, superseded=True)
        if table.exists():
            df = table.read().filter(col("delivery") != STORED_DELIVERY).unionByName(df)
        table.rebuild(df, stored=fingerprint)


def _merge(
    spark: SparkSession,
    tables: str,
    output: str | None,
    dump: str | None,
    record_type: RecordType,
) -> DataFrame:
    table = get_or_seed_table(
        Catalog(spark, tables), Folder(spark, output), record_type.table
    )
    previous_version = table.dataset.version
    table.write(parse_records(Dump(spark, dump or tables).lines(), record_type))
    return table.read_against(previous_version, list(record_type.values))


def merge_businesses(
    spark: SparkSession, tables: str, output: str | None = None, dump: str | None = None
) -> DataFrame:
    """Upsert a dump's business records into the stored businesses."""
    return _merge(spark, tables, output, dump, BUSINESS)


def merge_reviews(
    spark: SparkSession, tables: str, output: str | None = None, dump: str | None = None
) -> DataFrame:
    """Upsert a dump's reviews into the stored reviews; the last write wins, regardless of review date."""
    return _merge(spark, tables, output, dump, REVIEW)


def merge_tips(
    spark: SparkSession, tables: str, output: str | None = None, dump: str | None = None
) -> DataFrame:
    """Upsert a dump's tips into the stored tips; the last write wins, regardless of tip date."""
    return _merge(spark, tables, output, dump, TIP)


def merge_reviewers(
    spark: SparkSession, tables: str, output: str | None = None, dump: str | None = None
) -> DataFrame:
    """Upsert a dump's user records into the stored user profiles."""
    return _merge(spark, tables, output, dump, USER)


def compact_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Compact a folder's keyed tables so that reads need no shuffle, and return their row counts."""
    folder = Folder(spark, tables)
    keyed_tables = {
        name: keyed_table(folder, name) for name in KEYS if folder[name].exists()
    }
    if not keyed_tables:
        raise MissingInput(f"{tables} has no keyed tables")
    map_concurrently(spark, KeyedTable.compact, keyed_tables.values())
    counts = [
        table.read().agg(lit(name), count("*")) for name, table in keyed_tables.items()
    ]
    return reduce(DataFrame.union, counts).toDF("table", "row_count")


def newest_review_per_pair(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the review log by review date, so that a late-arriving review does not replace a newer one.

    ``versions`` counts the distinct reviews per business and user, and ``overtaken`` flags pairs where
    deduplicating by arrival order would have kept a different review.
    """
    review_log = Catalog(spark, tables).table("reviews", write_ids=True)
    history = review_log.groupBy(*BUSINESS_USER_KEY).agg(
        count_distinct("review_id").alias("versions"),
        F.max("review_id").alias("last_id"),
    )
    latest = latest_per_key(
        review_log, BUSINESS_USER_KEY, ["review_date", "review_id"]
    ).join(history, BUSINESS_USER_KEY)
    is_out_of_order = (col("last_id") > col("review_id")).alias("overtaken")
    compacted = latest.select(
        *BUSINESS_USER_KEY,
        "review_id",
        "stars",
        "text",
        "review_date",
        "versions",
        is_out_of_order,
    )
    return Folder(spark, output)["newest_reviews"].write_table(compacted)


def convert_printed_checkins(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse serialized check-in maps into 168 hourly ``slots`` starting at Sunday 00:00, and flag malformed maps."""
    checkins = Catalog(spark, tables).checkins()
    checkin_info = col("checkin_info")
    converted = checkins.select(
        "business_id",
        map_status(checkin_info).alias("status"),
        size(entries(checkin_info)).alias("entries"),
        transform(
            flatten(hourly_totals(checkin_info)), lambda total: zeroifnull(total)
        ).alias("slots"),
    )
    return Folder(spark, output)["checkin_slots"].write_table(converted)
