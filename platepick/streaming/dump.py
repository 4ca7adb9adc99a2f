"""Streaming jobs that ingest dump files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from platepick.functions.checkins import entries
from platepick.plans.loading.merge import get_or_seed_table
from platepick.session import map_concurrently
from platepick.sources.catalog import Catalog, keyed_table
from platepick.sources.datasets import Folder
from platepick.sources.dump import (
    CHECKIN,
    LOADED_TYPES,
    Dump,
    RecordType,
    accepted_records,
    parse_records,
    rejected_lines,
    route_lines,
)
from platepick.sources.scratch import materialize
from platepick.sources.tables import AppendTable, KeyedTable, refresh_aggregates
from platepick.streaming.runner import Batch, Pace, dump_stream, for_each_batch

REJECTED_LINES = "rejected_lines"

_UNIFIED_KEY = ["record_type", "business_id", "user_id"]


def _select_unified_key(rows: DataFrame, record_type: RecordType) -> DataFrame:
    user_id = col("user_id") if "user_id" in record_type.keys else lit("")
    return rows.select(lit(record_type.name), "business_id", user_id, "line_id").toDF(
        *_UNIFIED_KEY, "line_id"
    )


def stream_ingest_dump(
    spark: SparkSession, dump: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert into the four keyed tables as files land in a dump directory, and quarantine invalid lines.

    Returns each stored key with its source ``line_id`` and its number of ``writes``.
    """
    source = Dump(spark, dump)
    folder = Folder(spark, output)
    write_counts = KeyedTable(folder["write_counts"], _UNIFIED_KEY, sums=["writes"])

    def process_batch(batch: Batch) -> None:
        routed = materialize(route_lines(source.with_arrival(batch.rows)))
        rows_by_type = [
            (record_type, accepted_records(routed, record_type))
            for record_type in LOADED_TYPES
        ]
        keys = reduce(
            DataFrame.union,
            [
                _select_unified_key(rows, record_type)
                for record_type, rows in rows_by_type
            ],
        )
        writes = [
            *[
                (keyed_table(folder, record_type.table), rows)
                for record_type, rows in rows_by_type
            ],
            (write_counts, keys.select(*_UNIFIED_KEY, lit(1).alias("writes"))),
            (AppendTable(folder[REJECTED_LINES]), rejected_lines(routed)),
        ]
        map_concurrently(spark, lambda write: batch.write_once(*write), writes)

    for_each_batch(dump_stream(source, pace), folder, "dump", pace, process_batch)
    stored = [
        _select_unified_key(keyed_table(folder, record_type.table).read(), record_type)
        for record_type in LOADED_TYPES
    ]
    return (
        reduce(DataFrame.union, stored)
        .join(write_counts.read(), _UNIFIED_KEY, "left")
        .fillna(0, "writes")
    )


def stream_city_checkins(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    dump: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain check-in totals per city, weekday and hour as check-in maps are upserted."""
    catalog = Catalog(spark, tables)
    folder = Folder(spark, output)
    source = Dump(spark, dump or tables)
    checkin_maps = get_or_seed_table(catalog, folder, CHECKIN.table)
    totals = KeyedTable(
        folder["hourly_city_checkins"],
        ["city_key", "weekday", "hour"],
        sums=["checkins", "entries"],
    )

    def aggregate_changes(changes: DataFrame) -> DataFrame:
        return (
            changes.join(catalog.located_restaurants(), "business_id")
            .select("city_key", "sign", inline(entries(col("checkin_info"))))
            .groupBy(*totals.keys)
            .agg(
                F.sum(col("sign") * col("checkins")).alias("checkins"),
                F.sum("sign").alias("entries"),
            )
        )

    def process_batch(batch: Batch) -> None:
        batch.write_once(
            checkin_maps, parse_records(source.with_arrival(batch.rows), CHECKIN)
        )
        refresh_aggregates(totals, checkin_maps, ["checkin_info"], aggregate_changes)

    for_each_batch(
        dump_stream(source, pace), folder, "city_checkins", pace, process_batch
    )
    return totals.read().filter(col("entries") > 0).drop("entries")
