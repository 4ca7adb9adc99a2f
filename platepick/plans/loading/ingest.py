"""Jobs that ingest a dump into the keyed tables ``businesses``, ``reviews``, ``checkins`` and ``tips``.

For each key, the last record to arrive replaces the whole row. Arrival order is stored with each row, so
ingestion is idempotent and independent of the order in which files are loaded.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, inline, lit

from platepick.functions.checkins import entries
from platepick.session import map_concurrently, run_concurrently
from platepick.sources.catalog import keyed_table
from platepick.sources.datasets import Folder
from platepick.sources.dump import (
    BUSINESS,
    CHECKIN,
    FILE_KEY,
    LOADED_TYPES,
    ORIGIN,
    REVIEW,
    TIP,
    Dump,
    RecordType,
    accepted_records,
    parse_records,
    rejected_lines,
    route_lines,
)
from platepick.sources.scratch import materialize, scratch_scope
from platepick.sources.tables import AppendTable

QUARANTINE = "quarantine"
LOAD_MANIFEST = "loaded_files"

FILES_PER_BATCH = 1000


def _append_to_quarantine(routed: DataFrame, folder: Folder) -> AppendTable:
    """Append rejected lines to the quarantine table, skipping files that it already contains."""
    quarantine = AppendTable(folder[QUARANTINE], folder_column="reason")
    rejected = rejected_lines(routed)
    if quarantine.exists():
        quarantined_files = quarantine.read().select(*FILE_KEY).distinct()
        rejected = rejected.join(quarantined_files, FILE_KEY, "left_anti").select(
            *rejected.columns
        )
    quarantine.write(rejected)
    return quarantine


def upsert_lines(lines: DataFrame, folder: Folder) -> DataFrame:
    """Upsert the lines of whole files into the four tables, quarantine invalid ones, and return all routed lines."""
    routed = materialize(route_lines(lines))

    def upsert(record_type: RecordType) -> None:
        keyed_table(folder, record_type.table).write(
            accepted_records(routed, record_type)
        )

    spark = folder.spark
    run_concurrently(
        spark,
        lambda: map_concurrently(spark, upsert, LOADED_TYPES),
        lambda: _append_to_quarantine(routed, folder),
    )
    return routed


def _read_row_origins(folder: Folder) -> DataFrame:
    """Return the ``record_type``, ``delivery`` and ``file_name`` of every row in the four tables."""
    origins = [
        keyed_table(folder, record_type.table)
        .read()
        .select(lit(record_type.name).alias("record_type"), *FILE_KEY)
        for record_type in LOADED_TYPES
    ]
    return reduce(DataFrame.union, origins)


def ingest_dump(spark: SparkSession, dump: str, output: str | None = None) -> DataFrame:
    """Load a dump into the four keyed tables, quarantine invalid lines and return load statistics.

    The dump is parsed once. The result has one row per record type, including ``other``, with counts of the lines
    read, rejected and superseded by a later line, and the table's row count after the load.
    """
    folder = Folder(spark, output)
    routed = upsert_lines(Dump(spark, dump).lines(), folder)

    key = coalesce(
        *[record_type.key_of(col(record_type.name)) for record_type in LOADED_TYPES]
    )
    line_counts = routed.groupBy("record_type").agg(
        F.count("*").alias("lines"),
        F.count("reason").alias("rejected"),
        (F.count(key) - count_distinct(key)).alias("superseded"),
    )
    stored_counts = (
        _read_row_origins(folder)
        .groupBy("record_type")
        .agg(F.count("*").alias("stored"))
    )
    return line_counts.join(stored_counts, "record_type", "left").fillna(0, "stored")


def _ingest(
    spark: SparkSession, dump: str, output: str | None, record_type: RecordType
) -> DataFrame:
    table = keyed_table(Folder(spark, output), record_type.table)
    table.write(parse_records(Dump(spark, dump).lines(), record_type))
    return table.read().drop(*ORIGIN)


def ingest_businesses(
    spark: SparkSession, dump: str, output: str | None = None
) -> DataFrame:
    """Load a dump's business records and return the table, one row per business."""
    return _ingest(spark, dump, output, BUSINESS)


def ingest_reviews(
    spark: SparkSession, dump: str, output: str | None = None
) -> DataFrame:
    """Load a dump's review records and return the table, one row per business and user."""
    return _ingest(spark, dump, output, REVIEW)


def ingest_tips(spark: SparkSession, dump: str, output: str | None = None) -> DataFrame:
    """Load a dump's tip records and return the table, one row per business and user."""
    return _ingest(spark, dump, output, TIP)


def ingest_checkins(
    spark: SparkSession, dump: str, output: str | None = None
) -> DataFrame:
    """Load a dump's check-in maps and return the table's entries, one row per business, weekday and hour."""
    return _ingest(spark, dump, output, CHECKIN).select(
        "business_id", inline(entries(col("checkin_info")))
    )


def quarantine_dump_lines(
    spark: SparkSession, dump: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid lines, partitioned by rejection reason, so that they can be fixed and resubmitted.

    Returns the full quarantine table, including lines from earlier dumps.
    """
    return (
        _append_to_quarantine(
            route_lines(Dump(spark, dump).lines()), Folder(spark, output)
        )
        .read()
        .drop("delivery")
    )


def load_in_instalments(
    spark: SparkSession,
    dump: str,
    output: str,
    files_per_instalment: int = FILES_PER_BATCH,
    max_instalments: int | None = None,
) -> DataFrame:
    """Load a dump's files in batches, skipping those already in the load manifest.

    A file is added to the manifest only after its lines are upserted or quarantined, so an interrupted load
    reprocesses at most one batch. Files are identified by path, size and timestamp, so file names can be reused.
    The result has one row per loaded file of this dump: its ``lines``, how many were ``accepted``, and how many are
    ``live``, that is, not overwritten by a later line.
    """
    source = Dump(spark, dump)
    folder = Folder(spark, output)
    manifest = AppendTable(folder[LOAD_MANIFEST])
    source_files = materialize(source.delivered_files())
    for _ in count() if max_instalments is None else range(max_instalments):
        pending_files = (
            source_files.join(manifest.read(), FILE_KEY, "left_anti")
            if manifest.exists()
            else source_files
        )
        batch = [
            row.file_name
            for row in pending_files.orderBy("file_name").take(files_per_instalment)
        ]
        if not batch and manifest.exists():
            break
        with scratch_scope(spark):
            routed = upsert_lines(source.lines(batch), folder)
            accepted_count = count_if(col("reason").isNull())
            counts = routed.groupBy("file_name").agg(
                F.count("*").alias("lines"), accepted_count.alias("accepted")
            )
            manifest.write(
                source_files.filter(col("file_name").isin(batch))
                .join(counts, "file_name", "left")
                .fillna(0)
            )
    live_counts = (
        _read_row_origins(folder).groupBy(*FILE_KEY).agg(F.count("*").alias("live"))
    )
    loaded_files = manifest.read().join(source_files, FILE_KEY, "left_semi")
    return (
        loaded_files.join(live_counts, FILE_KEY, "left")
        .fillna(0, "live")
        .drop("delivery")
    )


def resume_dump_load(
    spark: SparkSession, dump: str, output: str | None = None, first_batch_size: int = 8
) -> DataFrame:
    """Load a small first batch of a dump's files, then resume from the manifest to load the rest.

    The first batch fails fast on a wrong path or missing permissions, before the bulk of the dump is read.
    """
    output_path = Folder(spark, output).path
    load_in_instalments(
        spark,
        dump,
        output_path,
        files_per_instalment=first_batch_size,
        max_instalments=1,
    )
    return load_in_instalments(spark, dump, output_path)
