"""Parquet tables whose append and upsert cost scales with the size of the change, not of the table.

Each write commits a new segment, and a read unions the active segments and deduplicates them to one row per
key. Segments are compacted as they accumulate, so each row is rewritten a logarithmic number of times.

Tables with keys are sorted by key hash bucket, so lookups can use Parquet statistics for data skipping.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    create_map,
    explode,
    floor,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from platepick.errors import MissingInput
from platepick.operators.ranking import latest_per_key
from platepick.sources.datasets import TABLE_CODEC, Dataset, read_parquet
from platepick.sources.scratch import materialize

SEGMENTS_PER_MERGE = 8

NUM_BUCKETS = 65_536
ROWS_PER_PAGE = 2000

# Above this many buckets, a lookup filter skips too little data to be worthwhile.
_MAX_LOOKUP_BUCKETS = 4096

_WRITE_VERSION_COLUMN = "_written_in"
_BUCKET_COLUMN = "_bucket"


class AppendTable:
    """An append-only table. Write metadata (``notes``) persists until a later write overwrites it.

    Rows can be looked up by ``keys``. If ``folder_column`` is set, the output is partitioned by that column.
    """

    def __init__(
        self,
        dataset: Dataset,
        keys: Sequence[str] = (),
        folder_column: str | None = None,
    ):
        self.dataset = dataset
        self.keys = list(keys)
        self._folders = (
            {f"by_{folder_column}": col(folder_column)} if folder_column else {}
        )

    def exists(self) -> bool:
        """Return whether anything, even an empty batch, has been written."""
        return self.dataset.exists()

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the keys in ``only``. Later writes do not affect it."""
        segments = self.dataset.current().notes["segments"]
        rows = (
            self._read(segments)
            if only is None
            else self._reduce(self._look_up(self._scan(segments), only))
        )
        return rows.drop(_WRITE_VERSION_COLUMN, _BUCKET_COLUMN)

    def write(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows, creating the table if needed. Rows and metadata are committed atomically."""
        previous_notes = self.dataset.notes
        self._add_segment(
            rows,
            previous_notes.get("segments", []),
            {**previous_notes, **notes},
            reduce=True,
            ranged=False,
        )
        self._merge_piled_segments()

    def replace(self, rows: DataFrame, ranged: bool = True, **notes: Any) -> None:
        """Overwrite the table with ``rows``. For a keyed table they must already be unique by key.

        ``ranged`` adds a shuffle to speed up lookups, which is unnecessary if the table is only ever fully scanned.
        """
        self._add_segment(rows, [], notes, reduce=False, ranged=ranged)

    def compact(self) -> None:
        """Merge all segments, after which reading the table is a plain scan."""
        segments = self.dataset.current().notes["segments"]
        if len(segments) > 1:
            self._merge_newest(len(segments))

    def _reduce(self, rows: DataFrame) -> DataFrame:
        return rows

    def _scan(self, segments: Sequence[dict]) -> DataFrame:
        paths = [self.dataset.version_path(segment["version"]) for segment in segments]
        return read_parquet(self.dataset.spark, self.dataset.current().schema, paths)

    def _read(self, segments: Sequence[dict]) -> DataFrame:
        rows = self._scan(segments)
        return self._reduce(rows) if len(segments) > 1 else rows

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.keys), lit(NUM_BUCKETS)).cast("int")

    def _look_up(self, stored: DataFrame, lookup_keys: DataFrame) -> DataFrame:
        """Return the stored rows that match ``lookup_keys``, which is evaluated twice."""
        buckets = lookup_keys.agg(collect_set(self._bucket())).first()[0]
        if len(buckets) <= _MAX_LOOKUP_BUCKETS:
            stored = stored.filter(
                f"{_BUCKET_COLUMN} IN ({', '.join(map(str, buckets)) or 'NULL'})"
            )
        return stored.join(lookup_keys, self.keys, "left_semi")

    def _store(self, rows: DataFrame, path: str, is_large: bool) -> None:
        """Write a segment. Large ones justify a shuffle so that each file holds a few contiguous bucket ranges."""
        if self.keys and is_large:
            num_ranges = int(
                self.dataset.spark.conf.get("spark.sql.shuffle.partitions")
            )
            with_range = rows.withColumn(
                "_range", floor(col(_BUCKET_COLUMN) * (num_ranges / NUM_BUCKETS))
            )
            rows = with_range.hint("rebalance", "_range").drop("_range")
        if self.keys:
            rows = rows.sortWithinPartitions(_BUCKET_COLUMN)
        writer = rows.withColumns(self._folders).write.partitionBy(*self._folders)
        writer.option("parquet.page.row.count.limit", ROWS_PER_PAGE).parquet(
            path, compression=TABLE_CODEC
        )

    def _store_merged(self, segments: Sequence[dict], path: str) -> None:
        self._store(self._read(segments), path, is_large=True)

    def _add_segment(
        self,
        rows: DataFrame,
        retained: list[dict],
        notes: dict,
        reduce: bool,
        ranged: bool,
    ) -> None:
        with self.dataset.publish(**notes) as pending:
            versioned = rows.withColumn(_WRITE_VERSION_COLUMN, lit(pending.number))
            versioned = (
                versioned.withColumn(_BUCKET_COLUMN, self._bucket())
                if self.keys
                else versioned
            )
            segment = self._reduce(versioned) if reduce else versioned
            self._store(segment, pending.path, is_large=ranged)
            pending.notes["schema"] = segment.schema.jsonValue()
            pending.notes["segments"] = [
                *retained,
                {"version": pending.number, "merges": 0},
            ]

    def _merge_piled_segments(self) -> None:
        while True:
            merge_levels = [
                segment["merges"] for segment in self.dataset.notes["segments"]
            ]
            if (
                merge_levels[-SEGMENTS_PER_MERGE:]
                != merge_levels[-1:] * SEGMENTS_PER_MERGE
            ):
                return
            self._merge_newest(SEGMENTS_PER_MERGE)

    def _merge_newest(self, num_segments: int) -> None:
        notes = self.dataset.notes
        retained = notes["segments"][:-num_segments]
        to_merge = notes["segments"][-num_segments:]
        with self.dataset.publish(**notes) as pending:
            self._store_merged(to_merge, pending.path)
            pending.notes["segments"] = [
                *retained,
                {"version": pending.number, "merges": to_merge[0]["merges"] + 1},
            ]


@dataclass(frozen=True)
class PartialSnapshot:
    """The ``rows`` of a keyed table for a subset of keys, as of ``version``."""

    version: int
    rows: DataFrame


class KeyedTable(AppendTable):
    """A table with one row per key, in which ``write`` is an upsert.

    The entire row with the highest ``order`` values is retained, regardless of arrival order; ties go to the
    latest write. Columns in ``sums`` are instead summed over all rows ever written for the key.
    """

    def __init__(
        self,
        dataset: Dataset,
        keys: Sequence[str],
        order: Sequence[str] = (),
        sums: Sequence[str] = (),
    ):
        super().__init__(dataset, keys)
        self._order = [*order, _WRITE_VERSION_COLUMN]
        self._sums = list(sums)

    def rebuild(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the table like ``replace``, resolving duplicate keys with upsert semantics in one shuffle."""
        self._add_segment(rows, [], notes, reduce=True, ranged=False)

    def _winner(self, columns: Sequence[str], among: Column | None = None) -> Column:
        order = struct(*self._order)
        return max_by(struct(*columns), order if among is None else when(among, order))

    def _reduce(self, rows: DataFrame) -> DataFrame:
        if not self._sums:
            # Put the bucket first so that the output is already in storage order.
            return latest_per_key(rows, [_BUCKET_COLUMN, *self.keys], self._order)
        value_cols = [
            name for name in rows.columns if name not in self.keys + self._sums
        ]
        sum_exprs = [F.sum(name).alias(name) for name in self._sums]
        aggregated = rows.groupBy(*self.keys).agg(
            self._winner(value_cols).alias("winner"), *sum_exprs
        )
        return aggregated.select(
            *[
                col(f"winner.{name}") if name in value_cols else name
                for name in rows.columns
            ]
        )

    def _store_merged(self, segments: Sequence[dict], path: str) -> None:
        if self._sums:
            super()._store_merged(segments, path)
        else:
            # Keys are unique per segment, so bucket ranges are not skewed, and the same shuffle co-locates the keys.
            self._store(
                self._reduce(self._scan(segments).repartitionByRange(_BUCKET_COLUMN)),
                path,
                is_large=False,
            )

    def _around(self, since: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows as of version ``since`` and the rows written after it, both without deduplication."""
        new_segments = []
        for version in self.dataset.history():
            segments = version.notes["segments"]
            if version.number == since:
                return self._scan(segments), self._scan(new_segments)
            if segments[-1]["merges"] == 0:
                new_segments.append(segments[-1])
        raise MissingInput(
            f"{self.dataset.version_path(since)} is gone, so the changes after it are unknown"
        )

    def read_against(self, since: int, columns: Sequence[str]) -> DataFrame:
        """Read the table with a ``change`` column marking each key as inserted, replaced or kept since a version."""
        before, after = self._around(since)
        change_type = (
            when(F.max(_WRITE_VERSION_COLUMN) <= since, "kept")
            .when(F.min(_WRITE_VERSION_COLUMN) <= since, "replaced")
            .otherwise("inserted")
        )
        grouped = before.unionByName(after).groupBy(*self.keys)
        compared = grouped.agg(
            self._winner(columns).alias("winner"), change_type.alias("change")
        )
        return compared.select(*self.keys, "winner.*", "change")

    def excerpt(
        self, lookup_keys: DataFrame, columns: Sequence[str]
    ) -> PartialSnapshot:
        """Prefetch ``columns`` for the keys of several upcoming writes, for reuse by ``changes`` after each one."""
        version = self.dataset.current()
        rows = self._look_up(self._scan(version.notes["segments"]), lookup_keys)
        return PartialSnapshot(
            version.number, materialize(rows.select(*self.keys, *columns, *self._order))
        )

    def changes(
        self,
        since: int,
        columns: Sequence[str],
        snapshot: PartialSnapshot | None = None,
    ) -> DataFrame:
        """Return the changelog of ``columns`` since a version: old values with ``sign`` -1 and new ones with +1.

        Only the written keys are looked up in the stored rows. Passing ``snapshot`` skips that lookup. It must be no
        newer than ``since`` and must cover all keys written after it.
        """
        if since == 0:
            return self.read().select(*self.keys, *columns, lit(1).alias("sign"))
        if snapshot is None:
            before, after = self._around(since)
            affected_rows = self._look_up(before, after).unionByName(after)
        else:
            _, after = self._around(snapshot.version)
            affected_rows = snapshot.rows.union(after.select(*snapshot.rows.columns))
        compared = affected_rows.groupBy(*self.keys).agg(
            self._winner(columns, among=col(_WRITE_VERSION_COLUMN) <= since).alias(
                "old"
            ),
            self._winner(columns).alias("new"),
        )
        signed_values = explode(create_map(lit(-1), "old", lit(1), "new")).alias(
            "sign", "values"
        )
        changed = compared.filter(~col("old").eqNullSafe(col("new"))).select(
            *self.keys, signed_values
        )
        return changed.filter(col("values").isNotNull()).select(
            *self.keys, "values.*", "sign"
        )


def refresh_aggregates(
    totals: KeyedTable,
    source: KeyedTable,
    columns: Sequence[str],
    aggregate_changes: Callable[[DataFrame], DataFrame],
    snapshot: PartialSnapshot | None = None,
) -> None:
    """Incrementally refresh an aggregate table from its source table.

    ``aggregate_changes`` turns the signed changes of ``columns`` into increments. ``totals`` records the last applied
    source version, so the refresh is idempotent: rerunning it, even after a crash, never double-counts a change.
    """
    applied = totals.dataset.notes.get("source_version", 0)
    latest = source.dataset.version
    if applied < latest:
        totals.write(
            aggregate_changes(source.changes(applied, columns, snapshot)),
            source_version=latest,
        )
