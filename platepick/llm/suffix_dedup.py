"""Exact substring deduplication using a sparse suffix array built by distributed merge sort.

Each task sorts the anchored suffixes of its texts, range-partitions them on sampled splitters, and shuffles each
partition as a front-coded run. A loser tree merges the runs of each range into its segment of the suffix array,
with longest common prefix (LCP) lengths. Comparisons use bytes rather than hashes, so the result is exact.

Suffixes with the same core (their leading bytes) must go to the same range. Cores frequent enough to cause skew are
skipped, and their windows are deferred to another pass with a longer core. In the final pass the core is the whole
window, so a frequent core is itself a repeat.
"""

import math
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    desc,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from platepick.errors import InvalidArgumentError
from platepick.functions.arrays import bind
from platepick.llm.batches import chunks, get_bytes_and_offsets
from platepick.llm.columns import ROW_KEY, row_key, text_or_empty, row_struct
from platepick.llm.sampling import bounded_sample
from platepick.llm.sparse_suffixes import iter_anchored_spans, find_repeated_spans
from platepick.llm.suffix_runs import Suffix, decode_run, encode_run, merge_runs
from platepick.session import releasing_shuffles
from platepick.sources.scratch import materialize

MIN_BYTES = 400

# Number of suffixes a task sorts at a time, and the target size of a range partition.
RUN_SUFFIXES = 32_768

# Broadcast size limits. Beyond them, ranges are sharded by core hash and extra frequent cores are sorted normally.
MAX_SPLITTERS = 4096
MAX_FREQUENT_CORES = 65_536

_SLICE_BYTES = 1 << 16
_PASSAGES_PER_BATCH = 16_384
_SAMPLES_PER_RANGE = 512
_SAMPLES_PER_SPLITTER = 32

# A match is a document span: a confirmed repeat if text is null, otherwise windows deferred to the next pass.
_MATCH_SCHEMA = (
    "id_hash bigint, text_hash bigint, start bigint, end bigint, text binary"
)
_SHUFFLE_SCHEMA = f"{_MATCH_SCHEMA}, range bigint, run binary"


class _RangePartitioning(NamedTuple):
    """Range partitioning scheme for the suffixes of one pass."""

    splitters: list[bytes]
    shards: int
    frequent: frozenset[bytes]

    def number_of(self, core: bytes) -> int:
        """Return the range partition id for suffixes with this core."""
        return (
            bisect_right(self.splitters, core) * self.shards
            + zlib.crc32(core) % self.shards
        )


def _slice_texts(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping slices so that each window falls in exactly one slice."""

    def split_into_slices(data: Column) -> Column:
        def build_slice(start: Column) -> Column:
            text = substring(data, start + 1, _SLICE_BYTES + length - 1)
            return struct(start.cast("bigint").alias("start"), text.alias("text"))

        return transform(
            sequence(lit(0), F.length(data) - length, lit(_SLICE_BYTES)), build_slice
        )

    keyed_df = docs.filter(octet_length("text") >= length).select(*row_key(), "text")
    return keyed_df.select(
        *ROW_KEY, inline(bind(col("text").cast("binary"), split_into_slices))
    )


def _iter_suffixes(
    batches: Iterable[pa.RecordBatch], length: int, core: int
) -> Iterator[list[Suffix]]:
    for chunk in chunks(batches):
        data, offsets = get_bytes_and_offsets(chunk["text"])
        raw, (id_hash, text_hash, start) = data.tobytes(), (
            chunk[name].to_numpy() for name in (*ROW_KEY, "start")
        )
        for spans in iter_anchored_spans(data, offsets, length, core):
            row_idx = np.searchsorted(offsets, spans[:, 0], "right") - 1
            locations = [
                id_hash[row_idx],
                text_hash[row_idx],
                start[row_idx] + spans[:, 1] - offsets[row_idx],
            ]
            yield [
                (raw[anchor:high], raw[low:anchor], *location)
                for low, anchor, high, *location in np.column_stack(
                    [spans, *locations]
                ).tolist()
            ]


def _plan_range_partitions(
    slices: DataFrame, length: int, core: int, run_suffixes: int
) -> _RangePartitioning:
    """Estimate splitters and frequent cores from a sample. They affect load balancing only, not the result."""

    def extract_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _iter_suffixes(batches, length, core):
            yield pa.record_batch(
                {
                    "core": pa.array(
                        [suffix[0][:core] for suffix in suffixes], pa.binary()
                    )
                }
            )

    sample_interval = math.ceil(run_suffixes / _SAMPLES_PER_RANGE)
    sample_df = slices.filter(
        pmod(xxhash64(lit(core), *ROW_KEY, "start"), lit(sample_interval)) == 0
    )
    counts_df = materialize(
        sample_df.mapInArrow(extract_cores, "core binary").groupBy("core").count()
    )
    # A core must occur at least twice to count as frequent; the final pass relies on this.
    is_frequent = col("count") > max(run_suffixes // sample_interval // 4, 1)
    frequent_rows = (
        counts_df.filter(is_frequent)
        .orderBy(desc("count"), "core")
        .take(MAX_FREQUENT_CORES)
    )
    num_suffixes = sample_interval * (
        counts_df.filter(~is_frequent).agg(F.sum("count")).first()[0] or 0
    )
    num_partitions = max(
        math.ceil(num_suffixes / run_suffixes),
        int(slices.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    num_shards = math.ceil(num_partitions / MAX_SPLITTERS)
    num_ranges = math.ceil(num_partitions / num_shards)
    sampled_cores = sorted(
        bytes(row.core)
        for row in bounded_sample(
            counts_df, "core", num_ranges * _SAMPLES_PER_SPLITTER
        ).collect()
    )
    splitters = sampled_cores[:: math.ceil(len(sampled_cores) / num_ranges) or 1][1:]
    return _RangePartitioning(
        splitters, num_shards, frozenset(bytes(row.core) for row in frequent_rows)
    )


def _build_match_table(
    spans: np.ndarray | list, texts: list[bytes | None] | None = None
) -> pa.Table:
    columns = np.array(spans, np.int64).reshape(-1, 4).T
    texts = (
        pa.nulls(len(spans), pa.binary())
        if texts is None
        else pa.array(texts, pa.binary())
    )
    return pa.table([*columns, texts], [*ROW_KEY, "start", "end", "text"])


def _merge_spans(spans: list[tuple]) -> list[tuple]:
    merged = []
    for span in sorted(spans):
        if merged and merged[-1][:2] == span[:2] and span[2] <= merged[-1][3]:
            span = (*merged[-1][:3], max(merged.pop()[3], span[3]))
        merged.append(span)
    return merged


def _partition_suffixes(
    suffixes: list[Suffix], length: int, core: int, ranges: _RangePartitioning
) -> pa.Table:
    """Sort suffixes into one ``run`` per ``range``. Spans that need no merge are included as match rows."""
    runs = defaultdict(list)
    repeats = []
    deferred_spans = []
    deferred_texts = []

    def to_span(
        text: bytes, left_context: bytes, id_hash: int, text_hash: int, anchor: int
    ) -> tuple:
        return id_hash, text_hash, anchor - len(left_context), anchor + len(text)

    previous = (None, None)
    for suffix in sorted(suffixes):
        core_bytes = suffix[0][:core]
        if suffix[0] == previous[0] and suffix[1] == previous[1]:
            repeats += [to_span(*previous), to_span(*suffix)]
        elif core_bytes not in ranges.frequent:
            runs[ranges.number_of(core_bytes)].append(suffix)
        elif core == length:
            repeats.append(to_span(*suffix))
        else:
            deferred_spans.append(to_span(*suffix))
            deferred_texts.append(suffix[1] + suffix[0])
        previous = suffix

    matches = pa.concat_tables(
        [
            _build_match_table(_merge_spans(repeats)),
            _build_match_table(deferred_spans, deferred_texts),
        ]
    )
    partition_hashes = np.bitwise_xor.reduce(
        [matches[name].to_numpy() for name in (*ROW_KEY, "start")]
    )
    matches = matches.append_column(
        "range", [partition_hashes % ((len(ranges.splitters) + 1) * ranges.shards)]
    )
    encoded_runs = pa.array([encode_run(run) for run in runs.values()], pa.binary())
    run_table = pa.table(
        {"range": pa.array(list(runs), pa.int64()), "run": encoded_runs}
    )
    return pa.concat_tables([matches, run_table], promote_options="default")


def _sort_and_scan(
    slices: DataFrame,
    length: int,
    core: int,
    ranges: _RangePartitioning,
    run_suffixes: int,
) -> DataFrame:
    broadcast_ranges = slices.sparkSession.sparkContext.broadcast(tuple(ranges))

    def build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for suffixes in _iter_suffixes(batches, length, core):
            buffer += suffixes
            if len(buffer) >= run_suffixes:
                yield from _partition_suffixes(
                    buffer, length, core, _RangePartitioning(*broadcast_ranges.value)
                ).to_batches()
                buffer = []
        yield from _partition_suffixes(
            buffer, length, core, _RangePartitioning(*broadcast_ranges.value)
        ).to_batches()

    def merge_and_scan(group: pa.Table) -> pa.Table:
        merged = merge_runs(
            [decode_run(run) for run in group["run"].drop_null().to_pylist()]
        )
        passthrough = group.filter(group["run"].is_null()).drop_columns(
            ["range", "run"]
        )
        return pa.concat_tables(
            [
                _build_match_table(find_repeated_spans(merged, length, core)).cast(
                    passthrough.schema
                ),
                passthrough,
            ]
        )

    # Run contents depend on slice order, so sort first to keep task retries deterministic.
    runs_df = slices.sortWithinPartitions(*ROW_KEY, "start").mapInArrow(
        build_runs, _SHUFFLE_SCHEMA
    )
    with releasing_shuffles(slices.sparkSession):
        return materialize(
            runs_df.groupBy("range").applyInArrow(merge_and_scan, _MATCH_SCHEMA)
        )


def _find_short_passages(
    data: np.ndarray, offsets: np.ndarray, length: int, words: int
) -> np.ndarray:
    """Return (text index, start, end) for each n-gram of ``words`` words within one text and under ``length`` bytes."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    ends = np.flatnonzero(in_word & ~continues_word[1:])[words - 1 :] + 1
    starts = np.flatnonzero(in_word & ~continues_word[:-1])[: len(ends)]
    is_short = ends - starts < length
    starts, ends = starts[is_short], ends[is_short]
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    return np.column_stack([text_idx, starts, ends])[ends <= offsets[text_idx + 1]]


def _find_short_repeats(docs: DataFrame, length: int, words: int) -> DataFrame:
    """Return the spans of repeated n-grams of ``words`` words that are shorter than a ``length``-byte window."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            data, offsets = get_bytes_and_offsets(chunk["text"])
            raw, passages = data.tobytes(), _find_short_passages(
                data, offsets, length, words
            )
            for batch_start in range(0, len(passages), _PASSAGES_PER_BATCH):
                row_idx, starts, ends = passages[
                    batch_start : batch_start + _PASSAGES_PER_BATCH
                ].T
                keys = [chunk[name].to_numpy()[row_idx] for name in ROW_KEY]
                spans = np.column_stack(
                    [*keys, starts - offsets[row_idx], ends - offsets[row_idx]]
                )
                texts = [
                    raw[start:end]
                    for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
                ]
                yield from _build_match_table(spans, texts).to_batches()

    passages_df = materialize(
        docs.select(*row_key(), col("text").cast("binary")).mapInArrow(
            extract_passages, _MATCH_SCHEMA
        )
    )
    with releasing_shuffles(docs.sparkSession):
        duplicates_df = materialize(
            passages_df.groupBy("text").count().filter(col("count") > 1)
        )
        # Force a sort-merge join: overlapping passages compress so well that on disk they look small enough to broadcast.
        return materialize(
            passages_df.join(duplicates_df.hint("merge"), "text", "left_semi").drop(
                "text"
            )
        )


def _collect_repeat_spans(
    docs: DataFrame, length: int, run_suffixes: int, words: int | None
) -> DataFrame:
    """Return the span ``starts`` and ``ends``, sorted independently, for each document with repeats."""
    if length < 1:
        raise InvalidArgumentError("a repeat must have at least one byte")
    if words is not None and words < 1:
        raise InvalidArgumentError("a repeat must have at least one word")
    slices = _slice_texts(docs, length)
    spans_df = None if words is None else _find_short_repeats(docs, length, words)
    cores_per_window = length - length // 8
    while True:
        core = length - cores_per_window + 1
        ranges = _plan_range_partitions(slices, length, core, run_suffixes)
        matches_df = _sort_and_scan(slices, length, core, ranges, run_suffixes)
        repeats_df = matches_df.filter(col("text").isNull()).drop("text")
        spans_df = repeats_df if spans_df is None else spans_df.unionByName(repeats_df)
        if not ranges.frequent or core == length:
            break
        slices = matches_df.filter(col("text").isNotNull()).drop("end")
        cores_per_window = max(cores_per_window // 16, 1)
    doc_spans_df = spans_df.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return doc_spans_df.select(
        *ROW_KEY,
        *[
            sort_array(f"spans.{bound}").alias(f"{bound}s")
            for bound in ("start", "end")
        ],
    )


def _with_gaps(
    docs: DataFrame, length: int, run_suffixes: int, words: int | None = None
) -> DataFrame:
    """Return each ``row``, its ``data`` and the ``gaps`` around its maximal repeats; the outer gaps may be empty."""
    spans_df = materialize(_collect_repeat_spans(docs, length, run_suffixes, words))
    joined_df = docs.select(row_struct(), *row_key()).join(spans_df, ROW_KEY, "left")
    data = text_or_empty("row.text").cast("binary")
    empty_array = array().cast("array<bigint>")
    candidate_gaps = arrays_zip(
        array_prepend(coalesce("ends", empty_array), lit(0).cast("bigint")).alias(
            "low"
        ),
        array_append(
            coalesce("starts", empty_array), F.length(data).cast("bigint")
        ).alias("high"),
    )
    gaps = F.filter(
        candidate_gaps,
        lambda gap, i: (gap.low < gap.high) | (i == 0) | (i == size("starts")),
    )
    return joined_df.select("row", data.alias("data"), gaps.alias("gaps"))


def _join_gap_text(gaps: Column) -> Column:
    parts = transform(
        gaps,
        lambda gap: substring("data", gap.low + 1, gap.high - gap.low).cast("string"),
    )
    return array_join(parts, "")


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, run_suffixes: int = RUN_SUFFIXES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` (start, end) spans and the ``kept`` bytes for each document.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that also occurs elsewhere,
    including in the same text and with or without overlap. All occurrences are removed, and substrings never cross
    document boundaries. Spans are maximal and may split a multi-byte character.

    Null text is treated as empty, and texts under ``min_bytes`` are unchanged. Each row is a separate document even if
    its id is null or duplicated, so duplicate rows count as repeats. Other columns are ignored, and empty input
    produces empty output.
    """
    gaps = col("gaps")
    removed = transform(
        F.slice(gaps, 2, size(gaps)),
        lambda gap, i: struct(gaps[i].high.alias("start"), gap.low.alias("end")),
    )
    return _with_gaps(docs, min_bytes, run_suffixes).select(
        "row.doc_id",
        F.length("data").cast("bigint").alias("n_bytes"),
        removed.alias("removed"),
        _join_gap_text(gaps).cast("binary").alias("kept"),
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    run_suffixes: int = RUN_SUFFIXES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove the repeats reported by ``find_repeats`` from each text, preserving all rows and columns.

    If ``min_words`` is set, byte-identical repeats of that many whole words are also removed, regardless of length.
    A character is dropped entirely if any of its bytes is removed. Null texts stay null, and a text may become empty.
    """

    def align_to_char_boundary(position: Column, step: int) -> Column:
        def skip_continuation_byte(offset: Column, _: Column) -> Column:
            return offset + when(
                substring("data", offset + 1, 1).between(b"\x80", b"\xbf"), step
            ).otherwise(0)

        return aggregate(lit([1, 2, 3]), position, skip_continuation_byte)

    def trim_partial_chars(gap: Column) -> Column:
        return struct(
            align_to_char_boundary(gap.low, 1).alias("low"),
            align_to_char_boundary(gap.high, -1).alias("high"),
        )

    text = when(
        size("gaps") > 1, _join_gap_text(transform("gaps", trim_partial_chars))
    ).otherwise(col("row.text"))
    cleaned_row = col("row").withField("text", text).alias("row")
    return (
        _with_gaps(docs, min_bytes, run_suffixes, min_words)
        .select(cleaned_row)
        .select("row.*")
    )
