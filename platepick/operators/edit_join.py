"""Edit-distance similarity join implemented with equi-joins.

If a string is split into ``d + 1`` segments, ``d`` edits must leave one segment intact (Li, Deng, Wang and Feng,
"Pass-Join", 2011). The right side is indexed by segment, the left side probes the index with the few substrings
that could be an intact segment, and only the resulting candidate pairs are compared. Strings of ``d + 1`` adjacent
lengths have segments of the same size and share buckets, so one lookup covers them all.

Frequent segments such as " Noodle House" produce skewed buckets. These are split recursively: after removing the
shared segment, the remainders of a matching pair are still within ``d`` edits.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_repeat,
    bit_count,
    bitwise_not,
    call_function,
    col,
    explode,
    expr,
    greatest,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    split,
    struct,
    xxhash64,
)

from platepick.operators.partitions import repartition_small_scan
from platepick.operators.tiles import join_tiles
from platepick.sources.scratch import materialize

BUCKET_SKEW_THRESHOLD = 1000
MAX_SPLITS = 3

# Bitsets of the characters that occur in a string at least once, twice and three times.
_CHAR_SET_COLUMNS = ["once", "twice", "thrice"]


def _with_char_sets(strings: DataFrame) -> DataFrame:
    def add_char(acc: Column, char: Column) -> Column:
        bit = call_function("shiftleft", lit(1).cast("bigint"), F.ascii(char))
        carries = [bit, acc[0].bitwiseAND(bit), acc[1].bitwiseAND(bit)]
        return array(*[acc[i].bitwiseOR(carry) for i, carry in enumerate(carries)])

    bitsets = aggregate(
        array_remove(split("id", ""), ""),
        array_repeat(lit(0).cast("bigint"), 3),
        add_char,
    )
    columns = [col("sets")[i].alias(name) for i, name in enumerate(_CHAR_SET_COLUMNS)]
    return strings.withColumn("sets", bitsets).select(*strings.columns, *columns)


def _count_unmatched_chars(side: str, other_side: str) -> Column:
    """Count the characters of one side missing from the other, a cheap lower bound on the edit distance."""
    return sum(
        bit_count(col(f"{side}.{name}").bitwiseAND(bitwise_not(f"{other_side}.{name}")))
        for name in _CHAR_SET_COLUMNS
    )


def _segment_bounds(num_segments: int, indexed_length: Column) -> list[Column]:
    """Return the start and end offsets of ``segment`` in a string of ``indexed_length``."""
    segment = col("segment")
    return [
        (indexed_length * i / num_segments).cast("int") for i in (segment, segment + 1)
    ]


def _move_segment_to_key(
    strings: DataFrame, num_segments: int, indexed_length: Column, shift: Column
) -> DataFrame:
    """Remove a segment from ``rest`` and hash it into the bucket key, using the bounds for ``indexed_length``."""
    segment = col("segment")
    remainder = col("rest")
    start, end = (
        bound + shift for bound in _segment_bounds(num_segments, indexed_length)
    )
    in_bounds = strings.filter(
        (indexed_length >= 0) & (start >= 0) & (end <= length(remainder))
    )
    return in_bounds.select(
        "scope",
        "id",
        *_CHAR_SET_COLUMNS,
        xxhash64("bucket", segment, remainder.substr(start + 1, end - start)).alias(
            "bucket"
        ),
        overlay(remainder, lit(""), start + 1, end - start).alias("rest"),
    )


def _index(strings: DataFrame, max_distance: int) -> DataFrame:
    segments = strings.withColumn(
        "segment", explode(sequence(lit(0), lit(max_distance)))
    )
    return _move_segment_to_key(segments, max_distance + 1, length("rest"), lit(0))


def _build_lookup_keys(strings: DataFrame, max_distance: int) -> DataFrame:
    # A match always has an intact segment i with at most i edits before it and at most d - i after it.
    offsets_sql = ", ".join(
        f"named_struct('segment', {segment}, 'before', {before}, 'after', {after})"
        for segment in range(max_distance + 1)
        for before in range(-segment, segment + 1)
        for after in range(segment - max_distance, max_distance - segment + 1)
    )
    lookups = strings.select("*", expr(f"inline(array({offsets_sql}))"))
    segment = col("segment")
    before = col("before")
    after = col("after")
    num_segments = max_distance + 1
    indexed_length = length("rest") - before - after
    # In a string one character longer, the segment may keep its bounds or shift by one. If the edit budget after or
    # before it covers that character, the lookup for the longer string uses the same substring, so skip this one.
    (start, end), (next_start, next_end) = _segment_bounds(
        num_segments, indexed_length
    ), _segment_bounds(num_segments, indexed_length + 1)
    is_unshifted_duplicate = (
        (next_start == start) & (next_end == end) & (after > segment - max_distance)
    )
    is_shifted_duplicate = (next_start > start) & (next_end > end) & (before > -segment)
    return _move_segment_to_key(
        lookups.filter(~(is_unshifted_duplicate | is_shifted_duplicate)),
        num_segments,
        indexed_length,
        before,
    )


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    max_distance: int,
    scope: Sequence[str] = (),
    skew_threshold: int = BUCKET_SKEW_THRESHOLD,
) -> DataFrame:
    """Return all string pairs with equal ``scope`` columns and a Levenshtein distance of at most ``max_distance``.

    Both inputs must have distinct, non-null ``text`` values per scope and should be cheap to rescan. The result
    has the scope columns, ``left_text``, ``right_text`` and ``distance``, measured in code points.
    """

    def prepare_side(side: DataFrame) -> DataFrame:
        scope_key = struct(*scope or [lit(0)])
        strings = side.select(scope_key, "text", xxhash64(scope_key), "text").toDF(
            "scope", "id", "bucket", "rest"
        )
        return _with_char_sets(strings)

    left, right, candidate_dfs = (
        prepare_side(repartition_small_scan(left, "text")),
        prepare_side(right),
        [],
    )
    for _ in range(MAX_SPLITS):
        left, right = _build_lookup_keys(left, max_distance), _index(
            right, max_distance
        )
        counts_by_length = right.groupBy("bucket", length("rest")).count()
        skewed_buckets = counts_by_length.filter(col("count") > skew_threshold).select(
            "bucket"
        )
        if skewed_buckets.isEmpty():
            candidate_dfs.append(_join_on_bucket(left, right))
            break
        skewed_buckets = materialize(skewed_buckets)
        candidate_dfs.append(
            _join_on_bucket(left, right.join(skewed_buckets, "bucket", "left_anti"))
        )
        left, right = (
            materialize(side.join(skewed_buckets, "bucket", "left_semi").distinct())
            for side in (left, right)
        )
    else:
        candidate_dfs.append(join_tiles(left, right, ["bucket"]))

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        distance = levenshtein("left.id", "right.id", max_distance)
        passes_prefilter = (
            greatest(
                _count_unmatched_chars("left", "right"),
                _count_unmatched_chars("right", "left"),
            )
            <= max_distance
        )
        return candidates.filter(
            passes_prefilter
            & (distance >= 0)
            & (col("left.scope") == col("right.scope"))
        ).select(
            *[f"left.scope.{name}" for name in scope],
            col("left.id").alias("left_text"),
            col("right.id").alias("right_text"),
            distance.alias("distance"),
        )

    return reduce(DataFrame.union, map(verify_candidates, candidate_dfs)).distinct()


def _join_on_bucket(lookups: DataFrame, index: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark underestimates the size of both exploded sides and must not broadcast either.
    return lookups.alias("left").join(index.hint("merge").alias("right"), "bucket")
