"""FracMinHash document sketches (Irber et al., 2022), implemented with built-in Spark functions.

A sketch holds every shingle hash in the lowest ``1 / scale`` of the hash range. Sampling is consistent across texts,
so sketch size grows with text length, a short text can be detected inside a long one, and sketches merge by union.
A text too short to have a sampled hash falls back to its minimum hash, which distinguishes it from other short texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    conv,
    explode,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from platepick.errors import InvalidArgumentError
from platepick.functions.arrays import bind
from platepick.llm.columns import WORD_PATTERN, row_struct
from platepick.sources.scratch import materialize

SHINGLE_WORDS = 5
SCALE = 8

_MAX_HASH = 2**63 - 1


def _hash_threshold(scale: int) -> int:
    if scale < 1:
        raise InvalidArgumentError("scale must be at least 1")
    return _MAX_HASH // scale


def _sample_hashes(hashes: Column, scale: int) -> Column:
    return F.filter(hashes, lambda value: value <= _hash_threshold(scale))


def _build_sketch(hashes: Column, scale: int) -> Column:
    def select_sample_or_min(all_hashes: Column, sampled: Column) -> Column:
        fallback = array_compact(array(array_min(all_hashes)))
        return when(size(sampled) > 0, sort_array(array_distinct(sampled))).otherwise(
            fallback
        )

    return bind(
        hashes,
        lambda all_hashes: bind(
            _sample_hashes(all_hashes, scale),
            lambda sampled: select_sample_or_min(all_hashes, sampled),
        ),
    )


def shingle_hashes(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a non-negative hash per lowercase word shingle. Short texts have one; null and blank texts have none."""

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - (shingle_words - 1), lit(1)))
        hashes = transform(
            starts,
            lambda start: xxhash64(F.slice(words, start, shingle_words)).bitwiseAND(
                _MAX_HASH
            ),
        )
        return when(size(words) > 0, hashes).otherwise(array().cast("array<bigint>"))

    return bind(regexp_extract_all(lower(text), lit(WORD_PATTERN), 0), hash_shingles)


def sketch(
    text: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sketch of a text as an ascending array. It is empty only for null and blank texts."""
    return _build_sketch(shingle_hashes(text, shingle_words), scale)


def merge(left: Column, right: Column, scale: int = SCALE) -> Column:
    """Merge two sketches into a sketch of the union of their texts' shingles."""
    return _build_sketch(concat(left, right), scale)


def estimate_jaccard(left: Column, right: Column, scale: int = SCALE) -> Column:
    """Estimate Jaccard similarity. If neither text has a sampled shingle, return 1 for equal sketches, else 0."""
    intersection_size = size(_sample_hashes(array_intersect(left, right), scale))
    union_size = size(_sample_hashes(array_union(left, right), scale))
    return coalesce(
        try_divide(intersection_size, union_size), (left == right).cast("double")
    )


def containment(query: Column, reference: Column, scale: int = SCALE) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``; null if none of them were sampled."""
    return try_divide(
        size(_sample_hashes(array_intersect(query, reference), scale)),
        size(_sample_hashes(query, scale)),
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Serialize a sketch as 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def sketch_from_hex(fingerprint: Column) -> Column:
    """Parse a sketch serialized by ``sketch_to_hex``."""
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("bigint"))


def fingerprint_documents(
    docs: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace the ``sketch`` column without a shuffle. All rows are preserved, including duplicates."""
    return docs.withColumn("sketch", sketch(col("text"), scale, shingle_words))


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], scale: int = SCALE
) -> DataFrame:
    """Add the ``fingerprint`` of each row's ``text`` and compare it with the text columns in ``other_cols``.

    For each column ``x``, add ``x_fingerprint``, ``near_x`` (from ``estimate_jaccard``) and ``within_x`` (the
    ``containment`` of ``text`` in ``x``). Existing columns with these names are replaced.
    """
    sketches = {
        f"sketch_{index}": sketch(col(name), scale)
        for index, name in enumerate(["text", *other_cols])
    }
    text_sketch, *other_sketches = map(col, sketches)
    output_row = col("row").withField("fingerprint", sketch_to_hex(text_sketch))
    for name, other_sketch in zip(other_cols, other_sketches, strict=True):
        output_row = (
            output_row.withField(f"{name}_fingerprint", sketch_to_hex(other_sketch))
            .withField(
                f"near_{name}", estimate_jaccard(text_sketch, other_sketch, scale)
            )
            .withField(f"within_{name}", containment(text_sketch, other_sketch, scale))
        )
    with_sketches = df.select(
        row_struct(), *[column.alias(name) for name, column in sketches.items()]
    )
    return with_sketches.select(output_row.alias("row")).select("row.*")


def containment_in_corpus(
    sketches: DataFrame, corpus: DataFrame, scale: int = SCALE
) -> DataFrame:
    """For each ``doc_id`` with sampled shingles, return ``containment``: the fraction found anywhere in ``corpus``.

    Both inputs need a ``sketch`` column. The merged corpus sketch remains a DataFrame, with one row per hash.
    """
    hashes = explode(_sample_hashes(col("sketch"), scale)).alias("hash")
    corpus_hashes = corpus.select(hashes).distinct().withColumn("found", lit(1.0))
    joined = sketches.select("doc_id", hashes).join(
        materialize(corpus_hashes), "hash", "left"
    )
    return joined.groupBy("doc_id").agg(
        avg(coalesce("found", lit(0.0))).alias("containment")
    )
