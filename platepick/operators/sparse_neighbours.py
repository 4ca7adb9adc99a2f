"""Exact cosine nearest neighbour search over sparse, non-negative vectors such as TF-IDF weights.

Vectors are materialized once in bounded-size blocks, and each pair of blocks is scanned as a tile, so no replicas are
shuffled. Low-weight terms determine the ranking among many similar vectors, so high-weight terms alone are not enough.
A pair is pruned only if its upper bound is below the *floor*, a similarity threshold that all true neighbours meet.
Disk usage is linear in the number of vectors and runtime is quadratic. Each vector must fit in a single block.

A first pass compares each vector with the *champion list* of its top-weighted term: the vectors with the highest
weight for that term. The k-th similarity from this pass is the initial floor, which is raised as tiles are searched.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from platepick.operators.ranking import desc_rounded, top_per_group
from platepick.operators.tiles import search_tiles
from platepick.sources.scratch import materialize

CHAMPION_LIST_SIZE = 512

# Target number of vectors on each side of a tile, reduced if they would exceed the entry limit.
_TILE_ROWS = 16_384
_ENTRIES_PER_TILE = 1_500_000

# Maximum tasks to split one block's tiles across when there are idle cores. Each emits at most k pairs per vector.
_TASKS_PER_BLOCK = 4

# A term is common in a tile if it occurs in both vectors of more than this fraction of the pairs.
_COMMON_TERM_FRACTION = 1e-4
_MAX_MATRIX_CELLS = 10_000_000
_ROW_BATCH_SIZE = 256
_PRODUCT_BATCH_SIZE = 1_000_000
_DECIMALS = 12

# Floating-point summation order can differ between tiles for the same similarity.
_ROUNDING_TOLERANCE = 1e-9

_PAIR_SCHEMA = "id string, other_id string, similarity double"
_ARRAY_DTYPES = {
    "floors": np.float64,
    "terms": np.int64,
    "bounds": np.int64,
    "rows": np.int32,
    "weights": np.float64,
}
_PACKED_BLOCK_SCHEMA = ", ".join(
    ["ids array<string>", *(f"{name} binary" for name in _ARRAY_DTYPES)]
)


def sparse_cosine_neighbours(
    weights: DataFrame,
    k: int,
    min_similarity: float,
    champions: int = CHAMPION_LIST_SIZE,
) -> DataFrame:
    """Return each vector's top ``k`` neighbours as ``id``, ``other_id``, ``rank`` and exact ``similarity``.

    The input has a string ``id``, a ``term`` and a ``weight``. Vectors that share no terms are never neighbours.
    The champion list size, ``champions``, does not affect the result.
    """
    vectors = materialize(_build_unit_vectors(weights)).withColumn(
        "floor", lit(float(min_similarity))
    )
    num_vectors, mean_terms = vectors.agg(F.count("*"), avg(size("term"))).first()
    tile_rows = min(_TILE_ROWS, int(_ENTRIES_PER_TILE / (mean_terms or 1)) + 1)

    def select_top_k(pairs: DataFrame) -> DataFrame:
        similar_pairs = pairs.filter(col("similarity") >= min_similarity)
        return top_per_group(similar_pairs, ["id"], [desc("similarity"), "other_id"], k)

    # Skip cells with at most k vectors, since they cannot yield a k-th neighbour.
    eligible = materialize(
        vectors.join(
            vectors.groupBy("cell").count().filter(col("count") > k),
            "cell",
            "left_semi",
        )
    )
    champion_lists = materialize(
        top_per_group(eligible, ["cell"], [desc_rounded("peak"), "id"], champions).drop(
            "rank"
        )
    )
    initial_pairs = search_tiles(
        eligible,
        champion_lists,
        ["cell"],
        partial(_search_tile, k=k),
        _PAIR_SCHEMA,
        tile_rows,
        tile_rows,
    )
    floors = (
        select_top_k(initial_pairs).filter(col("rank") == k).select("id", "similarity")
    )
    with_floors = vectors.join(materialize(floors), "id", "left").withColumn(
        "floor", coalesce("similarity", "floor")
    )

    candidates = _search_blocks(
        with_floors.select("id", "term", "weight", "floor"),
        math.ceil(num_vectors / tile_rows) or 1,
        k,
    )
    return select_top_k(candidates).select("id", "other_id", "rank", "similarity")


def _search_blocks(vectors: DataFrame, count: int, k: int) -> DataFrame:
    """Materialize the vectors as ``count`` blocks. Each task compares one block against a shard of all blocks."""
    packed = vectors.repartition(count, "id").mapInArrow(
        _pack_block, _PACKED_BLOCK_SCHEMA
    )
    blocks = materialize(
        packed.withColumn("block", spark_partition_id()), partition_by=["block"]
    )
    num_shards = min(
        _TASKS_PER_BLOCK,
        count,
        math.ceil(vectors.sparkSession.sparkContext.defaultParallelism / count),
    )

    def scan(condition: str, is_left: bool = False) -> DataFrame:
        return blocks.filter(condition).selectExpr(
            "struct(*) AS packed", f"{is_left} AS is_left"
        )

    def search(scanned: DataFrame) -> DataFrame:
        return scanned.mapInArrow(partial(_search_partition, k=k), _PAIR_SCHEMA)

    task_dfs = (
        search(
            scan(f"block = {block}", is_left=True)
            .union(scan(f"block % {num_shards} = {shard}"))
            .coalesce(1)
        )
        for block, shard in product(range(count), range(num_shards))
    )
    # Start with an empty scan, because Spark would run a union of only single-partition inputs as one task.
    return reduce(lambda acc, df: acc.union(df), task_dfs, search(scan("block < 0")))


def _build_unit_vectors(weights: DataFrame) -> DataFrame:
    """Build a unit vector per ``id``: ``term`` and ``weight`` arrays, the top term (``cell``) and its weight (``peak``)."""
    entry = struct(
        col("weight").cast("double").alias("weight"), xxhash64("term").alias("term")
    )
    entries = sort_array(collect_list(entry), asc=False).alias("entries")
    norm = sqrt(
        aggregate("entries.weight", lit(0.0), lambda acc, weight: acc + weight * weight)
    )
    grouped = (
        weights.filter(col("weight") > 0)
        .groupBy("id")
        .agg(entries)
        .withColumn("length", norm)
    )
    top_entry = col("entries")[0]
    return grouped.select(
        "id",
        "entries.term",
        transform("entries.weight", lambda weight: weight / col("length")).alias(
            "weight"
        ),
        top_entry["term"].alias("cell"),
        (top_entry["weight"] / col("length")).alias("peak"),
    )


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    return np.repeat(np.arange(len(sizes)), sizes), np.repeat(
        ends - np.cumsum(sizes), sizes
    ) + np.arange(sizes.sum())


class _Block(NamedTuple):
    """Inverted index over vectors sorted by id. ``bounds`` holds the posting list offsets for ``terms``."""

    ids: pa.Array
    floors: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table) -> "_Block":
        """Build a block from rows of ``id``, ``floor``, ``term`` and ``weight``."""
        vectors = vectors.sort_by("id")
        ids, floors, terms, weights = (
            vectors[name].combine_chunks() for name in ("id", "floor", "term", "weight")
        )
        order = np.argsort(terms.flatten().to_numpy(), kind="stable")
        unique_terms, doc_freqs = np.unique(
            terms.flatten().to_numpy(), return_counts=True
        )
        rows = terms.value_parent_indices().to_numpy().astype(np.int32)
        bounds = np.append(0, np.cumsum(doc_freqs))
        return cls(
            ids,
            floors.to_numpy(),
            unique_terms,
            bounds,
            rows[order],
            weights.flatten().to_numpy()[order],
        )

    @classmethod
    def unpacked(cls, packed: pa.StructScalar) -> "_Block":
        """Deserialize a block from a row produced by ``_pack_block``."""
        arrays = {
            name: np.frombuffer(packed[name].as_py(), dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        }
        return cls(pa.concat_arrays([packed["ids"].values]), **arrays)

    def find(self, term_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the postings of the given terms as positions in ``term_indices`` and posting indices."""
        return _expand_ranges(self.bounds[term_indices], self.bounds[term_indices + 1])

    def dense(self, term_indices: np.ndarray) -> np.ndarray:
        """Return the vectors as a dense matrix with one column per term in ``term_indices``."""
        columns, postings = self.find(term_indices)
        matrix = np.zeros((len(self.ids), len(term_indices)))
        matrix[self.rows[postings], columns] = self.weights[postings]
        return matrix


def _pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := [batch for batch in batches if len(batch)]:
        block = _Block.of(pa.Table.from_batches(batches))
        arrays = {
            name: [getattr(block, name).astype(dtype).tobytes()]
            for name, dtype in _ARRAY_DTYPES.items()
        }
        yield pa.record_batch(
            {"ids": pa.ListArray.from_arrays([0, len(block.ids)], block.ids), **arrays}
        )


class _CommonTermScores:
    """Partial cosine scores from a tile's common terms, bounded by the product of the two norms over those terms."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self._left, self._right = left, right
        self.left_lengths, self.right_lengths = (
            np.sqrt(np.vecdot(side, side)) for side in (left, right)
        )
        self._longest = np.argsort(-self.right_lengths)
        self._rough = right.astype(np.float32)[self._longest]
        self._rough_error = (left.shape[1] + 4) * float(np.finfo(np.float32).eps)

    def of_pairs(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the partial score of each (row, column) pair."""
        scores = np.empty(len(rows))
        for start in range(0, len(rows), _ROW_BATCH_SIZE):
            batch = slice(start, start + _ROW_BATCH_SIZE)
            scores[batch] = np.vecdot(
                self._left[rows[batch]], self._right[columns[batch]]
            )
        return scores

    def above(
        self, rows: np.ndarray, floors: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, column and partial score of each row's top ``k`` pairs above its floor, including ties."""
        norms = self.left_lengths[rows]
        min_right_norm = (floors[norms > 0] / norms[norms > 0]).min(initial=np.inf)
        approx_scores = (
            self._left[rows].astype(np.float32)
            @ self._rough[: (self.right_lengths >= min_right_norm).sum()].T
        )
        is_candidate = (
            approx_scores >= (floors - self._rough_error).astype(np.float32)[:, None]
        )
        has_candidate = is_candidate.any(axis=1)
        columns = self._longest[np.flatnonzero(is_candidate.any(axis=0))]
        rows = rows[has_candidate]
        floors = floors[has_candidate]
        scores = self._left[rows] @ self._right[columns].T
        if len(columns) > k:
            floors = np.maximum(
                floors, np.partition(scores, -k)[:, -k] - _ROUNDING_TOLERANCE
            )
        row_idx, column_idx = np.nonzero(scores > floors[:, None])
        return rows[row_idx], columns[column_idx], scores[row_idx, column_idx]


def _find_candidate_pairs(
    left: _Block, right: _Block, floors: np.ndarray, k: int
) -> Iterator[tuple]:
    """Yield candidate rows, columns and cosines covering each left vector's top ``k`` non-self matches above its floor.

    Common terms are cheapest to score by dense matrix multiplication, and rare terms through their posting lists.
    """
    num_left = len(left.ids)
    num_right = len(right.ids)
    _, left_term_idx, right_term_idx = np.intersect1d(
        left.terms, right.terms, assume_unique=True, return_indices=True
    )
    right_doc_freqs = np.diff(right.bounds)[right_term_idx]
    pair_counts = np.diff(left.bounds)[left_term_idx] * right_doc_freqs
    num_common = min(
        (pair_counts > _COMMON_TERM_FRACTION * num_left * num_right).sum(),
        _MAX_MATRIX_CELLS // max(num_left, num_right),
    )
    common_terms, rare_terms = np.split(np.argsort(-pair_counts), [num_common])
    common_scores = _CommonTermScores(
        left.dense(left_term_idx[common_terms]),
        right.dense(right_term_idx[common_terms]),
    )

    # Batch rows with similar floor-to-norm ratios, since they can prune about the same right-side vectors.
    row_order = np.argsort(np.arctan2(floors, common_scores.left_lengths))
    term_positions, postings = left.find(left_term_idx[rare_terms])
    row_ranks = np.argsort(row_order)[left.rows[postings]]
    order = np.argsort(row_ranks, kind="stable")
    row_ranks = row_ranks[order]
    terms = rare_terms[term_positions[order]]
    postings = postings[order]
    split_points = row_ranks[
        np.flatnonzero(
            np.diff(np.cumsum(right_doc_freqs[terms]) // _PRODUCT_BATCH_SIZE)
        )
    ]

    for start, end in pairwise(
        np.union1d(split_points, [*range(0, num_left, _ROW_BATCH_SIZE), num_left])
    ):
        batch = slice(*np.searchsorted(row_ranks, [start, end]))
        term_positions, right_postings = right.find(right_term_idx[terms[batch]])
        left_postings = postings[batch][term_positions]
        pair_keys, pair_idx = np.unique(
            left.rows[left_postings].astype(np.int64) * num_right
            + right.rows[right_postings],
            return_inverse=True,
        )
        rare_scores = np.bincount(
            pair_idx, left.weights[left_postings] * right.weights[right_postings]
        )
        rows, columns = np.divmod(pair_keys, num_right)
        is_candidate = (
            rare_scores
            + common_scores.left_lengths[rows] * common_scores.right_lengths[columns]
            > floors[rows]
        )
        rows = rows[is_candidate]
        columns = columns[is_candidate]
        rare_matches = (
            rows,
            columns,
            rare_scores[is_candidate] + common_scores.of_pairs(rows, columns),
        )

        common_matches = common_scores.above(
            row_order[start:end], floors[row_order[start:end]], k + 1
        )
        is_new = ~np.isin(
            common_matches[0] * num_right + common_matches[1],
            pair_keys[is_candidate],
            assume_unique=True,
            kind="sort",
        )
        yield tuple(
            np.concatenate([rare, common[is_new]])
            for rare, common in zip(rare_matches, common_matches)
        )


def _positions_within_group(rows: np.ndarray) -> np.ndarray:
    return np.arange(len(rows)) - np.searchsorted(rows, rows)


class _TopKNeighbours:
    """Running top ``k`` neighbours of each vector in a block, excluding self-matches."""

    def __init__(self, block: _Block, k: int):
        self._ids = block.ids
        self._floors = block.floors.copy()
        self._k = k
        self._found = []

    def search(self, left: _Block, right: _Block) -> None:
        """Merge one tile into the running top-k. ``left`` must be the block passed to the constructor."""
        floors = (self._floors - _ROUNDING_TOLERANCE).clip(min=0)
        self_match_idx = pc.index_in(left.ids, right.ids).fill_null(-1).to_numpy()
        for rows, columns, cosines in _find_candidate_pairs(
            left, right, floors, self._k
        ):
            top_idx = np.flatnonzero(
                (cosines > floors[rows]) & (columns != self_match_idx[rows])
            )
            cosines = cosines.round(_DECIMALS)
            top_idx = top_idx[
                np.lexsort((columns[top_idx], -cosines[top_idx], rows[top_idx]))
            ]
            top_idx = top_idx[_positions_within_group(rows[top_idx]) < self._k]
            pairs = [rows[top_idx], right.ids.take(columns[top_idx]), cosines[top_idx]]
            self._found.append(pa.table(pairs, ["row", "other_id", "similarity"]))
        sort_keys = [
            ("row", "ascending"),
            ("similarity", "descending"),
            ("other_id", "ascending"),
        ]
        merged = pa.concat_tables(self._found).sort_by(sort_keys)
        ranks = _positions_within_group(merged["row"].to_numpy())
        self._found, kth_neighbours = [merged.filter(ranks < self._k)], merged.filter(
            ranks == self._k - 1
        )
        self._floors[kth_neighbours["row"].to_numpy()] = kth_neighbours[
            "similarity"
        ].to_numpy()

    def pairs(self) -> pa.Table:
        """Return the current neighbours as ``id``, ``other_id`` and ``similarity``."""
        neighbours = self._found[0]
        return neighbours.set_column(0, "id", self._ids.take(neighbours["row"]))


def _search_tile(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """Return each left vector's ``k`` nearest right vectors with a similarity of at least its ``floor``."""
    top_k = _TopKNeighbours(block := _Block.of(left), k)
    top_k.search(block, _Block.of(right))
    return top_k.pairs()


def _search_partition(
    blocks: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Like ``_search_tile``, but compare a partition's left block (scanned first) with each of its other blocks."""
    left, top_k, pending_blocks = None, None, []
    for batch in blocks:
        for packed, is_left in zip(batch["packed"], batch["is_left"].to_pylist()):
            if is_left:
                left = _Block.unpacked(packed)
            else:
                pending_blocks.append(_Block.unpacked(packed))
            while left is not None and pending_blocks:
                top_k = top_k or _TopKNeighbours(left, k)
                top_k.search(left, pending_blocks.pop())
    if top_k is not None:
        yield from top_k.pairs().to_batches()
