"""Near-duplicate detection for embeddings using p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, a cosine similarity of ``c`` equals a Euclidean distance of ``sqrt(2 - 2c)``. Each hash table buckets
the vectors by a few quantized Gaussian projections. Pairs that share a bucket are verified by exact cosine similarity.
Larger corpora need more tables, so these are searched a few at a time, and each pass frees its shuffle files.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    exists,
    forall,
    lit,
    when,
    xxhash64,
)

from platepick.errors import InvalidArgumentError
from platepick.llm.batches import matrix_to_list_array, mix64
from platepick.llm.links import (
    SimilarityMeasure,
    Pairs,
    collapse_exact_duplicates,
    filter_first_shared_group,
    assign_clusters,
    find_links_in_groups,
    assign_row_ids,
    mask_to_pairs,
)
from platepick.session import releasing_shuffles

THRESHOLD = 0.9
RECALL = 0.99
BLOCK_VECTORS = 1024
TABLES_PER_PASS = 6

# Projections are added until a vector collides with about this many unrelated vectors per table.
FALSE_POSITIVES_PER_BUCKET = 512

_MIN_PROJECTIONS = 4

# A bucket width of four times the target distance best separates near pairs from distant ones.
_BUCKET_WIDTH_FACTOR = 4


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points at this distance collide under one quantized projection."""
    ratio = width / distance
    return (
        math.erf(ratio / math.sqrt(2))
        - math.sqrt(2 / math.pi) * (1 - math.exp(-(ratio**2) / 2)) / ratio
    )


def _unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class HashTables(NamedTuple):
    """LSH parameters: ``tables`` hash functions, each with ``projections`` projections quantized by ``width``."""

    tables: int
    projections: int
    width: float
    seed: int

    @classmethod
    def for_recall(
        cls, n_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> "HashTables":
        """Choose enough projections to keep buckets small, and enough tables to reach ``recall`` at ``threshold``."""
        width = _BUCKET_WIDTH_FACTOR * math.sqrt(2 - 2 * threshold)
        required_projections = math.log(
            FALSE_POSITIVES_PER_BUCKET / max(n_vectors, 1),
            collision_probability(math.sqrt(2), width),
        )
        projections = max(math.ceil(required_projections), _MIN_PROJECTIONS)
        recall_per_table = collision_probability(1, _BUCKET_WIDTH_FACTOR) ** projections
        return cls(
            math.ceil(math.log(1 - recall, 1 - recall_per_table)),
            projections,
            width,
            seed,
        )

    def buckets(
        self, unit_vectors: np.ndarray, table_slice: slice = slice(None)
    ) -> np.ndarray:
        """Return each vector's bucket in each selected table. Vectors of different dimensions never share a bucket."""
        rng = np.random.default_rng(self.seed)
        dimensions = unit_vectors.shape[1]
        directions = rng.standard_normal((dimensions, self.projections, self.tables))[
            ..., table_slice
        ]
        shifts = rng.random((self.projections, self.tables))[:, table_slice].ravel()
        # Fixed-point rounding makes the sums exact, so buckets are deterministic across batches and machines.
        scale = 2.0**20
        projected = (
            np.rint(unit_vectors * scale)
            @ np.rint(directions.reshape(dimensions, -1) * scale)
            / scale**2
        )
        bins = (
            np.floor(projected / self.width + shifts).astype(np.int64).view(np.uint64)
        )
        buckets = np.arange(self.tables, dtype=np.uint64)[table_slice] + np.uint64(
            dimensions << 32
        )
        for projection_bins in np.split(bins, self.projections, axis=1):
            buckets = mix64(buckets) + projection_bins
        return buckets.view(np.int64)


def _lsh_buckets(vector: Column, hashing: HashTables, table_slice: slice) -> Column:
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        buckets = np.empty(
            (len(vectors), len(range(hashing.tables)[table_slice])), np.int64
        )
        for length in np.unique(lengths):
            buckets[lengths == length] = hashing.buckets(
                _unit_vectors(vectors.filter(lengths == length)), table_slice
            )
        return matrix_to_list_array(buckets)

    return arrow_udf(hash_vectors, "array<bigint>")(vector)


def _verify_cosine_pairs(
    tile: pa.Table, left: slice, right: slice, hashing: HashTables, threshold: float
) -> Pairs:
    unit_vectors = _unit_vectors(tile["vector"])
    pairs = mask_to_pairs(
        unit_vectors[left] @ unit_vectors[right].T >= threshold, left, right
    )
    return (
        filter_first_shared_group(
            tile["group"][0].as_py(), hashing.buckets(unit_vectors), pairs
        )
        if len(pairs[0])
        else pairs
    )


def _is_near_centroid(nodes: pa.Table, panel: pa.Table, threshold: float) -> np.ndarray:
    """Flag nodes within half the threshold angle of the ``panel`` centroid; any two match (triangle inequality)."""
    centroid = _unit_vectors(panel["vector"]).mean(axis=0)
    return (
        _unit_vectors(nodes["vector"]) @ centroid
        > math.cos(math.acos(threshold) / 2) * np.linalg.norm(centroid) + 1e-9
    )


def _digest(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, nonzero vector, or null for any other vector."""
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    return when(
        is_valid,
        concat_ws(":", F.hex(xxhash64(vector)), F.hex(xxhash64(lit(1), vector))),
    )


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    seed: int = 0,
    block_vectors: int = BLOCK_VECTORS,
    tables_per_pass: int = TABLES_PER_PASS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) input row.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``. Pairs below it are
    never linked, and a pair exactly at it is found with probability ``recall``. Each connected component is labeled
    with its smallest id, and the rows with that id are kept.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked; neither are vectors
    of different dimensions. Duplicate rows count separately and link to each other. A component's id is null only if
    all of its members' ids are null. Other columns are ignored, and empty input produces empty output.

    ``tables_per_pass`` limits how many per-table copies of the vectors are on disk at once. Every table is searched.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise InvalidArgumentError(
            "the threshold and the recall must be between 0 and 1"
        )
    if tables_per_pass < 1:
        raise InvalidArgumentError("a pass must search at least one table")
    vectors = embeddings.select(
        col("vec_id").cast("bigint").alias("id"), col("embedding").alias("vector")
    )
    items = assign_row_ids(vectors.withColumn("digest", _digest(col("vector"))))
    nodes = collapse_exact_duplicates(items)
    hashing = HashTables.for_recall(nodes.count(), threshold, recall, seed)
    table_slices = (
        slice(start, start + tables_per_pass)
        for start in range(0, hashing.tables, tables_per_pass)
    )
    first_buckets, *remaining_buckets = (
        _lsh_buckets(col("vector"), hashing, table_slice)
        for table_slice in table_slices
    )
    members = nodes.select(
        "node",
        "copies",
        "vector",
        first_buckets.alias("groups"),
        lit(1 / block_vectors).alias("load"),
    )
    verify_pairs = partial(_verify_cosine_pairs, hashing=hashing, threshold=threshold)
    with releasing_shuffles(embeddings.sparkSession):
        links = find_links_in_groups(
            members,
            SimilarityMeasure(
                verify_pairs, partial(_is_near_centroid, threshold=threshold)
            ),
            remaining_buckets,
        )
    return assign_clusters(items.drop("vector"), nodes, links).select(
        col("id").alias("vec_id"),
        "n_links",
        col("class_id").alias("component_id"),
        col("id").eqNullSafe(col("class_id")).alias("kept"),
    )
