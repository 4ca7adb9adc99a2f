"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

Candidate generation shuffles only band hashes. Each band bucket is identified by its smallest node, the *leader*,
and buckets with the same leader form one group. A text is therefore shuffled once per distinct leader, not once per
band or candidate pair. Candidates are then verified against their full n-gram sets, as described in ``links``.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    map_from_entries,
    octet_length,
    posexplode,
    struct,
    try_element_at,
)

from platepick.errors import InvalidArgumentError
from platepick.llm.batches import (
    Words,
    chunks,
    hash_strings,
    matrix_to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    mix64,
)
from platepick.llm.columns import ROW_KEY, row_key, sanitize_utf8_text, row_struct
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
from platepick.sources.scratch import materialize

NGRAM_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
MAX_HASHES = 128

# Each block of a tile holds BLOCK_DOCUMENTS documents, or fewer if their total size exceeds BLOCK_BYTES.
BLOCK_DOCUMENTS = 768
BLOCK_BYTES = 3 << 20

_RARE_NGRAM_MAX_DOCS = 8
_DENSE_COLUMNS = 2048


class Banding(NamedTuple):
    """LSH banding parameters for a MinHash signature of ``bands * rows`` hashes."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = MAX_HASHES
    ) -> "Banding":
        """Choose the most rows per band (fewest false positives) that still reach ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise InvalidArgumentError(
                "the threshold must be in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise InvalidArgumentError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity collides in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def ngram_sets(texts: pa.Array, ngram_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit n-gram hashes. A text shorter than ``ngram_words`` is one n-gram."""
    words = Words.of(pc.utf8_lower(texts))
    # Zero-pad each text so that n-grams do not cross document boundaries.
    starts = words.offsets + np.arange(len(words.offsets)) * ngram_words
    padded = np.zeros(starts[-1] + ngram_words, np.uint64)
    positions = (
        np.arange(len(words.ids))
        + offsets_to_parent_indices(words.offsets) * ngram_words
    )
    padded[positions] = hash_strings(words.vocabulary)[words.ids]
    hashes = padded[:-ngram_words]
    for step in range(1, ngram_words):
        hashes = mix64(hashes) + padded[step : step - ngram_words]
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - ngram_words + 1, n_words > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    )
    return [
        np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
        for values in sorted_hashes
    ]


def _band_hashes(sets: list[np.ndarray], banding: Banding, seed: int) -> np.ndarray:
    offsets = lengths_to_offsets([max(len(values), 1) for values in sets])
    values = mix64(
        np.concatenate(
            [values if len(values) else np.zeros(1, np.uint64) for values in sets]
        )
    )
    values = values.astype(np.uint32)
    permutations = np.random.default_rng(seed).integers(
        2**32, size=(*banding, 2), dtype=np.uint32
    )
    bands = np.tile(np.arange(1, banding.bands + 1, dtype=np.uint64), (len(sets), 1))
    for band, rows in enumerate(permutations):
        for factor, shift in rows:
            min_hashes = np.minimum.reduceat(
                values * (factor | 1) + shift, offsets[:-1]
            )
            bands[:, band] = mix64(bands[:, band]) + min_hashes
    return bands.view(np.int64)


def _compute_signatures(
    docs: DataFrame, ngram_words: int, banding: Banding, seed: int
) -> DataFrame:
    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, 1 << 20):
            sets = ngram_sets(chunk["text"], ngram_words)
            digests = [
                xxhash.xxh3_128_digest(values) if len(values) else None
                for values in sets
            ]
            with_digests = chunk.drop_columns("text").append_column(
                "digest", pa.array(digests, pa.binary())
            )
            yield with_digests.append_column(
                "bands", matrix_to_list_array(_band_hashes(sets, banding, seed))
            )

    size = octet_length("text").alias("size")
    keyed_docs = docs.select(
        col("doc_id").cast("bigint").alias("id"), *row_key(), size, sanitize_utf8_text()
    )
    schema = "id bigint, id_hash bigint, text_hash bigint, size int, digest binary, bands array<bigint>"
    return keyed_docs.mapInArrow(add_signatures, schema)


def _find_candidates(nodes: DataFrame, banding: Banding) -> DataFrame:
    """Return the nodes that share a band bucket with another node, along with their per-band ``leaders``."""
    band_hashes = nodes.select("node", posexplode("bands").alias("band", "hash"))
    buckets = band_hashes.groupBy("hash").agg(
        F.min("node").alias("leader"), F.count("*").alias("members")
    )
    shared_buckets = materialize(buckets.filter(col("members") > 1).drop("members"))
    node_leaders = band_hashes.join(shared_buckets, "hash").groupBy("node")
    node_leaders = node_leaders.agg(
        map_from_entries(collect_list(struct("band", "leader"))).alias("leaders")
    )
    leaders = array(
        *[
            coalesce(try_element_at("leaders", lit(band)), "node")
            for band in range(banding.bands)
        ]
    )
    return materialize(
        nodes.join(node_leaders, "node").select(
            "node", "copies", "size", *ROW_KEY, leaders.alias("leaders")
        )
    )


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only entries above the diagonal are valid."""
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values = values[order]
    set_ids = offsets_to_parent_indices(
        lengths_to_offsets([len(ngrams) for ngrams in sets])
    )[order]
    doc_freqs = np.diff(
        np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))
    )
    counts = np.zeros((len(sets), len(sets)), np.int32)

    # Count rare n-grams pair by pair, and frequent ones with a matrix product.
    is_rare = np.repeat(
        (doc_freqs > 1) & (doc_freqs <= _RARE_NGRAM_MAX_DOCS), doc_freqs
    )
    rare_values = values[is_rare]
    rare_set_ids = set_ids[is_rare]
    for lag in range(1, min(_RARE_NGRAM_MAX_DOCS, len(sets))):
        is_match = rare_values[lag:] == rare_values[:-lag]
        np.add.at(
            counts.ravel(),
            rare_set_ids[:-lag][is_match] * len(sets) + rare_set_ids[lag:][is_match],
            np.int32(1),
        )
    set_ids = set_ids[np.repeat(doc_freqs > _RARE_NGRAM_MAX_DOCS, doc_freqs)]
    offsets = lengths_to_offsets(doc_freqs[doc_freqs > _RARE_NGRAM_MAX_DOCS])
    col_indices = offsets_to_parent_indices(offsets) % _DENSE_COLUMNS
    for start, stop in pairwise([*offsets[:-1:_DENSE_COLUMNS], offsets[-1]]):
        incidence = np.zeros((len(sets), col_indices[stop - 1] + 1), np.float32)
        incidence[set_ids[start:stop], col_indices[start:stop]] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    return counts


def _verify_jaccard_pairs(
    tile: pa.Table, left: slice, right: slice, ngram_words: int, threshold: float
) -> Pairs:
    sets = ngram_sets(tile["text"].combine_chunks(), ngram_words)
    sizes = np.array([len(ngrams) for ngrams in sets])
    n_shared = intersection_sizes(sets)[left, right]
    is_similar = n_shared / (sizes[left, None] + sizes[right] - n_shared) >= threshold
    leaders = pc.list_flatten(tile["leaders"]).to_numpy().reshape(len(tile), -1)
    return filter_first_shared_group(
        tile["group"][0].as_py(), leaders, mask_to_pairs(is_similar, left, right)
    )


def _is_near_consensus(
    nodes: pa.Table, panel: pa.Table, ngram_words: int, threshold: float
) -> np.ndarray:
    """Flag nodes near the majority n-gram set of ``panel``. Any two of them match, as Jaccard distance is a metric."""
    node_sets, panel_sets = (
        ngram_sets(table["text"].combine_chunks(), ngram_words)
        for table in (nodes, panel)
    )
    values, doc_freqs = np.unique(np.concatenate(panel_sets), return_counts=True)
    consensus = pa.array(values[2 * doc_freqs > len(panel)])
    sizes = np.array([len(ngrams) for ngrams in node_sets])
    is_shared = pc.is_in(np.concatenate(node_sets), consensus).to_numpy(
        zero_copy_only=False
    )
    n_shared = np.diff(lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)])
    return (
        1 - n_shared / (sizes + len(consensus) - n_shared) < (1 - threshold) / 2 - 1e-9
    )


def _cluster_documents(
    docs: DataFrame,
    threshold: float,
    ngram_words: int,
    recall: float,
    seed: int,
    block_documents: int,
) -> DataFrame:
    banding = Banding.for_recall(threshold, recall)
    items = assign_row_ids(_compute_signatures(docs, ngram_words, banding, seed))
    nodes = collapse_exact_duplicates(items)
    candidates = _find_candidates(nodes, banding)
    load = greatest(
        lit(1 / block_documents), least(col("size") / BLOCK_BYTES, lit(1.0))
    )
    members = candidates.join(
        docs.select(*row_key(), sanitize_utf8_text()), ROW_KEY
    ).dropDuplicates(["node"])
    members = members.withColumns(
        {"load": load, "groups": array_distinct("leaders")}
    ).drop(*ROW_KEY, "size")
    similarity_checks = [
        partial(check, ngram_words=ngram_words, threshold=threshold)
        for check in (_verify_jaccard_pairs, _is_near_consensus)
    ]
    links = find_links_in_groups(members, SimilarityMeasure(*similarity_checks))
    return assign_clusters(items.drop("bands", "size"), nodes, links).withColumnRenamed(
        "id", "doc_id"
    )


def jaccard_join(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    ngram_words: int = NGRAM_WORDS,
    recall: float = RECALL,
    seed: int = 0,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for each input row.

    Two documents are linked if the Jaccard similarity of their lowercase word n-grams is at least ``threshold``.
    Pairs below it are never linked, and a pair exactly at it is found with probability ``recall``. Each cluster is a
    connected component labeled with its smallest id, and a single row with that id is kept.

    A text shorter than ``ngram_words`` is one n-gram. Null and blank texts are never linked. Duplicate rows count as
    separate documents and link to each other. A cluster's id is null only if all of its members' ids are null, and an
    id shared by unrelated texts may label several clusters. Other columns are ignored, and empty input produces empty
    output.
    """
    clusters = _cluster_documents(
        docs, threshold, ngram_words, recall, seed, block_documents
    )
    return clusters.select("doc_id", "class_id", "n_links", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    ngram_words: int = NGRAM_WORDS,
    recall: float = RECALL,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that ``jaccard_join`` marks as ``kept``, with all of their original columns."""
    representatives = _cluster_documents(
        docs, threshold, ngram_words, recall, seed, BLOCK_DOCUMENTS
    ).filter("kept")
    matched_docs = docs.select(row_struct(), *row_key()).join(
        materialize(representatives.select(*ROW_KEY)), ROW_KEY, "left_semi"
    )
    return matched_docs.dropDuplicates(ROW_KEY).select("row.*")
