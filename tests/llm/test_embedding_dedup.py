"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from platepick.llm.embedding_dedup import HashTables, find_embedding_duplicates
from tests.llm.corpus import (
    reference_components,
    sorted_rows,
    table,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def cosine(left: list | None, right: list | None) -> float:
    if (
        not left
        or not right
        or len(left) != len(right)
        or None in left + right
        or not np.isfinite(left + right).all()
    ):
        return 0.0
    return float(
        np.divide(left, math.hypot(*left) or 1)
        @ np.divide(right, math.hypot(*right) or 1)
    )


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centroid, orthogonal = np.linalg.qr(rng.standard_normal((16, 2)))[0].T
    vectors = [
        centroid + rng.standard_normal(16) * stddev
        for stddev in [0.02, 0.05, 0.08] * 60
    ] + [centroid] * 30
    vectors += [
        math.cos(angle) * -centroid + math.sin(angle) * orthogonal
        for angle in np.arange(0, 2, 0.3)
    ]
    vectors += [
        *rng.standard_normal((100, 16)),
        centroid * 1e300,
        centroid * 1e-300,
        centroid[:8],
        centroid[:8] * 3,
    ]
    rows = [
        (int(vec_id), vector.tolist())
        for vec_id, vector in zip(rng.permutation(1000), vectors)
    ]
    invalid = [
        None,
        [],
        [0.0] * 16,
        *(
            [value, *centroid[1:].tolist()]
            for value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    rows += [
        *enumerate(invalid * 2, 2000),
        rows[250],
        (None, centroid.tolist()),
        (None, None),
    ]

    embeddings = with_conflicting_columns(
        table(spark, EMBEDDING_SCHEMA, rows), "id", "vector", "label", "kept"
    )
    actual = find_embedding_duplicates(
        embeddings, recall=0.999999, block_vectors=32
    ).collect()
    ids, vectors = zip(*rows)
    expected = reference_components(
        ids,
        np.array(
            [[cosine(left, right) >= 0.9 for right in vectors] for left in vectors]
        ),
    )
    assert sorted_rows(actual) == sorted_rows(
        (vec_id, degree, root, vec_id == root) for vec_id, root, degree in expected
    )


@pytest.mark.parametrize("corpus_size", [100, 10**5, 10**8])
def test_lsh_meets_recall_at_threshold_with_few_false_positives(corpus_size):
    anchors, unrelated = (
        normalize_rows(np.random.default_rng(seed).standard_normal((3000, 64)))
        for seed in (1, 2)
    )
    orthogonal = normalize_rows(
        unrelated - anchors * (anchors * unrelated).sum(axis=1, keepdims=True)
    )
    lsh = HashTables.for_recall(corpus_size, threshold=0.9, recall=0.99)
    buckets, near_buckets, far_buckets = (
        lsh.buckets(rows)
        for rows in (anchors, 0.9 * anchors + math.sqrt(0.19) * orthogonal, unrelated)
    )
    assert (buckets == near_buckets).any(axis=1).mean() > 0.975
    assert (buckets == far_buckets).mean() * corpus_size < 2000


@pytest.mark.parametrize("tables_per_pass", [1, 2])
def test_finds_each_colliding_pair_once_across_passes(spark, tables_per_pass):
    rng = np.random.default_rng(3)
    vectors = normalize_rows(
        np.repeat(normalize_rows(rng.standard_normal((20, 16))), 10, axis=0)
        + rng.normal(0, 0.08, (200, 16))
    )
    buckets = HashTables.for_recall(len(vectors), threshold=0.9, recall=0.75).buckets(
        vectors
    )
    is_similar = vectors @ vectors.T >= 0.9
    collision_counts = (buckets[:, None] == buckets).sum(axis=2)
    assert set(collision_counts[is_similar]) == {0, 1, 2, 3}

    embeddings = table(spark, EMBEDDING_SCHEMA, list(enumerate(vectors.tolist())))
    actual = find_embedding_duplicates(
        embeddings, recall=0.75, tables_per_pass=tables_per_pass
    ).collect()
    expected = reference_components(
        range(len(vectors)), is_similar & (collision_counts > 0)
    )
    assert sorted_rows(actual) == sorted_rows(
        (vec_id, degree, root, vec_id == root) for vec_id, root, degree in expected
    )


def test_handles_empty_input(spark):
    assert find_embedding_duplicates(table(spark, EMBEDDING_SCHEMA, [])).count() == 0
