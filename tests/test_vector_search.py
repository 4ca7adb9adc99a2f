"""Tests that compare vector search results with brute-force pairwise scoring."""

import numpy as np
import pytest

from platepick.operators import neighbours, sparse_neighbours
from platepick.operators.co_rating import most_similar_items
from platepick.operators.dot_products import count_higher_ranked, top_k_dot_products
from platepick.operators.neighbours import approx_top_k_dot_products, cosine_neighbours
from platepick.operators.sparse_neighbours import sparse_cosine_neighbours
from tests.support import (
    assert_rows_equal,
    measuring,
    collect_sorted_tuples,
    create_dataframe,
)

VECTOR_SCHEMA = "id string, vector array<double>"


def _name(number: int) -> str:
    return f"{number:05d}"


def _make_integer_vectors(seed: int, num_vectors: int) -> np.ndarray:
    """Generate vectors of small integers so that many scores tie. The first vector is zero."""
    vectors = (
        np.random.default_rng(seed).integers(-2, 4, (num_vectors, 3)).astype(float)
    )
    vectors[0] = 0
    return vectors


@pytest.mark.parametrize("band_items", [20, 10_000])
def test_top_k_respects_scopes_and_excluded_pairs(spark, band_items):
    queries = _make_integer_vectors(1, 300)
    items = _make_integer_vectors(2, 700)
    scores = queries @ items.T
    excluded = {
        (query, item) for query in range(0, 300, 9) for item in range(query, 700, 5)
    }
    excluded |= {(3, item) for item in range(4, 700)}
    expected = []
    for query in range(len(queries)):
        candidates = [
            item
            for item in range(query % 2, len(items), 2)
            if (query, item) not in excluded
        ]
        top_items = sorted(
            candidates, key=lambda item: (-scores[query, item], -(item % 3), item)
        )[:5]
        expected += [
            (_name(query), rank, _name(item), scores[query, item])
            for rank, item in enumerate(top_items, 1)
        ]

    def make_scoped_df(vectors: np.ndarray):
        rows = [(_name(i), vector, i % 2, i % 3) for i, vector in enumerate(vectors)]
        return create_dataframe(spark, f"{VECTOR_SCHEMA}, half int, priority int", rows)

    excluded_df = create_dataframe(
        spark,
        "query_id string, item_id string",
        [map(_name, pair) for pair in excluded],
    )
    assert_rows_equal(
        top_k_dot_products(
            make_scoped_df(queries),
            make_scoped_df(items),
            5,
            ["half"],
            excluded_df,
            band_items,
        ),
        expected,
    )


@pytest.mark.parametrize("band_items", [20, 10_000])
def test_count_higher_ranked_is_exact_up_to_limit(spark, band_items):
    queries = _make_integer_vectors(3, 300)
    items = _make_integer_vectors(4, 600)
    limit = 250
    scores = queries @ items.T
    query_rows = [
        (_name(i), vector, _name(i), scores[i, i], limit)
        for i, vector in enumerate(queries)
    ]
    counts_df = count_higher_ranked(
        create_dataframe(
            spark,
            f"{VECTOR_SCHEMA}, target_id string, floor double, enough bigint",
            query_rows,
        ),
        create_dataframe(
            spark, VECTOR_SCHEMA, [(_name(i), vector) for i, vector in enumerate(items)]
        ),
        band_items,
    )
    expected_counts = [
        (row > row[i]).sum() + (row[:i] == row[i]).sum() for i, row in enumerate(scores)
    ]
    assert [min(count, limit) for _, count in sorted(counts_df.collect())] == list(
        np.minimum(expected_counts, limit)
    )


def test_cosine_neighbours_has_high_recall_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(5).normal(size=(4500, 8))
    vectors[0], vectors[3000:] = 0, vectors[1]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(
        min=1e-30
    )
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    vectors_df = create_dataframe(
        spark, VECTOR_SCHEMA, [(_name(i), vector) for i, vector in enumerate(vectors)]
    )
    result = (
        cosine_neighbours(vectors_df, 10)
        .toPandas()
        .astype({"query_id": int, "item_id": int})
    )
    assert (
        len(result.drop_duplicates(["query_id", "item_id"]))
        == len(result)
        == 10 * len(vectors)
    )
    assert np.allclose(result.score, cosines[result.query_id, result.item_id])
    assert (
        result.score >= np.sort(cosines)[result.query_id, -10] - 1e-9
    ).mean() >= 0.95


@pytest.mark.parametrize("count", [7, 9000])
def test_approx_top_k_has_high_recall_at_any_tree_depth(spark, count):
    rng = np.random.default_rng(8)
    queries, items = (
        rng.normal(size=(num_rows, 8)) + [3, 0, 0, 0, 0, 0, 0, 0]
        for num_rows in (500, count)
    )
    scores, k = queries @ items.T, min(count, 10)
    input_dfs = [
        create_dataframe(
            spark,
            VECTOR_SCHEMA,
            [(_name(i), vector) for i, vector in enumerate(vectors)],
        )
        for vectors in (queries, items)
    ]
    result = (
        approx_top_k_dot_products(*input_dfs, 10)
        .toPandas()
        .astype({"query_id": int, "item_id": int})
    )
    assert (
        len(result.drop_duplicates(["query_id", "item_id"]))
        == len(result)
        == k * len(queries)
    )
    assert np.allclose(result.score, scores[result.query_id, result.item_id])
    assert (result.score >= np.sort(scores)[result.query_id, -k] - 1e-9).mean() >= 0.95


def _make_dense_vector_df(spark, vectors: np.ndarray):
    return create_dataframe(
        spark, VECTOR_SCHEMA, [(_name(i), vector) for i, vector in enumerate(vectors)]
    )


def test_query_is_not_shuffled_once_per_probed_cell(spark):
    rng = np.random.default_rng(13)
    queries_df, items_df = (
        _make_dense_vector_df(spark, rng.normal(size=(num_rows, 8)))
        for num_rows in (5000, 1000)
    )
    with measuring(spark) as metrics:
        assert (
            len(approx_top_k_dot_products(queries_df, items_df, 10).toArrow())
            == 10 * 5000
        )
    assert metrics["shuffled"] < 4 * 5000


def test_approx_top_k_is_independent_of_region_size(spark, monkeypatch):
    queries_df, items_df = (
        _make_dense_vector_df(spark, _make_integer_vectors(seed, num_rows))
        for seed, num_rows in [(14, 200), (15, 900)]
    )
    monkeypatch.setattr(neighbours, "FAN_OUT", 4)
    monkeypatch.setattr(neighbours, "_TOP_CELL", 50)
    single_region_rows = collect_sorted_tuples(
        approx_top_k_dot_products(queries_df, items_df, 5, probes=6)
    )
    assert len(single_region_rows) == 5 * 200
    monkeypatch.setattr(neighbours, "REGION_ITEMS", 100)
    assert_rows_equal(
        approx_top_k_dot_products(queries_df, items_df, 5, probes=6), single_region_rows
    )


def _make_sparse_vector_df(spark, weights: np.ndarray):
    entries = [
        (_name(row), str(term), weights[row, term])
        for row, term in zip(*np.nonzero(weights))
    ]
    return create_dataframe(spark, "id string, term string, weight double", entries)


def test_sparse_search_matches_high_dimensional_vectors_with_uniform_weights(spark):
    weights = np.ones((3, 20_000))
    weights[2, 5000:] = 0
    result_df = sparse_cosine_neighbours(_make_sparse_vector_df(spark, weights), 1, 0.9)
    assert_rows_equal(
        result_df, [(_name(0), _name(1), 1, 1.0), (_name(1), _name(0), 1, 1.0)]
    )


def test_splitting_frequent_term_cells_keeps_high_recall(spark):
    rng = np.random.default_rng(9)
    weights = rng.random((900, 60)) ** 2 * (rng.random((900, 60)) < 0.1)
    weights[np.arange(900), np.arange(900) % 2] = 0.5 + rng.random(900)
    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - np.eye(900)
    result = sparse_cosine_neighbours(
        _make_sparse_vector_df(spark, weights), 5, 0.3, champions=60
    )
    result = result.toPandas().astype({"id": int, "other_id": int})
    assert np.allclose(result.similarity, cosines[result.id, result.other_id])
    assert (
        result.similarity >= np.sort(cosines)[result.id, -5] - 1e-9
    ).sum() >= 0.95 * 5 * 900


def test_sparse_search_returns_exact_cosines_despite_truncated_signatures(spark):
    rng = np.random.default_rng(6)
    weights = rng.random((80, 200)) * (
        rng.random((80, 200)) < np.linspace(0.02, 0.4, 80)[:, None]
    )
    weights[np.arange(80), np.arange(80) % 20] = 12
    weights[0] = 0
    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True).clip(
        min=1e-30
    )
    cosines = unit_vectors @ unit_vectors.T - np.eye(80)
    entries = [
        (_name(row), str(term), weight)
        for (row, term), weight in np.ndenumerate(weights)
    ]
    vectors_df = create_dataframe(
        spark, "id string, term string, weight double", entries
    )
    expected = [
        (_name(row), _name(neighbour), rank, cosines[row, neighbour])
        for row in range(80)
        for rank, neighbour in enumerate(np.argsort(-cosines[row])[:5], 1)
        if cosines[row, neighbour] >= 0.5
    ]
    assert_rows_equal(sparse_cosine_neighbours(vectors_df, 5, 0.5), expected)


def test_sparse_search_has_full_recall_with_many_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(sparse_neighbours, "_TILE_ROWS", 200)
    rng = np.random.default_rng(11)
    weights = rng.random((450, 300)) * (rng.random((450, 300)) < 0.05)
    # Near-duplicates share their high-weight terms and differ in low-weight ones. The first eight are identical.
    weights[:150, :40] = 2 + 0.1 * rng.random((150, 40))
    weights[:8] = weights[0]
    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    cosines = (unit_vectors @ unit_vectors.T - np.eye(450)).round(12)
    expected = [
        (_name(row), _name(neighbour), rank, cosines[row, neighbour])
        for row in range(450)
        for rank, neighbour in enumerate(
            np.argsort(-cosines[row], kind="stable")[:5], 1
        )
        if cosines[row, neighbour] >= 0.3
    ]
    assert_rows_equal(
        sparse_cosine_neighbours(
            _make_sparse_vector_df(spark, weights), 5, 0.3, champions=60
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("busy_users", "lowest_rating", "k"), [(1, 0, 1000), (3, 0, 2), (3, -1, 2)]
)
def test_co_rating_is_exact_with_users_who_rate_every_item(
    spark, busy_users, lowest_rating, k
):
    rng = np.random.default_rng(7)
    rated_mask = rng.random((400, 200)) < np.linspace(0.002, 0.03, 200)
    rated_mask[:, :busy_users] = rated_mask[0, :] = True
    rated_mask[::9, 1] = False
    stars = rng.integers(lowest_rating, 3, rated_mask.shape) * rated_mask
    stars[1] = 0
    co_rating_counts = rated_mask.astype(int) @ rated_mask.T
    norms = np.linalg.norm(stars, axis=1)
    cosines = stars @ stars.T / np.outer(norms, norms).clip(min=1e-30)
    expected = []
    for i in np.flatnonzero(norms):
        candidates = [
            j for j in np.flatnonzero((co_rating_counts[i] > 1) & (norms > 0)) if j != i
        ]
        top_items = sorted(candidates, key=lambda j: -round(cosines[i, j], 9))[:k]
        expected += [
            (
                _name(i),
                rank,
                _name(neighbour),
                int(co_rating_counts[i, neighbour]),
                cosines[i, neighbour],
            )
            for rank, neighbour in enumerate(top_items, 1)
        ]
    ratings = [
        (_name(item), _name(user), stars[item, user])
        for item, user in zip(*np.nonzero(rated_mask))
    ]
    assert_rows_equal(
        most_similar_items(
            create_dataframe(
                spark, "item_id string, user_id string, rating int", ratings
            ),
            k,
        ),
        expected,
    )


def _make_random_vector_df(spark, num_vectors: int, scopes: int = 1):
    vector_expr = f"transform(sequence(1, 4), nth -> xxhash64(id, nth, {num_vectors}) / 9e18) AS vector"
    return spark.range(num_vectors).selectExpr(
        "string(id) AS id", vector_expr, f"id % {scopes} AS place"
    )


def test_many_items_in_small_scopes_are_shuffled_once(spark):
    queries_df = _make_random_vector_df(spark, 200, scopes=10)
    items_df = _make_random_vector_df(spark, 40_000, scopes=10)
    with measuring(spark) as metrics:
        assert (
            len(top_k_dot_products(queries_df, items_df, 5, ["place"]).toArrow())
            == 5 * 200
        )
    assert metrics["shuffled"] < 1.1 * 40_000


def test_excluding_pairs_does_not_shuffle_extra_candidates(spark):
    queries_df = _make_random_vector_df(spark, 600)
    items_df = _make_random_vector_df(spark, 300)
    excluded_df = spark.range(600 * 100).selectExpr(
        "string(id DIV 100) AS query_id", "string(id % 300) AS item_id"
    )
    with measuring(spark) as metrics:
        result = (
            top_k_dot_products(queries_df, items_df, 5, excluded=excluded_df)
            .toPandas()
            .astype({"query_id": int, "item_id": int})
        )
    assert (
        len(result) == 5 * 600
        and not (result.query_id % 3 == result.item_id // 100).any()
    )
    assert metrics["shuffled"] < 10 * 600
