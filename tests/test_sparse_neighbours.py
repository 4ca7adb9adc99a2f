"""Tests for nearest-neighbour search over sparse vectors that span many blocks."""

import numpy as np

from platepick.operators import sparse_neighbours
from tests.support import assert_rows_equal, measuring, create_dataframe


def test_shuffle_size_does_not_scale_with_block_count(spark, monkeypatch):
    rng = np.random.default_rng(12)
    weights = rng.random((600, 4000)) * (
        rng.random((600, 4000)) < np.repeat([0.5, 0.004], [60, 3940])
    )
    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - np.eye(600)
    expected = [
        (f"{row:03d}", f"{neighbour:03d}", rank, cosines[row, neighbour])
        for row in range(600)
        for rank, neighbour in enumerate(np.argsort(-cosines[row])[:5], 1)
        if cosines[row, neighbour] >= 0.3
    ]
    entries = [
        (f"{row:03d}", str(term), weights[row, term])
        for row, term in zip(*np.nonzero(weights))
    ]
    vectors_df = create_dataframe(
        spark, "id string, term string, weight double", entries
    )
    shuffled_bytes = []
    for tile_rows in (600, 60):
        monkeypatch.setattr(sparse_neighbours, "_TILE_ROWS", tile_rows)
        with measuring(spark) as metrics:
            assert_rows_equal(
                sparse_neighbours.sparse_cosine_neighbours(vectors_df, 5, 0.3), expected
            )
        shuffled_bytes.append(metrics["shuffled_bytes"])
    assert shuffled_bytes[1] < 1.25 * shuffled_bytes[0]
