"""Tests for the Jaccard join, using a brute-force all-pairs comparison as the reference."""

import random

import numpy as np
import pytest

from platepick.errors import InvalidArgumentError
from platepick.llm.jaccard_join import (
    Banding,
    drop_near_duplicates,
    jaccard_join,
    intersection_sizes,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    reference_components,
    sorted_rows,
    edge_case_documents,
    make_prose,
    text_similarity_matrix,
    table,
    with_conflicting_columns,
)
from tests.support import measuring


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def corpus() -> list[tuple]:
    words = make_prose(1, 2000).split()
    texts = [apply_random_edits(make_prose(2, 200), n % 5, n) for n in range(150)]
    texts += [" ".join(words[start : start + 200]) for start in range(0, 300, 15)]
    texts += [f"{make_prose(3, 80)} {make_prose(100 + n, 40)}" for n in range(60)]
    texts += [
        make_prose(4, 104),
        make_prose(4, 84),
        make_prose(5, 104),
        make_prose(5, 83),
        "Ka  mi",
        "ka mi\n",
        "ka mi su",
    ]
    ids = random.Random(0).sample(range(-100, 5000), len(texts))
    duplicate_rows = [
        (None, make_prose(2, 200), "web"),
        (8000, apply_random_edits(make_prose(900, 40_000), 300, 0), None),
    ]
    return (
        [(doc_id, text, "web") for doc_id, text in zip(ids, texts)]
        + duplicate_rows
        + edge_case_documents()
    )


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    ids, texts, _ = zip(*corpus())
    return reference_components(ids, text_similarity_matrix(texts))


def canonical_rows(expected: list[tuple]) -> set[tuple]:
    return {
        row
        for row, (doc_id, class_id, _) in zip(corpus(), expected)
        if doc_id == class_id
    }


def test_links_and_classes_match_brute_force_when_groups_span_many_tiles(
    spark, expected
):
    docs = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, corpus()), "id", "node", "digest", "size", "kept"
    )
    actual = jaccard_join(docs, block_documents=16).collect()
    assert sorted_rows(row[:3] for row in actual) == sorted_rows(expected)
    assert sorted_rows(row[:1] for row in actual if row.kept) == sorted_rows(
        row[:1] for row in canonical_rows(expected)
    )


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark, expected):
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, corpus()), "kept")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(row[:3] for row in deduplicated_df.collect()) == sorted_rows(
        canonical_rows(expected)
    )


def test_counts_links_in_large_cluster_without_shuffling_all_pairs(spark):
    rows = [
        (n, apply_random_edits(make_prose(2, 150), 1, n), "web") for n in range(3000)
    ]
    rows += [
        (-1, f"{make_prose(2, 150)} {make_prose(3, 18)}", "web"),
        (-2, make_prose(2, 100), "web"),
    ]
    with measuring(spark) as metrics:
        counts_df = (
            jaccard_join(table(spark, DOCUMENT_SCHEMA, rows), block_documents=8)
            .groupBy("class_id", "n_links")
            .count()
        )
        assert sorted_rows(counts_df.collect()) == [(-1, 3000, 3001), (-2, 0, 1)]
    # Tiling all pairs of even one group would shuffle 3000 * 3000 / 8 rows.
    assert metrics["shuffled"] < 400_000


def test_empty_input(spark):
    assert drop_near_duplicates(table(spark, DOCUMENT_SCHEMA, [])).count() == 0


def test_intersection_sizes_with_rare_and_common_values():
    rng = np.random.default_rng(0)
    sets = [
        np.union1d(rng.integers(5000, size=3000), rng.integers(10**5, size=3000))
        for _ in range(30)
    ]
    counts = intersection_sizes(sets)
    assert all(
        counts[a, b] == len(np.intersect1d(sets[a], sets[b]))
        for b in range(30)
        for a in range(b)
    )


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert Banding.for_recall(0.8, 0.999) == (18, 5)
    assert (
        Banding(17, 5).recall(0.8) < 0.999 and Banding(128 // 6, 6).recall(0.8) < 0.999
    )
    with pytest.raises(InvalidArgumentError):
        Banding.for_recall(0.01, 0.999)
