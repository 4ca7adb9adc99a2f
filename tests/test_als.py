"""Tests for the shuffle volume and correctness of ALS training and evaluation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, explode

from platepick.models import taste
from platepick.models.taste import (
    Evaluation,
    TasteGrid,
    TasteSettings,
    TrainingSet,
    evaluate_grid,
)
from platepick.operators import als
from platepick.operators.als import CHUNK_ENTRIES, Chunking
from platepick.operators.ridge import solve_normal_equations, segmented_normal_sums
from platepick.sources.schemas import BUSINESS_USER_KEY
from platepick.sources.scratch import materialize
from tests.support import measuring, without_broadcasts


def test_fit_shuffles_each_vector_about_once_per_dependent_chunk(spark):
    rng = np.random.default_rng(1)
    settings = TasteSettings()
    ratings_df = pd.DataFrame(
        rng.integers(0, [1000, 4000], (20_000, 2)).astype(str),
        columns=BUSINESS_USER_KEY,
    )
    ratings_df["rating"] = rng.integers(1, 6, len(ratings_df))
    training_set = TrainingSet(spark.createDataFrame(ratings_df))
    routing_keys = [("row.number", "column.chunk"), ("column.number", "row.chunk")]
    num_copies = sum(
        training_set.entries.select(*key).distinct().count() for key in routing_keys
    )
    with measuring(spark) as metrics:
        training_set.fit(settings)
    assert (
        metrics["shuffled_bytes"]
        < 1.25 * settings.iterations * num_copies * settings.rank * 8
    )


def test_chunk_count_grows_only_when_chunks_are_full():
    assert Chunking(10_000_000).chunks == Chunking(100_000).chunks
    assert 10**9 / Chunking(10**9).chunks <= CHUNK_ENTRIES


def _make_ratings(spark, num_ratings: int, num_users: int, num_restaurants: int):
    return spark.range(num_ratings).selectExpr(
        f"string(pmod(xxhash64(id, 1), {num_restaurants})) AS business_id",
        f"string(pmod(xxhash64(id, 2), {num_users})) AS user_id",
        "int(pmod(xxhash64(id, 3), 5)) + 1 AS rating",
    )


def test_large_fit_does_not_shuffle_vectors_in_intermediate_steps(spark):
    training_set = TrainingSet(_make_ratings(spark, 200_000, 20_000, 4000))
    settings = TasteSettings(iterations=2)
    with measuring(spark) as metrics:
        training_set.fit(settings)
    assert metrics["shuffled_bytes"] < 6 * 24_000 * settings.rank * 8


def test_grouped_and_ungrouped_chunks_produce_identical_vectors(spark, monkeypatch):
    ratings_df = (
        _make_ratings(spark, 4000, 600, 300)
        .union(_make_ratings(spark, 700, 1, 300))
        .union(_make_ratings(spark, 700, 600, 1))
    )

    def fit_vectors() -> list:
        return sorted(
            TrainingSet(ratings_df, chunk_ratings=300)
            .fit(TasteSettings(iterations=1))
            .vectors.collect()
        )

    expected = fit_vectors()
    monkeypatch.setattr(als, "MIN_TEAM_ENTRIES", 0)
    assert Chunking(5400, 300).chunks > Chunking(5400, 300).team_size > 1
    assert fit_vectors() == expected


def test_grid_errors_match_model_prediction_errors(spark):
    splits = {"train": (1000, 600, 50), "validation": (2000, 700, 60)}
    train_df, validation_df = (
        _make_ratings(spark, *size).selectExpr("*", f"'{name}' AS split")
        for name, size in splits.items()
    )
    ratings_df = train_df.union(validation_df)
    (actual,) = evaluate_grid(ratings_df, TasteGrid(iterations=(1,)))
    expected = Evaluation.of(
        actual.model, actual.model.materialized().predict(ratings_df)
    )
    assert actual.rows == expected.rows and actual.errors == pytest.approx(
        expected.errors, abs=1e-12
    )


def test_grid_evaluates_all_ratings_of_user_spanning_multiple_chunks(spark):
    ratings_df = _make_ratings(spark, 1000, 300, 50).union(
        _make_ratings(spark, 3000, 1, 60)
    )
    ratings_df = ratings_df.selectExpr(
        "*", "if(pmod(xxhash64(*), 3) = 0, 'validation', 'train') AS split"
    )
    (actual,) = evaluate_grid(ratings_df, TasteGrid(iterations=(1,)))
    expected = Evaluation.of(
        actual.model, actual.model.materialized().predict(ratings_df)
    )
    assert actual.rows == expected.rows and actual.errors == pytest.approx(
        expected.errors, abs=1e-12
    )


def test_grid_counts_users_restaurants_and_splits_in_one_pass(spark):
    num_ratings = 20_000
    ratings_df = _make_ratings(spark, num_ratings, 60, 20).selectExpr(
        "*", "if(rating = 3, 'validation', 'train') AS split"
    )
    with measuring(spark) as metrics:
        evaluate_grid(ratings_df, TasteGrid(iterations=(1,)))
    assert metrics["read"] < 8 * num_ratings


def test_grid_counts_duplicate_ratings_and_rows_with_nulls(spark):
    incomplete_df = spark.sql(
        "VALUES ('1', NULL, 4, 'train'), (NULL, '1', 4, 'test'), ('1', '1', NULL, 'test'), ('1', '1', 2, NULL)"
    )
    ratings_df = (
        _make_ratings(spark, 300, 10, 5)
        .selectExpr("*", "'train' AS split")
        .union(incomplete_df)
        .union(incomplete_df)
    )
    (actual,) = evaluate_grid(ratings_df, TasteGrid(iterations=(1,)))
    expected = Evaluation.of(
        actual.model, actual.model.materialized().predict(ratings_df)
    )
    assert actual.rows == {"train": 302, "validation": 0, "test": 4, None: 2}
    assert actual.errors == pytest.approx(expected.errors, abs=1e-12)


def test_extra_grid_candidate_shuffles_each_rating_and_user_once(spark, monkeypatch):
    monkeypatch.setattr(als, "MIN_TEAM_ENTRIES", 0)
    num_ratings = 8000
    num_users = 2000
    shuffled_records = []
    ratings_df = materialize(
        _make_ratings(spark, num_ratings, num_users, 20).selectExpr(
            "*", "'train' AS split"
        )
    )
    for regularisations in [(0.1,), (0.1, 1.0)]:
        with measuring(spark) as metrics:
            evaluate_grid(
                ratings_df, TasteGrid(regularisations=regularisations, iterations=(1,))
            )
        shuffled_records.append(metrics["shuffled"])
    assert shuffled_records[1] - shuffled_records[0] < num_ratings + 1.5 * num_users


def test_large_fit_uses_available_cores_without_extra_replication():
    assert Chunking(8_000_000, cores=12).chunks == 12
    assert len(Chunking(8_000_000, cores=1000).teams) == 1
    assert Chunking(100_000, cores=12).chunks == Chunking(100_000).chunks


@pytest.mark.parametrize("size", [1, 2, 8])
def test_batched_ridge_solutions_match_individual_solutions(size):
    rng = np.random.default_rng(1)
    offsets = np.array([0, 1, 3, 10])
    penalty = 0.01
    features = rng.normal(2, 0.05, (500, size))
    targets = rng.normal(3, 1, 500)
    features[0] = 0
    expected = [
        np.linalg.solve(x.T @ x + penalty * len(x) * np.eye(size), x.T @ y)
        for x, y in zip(np.split(features, offsets[1:]), np.split(targets, offsets[1:]))
    ]
    actual = solve_normal_equations(
        segmented_normal_sums(features, targets, offsets), size, penalty
    )
    assert actual == pytest.approx(np.array(expected), abs=1e-10)


def test_ratings_are_shuffled_once_per_side_without_broadcast_joins(spark):
    with without_broadcasts(spark), measuring(spark) as metrics:
        TrainingSet(_make_ratings(spark, 20_000, 200, 50))
    assert metrics["shuffled"] < 2.5 * 20_000


def test_numeric_ids_are_unique_despite_hash_collisions(spark, monkeypatch):
    original_hash = taste._number
    monkeypatch.setattr(
        taste,
        "_number",
        lambda side, key, salt: original_hash(side, key, salt) % (2**62 if salt else 7),
    )
    training_set = TrainingSet(_make_ratings(spark, 2000, 30, 20))
    numeric_ids = (
        training_set.entries.select(explode(array("row.number", "column.number")))
        .distinct()
        .collect()
    )
    assert len(numeric_ids) == 50 and sorted(numeric_ids) == sorted(
        training_set.numbers.select("number").collect()
    )


def test_restoring_ids_does_not_shuffle_individual_vectors(spark):
    num_users = 3000
    settings = TasteSettings(iterations=1)
    training_set = TrainingSet(_make_ratings(spark, 30_000, num_users, 5))
    factors = training_set.learn(settings, materialize(training_set.opening(settings)))
    with without_broadcasts(spark), measuring(spark) as metrics:
        vectors_with_ids = training_set.named(*factors, settings).vectors.collect()
    assert metrics["shuffled"] < 1.5 * num_users
    assert sorted(row[:3] for row in vectors_with_ids) == sorted(
        row[:3] for row in training_set.numbers.collect()
    )


def test_held_out_ratings_are_shuffled_only_for_evaluation(spark):
    splits = {"train": (500, 60, 20), "validation": (30_000, 70, 25)}
    train_df, validation_df = (
        _make_ratings(spark, *size).selectExpr("*", f"'{name}' AS split")
        for name, size in splits.items()
    )
    cold_start_df = _make_ratings(spark, 50, 50, 20).selectExpr(
        "business_id", "'new ' || user_id", "rating", "'test'"
    )
    ratings_df = train_df.union(validation_df).union(cold_start_df)
    with without_broadcasts(spark), measuring(spark) as metrics:
        (actual,) = evaluate_grid(ratings_df, TasteGrid(iterations=(1,)))
    expected = Evaluation.of(
        actual.model, actual.model.materialized().predict(ratings_df)
    )
    assert actual.errors["test"] is None and actual.errors == pytest.approx(
        expected.errors, abs=1e-12
    )
    assert metrics["shuffled"] < 1.5 * 30_000


def test_initial_vectors_are_generated_per_chunk_and_not_shuffled(spark):
    num_users, settings = 3000, TasteSettings(rank=32)
    training_set = TrainingSet(
        spark.range(num_users).selectExpr(
            "'0' AS business_id", "string(id) AS user_id", "4 AS rating"
        )
    )
    with measuring(spark) as metrics:
        materialize(training_set.opening(settings))
    assert metrics["shuffled_bytes"] < num_users * settings.rank * 8 / 2
