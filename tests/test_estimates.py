"""Tests that approximate jobs match the exact results within their error bounds."""

import math

import numpy as np
import pytest

from tests.support import join_one_to_one, query_to_pandas


@pytest.mark.job("approx_city_audience")
def test_audience_is_within_five_percent(run, tables):
    exact_df = query_to_pandas(
        tables,
        "SELECT coalesce(city_key, 'ALL') AS city_key, count(DISTINCT business_id) AS restaurants, "
        "count(DISTINCT user_id) AS audience "
        "FROM (SELECT business_id, user_id FROM reviews UNION SELECT business_id, user_id FROM tips) "
        "JOIN restaurants USING (business_id) WHERE city_key IS NOT NULL GROUP BY ROLLUP (restaurants.city_key)",
    )
    joined_df = join_one_to_one(run.rows, exact_df, ["city_key", "restaurants"])
    assert (
        (joined_df.audience - joined_df.audience_expected).abs()
        <= (0.05 * joined_df.audience_expected).clip(lower=3)
    ).all()


@pytest.mark.job("approx_checkin_quantiles")
def test_quantiles_are_within_one_percentile(run, tables):
    exact_df = query_to_pandas(
        tables,
        "SELECT city_key, weekday, list(checkins) AS totals FROM day_checkins GROUP BY ALL",
    )
    for row in join_one_to_one(
        run.rows, exact_df, ["city_key", "weekday"]
    ).itertuples():
        assert row.restaurants == len(row.totals)
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = math.floor((quantile - 0.01) * row.restaurants)
            max_rank = math.ceil((quantile + 0.01) * row.restaurants)
            assert estimate in sorted(row.totals)[max(min_rank - 1, 0) : max_rank]


@pytest.mark.job("approx_frequent_words")
def test_finds_all_frequent_words(run, tables):
    exact_df = query_to_pandas(
        tables,
        "SELECT rating AS label, word, count(*) AS exact, sum(count(*)) OVER (PARTITION BY rating) AS total_words "
        "FROM review_words WHERE rating IS NOT NULL GROUP BY rating, word",
    )
    joined_df = exact_df.merge(run.rows, how="left", validate="one_to_one")
    is_reported = joined_df.occurrences.notna()
    frequency = joined_df.exact / joined_df.total_words
    assert is_reported.sum() == len(run.rows)
    assert (
        is_reported[frequency >= 0.005].all()
        and not is_reported[frequency < 0.004].any()
    )
    assert (
        (joined_df.occurrences - joined_df.exact).abs() <= 0.001 * joined_df.total_words
    )[is_reported].all()


@pytest.mark.job("approx_similar_restaurants_by_text")
def test_text_neighbours_have_exact_cosine_similarity_and_high_recall(run, tables):
    counts_df = query_to_pandas(
        tables, "SELECT business_id, word, count(*) AS n FROM review_words GROUP BY ALL"
    )
    counts_df = counts_df.pivot(index="business_id", columns="word", values="n").fillna(
        0
    )
    tfidf = counts_df.to_numpy() * np.log(
        (len(counts_df) + 1) / ((counts_df > 0).sum().to_numpy() + 1)
    )
    unit_vectors = tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True).clip(min=1e-30)
    similarities = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
    top_similarities = -np.sort(-similarities)[:, :5]

    actual_df = run.rows.sort_values(
        ["business_id", "similarity", "other_id"], ascending=[True, False, True]
    )
    query_idx, neighbour_idx = (
        counts_df.index.get_indexer(actual_df[id_col])
        for id_col in ("business_id", "other_id")
    )
    assert (
        np.allclose(actual_df.similarity, similarities[query_idx, neighbour_idx])
        and actual_df.similarity.min() >= 0.3
    )
    assert (
        actual_df["rank"] == actual_df.groupby("business_id").cumcount() + 1
    ).all() and actual_df["rank"].max() <= 5
    assert (
        actual_df.similarity >= top_similarities[query_idx, -1] - 1e-9
    ).sum() >= 0.9 * (top_similarities >= 0.3).sum()
