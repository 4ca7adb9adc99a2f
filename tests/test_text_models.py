"""Tests for text features and the rating predictor, using NumPy references and accuracy on held-out reviews."""

import ast
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from platepick.plans.posts.ratings import (
    CLEAN_POSTS_OPTIONS,
    REFIT_WEIGHTS_OPTIONS,
    predict_post_ratings,
)
from platepick.sources.schemas import BUSINESS_USER_KEY
from tests.support import (
    assert_binomial_count,
    join_one_to_one,
    query_to_pandas,
    stop_words,
    true_ratings,
    add_token_columns,
)


def _majority_class_share(labels: pd.Series) -> float:
    return labels.value_counts(normalize=True).max()


def _assert_ratings_correlate_with_text(
    predictions: pd.DataFrame, tables: str, group_col: str, min_correlation: float
) -> None:
    ratings = true_ratings(tables)
    mean_rating_by_word = ratings.explode("words").groupby("words").rating.mean()
    baseline_ratings = (
        predictions.words.explode().map(mean_rating_by_word).groupby(level=0).mean()
    )
    assert set(predictions.rating) <= set(ratings.rating)
    assert predictions.groupby(group_col).rating.nunique().max() == 1
    assert predictions.rating.corr(baseline_ratings) > min_correlation


@pytest.mark.job("prepare_review_features")
def test_features_are_bucket_counts_times_idf(run, tables):
    joined = join_one_to_one(run.rows, true_ratings(tables), BUSINESS_USER_KEY)
    counts = np.stack(joined.counts)
    assert (joined.label == joined.rating).all()
    assert counts.shape[1] == 100
    assert (
        list(joined.token_count)
        == list(counts.sum(axis=1))
        == list(joined.tokens.map(len))
    )
    assert joined.counts.map(tuple).groupby(joined.tokens).nunique().max() == 1
    idf = np.log((len(joined) + 1) / ((counts > 0).sum(axis=0) + 1))
    assert np.allclose(np.stack(joined.features), counts * idf)
    assert_binomial_count((joined.split == "train").sum(), len(joined), 0.8)
    partition_dirs = {
        path.name
        for path in Path(run.output["features"].current().path).glob("split=*")
    }
    assert partition_dirs == {"split=train", "split=test"}


@pytest.mark.job("token_bucket_weights")
def test_bucket_weights_count_each_review_once(run, tables):
    token_stats = run.rows.set_index("token")
    reviews = true_ratings(tables).tokens
    assert token_stats.occurrences.to_dict() == Counter(
        token for review in reviews for token in review
    )
    assert token_stats.reviews.to_dict() == Counter(
        token for review in reviews for token in set(review)
    )
    bucket_by_token = token_stats.bucket.to_dict()
    doc_freq = Counter(
        bucket
        for review in reviews
        for bucket in {bucket_by_token[token] for token in review}
    )
    assert token_stats.bucket.between(0, 99).all()
    assert (token_stats.bucket_reviews == token_stats.bucket.map(doc_freq)).all()
    assert np.allclose(
        token_stats.bucket_idf,
        np.log((len(reviews) + 1) / (token_stats.bucket_reviews + 1)),
    )
    assert token_stats.bucket.value_counts().max() <= max(0.03 * len(token_stats), 5)


@pytest.mark.job("labeled_vectors_round_trip")
def test_labeled_vectors_round_trip_through_text(run, tables):
    joined = join_one_to_one(run.rows, true_ratings(tables), ["review_id"])
    for row in joined.itertuples():
        label, (size, indices, values) = ast.literal_eval(row.line)
        assert row.line == str(
            (float(row.rating), (100, sorted(set(indices)), values))
        ).replace(" ", "")
        assert (row.label, row.size) == (label, size)
        assert row.total == sum(values) == len(row.words)
    assert joined.groupby(["words", "label"]).line.nunique().max() == 1


@pytest.mark.job("stream_post_ratings")
def test_streamed_post_ratings_correlate_with_text(run, tables):
    posts = add_token_columns(
        query_to_pandas(tables, "FROM tagged_posts"), tables, "body"
    )
    _assert_ratings_correlate_with_text(
        join_one_to_one(run.rows, posts, ["post_id", "tag"]), tables, "words", 0.3
    )


@pytest.mark.job("predict_post_ratings")
def test_predicts_tagged_restaurant_ratings_from_raw_posts(run, tables):
    posts = add_token_columns(
        query_to_pandas(tables, "FROM tagged_posts JOIN tag_matches USING (tag)"),
        tables,
        "body",
    )
    stop_list = stop_words(tables)
    posts["pieces"] = [
        tuple(token for token in body.split(" ") if token.lower() not in stop_list)
        for body in posts.body
    ]
    _assert_ratings_correlate_with_text(
        join_one_to_one(run.rows, posts, ["post_id", "business_id"]),
        tables,
        "pieces",
        0.05,
    )
    untagged_posts = query_to_pandas(
        tables,
        "SELECT DISTINCT post_id FROM posts ANTI JOIN tagged_posts USING (post_id)",
    )
    join_one_to_one(
        run.output["untagged_posts"].read_table().toPandas(),
        untagged_posts,
        ["post_id"],
    )


@pytest.mark.job("post_cleaning_effect")
def test_cleaning_effect_compares_raw_and_cleaned_post_ratings(spark, run, tables):
    raw, cleaned = (
        predict_post_ratings(spark, tables, reading=options).toPandas()
        for options in (REFIT_WEIGHTS_OPTIONS, CLEAN_POSTS_OPTIONS)
    )
    pair_counts = (
        join_one_to_one(raw, cleaned, ["post_id"])
        .groupby(["rating", "rating_expected"])
        .size()
    )
    assert (
        run.rows.set_index(["raw_rating", "cleaned_rating"]).posts.to_dict()
        == pair_counts.to_dict()
    )


@pytest.mark.job("validate_post_ratings")
def test_validation_reports_accuracy_for_each_cleaning_and_idf_variant(run, tables):
    expected = query_to_pandas(
        tables,
        "SELECT post_id, cleaned, idf, user_id, business_id, rating AS label, body "
        "FROM tagged_posts JOIN tag_matches USING (tag) JOIN ratings USING (business_id, user_id), "
        "(VALUES (true), (false)) AS cleaning(cleaned), (VALUES ('saved'), ('refitted')) AS weights(idf)",
    )
    predictions = add_token_columns(
        join_one_to_one(run.rows, expected, list(expected.columns[:-1])), tables, "body"
    )
    assert set(predictions.predicted) <= set(true_ratings(tables).rating)
    for (cleaned, idf), variant in predictions.groupby(["cleaned", "idf"]):
        assert (
            variant.groupby("words" if cleaned else "body").predicted.nunique().max()
            == 1
        )
        reported_accuracy = run.output["post_rating_report"].notes[
            f"{'cleaned' if cleaned else 'raw'}_{idf}_accuracy"
        ]
        assert reported_accuracy == pytest.approx(
            (variant.label == variant.predicted).mean()
        )
        assert (
            not cleaned
            or len(predictions) < 2000
            or variant.label.corr(variant.predicted) > 0.2
        )
