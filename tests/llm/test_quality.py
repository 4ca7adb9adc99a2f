"""Tests for positive-unlabelled learning on mixtures with a known class prior. The junk texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from platepick.llm.quality import (
    QualityModel,
    fit_quality,
    minimise_non_negative_risk,
    score_quality,
    extract_text_features,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_junk_text,
    edge_case_documents,
    make_prose,
    table,
    with_conflicting_columns,
    words_of,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_recovers_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(8000) < prior
    positive = rng.normal(10, 1, (3000, 3))
    unlabelled = rng.normal(10, 1, (8000, 3)) + 2.5 * ~is_positive[:, None]
    model = QualityModel.from_features(positive, unlabelled[:5000])
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert (
        (model.scores(unlabelled[5000:]) >= 0.5) == is_positive[5000:]
    ).mean() > 0.97


def test_negative_class_risk_stays_near_zero_when_model_can_overfit():
    positive, unlabelled = np.random.default_rng(0).normal(size=(2, 40, 300))
    weights = minimise_non_negative_risk(positive, unlabelled, prior=0.5)
    positive_scores, unlabelled_scores = (
        1 / (1 + np.exp(-features @ weights)) for features in (positive, unlabelled)
    )
    # Without the non-negative risk correction this falls to -0.5.
    assert unlabelled_scores.mean() - 0.5 * positive_scores.mean() > -0.1


def test_text_features_are_independent_of_batching():
    texts = ["ka ka", "ka", None, "", "KAMI!! | 42", make_prose(1, 50)]
    unbatched = np.concatenate(
        [extract_text_features(pa.array([text], pa.string())) for text in texts]
    )
    assert np.array_equal(extract_text_features(pa.array(texts)), unbatched)


def test_classifies_unlabelled_documents(spark):
    rows = [
        (n, make_junk_text(n) if n % 5 == 0 else make_prose(n, 40 + n % 200), "web")
        for n in range(1000)
    ]
    labels = [(n, 1) for n in range(400) if n % 5] + [
        (None, 1),
        (1, 1),
        (2, None),
        (77_777, 1),
        (9000, 1),
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows + edge_case_documents()),
        "score",
        "label",
        "quality",
    )
    model = fit_quality(docs, table(spark, LABELS_SCHEMA, labels), training_rows=800)
    assert model.prior == pytest.approx(0.8, abs=0.07)
    scored = score_quality(docs, model).collect()
    assert len(scored) == len(rows + edge_case_documents())
    assert all(row.score == 0 for row in scored if not words_of(row.text))
    accepted_ids = {row.doc_id for row in scored if row.score >= 0.3}
    assert (
        accepted_ids & set(range(400, 1000)) == {n for n in range(400, 1000) if n % 5}
        and 9003 in accepted_ids
    )


@pytest.mark.parametrize(
    ("rows", "scores"), [([], []), ([(1, "kami", None), (2, None, None)], [0.0, 0.5])]
)
def test_returns_default_scores_without_positive_labels(spark, rows, scores):
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    model = fit_quality(docs, table(spark, LABELS_SCHEMA, [(1, 0)]))
    assert sorted(row.score for row in score_quality(docs, model).collect()) == scores
