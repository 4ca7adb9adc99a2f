"""A quality classifier trained by positive-unlabelled (PU) learning on trusted documents and web text.

The unlabelled web sample contains both positives (high quality) and negatives. If a fraction ``prior`` is positive,
the negative-class loss is the loss on the sample minus ``prior`` times the loss on the positives. Training minimises
this unbiased risk while keeping its negative-class term non-negative (Kiryo, Niu, du Plessis and Sugiyama, 2017).
The class prior is estimated from the same rows.
"""

import math
import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8

from platepick.llm.batches import (
    Words,
    chunk_slices,
    matrix_to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    get_bytes_and_offsets,
)
from platepick.llm.descent import minimise_with_adam, sigmoid
from platepick.llm.sampling import bounded_sample, clean_labels, join_texts

TRAINING_ROWS = 20_000

_CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "#$%&*+<=>@[\\]^_`{|}~",
]
_LEARNING_RATE, _WEIGHT_DECAY = 0.05, 1e-3

# Significance level of the confidence bound used to choose the score threshold for prior estimation.
_PRIOR_RISK = 0.1


def _extract_chunk_features(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    n_words = np.diff(words.offsets)
    doc_idx = offsets_to_parent_indices(words.offsets)
    data, offsets = get_bytes_and_offsets(words.vocabulary)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()

    def contains_any(characters: str) -> np.ndarray:
        return (
            np.diff(
                lengths_to_offsets(
                    np.isin(data, list(characters.encode()), kind="table")
                )[offsets]
            )
            > 0
        )

    vocab_masks = [
        *map(contains_any, _CHARACTER_CLASSES),
        pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
        & (word_lengths > 2),
        ~pc.match_substring_regex(words.vocabulary, r"[\p{L}\p{N}]").to_numpy(
            zero_copy_only=False
        ),
        word_lengths <= 3,
        word_lengths > 20,
    ]
    counts = [words.sums(mask[words.ids]) for mask in vocab_masks]
    word_keys = doc_idx << 32 | words.ids
    counts += [
        words.sums(
            word_keys == np.concatenate([[-1] * lag, word_keys])[: len(word_keys)]
        )
        for lag in (1, 2)
    ]
    counts.append(words.sums(np.diff(np.sort(word_keys), prepend=-1) == 0))
    counts.append(
        np.minimum(pc.fill_null(pc.count_substring(texts, "\n"), 0).to_numpy(), n_words)
    )
    return np.column_stack(
        [np.log1p(n_words), *(count / np.maximum(n_words, 1) for count in counts)]
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature vector for each full text: log1p of its word count, then the fraction of words per category.

    The categories are words containing uppercase letters, digits, periods or commas, exclamation or question marks,
    or symbols; all-caps, non-alphanumeric, short and long words; words repeated at lag 1, lag 2 or any lag; and
    line breaks.
    """
    chunk_features = [
        _extract_chunk_features(texts[rows]) for rows in chunk_slices(texts)
    ]
    return (
        np.concatenate(chunk_features)
        if chunk_features
        else _extract_chunk_features(texts)
    )


def _minimise_with_weight_decay(
    gradient: Callable[[np.ndarray], np.ndarray], n_weights: int
) -> np.ndarray:
    """Run Adam with weight decay on all weights except the last, which is the intercept."""
    return minimise_with_adam(
        lambda weights: gradient(weights) + _WEIGHT_DECAY * np.append(weights[:-1], 0),
        n_weights,
        _LEARNING_RATE,
    )


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled sample by best-bin estimation (Garg et al., 2021).

    An auxiliary classifier is trained to separate positive from unlabelled rows. Assuming only positives score above
    a high enough threshold, the prior is the fraction of unlabelled rows above it divided by that of positive rows.
    """

    def gradient(weights: np.ndarray) -> np.ndarray:
        return sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled) - sigmoid(
            -positive @ weights
        ) @ positive / len(positive)

    weights = _minimise_with_weight_decay(gradient, positive.shape[1])
    sorted_scores = [np.sort(rows @ weights) for rows in (positive, unlabelled)]
    positive_tail, unlabelled_tail = (
        1 - np.searchsorted(scores, sorted_scores[0]) / len(scores)
        for scores in sorted_scores
    )
    error_bound = sum(
        math.sqrt(math.log(4 / _PRIOR_RISK) / (2 * len(rows)))
        for rows in (positive, unlabelled)
    )
    best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(min(unlabelled_tail[best_bin] / positive_tail[best_bin], 1.0))


def minimise_non_negative_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit linear weights with sigmoid loss, using gradient ascent on the negative-class risk when it is below zero."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_scores = sigmoid(positive @ weights)
        unlabelled_scores = sigmoid(unlabelled @ weights)
        positive_grad = (
            prior * (positive_scores * (1 - positive_scores)) @ positive / len(positive)
        )
        negative_grad = (
            unlabelled_scores * (1 - unlabelled_scores)
        ) @ unlabelled / len(unlabelled) - positive_grad
        negative_risk = unlabelled_scores.mean() - prior * positive_scores.mean()
        return negative_grad - positive_grad if negative_risk >= 0 else -negative_grad

    return _minimise_with_weight_decay(gradient, positive.shape[1])


class QualityModel(NamedTuple):
    """A linear model over ``extract_text_features``, with the estimated fraction of high-quality documents."""

    weights: np.ndarray
    intercept: float
    prior: float

    @classmethod
    def from_features(
        cls, positive: np.ndarray, unlabelled: np.ndarray
    ) -> "QualityModel":
        """Fit on positive and unlabelled features. If either is empty, the model scores every non-blank text 0.5."""
        if not len(positive) or not len(unlabelled):
            return cls(np.zeros(unlabelled.shape[1]), 0.0, math.nan)
        mean = unlabelled.mean(axis=0)
        std = np.maximum(unlabelled.std(axis=0), 0.05)
        positive, unlabelled = (
            np.column_stack([(rows - mean) / std, np.ones(len(rows))])
            for rows in (positive, unlabelled)
        )
        prior = estimate_prior(positive, unlabelled)
        *weights, intercept = minimise_non_negative_risk(positive, unlabelled, prior)
        return cls(weights / std, float(intercept - weights / std @ mean), prior)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return scores from 0 to 1, where higher is better. Texts with no words score 0."""
        return sigmoid((features * self.weights).sum(axis=1) + self.intercept) * (
            features[:, 0] > 0
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    seed: int = 0,
) -> QualityModel:
    """Train a model using documents whose ``quality`` label is 1 as positives and all of ``docs`` as unlabelled data.

    Each set is downsampled to at most ``training_rows`` ids. Other labels and null ids are ignored. If several texts
    share an id, only one is used.
    """
    positive = bounded_sample(
        clean_labels(labels, "quality").filter("label"), "doc_id", training_rows, seed
    )
    unlabelled = bounded_sample(
        docs.select("doc_id").dropna().distinct(), "doc_id", training_rows, seed + 1
    )
    sample = join_texts(
        positive.unionByName(unlabelled.withColumn("label", lit(False))), docs
    )
    features_udf = arrow_udf(
        lambda texts: matrix_to_list_array(extract_text_features(texts)),
        "array<double>",
    )
    rows = sample.select(
        "doc_id", "label", features_udf(make_valid_utf8("text")).alias("features")
    )
    rows = rows.toArrow().sort_by("doc_id")
    n_features = extract_text_features(pa.array([], pa.string())).shape[1]
    features = pc.list_flatten(rows["features"]).to_numpy().reshape(-1, n_features)
    is_positive = rows["label"].to_numpy()
    return QualityModel.from_features(features[is_positive], features[~is_positive])


def quality_score(text: Column, model: QualityModel) -> Column:
    """Return a column with the model's quality score for the full text."""
    return arrow_udf(
        lambda texts: pa.array(model.scores(extract_text_features(texts))), "double"
    )(make_valid_utf8(text))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or overwrite ``score`` with the quality of each row's full text, preserving duplicate rows.

    Only ``text`` is used. Null, empty and blank texts score 0. No shuffle is required.
    """
    return docs.withColumn("score", quality_score(col("text"), model))
