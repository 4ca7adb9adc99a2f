"""Word-level Naive Bayes without feature hashing.

The vocabulary grows with the data, so the model is stored as a table and is fitted and applied with joins.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrays_zip,
    col,
    element_at,
    inline,
    inline_outer,
    lit,
    log,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from platepick.functions.arrays import count_terms
from platepick.models.rating_predictor import SMOOTHING
from platepick.plans.text.features import labelled_words
from platepick.plans.text.vocabulary import idf
from platepick.sources.catalog import Catalog
from platepick.sources.datasets import Folder
from platepick.sources.scratch import materialize


@dataclass(frozen=True)
class _WordModel:
    """Fitted Naive Bayes parameters.

    ``words`` holds each word's ``idf``, plus ``weight_sum`` and ``log_likelihood`` arrays aligned with ``labels``.
    """

    ratings: int
    labels: list[int]
    log_priors: list[float]
    words: DataFrame


def _count_review_words(catalog: Catalog) -> DataFrame:
    row_id = monotonically_increasing_id()
    word_counts = count_terms("tokens", "word")
    return materialize(
        labelled_words(catalog).select(
            row_id.alias("review"), "label", word_counts.alias("words")
        )
    )


def _fit(reviews: DataFrame, smoothing: float) -> _WordModel:
    # Labels are integer stars, so the counts are safe to collect. On empty input, a dummy label keeps the arrays typed.
    label_counts = dict(sorted(reviews.groupBy("label").count().collect())) or {0: 0}
    num_ratings = sum(label_counts.values())
    idf_weight = idf(num_ratings, F.count("*"))
    weight_sums = [
        idf_weight * F.sum(when(col("label") == label, col("occurrences")).otherwise(0))
        for label in label_counts
    ]
    by_word = reviews.select("label", inline("words")).groupBy("word")
    word_stats = materialize(
        by_word.agg(idf_weight.alias("idf"), array(*weight_sums).alias("weight_sum"))
    )

    smoothed = [col("weight_sum")[i] + smoothing for i in range(len(label_counts))]
    totals = word_stats.agg(*map(F.sum, smoothed)).first()
    log_likelihoods = array(
        *[log(weight / lit(total)) for weight, total in zip(smoothed, totals)]
    )
    log_priors = [
        math.log((count + smoothing) / (num_ratings + smoothing * len(label_counts)))
        for count in label_counts.values()
    ]
    return _WordModel(
        num_ratings,
        list(label_counts),
        log_priors,
        word_stats.withColumn("log_likelihood", log_likelihoods),
    )


def word_bayes_model(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Fit the word-level rating predictor and write it as an interpretable table with one row per label and word."""
    model = _fit(_count_review_words(Catalog(spark, tables)), smoothing)
    label_params = arrays_zip(
        lit(model.labels).alias("label"),
        "weight_sum",
        lit(model.log_priors).alias("log_prior"),
        "log_likelihood",
    )
    model_table = model.words.select("word", inline(label_params))
    columns = ["label", "word", "weight_sum", "log_prior", "log_likelihood"]
    return Folder(spark, output)["word_bayes_model"].write_table(
        model_table.select(*columns)
    )


def word_bayes_confusion(
    spark: SparkSession, tables: str, smoothing: float = SMOOTHING
) -> DataFrame:
    """Compute the confusion matrix of the word-level predictor on its training data."""
    reviews = _count_review_words(Catalog(spark, tables))
    model = _fit(reviews, smoothing)

    def score_label(label_index: int) -> Column:
        log_likelihood = F.sum(
            col("occurrences") * col("idf") * col("log_likelihood")[label_index]
        )
        return zeroifnull(log_likelihood) + model.log_priors[label_index]

    scored = (
        reviews.select("review", "label", inline_outer("words"))
        .join(model.words, "word", "left")
        .groupBy("review", "label")
        .agg(array(*map(score_label, range(len(model.labels)))).alias("scores"))
    )
    predicted = element_at(
        lit(model.labels), array_position("scores", array_max("scores")).cast("int")
    )
    confusion_matrix = scored.groupBy("label", predicted.alias("predicted")).agg(
        F.count("*").alias("reviews")
    )
    return confusion_matrix.withColumn("share", col("reviews") / model.ratings)
