"""Star rating prediction from text, using multinomial naive Bayes on the TF-IDF of hashed tokens.

The pipeline transforms ``tokens`` into ``counts`` per hash bucket, then into IDF-weighted ``features``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import IDF, HashingTF, IDFModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, array_repeat, col, lit

from platepick.errors import InsufficientDataError
from platepick.session import map_concurrently
from platepick.sources.datasets import Dataset
from platepick.sources.scratch import materialize

BUCKETS = 100
SMOOTHING = 100


def hash_term_frequencies(df: DataFrame, n_buckets: int = BUCKETS) -> DataFrame:
    """Add ``counts``, a sparse vector with the number of ``tokens`` in each hash bucket."""
    return HashingTF(
        inputCol="tokens", outputCol="counts", numFeatures=n_buckets
    ).transform(df)


def fit_idf(counts_df: DataFrame, n_buckets: int = BUCKETS) -> IDFModel:
    """Fit the IDF weight of each bucket: ln((row count + 1) / (document frequency + 1))."""
    if counts_df.isEmpty():
        # Spark cannot fit IDF on an empty DataFrame. A single all-ones row gives the equivalent all-zero weights.
        ones_vector = array_to_vector(array_repeat(lit(1.0), n_buckets))
        counts_df = counts_df.sparkSession.range(1).select(ones_vector.alias("counts"))
    return IDF(inputCol="counts", outputCol="features").fit(counts_df)


@dataclass(frozen=True)
class RatingPredictor:
    """A trained rating classifier, with the IDF weights and stop words used in training."""

    bayes: NaiveBayesModel
    labels: list[int]
    weights: IDFModel
    stop_words: list[str]

    @classmethod
    def fit_features(
        cls,
        df: DataFrame,
        idf_model: IDFModel,
        stop_words: Sequence[str],
        smoothing: float = SMOOTHING,
    ) -> "RatingPredictor":
        """Fit the classifier on ``label`` and the ``features`` produced by ``idf_model``."""
        # Labels are integer star ratings, so there are few to collect. Spark requires zero-based class indices.
        labels = sorted(row.label for row in df.select("label").distinct().collect())
        if not labels:
            raise InsufficientDataError(
                "there are no training rows for the rating predictor"
            )
        indexed_df = df.select(
            (array_position(lit(labels), col("label")) - 1).alias("class"), "features"
        )
        estimator = NaiveBayes(
            labelCol="class",
            smoothing=float(smoothing),
            probabilityCol="",
            rawPredictionCol="",
        )
        return cls(estimator.fit(indexed_df), labels, idf_model, list(stop_words))

    @classmethod
    def fit_tokens(cls, df: DataFrame, stop_words: Sequence[str]) -> "RatingPredictor":
        """Fit both the IDF model and the classifier on ``label`` and ``tokens``."""
        return cls.fit_counts(
            materialize(hash_term_frequencies(df).select("label", "counts")), stop_words
        )

    @classmethod
    def fit_counts(
        cls, counts_df: DataFrame, stop_words: Sequence[str]
    ) -> "RatingPredictor":
        """Fit both the IDF model and the classifier on ``label`` and ``counts``. Scans the input several times."""
        idf_model = fit_idf(counts_df)
        return cls.fit_features(idf_model.transform(counts_df), idf_model, stop_words)

    @property
    def buckets(self) -> int:
        """The number of feature hashing buckets."""
        return self.bayes.numFeatures

    @property
    def smoothing(self) -> float:
        """The additive (Laplace) smoothing pseudocount for each bucket and label."""
        return self.bayes.getSmoothing()

    def predict_features(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column computed from ``features``. Its value is always one of the training labels."""
        predicted_label = lit(self.labels)[col("prediction").cast("int")]
        return self.bayes.transform(df).select(
            *df.columns, predicted_label.alias("predicted")
        )

    def rate(self, df: DataFrame, refit_weights: bool = False) -> DataFrame:
        """Replace ``tokens`` with the predicted ``rating``.

        If ``refit_weights`` is set, the IDF weights are refitted on ``df`` instead of reused from training, so
        each row's prediction depends on the other rows.
        """
        counts_df = hash_term_frequencies(df, self.buckets)
        idf_model = fit_idf(counts_df, self.buckets) if refit_weights else self.weights
        predictions = self.predict_features(idf_model.transform(counts_df))
        return predictions.drop("tokens", "counts", "features").withColumnRenamed(
            "predicted", "rating"
        )

    def save(self, dataset: Dataset) -> None:
        """Publish the classifier, IDF model, labels and stop words to ``dataset``."""
        with dataset.publish(labels=self.labels, stop_words=self.stop_words) as staged:
            models_by_path = {
                f"{staged.path}/bayes": self.bayes,
                f"{staged.path}/weights": self.weights,
            }
            map_concurrently(
                dataset.spark,
                lambda path: models_by_path[path].save(path),
                models_by_path,
            )

    @classmethod
    def load(cls, dataset: Dataset) -> "RatingPredictor":
        """Load the most recently saved predictor."""
        version = dataset.current()
        model_types = {
            f"{version.path}/bayes": NaiveBayesModel,
            f"{version.path}/weights": IDFModel,
        }
        classifier, idf_model = map_concurrently(
            dataset.spark, lambda path: model_types[path].load(path), model_types
        )
        return cls(
            classifier, version.notes["labels"], idf_model, version.notes["stop_words"]
        )
