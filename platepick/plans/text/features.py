"""Feature extraction that turns rated reviews into labelled training vectors for the rating predictor."""

from pyspark.ml.feature import IDFModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    explode,
    inline,
    lit,
    size,
    unwrap_udt,
)

from platepick.functions.arrays import count_terms
from platepick.functions.splits import TRAIN_TEST, hash_split
from platepick.functions.stars import polarity
from platepick.functions.text import tokens
from platepick.models.rating_predictor import hash_term_frequencies, fit_idf
from platepick.plans.loading.extracts import RESTAURANT_REVIEWS
from platepick.plans.text.vocabulary import idf, review_words
from platepick.session import run_concurrently
from platepick.sources.catalog import Catalog
from platepick.sources.datasets import Folder
from platepick.sources.labeled_vectors import (
    read_labeled_vectors,
    write_labeled_vectors,
)
from platepick.sources.schemas import BUSINESS_USER_KEY
from platepick.sources.scratch import materialize

TOKENISED_REVIEWS = "tokenised_reviews"
BUCKET_WEIGHTS = "bucket_weights"
FEATURES = "features"


def labelled_tokens(catalog: Catalog) -> DataFrame:
    """Return each rating's key, its ``label`` and the ``tokens`` of its cleaned text, including empty tokens."""
    review_tokens = tokens(col("text"), catalog.stop_words)
    return catalog.ratings().select(
        *BUSINESS_USER_KEY, col("rating").alias("label"), review_tokens.alias("tokens")
    )


def labelled_term_counts(catalog: Catalog) -> DataFrame:
    """Materialize each rating's key, ``label`` and hashed term ``counts`` for both the predictor and the taste model."""
    labelled = labelled_tokens(catalog.with_extract(catalog.reviews_with_texts()))
    return materialize(hash_term_frequencies(labelled).drop("tokens"))


def labelled_words(catalog: Catalog) -> DataFrame:
    """Return the same columns as ``labelled_tokens``, keeping only words in ``tokens``."""
    return catalog.ratings().select(
        *BUSINESS_USER_KEY,
        col("rating").alias("label"),
        review_words(catalog).alias("tokens"),
    )


def load_bucket_weights(folder: Folder) -> tuple[IDFModel, list[str]]:
    """Load the IDF model and stop words used to build the features in ``folder``."""
    version = folder[BUCKET_WEIGHTS].current()
    return IDFModel.load(version.path), version.notes["stop_words"]


def prepare_review_features(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    extracts: str | None = None,
) -> DataFrame:
    """Convert rated restaurant reviews to labelled TF-IDF vectors with 100 hash buckets, split 80/20.

    Writes the tokenised reviews, the IDF model, and the features partitioned by split. If ``extracts`` points to
    the extracts of these tables, restaurant reviews are read from there instead of being filtered again.
    """
    catalog = Catalog(spark, tables)
    if extracts:
        catalog = catalog.with_extract(
            Folder(spark, extracts)[RESTAURANT_REVIEWS].read_table()
        )
    return write_review_features(catalog, Folder(spark, output)).withColumns(
        {
            "counts": vector_to_array(col("counts")).cast("array<int>"),
            "features": vector_to_array(col("features")),
        }
    )


def write_review_features(catalog: Catalog, folder: Folder) -> DataFrame:
    """Write the outputs described in ``prepare_review_features`` and return the features as vectors."""
    tokenised = folder[TOKENISED_REVIEWS].write_table(
        hash_term_frequencies(labelled_tokens(catalog))
    )
    idf_model = fit_idf(tokenised)
    features = idf_model.transform(tokenised).select(
        *BUSINESS_USER_KEY,
        "label",
        size("tokens").alias("token_count"),
        "counts",
        "features",
        hash_split(BUSINESS_USER_KEY, TRAIN_TEST).alias("split"),
    )

    def save_idf_model() -> None:
        with folder[BUCKET_WEIGHTS].publish(stop_words=catalog.stop_words) as staging:
            idf_model.save(staging.path)

    return run_concurrently(
        catalog.spark,
        lambda: folder[FEATURES].write_table(features, ["split"]),
        save_idf_model,
    )[0]


def star_label_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the class distribution: the label, polarity, review count and share for each star value."""
    group_cols = [
        "stars",
        col("rating").alias("label"),
        polarity(col("stars")).alias("polarity"),
    ]
    counts = materialize(
        Catalog(spark, tables)
        .ratings()
        .groupBy(*group_cols)
        .agg(count("*").alias("reviews"))
    )
    return counts.withColumn(
        "share", col("reviews") / counts.agg(F.sum("reviews")).scalar()
    )


def token_bucket_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Return each token's hash bucket and that bucket's IDF weight, showing the predictor's hash collisions."""
    buckets = unwrap_udt("counts")["indices"]
    hashed = hash_term_frequencies(labelled_tokens(Catalog(spark, tables)))
    reviews = materialize(
        hashed.select(
            count_terms("tokens", "token").alias("tokens"), buckets.alias("buckets")
        )
    )
    token_stats = (
        reviews.select(inline("tokens"))
        .groupBy("token")
        .agg(F.sum("occurrences").alias("occurrences"), count("*").alias("reviews"))
    )
    bucket_stats = (
        reviews.select(explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(
            count("*").alias("bucket_reviews"),
            idf(reviews.count(), count("*")).alias("bucket_idf"),
        )
    )
    token_buckets = hash_term_frequencies(
        token_stats.withColumn("tokens", array("token"))
    ).withColumn("bucket", buckets[0])
    # Safe to broadcast: at most 100 rows, one per bucket.
    return token_buckets.join(broadcast(bucket_stats), "bucket", "left").select(
        *token_stats.columns, *bucket_stats.columns
    )


def labeled_vectors_round_trip(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export each rating's hashed term counts as a text line for training outside Spark, then read the files back."""
    catalog = Catalog(spark, tables)
    hashed = hash_term_frequencies(
        catalog.ratings(write_ids=True).withColumn("tokens", review_words(catalog))
    )
    vectors = hashed.select("review_id", "rating", "counts").toDF(
        "id", "label", "vector"
    )
    parsed = read_labeled_vectors(
        spark, write_labeled_vectors(vectors, Folder(spark, output)["labeled_vectors"])
    )
    total = aggregate("values", lit(0.0), lambda acc, x: acc + x).alias("total")
    return parsed.select(
        col("id").alias("review_id"), "line", col("label").cast("int"), "size", total
    )
