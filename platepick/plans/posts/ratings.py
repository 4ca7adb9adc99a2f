"""Jobs that predict star ratings for unlabelled posts from their text."""

from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_and,
    col,
    count,
    explode,
    explode_outer,
    inline,
    lit,
    struct,
    to_json,
)

from platepick.functions.arrays import count_terms
from platepick.functions.metrics import accuracy, rmse
from platepick.functions.posts import raw_tokens
from platepick.functions.text import tokens, words
from platepick.models.rating_predictor import RatingPredictor
from platepick.plans.posts.tags import filter_tagged_posts, write_matched_posts
from platepick.plans.text.features import labelled_tokens
from platepick.plans.text.predictor import RATING_PREDICTOR, word_predictor
from platepick.plans.text.vocabulary import review_words
from platepick.session import map_concurrently, run_concurrently
from platepick.sources.catalog import Catalog
from platepick.sources.datasets import Folder
from platepick.sources.schemas import BUSINESS_USER_KEY
from platepick.sources.scratch import materialize

POST_RATINGS = "post_ratings"


@dataclass(frozen=True)
class PostScoringOptions:
    """Preprocessing options for scoring posts with the rating predictor.

    ``clean_posts`` applies the same text cleaning as the training reviews; otherwise posts are only split on spaces.
    ``refit_weights`` refits the IDF weights on the posts instead of using those fitted on the reviews.
    """

    clean_posts: bool = False
    refit_weights: bool = False


CLEAN_POSTS_OPTIONS = PostScoringOptions(clean_posts=True)
REFIT_WEIGHTS_OPTIONS = PostScoringOptions(refit_weights=True)


def rate_posts(
    posts: DataFrame, predictor: RatingPredictor, reading: PostScoringOptions
) -> DataFrame:
    """Add a ``rating`` column predicted from each post's ``body``."""
    post_tokens = (tokens if reading.clean_posts else raw_tokens)(
        col("body"), predictor.stop_words
    )
    return predictor.rate(
        posts.withColumn("tokens", post_tokens), reading.refit_weights
    )


def write_post_ratings(ratings: DataFrame, folder: Folder) -> DataFrame:
    """Write post ratings as JSON Lines and return a DataFrame that reads the written data."""
    folder[POST_RATINGS].write_lines(
        ratings.select(to_json(struct("post_id", "user_id", "business_id", "rating")))
    )
    return read_post_ratings(folder)


def read_post_ratings(folder: Folder) -> DataFrame:
    """Read the post ratings stored in ``folder``."""
    reader = folder.spark.read.schema(
        "post_id bigint, user_id string, business_id string, rating int"
    )
    return reader.json(folder[POST_RATINGS].current().path, mode="FAILFAST")


def train_and_rate_posts(
    catalog: Catalog,
    posts: DataFrame,
    folder: Folder,
    reading: PostScoringOptions,
    term_counts: DataFrame | None = None,
) -> DataFrame:
    """Train a predictor on all ratings, save it, and write its predictions for the posts.

    Pass the catalog's ``labelled_term_counts``, if already computed, to avoid deduplicating the review log again.
    """

    def train_predictor() -> RatingPredictor:
        if term_counts is None:
            model = RatingPredictor.fit_tokens(
                labelled_tokens(catalog), catalog.stop_words
            )
        else:
            model = RatingPredictor.fit_counts(term_counts, catalog.stop_words)
        model.save(folder[RATING_PREDICTOR])
        return RatingPredictor.load(folder[RATING_PREDICTOR])

    predictor, matched_posts = run_concurrently(
        catalog.spark,
        train_predictor,
        lambda: write_matched_posts(posts, catalog.restaurants(), folder),
    )
    return write_post_ratings(rate_posts(matched_posts, predictor, reading), folder)


def predict_post_ratings(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    post_files: str | None = None,
    reading: PostScoringOptions = REFIT_WEIGHTS_OPTIONS,
) -> DataFrame:
    """Predict a star rating for the restaurant tagged in each post."""
    catalog = Catalog(spark, tables)
    return train_and_rate_posts(
        catalog, catalog.posts(post_files), Folder(spark, output), reading
    ).drop("user_id")


def post_cleaning_effect(
    spark: SparkSession, tables: str, post_files: str | None = None
) -> DataFrame:
    """Count posts by their predicted ratings on raw and cleaned text to measure the effect of ``clean_posts``."""
    catalog = Catalog(spark, tables)
    predictor = RatingPredictor.fit_tokens(labelled_tokens(catalog), catalog.stop_words)
    posts = materialize(filter_tagged_posts(catalog.posts(post_files)).select("body"))
    raw_ratings = rate_posts(posts, predictor, REFIT_WEIGHTS_OPTIONS).withColumnRenamed(
        "rating", "raw_rating"
    )
    comparison = rate_posts(
        raw_ratings, predictor, CLEAN_POSTS_OPTIONS
    ).withColumnRenamed("rating", "cleaned_rating")
    return comparison.groupBy("raw_rating", "cleaned_rating").agg(
        count("*").alias("posts")
    )


def validate_post_ratings(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Evaluate predicted post ratings against the authors' review ratings for the same restaurants.

    Each post is scored on cleaned and raw text, using both the saved IDF weights and weights refitted on all posts.
    The report gives accuracy and RMSE for all four variants so that the two options can be tuned independently.
    """
    catalog = Catalog(spark, tables)
    folder = Folder(spark, output)
    predictor, matched_posts = run_concurrently(
        spark,
        lambda: word_predictor(catalog, folder),
        lambda: write_matched_posts(catalog.posts(), catalog.restaurants(), folder),
    )

    def score(variant: tuple[bool, str]) -> DataFrame:
        is_cleaned, idf = variant
        post_tokens = (words if is_cleaned else raw_tokens)(
            col("body"), predictor.stop_words
        )
        predictions = predictor.rate(
            matched_posts.withColumn("tokens", post_tokens),
            refit_weights=idf == "refitted",
        )
        return predictions.withColumns(
            {"cleaned": lit(is_cleaned), "idf": lit(idf), "predicted": col("rating")}
        )

    predictions = reduce(
        DataFrame.union,
        map_concurrently(spark, score, product([True, False], ["saved", "refitted"])),
    )
    labelled = predictions.join(
        catalog.ratings().select(*BUSINESS_USER_KEY, col("rating").alias("label")),
        BUSINESS_USER_KEY,
    )
    results = materialize(
        labelled.select(
            "post_id", "cleaned", "idf", "user_id", "business_id", "label", "predicted"
        )
    )
    metrics = results.groupBy("cleaned", "idf").agg(
        accuracy("label", "predicted"), rmse("label", "predicted")
    )
    folder["post_rating_report"].write_report(
        {
            f"{'cleaned' if is_cleaned else 'raw'}_{idf}_{name}": value
            for is_cleaned, idf, *values in sorted(metrics.collect())
            for name, value in zip(["accuracy", "rmse"], values, strict=True)
        }
    )
    return results


def post_vocabulary_gap(spark: SparkSession, tables: str) -> DataFrame:
    """List post tokens missing from the training vocabulary; ``fixable`` marks those that match after cleaning."""
    catalog = Catalog(spark, tables)
    vocabulary = materialize(
        catalog.ratings()
        .select(explode(review_words(catalog)).alias("known"))
        .distinct()
    )
    post_tokens = array_remove(raw_tokens(col("body"), catalog.stop_words), "")
    oov_tokens = (
        filter_tagged_posts(catalog.posts())
        .select(inline(count_terms(post_tokens, "token")))
        .groupBy("token")
        .agg(F.sum("occurrences").alias("occurrences"), count("*").alias("posts"))
        .join(vocabulary.toDF("token"), "token", "left_anti")
    )
    cleaned_tokens = oov_tokens.withColumn(
        "word", explode_outer(words(col("token"), catalog.stop_words))
    )
    vocabulary_matches = cleaned_tokens.join(
        vocabulary, col("word") == col("known"), "left"
    )
    return vocabulary_matches.groupBy(*oov_tokens.columns).agg(
        bool_and(col("known").isNotNull()).alias("fixable")
    )
