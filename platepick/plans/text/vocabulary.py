"""Word-level statistics for restaurant reviews.

Words are counted within each review row, so only per-word or per-restaurant aggregates are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_remove,
    array_size,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    log,
    split,
    zeroifnull,
)

from platepick.functions.arrays import count_terms
from platepick.functions.stars import good_bad_counts
from platepick.functions.text import clean_text, words
from platepick.operators.ranking import desc_rounded, top_per_group
from platepick.operators.sparse_neighbours import sparse_cosine_neighbours
from platepick.sources.catalog import Catalog
from platepick.sources.schemas import BUSINESS_USER_KEY
from platepick.sources.scratch import materialize

NUM_KEYWORDS = 5
NUM_SIMILAR_RESTAURANTS = 5
MIN_TEXT_SIMILARITY = 0.3

FREQUENT_WORD_FRACTION = 0.0045
# With this many counters, the sketch's error is below 0.03% of the total count.
MAX_TRACKED_WORDS = 10_000


def idf(num_docs: Column | int, doc_freq: Column) -> Column:
    """Return the smoothed inverse document frequency of a term found in ``doc_freq`` of ``num_docs`` documents."""
    return log((num_docs + 1) / (doc_freq + 1))


def review_words(catalog: Catalog) -> Column:
    """Tokenise the ``text`` column into words, removing the catalog's stop words."""
    return words(col("text"), catalog.stop_words)


def clean_review_text(spark: SparkSession, tables: str) -> DataFrame:
    """Normalise restaurant reviews to lower-case letters without stop words, matching the rating predictor's input."""
    catalog = Catalog(spark, tables)
    cleaned = clean_text(col("text"), catalog.stop_words).alias("clean_text")
    word_count = array_size(array_remove(split("clean_text", " "), ""))
    return (
        catalog.restaurant_reviews()
        .select(*BUSINESS_USER_KEY, cleaned)
        .withColumn("word_count", zeroifnull(word_count))
    )


def review_word_tfidf(spark: SparkSession, tables: str) -> DataFrame:
    """Compute TF-IDF for each word in each restaurant review, without hashing so the weights are interpretable."""
    catalog = Catalog(spark, tables)
    word_counts = count_terms(review_words(catalog), "word").alias("words")
    reviews = materialize(
        catalog.restaurant_reviews(write_ids=True).select("review_id", word_counts)
    )
    term_freqs = reviews.select("review_id", inline("words")).withColumnRenamed(
        "occurrences", "tf"
    )
    doc_freqs = materialize(term_freqs.groupBy("word").agg(count("*").alias("df")))
    tfidf = col("tf") * idf(reviews.count(), col("df"))
    return term_freqs.join(doc_freqs, "word").select(
        "review_id", "word", "tf", "df", tfidf.alias("weight")
    )


def _restaurant_word_scores(catalog: Catalog) -> DataFrame:
    """Return ``business_id``, ``word``, ``occurrences`` and TF-IDF ``score``, with one document per restaurant."""
    exploded = catalog.restaurant_reviews().select(
        "business_id", explode(review_words(catalog)).alias("word")
    )
    word_counts = materialize(
        exploded.groupBy("business_id", "word").agg(count("*").alias("occurrences"))
    )
    num_docs = word_counts.agg(count_distinct("business_id")).scalar()
    idf_weights = materialize(
        word_counts.groupBy("word")
        .count()
        .select("word", idf(num_docs, col("count")).alias("idf"))
    )
    tfidf = col("occurrences") * col("idf")
    return word_counts.join(idf_weights, "word").select(
        "business_id", "word", "occurrences", tfidf.alias("score")
    )


def restaurant_keywords(
    spark: SparkSession, tables: str, num_keywords: int = NUM_KEYWORDS
) -> DataFrame:
    """Return each restaurant's top keywords by TF-IDF score."""
    scores = _restaurant_word_scores(Catalog(spark, tables))
    top_keywords = top_per_group(
        scores, ["business_id"], [desc_rounded("score"), "word"], num_keywords
    )
    return top_keywords.select("business_id", "rank", "word", "occurrences", "score")


def approx_similar_restaurants_by_text(
    spark: SparkSession,
    tables: str,
    num_neighbours: int = NUM_SIMILAR_RESTAURANTS,
    min_similarity: float = MIN_TEXT_SIMILARITY,
) -> DataFrame:
    """Find restaurants with similar review text, even if they have no reviewers in common.

    No neighbour is missed, and ``similarity`` is the exact cosine similarity of the two TF-IDF vectors.
    """
    weights = (
        _restaurant_word_scores(Catalog(spark, tables))
        .drop("occurrences")
        .toDF("id", "term", "weight")
    )
    return sparse_cosine_neighbours(
        weights, num_neighbours, min_similarity
    ).withColumnRenamed("id", "business_id")


def polarity_words(spark: SparkSession, tables: str) -> DataFrame:
    """Score word polarity: ``lift`` is above 1 for words associated with good reviews and below 1 for bad reviews."""
    catalog = Catalog(spark, tables)
    # Append an empty-string sentinel to every review to compute the totals in the same pass.
    words_with_sentinel = array_append(array_distinct(review_words(catalog)), "")
    exploded = catalog.ratings().select(
        "stars", explode(words_with_sentinel).alias("word")
    )
    counts = exploded.groupBy("word").agg(*good_bad_counts(col("stars")))
    counts = materialize(counts.toDF("word", "good_reviews", "bad_reviews"))
    good_count = col("good_reviews")
    bad_count = col("bad_reviews")
    is_total = col("word") == ""
    overall_ratio = (
        counts.filter(is_total).select((good_count + 2) / (bad_count + 2)).scalar()
    )
    return counts.filter(~is_total).withColumn(
        "lift", (good_count + 1) / (bad_count + 1) / overall_ratio
    )


def approx_frequent_words(
    spark: SparkSession, tables: str, min_fraction: float = FREQUENT_WORD_FRACTION
) -> DataFrame:
    """Find the most frequent words per star label with a fixed-size sketch, as stop word candidates."""
    catalog = Catalog(spark, tables)
    exploded = catalog.ratings().select(
        col("rating").alias("label"), explode(review_words(catalog)).alias("word")
    )
    top_k = expr(
        f"approx_top_k(word, {int(1 / min_fraction) + 1}, {MAX_TRACKED_WORDS})"
    )
    label_stats = exploded.groupBy("label").agg(
        top_k.alias("frequent"), count("*").alias("total_words")
    )
    candidates = label_stats.select(
        "label", inline("frequent").alias("word", "occurrences"), "total_words"
    )
    return candidates.filter(col("occurrences") >= min_fraction * col("total_words"))
