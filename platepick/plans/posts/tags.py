"""Fuzzy matching of post hashtags to restaurant names.

Tags and names are deduplicated before matching, so a popular tag or a large chain is processed only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from platepick.functions.places import name_key
from platepick.functions.posts import has_tag, extract_post_body, post_tag, raw_tokens
from platepick.operators.edit_join import edit_distance_join
from platepick.operators.nearest_name import (
    CLOSE_DISTANCE,
    NameIndex,
    close_names,
    nearest_names,
)
from platepick.operators.ranking import top_per_group
from platepick.session import run_concurrently
from platepick.sources.catalog import Catalog
from platepick.sources.datasets import Dataset, Folder
from platepick.sources.scratch import materialize, materialize_all
from platepick.sources.tables import KeyedTable

MATCHED_POSTS = "matched_posts"
UNTAGGED_POSTS = "untagged_posts"

CANDIDATES_PER_TAG = 3


def filter_tagged_posts(posts: DataFrame) -> DataFrame:
    """Return posts that have a tag, replacing ``line`` with the parsed ``tag`` and ``body``."""
    line = col("line")
    return (
        posts.filter(has_tag(line))
        .withColumns({"tag": post_tag(line), "body": extract_post_body(line)})
        .drop("line")
    )


def filter_untagged_posts(posts: DataFrame) -> DataFrame:
    """Return posts that have no tag."""
    return posts.filter(~has_tag(col("line")))


def _distinct_names(restaurants: DataFrame) -> DataFrame:
    return (
        restaurants.filter(col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("business_id").alias("id"))
    )


def _distinct_tags_and_names(
    posts: DataFrame, restaurants: DataFrame
) -> list[DataFrame]:
    tags = posts.groupBy(col("tag").alias("text")).agg(count("*").alias("posts"))
    return materialize_all(tags, _distinct_names(restaurants))


def with_restaurant(posts: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Add ``business_id``, ``name`` and ``distance`` of the restaurant whose name is nearest to each ``tag``."""
    matches = nearest_names(*_distinct_tags_and_names(posts, restaurants))
    return posts.join(
        materialize(matches.toDF("tag", "business_id", "name", "distance")), "tag"
    )


class TagMatchCache:
    """Streaming version of ``with_restaurant`` that matches each tag once and caches the result in a table.

    The cache is invalidated if the restaurant names have changed since it was built.
    """

    def __init__(self, restaurants: DataFrame, dataset: Dataset):
        names = materialize(_distinct_names(restaurants))
        self._index = NameIndex(names)
        self._matches = KeyedTable(dataset, ["text"])
        digest = names.agg(bit_xor(xxhash64("name", "id"))).first()[0] or 0
        if dataset.notes.get("names") != digest:
            empty_matches = names.limit(0).selectExpr(
                "name AS text", "id", "name", "0 AS distance"
            )
            self._matches.replace(empty_matches, names=digest)

    def with_restaurant(self, posts: DataFrame) -> DataFrame:
        """Add ``business_id``, ``name`` and ``distance`` of the nearest name to posts with a ``tag``."""
        tags = materialize(posts.select(col("tag").alias("text")).distinct())
        uncached_tags = materialize(
            tags.join(self._matches.read(only=tags), "text", "left_anti")
        )
        if not uncached_tags.isEmpty():
            self._matches.write(self._index.nearest(uncached_tags))
        matches = self._matches.read(only=tags).toDF(
            "tag", "business_id", "name", "distance"
        )
        return materialize(posts.join(matches, "tag"))


def write_matched_posts(
    posts: DataFrame, restaurants: DataFrame, folder: Folder
) -> DataFrame:
    """Write and return tagged posts with their matched restaurants. Untagged posts go to a quarantine table."""
    posts = materialize(posts)
    matched_posts, _ = run_concurrently(
        folder.spark,
        lambda: folder[MATCHED_POSTS].write_table(
            with_restaurant(filter_tagged_posts(posts), restaurants)
        ),
        lambda: folder[UNTAGGED_POSTS].write_table(filter_untagged_posts(posts)),
    )
    return matched_posts


def parse_posts(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    post_files: str | None = None,
) -> DataFrame:
    """Parse each post into its body, tag and tokens, and quarantine untagged posts."""
    catalog = Catalog(spark, tables)
    posts = catalog.posts(post_files)
    line = col("line")
    Folder(spark, output)[UNTAGGED_POSTS].write_table(filter_untagged_posts(posts))
    return posts.select(
        "post_id",
        has_tag(line).alias("accepted"),
        extract_post_body(line).alias("body"),
        post_tag(line).alias("tag"),
        raw_tokens(extract_post_body(line), catalog.stop_words).alias("tokens"),
    )


def match_posts_to_restaurants(
    spark: SparkSession, tables: str, post_files: str | None = None
) -> DataFrame:
    """Match each post's tag to the nearest restaurant name by edit distance, with no distance threshold."""
    catalog = Catalog(spark, tables)
    posts = filter_tagged_posts(catalog.posts(post_files))
    # Materialize because the tags are read twice and deduplicating posts shuffles their full text.
    matched_posts = with_restaurant(
        materialize(posts.select("post_id", "tag")), catalog.restaurants()
    )
    return matched_posts.select("post_id", "tag", "business_id", "name", "distance")


def approx_post_matching(
    spark: SparkSession, tables: str, max_distance: int = CLOSE_DISTANCE
) -> DataFrame:
    """Match tags to names within ``max_distance`` edits using only index lookups. Unmatched tags get nulls."""
    catalog = Catalog(spark, tables)
    tags, names = _distinct_tags_and_names(
        filter_tagged_posts(catalog.posts()), catalog.restaurants()
    )
    matches = tags.join(close_names(tags, names, max_distance), "text", "left")
    return matches.select(
        col("text").alias("tag"), "posts", col("id").alias("business_id"), "distance"
    )


def tag_candidates(
    spark: SparkSession, tables: str, max_distance: int = CLOSE_DISTANCE
) -> DataFrame:
    """List the three closest names for each tag, ignoring case and punctuation, to identify ambiguous matches."""
    catalog = Catalog(spark, tables)

    def count_by_key(df: DataFrame, column: str) -> DataFrame:
        return df.groupBy(name_key(col(column)).alias("text")).count().dropna()

    tags, names = materialize_all(
        count_by_key(filter_tagged_posts(catalog.posts()), "tag"),
        count_by_key(catalog.restaurants(), "name"),
    )
    pairs = edit_distance_join(tags, names, max_distance).toDF(
        "tag_key", "name_key", "distance"
    )
    return (
        top_per_group(pairs, ["tag_key"], ["distance", "name_key"], CANDIDATES_PER_TAG)
        .join(tags.toDF("tag_key", "posts"), "tag_key")
        .join(names.toDF("name_key", "restaurants"), "name_key")
        .select("tag_key", "rank", "name_key", "distance", "restaurants", "posts")
    )
