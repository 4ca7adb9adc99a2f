"""Cold-start recommendations for a guest user who has posts but no reviews.

The pipeline has three steps: match posts to restaurants, predict the guest's favourites, and filter them by city
and weekday. Only the last step depends on the query, and it is by far the cheapest.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, when

from platepick.functions.arrays import dot
from platepick.functions.checkins import weekday_totals
from platepick.functions.splits import TRAIN_VALIDATION_TEST, hash_split
from platepick.models.rating_predictor import RatingPredictor
from platepick.models.taste import (
    GUEST_USER_ID,
    RESTAURANT,
    USER,
    TasteGrid,
    TasteModel,
    select_best_model,
    evaluate_grid,
)
from platepick.operators.ranking import top_overall
from platepick.plans.loading.extracts import (
    RESTAURANT_REVIEWS,
    RESTAURANTS,
    extract_restaurants_and_reviews,
)
from platepick.plans.popularity.rankings import (
    ANSWER,
    ANSWER_HEADINGS,
    ANSWER_SIZE,
    DEFAULT_CITY,
    SUNDAY,
    check_weekday,
    eligible_in_city,
    popularity_order,
)
from platepick.plans.popularity.tables import (
    CITY_CHECKINS,
    GOOD_BAD,
    review_counts,
    write_popularity_tables,
)
from platepick.plans.posts.ratings import (
    CLEAN_POSTS_OPTIONS,
    REFIT_WEIGHTS_OPTIONS,
    PostScoringOptions,
    rate_posts,
    read_post_ratings,
    train_and_rate_posts,
    write_post_ratings,
)
from platepick.plans.posts.tags import (
    MATCHED_POSTS,
    filter_tagged_posts,
    write_matched_posts,
)
from platepick.plans.taste.training import TASTE_REPORT
from platepick.plans.text.features import labelled_term_counts, write_review_features
from platepick.plans.text.predictor import RATING_PREDICTOR, train_from_features
from platepick.session import run_concurrently
from platepick.sources.catalog import Catalog, as_ratings
from platepick.sources.datasets import Folder
from platepick.sources.schemas import BUSINESS_USER_KEY
from platepick.sources.scratch import materialize

logger = logging.getLogger(__name__)

ALL_RATINGS = "ratings"
GUEST_FAVOURITES = "guest_favourites"
GUEST_LIST = "guest_recommendations"

LIST_SIZE = 2000
TARGET_POST_COUNT = 7


def _write_all_ratings(
    review_ratings: DataFrame, post_ratings: DataFrame, folder: Folder
) -> DataFrame:
    """Write the union of review and post ratings, assigning all posts to the guest. Only posts have a ``post_id``."""
    guest_ratings = post_ratings.withColumn("user_id", lit(GUEST_USER_ID))
    ratings = review_ratings.select(*BUSINESS_USER_KEY, "rating").unionByName(
        guest_ratings, allowMissingColumns=True
    )
    return folder[ALL_RATINGS].write_table(ratings)


def _predict_guest_rating(model: TasteModel, factors_col: str) -> Column:
    """Predict the guest's rating from a restaurant's factors, or return null if the guest is not in the model."""
    guest = model.side(USER).filter(col("id") == GUEST_USER_ID).first()
    if guest is None:
        logger.warning(
            "none of the guest's posts is among the training ratings, so nothing is recommended"
        )
    return dot(factors_col, lit(guest.vector if guest else None).cast("array<double>"))


def _write_guest_list(
    model: TasteModel, restaurants: DataFrame, folder: Folder
) -> DataFrame:
    """Write and return the guest's top restaurants by predicted rating; empty if the guest is not in the model."""
    scores = (
        model.side(RESTAURANT)
        .select("id", _predict_guest_rating(model, "vector"))
        .toDF("business_id", "rating")
    )
    top_scores = top_overall(
        scores.dropna(), [desc("rating"), "business_id"], LIST_SIZE
    )
    top_restaurants = top_scores.join(restaurants, "business_id").select(
        "rank", "business_id", "name", "rating"
    )
    favourites = folder[GUEST_FAVOURITES].write_table(top_restaurants)
    folder[GUEST_LIST].write_listing(
        favourites, {name: name for name in favourites.columns}
    )
    return favourites


def recommend_top_2000(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    post_files: str | None = None,
) -> DataFrame:
    """Return the guest's top 2,000 restaurants using a taste model trained on all ratings."""
    catalog = Catalog(spark, tables)
    folder = Folder(spark, output)
    term_counts = labelled_term_counts(catalog)
    post_ratings = train_and_rate_posts(
        catalog, catalog.posts(post_files), folder, CLEAN_POSTS_OPTIONS, term_counts
    )
    model = TasteModel.fit(
        _write_all_ratings(
            term_counts.withColumnRenamed("label", "rating"), post_ratings, folder
        )
    )
    return _write_guest_list(model, catalog.restaurants(), folder)


def match_guest_posts(inputs: Folder, posts_path: str, folder: Folder) -> None:
    """Match posts to the restaurant extract. ``posts_path`` is a text file or a folder with a posts table."""
    restaurants = inputs[RESTAURANTS].read_table()
    posts_catalog = Catalog(folder.spark, posts_path)
    write_matched_posts(
        posts_catalog.posts(None if posts_catalog.has("posts") else posts_path),
        restaurants,
        folder,
    )


def learn_guest_favourites(
    inputs: Folder,
    folder: Folder,
    reading: PostScoringOptions = PostScoringOptions(),
    grid: TasteGrid = TasteGrid(),
    train_on_all_posts: bool = True,
) -> TasteModel:
    """Score the matched posts, train a taste model on 60% of all ratings, and write the guest's top restaurants."""
    predictor = RatingPredictor.load(inputs[RATING_PREDICTOR])
    post_ratings = write_post_ratings(
        rate_posts(folder[MATCHED_POSTS].read_table(), predictor, reading), folder
    )
    ratings = _write_all_ratings(
        as_ratings(inputs[RESTAURANT_REVIEWS].read_table()), post_ratings, folder
    )
    split = hash_split([*BUSINESS_USER_KEY, "post_id"], TRAIN_VALIDATION_TEST)
    if train_on_all_posts:
        split = when(col("user_id") == GUEST_USER_ID, "train").otherwise(split)
    best_result = select_best_model(
        evaluate_grid(ratings.withColumn("split", split), grid)
    )
    folder[TASTE_REPORT].write_report(best_result.figures())
    model = best_result.model.materialized()
    _write_guest_list(model, inputs[RESTAURANTS].read_table(), folder)
    return model


def publish_guest_ranking(
    candidates: DataFrame, folder: Folder, order_by_taste: bool = False
) -> DataFrame:
    """Rank the guest's favourites among a city's eligible ``candidates``, then write and print the top 20."""
    favourites = candidates.join(
        folder[GUEST_FAVOURITES].read_table().select("business_id", "rating"),
        "business_id",
    )
    order = [desc("rating"), "business_id"] if order_by_taste else popularity_order()
    ranked = materialize(top_overall(favourites, order, LIST_SIZE))
    top_n = ranked.filter(col("rank") <= ANSWER_SIZE)
    folder[ANSWER].write_listing(top_n, ANSWER_HEADINGS)
    top_n.orderBy("rank").select(*ANSWER_HEADINGS).toDF(*ANSWER_HEADINGS.values()).show(
        ANSWER_SIZE, truncate=False
    )
    return candidates.join(
        ranked.select("business_id", "rating", "rank"), "business_id", "left"
    )


def recommend(
    spark: SparkSession,
    prepared: str,
    posts: str,
    city: str,
    weekday: int,
    output: str | None = None,
    reading: PostScoringOptions = PostScoringOptions(),
    grid: TasteGrid = TasteGrid(),
    train_on_all_posts: bool = True,
    order_by_taste: bool = False,
) -> DataFrame:
    """Generate recommendations from the extracts, popularity tables and rating predictor in ``prepared``.

    ``posts`` is a text file or folder with one post per line, or a folder with a posts table. The posts are scored
    as the guest's ratings, a taste model is trained on 60% of all ratings, and the guest's top 2,000 restaurants are
    filtered by city and weekday and ranked by popularity. The top 20 are printed and written.

    Returns all eligible restaurants in the city; ``rating`` and ``rank`` are null for those outside the top 2,000.
    The model in ``grid`` with the lowest validation error is used. If ``train_on_all_posts`` is false, posts are
    split like the reviews, so a guest with few posts may get no recommendations.
    """
    check_weekday(weekday)
    inputs = Folder(spark, prepared)
    folder = Folder(spark, output)
    inputs.require(
        RESTAURANTS, RESTAURANT_REVIEWS, GOOD_BAD, CITY_CHECKINS, RATING_PREDICTOR
    )
    match_guest_posts(inputs, posts, folder)
    learn_guest_favourites(inputs, folder, reading, grid, train_on_all_posts)
    return publish_guest_ranking(
        eligible_in_city(inputs, city, weekday), folder, order_by_taste
    )


def _prepare_inputs(
    spark: SparkSession, tables: str, posts: DataFrame, folder: Folder
) -> Catalog:
    """Write all recommender inputs. The review log is deduplicated once and downstream steps reuse that extract."""
    catalog = Catalog(spark, tables)

    def process_reviews() -> Catalog:
        extract_restaurants_and_reviews(spark, tables, folder.path, overwrite=True)
        extract_catalog = catalog.with_extract(folder[RESTAURANT_REVIEWS].read_table())

        def train_predictor() -> None:
            write_review_features(extract_catalog, folder)
            train_from_features(spark, folder.path, folder.path)

        run_concurrently(
            spark,
            train_predictor,
            lambda: write_popularity_tables(extract_catalog, folder),
        )
        return extract_catalog

    return run_concurrently(
        spark,
        process_reviews,
        lambda: write_matched_posts(posts, catalog.restaurants(), folder),
    )[0]


def recommend_from_posts(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    city: str = DEFAULT_CITY,
    weekday: int = SUNDAY,
    post_files: str | None = None,
) -> DataFrame:
    """Build the recommender inputs from the stored tables, then recommend restaurants for one city and weekday.

    All posts are assigned to a single guest and use the same train/validation/test split as the reviews.
    """
    check_weekday(weekday)
    folder = Folder(spark, output)
    _prepare_inputs(spark, tables, Catalog(spark, tables).posts(post_files), folder)
    learn_guest_favourites(folder, folder, train_on_all_posts=False)
    return publish_guest_ranking(eligible_in_city(folder, city, weekday), folder)


def _select_guest_author(posts: DataFrame) -> str | None:
    post_counts = (
        filter_tagged_posts(posts)
        .filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .count()
    )
    closest_author = post_counts.orderBy(
        F.abs(col("count") - TARGET_POST_COUNT), "user_id"
    ).first()
    return closest_author and closest_author.user_id


def recommend_for_one_guest(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    city: str = DEFAULT_CITY,
    weekday: int = SUNDAY,
    post_files: str | None = None,
    author: str | None = None,
    reading: PostScoringOptions = REFIT_WEIGHTS_OPTIONS,
    grid: TasteGrid = TasteGrid(),
) -> DataFrame:
    """Run the recommender end to end for a single user with a few posts, using all of them for training.

    Posts are read from ``post_files`` if given, otherwise from the posts table filtered by ``author``. Returns every
    restaurant with its post count, mean post rating, latent factors, predicted guest ``rating`` and popularity on the
    weekday. ``rank`` is set only for restaurants recommended in the city.
    """
    check_weekday(weekday)
    folder = Folder(spark, output)
    posts = Catalog(spark, tables).posts(post_files)
    if not post_files:
        posts = posts.filter(col("user_id") == (author or _select_guest_author(posts)))
    catalog = _prepare_inputs(spark, tables, posts, folder)
    model = learn_guest_favourites(folder, folder, reading, grid)
    post_aggs = count("*").alias("posts"), avg("rating").alias("post_rating")
    weekday_checkins = weekday_totals(col("checkin_info"))[weekday].alias("checkins")
    result = catalog.restaurants().select("business_id", "name")
    for attributes in (
        read_post_ratings(folder).groupBy("business_id").agg(*post_aggs),
        model.side(RESTAURANT)
        .toDF("business_id", "factors")
        .withColumn("rating", _predict_guest_rating(model, "factors")),
        catalog.checkins().select("business_id", weekday_checkins),
        review_counts(catalog.restaurant_reviews()),
        publish_guest_ranking(eligible_in_city(folder, city, weekday), folder).select(
            "business_id", "rank"
        ),
    ):
        result = result.join(attributes, "business_id", "left")
    return result.fillna(0, ["posts", "checkins", "good_count", "bad_count"])
