"""Rating preparation for the taste model: ID encoding, dataset splits and baseline predictors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from platepick.functions.splits import TRAIN_VALIDATION_TEST, hash_split
from platepick.models.taste import RESTAURANT, USER
from platepick.operators.ordinals import with_ordinals
from platepick.session import run_concurrently
from platepick.sources.catalog import Catalog
from platepick.sources.datasets import Folder
from platepick.sources.schemas import BUSINESS_USER_KEY
from platepick.sources.scratch import materialize

BIAS_ITERATIONS = 10
BIAS_SHRINKAGE = 1.1


def materialize_ratings(catalog: Catalog) -> DataFrame:
    """Materialize ``business_id``, ``user_id`` and ``rating`` for jobs that read them repeatedly."""
    return materialize(catalog.ratings().select(*BUSINESS_USER_KEY, "rating"))


def with_split(ratings: DataFrame) -> DataFrame:
    """Add a deterministic 60/20/20 ``split`` column by hashing the business and user IDs."""
    return ratings.withColumn(
        "split", hash_split(BUSINESS_USER_KEY, TRAIN_VALIDATION_TEST)
    )


def assign_user_ordinals(catalog: Catalog) -> DataFrame:
    """Map each restaurant reviewer's ``user_id`` to an ``ordinal``. Ordinal 0 is reserved for the guest."""
    reviews = catalog.table("reviews").join(
        catalog.restaurants(), "business_id", "left_semi"
    )
    return with_ordinals(reviews.select("user_id").distinct(), ["user_id"])


def _write_mappings(catalog: Catalog, folder: Folder) -> list[DataFrame]:
    restaurants = catalog.restaurants().select("business_id")
    return run_concurrently(
        catalog.spark,
        lambda: folder["user_ordinals"].write_table(assign_user_ordinals(catalog)),
        lambda: folder["restaurant_ordinals"].write_table(
            with_ordinals(restaurants, ["business_id"])
        ),
    )


def assign_ordinals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Assign deterministic 1-based ordinals to restaurants and their reviewers, ordered by ID."""
    users, restaurants = _write_mappings(Catalog(spark, tables), Folder(spark, output))
    mappings = restaurants.select(lit(RESTAURANT), "*").union(
        users.select(lit(USER), "*")
    )
    return mappings.toDF("side", "id", "ordinal")


def encode_ratings(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write integer (user, item, rating) triples and both ID mappings, and return the triples with decoded IDs."""
    catalog = Catalog(spark, tables)
    folder = Folder(spark, output)
    users, restaurants = _write_mappings(catalog, folder)
    users = users.toDF("user_id", "user_ordinal")
    restaurants = restaurants.toDF("business_id", "item_ordinal")
    encoded = catalog.ratings().join(restaurants, "business_id").join(users, "user_id")
    triples = folder["rating_triples"].write_table(
        encoded.select("user_ordinal", "item_ordinal", "rating")
    )
    return (
        triples.join(restaurants, "item_ordinal")
        .join(users, "user_ordinal")
        .select(*triples.columns, *BUSINESS_USER_KEY)
    )


def split_ratings(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a 60/20/20 train/validation/test split whose assignments stay stable as the data grows."""
    folder = Folder(spark, output)
    ratings = with_split(
        Catalog(spark, tables).ratings().select(*BUSINESS_USER_KEY, "rating")
    )
    splits = folder["rating_splits"].write_table(ratings, partition_by=["split"])
    row_counts = dict(splits.groupBy("split").count().collect())
    folder["split_report"].write_report(
        {f"{split}_rows": row_counts.get(split, 0) for split in TRAIN_VALIDATION_TEST}
    )
    return splits


def baseline_rmse(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the leave-one-out RMSE of mean predictors as a baseline for the taste model.

    Leaving a rating out of a group of n scales its residual by n / (n - 1), so each group's error can be
    derived from its variance without joining the ratings to the group means.
    """
    group_keys = {
        "overall_mean": lit(""),
        "restaurant_mean": col("business_id"),
        "user_mean": col("user_id"),
    }
    predictor_groups = explode(
        map_from_arrays(lit(list(group_keys)), array(*group_keys.values()))
    )
    ratings = Catalog(spark, tables).ratings()
    size = count("*")
    group_stats = (
        ratings.select(predictor_groups.alias("predictor", "group"), "rating")
        .groupBy("predictor", "group")
        .agg(
            size.alias("size"),
            try_divide(var_samp("rating") * size * size, size - 1).alias(
                "squared_error"
            ),
        )
    )
    scored_count = F.sum(when(col("size") > 1, col("size")))
    metrics = group_stats.groupBy("predictor").agg(
        scored_count.alias("scored"),
        count_if(col("size") == 1).alias("unscored"),
        sqrt(F.sum("squared_error") / scored_count).alias("rmse"),
    )
    predictors = spark.tvf.explode(lit(list(group_keys))).toDF("predictor")
    return predictors.join(metrics, "predictor", "left").fillna(
        0, ["scored", "unscored"]
    )


def adjusted_restaurant_ratings(
    spark: SparkSession, tables: str, iterations: int = BIAS_ITERATIONS
) -> DataFrame:
    """Compute restaurant ratings adjusted for user bias.

    Restaurant and user biases relative to the global mean are fitted alternately, with slight shrinkage towards 0.
    The result is a cold-start fallback for users who have no factor vector.
    """
    ratings = materialize_ratings(Catalog(spark, tables))
    global_mean = lit(ratings.agg(avg("rating")).first()[0]).cast("double")

    def fit_biases(key: str, fixed: DataFrame | None) -> DataFrame:
        with_bias = (
            ratings.withColumn("offset", lit(0.0))
            if fixed is None
            else ratings.join(fixed, fixed.columns[0])
        )
        bias = avg(col("rating") - global_mean - col("offset")) / BIAS_SHRINKAGE
        return materialize(with_bias.groupBy(key).agg(bias.alias("offset")))

    restaurant_biases = fit_biases("business_id", fixed=None)
    for _ in range(iterations - 1):
        restaurant_biases = fit_biases(
            "business_id", fixed=fit_biases("user_id", fixed=restaurant_biases)
        )
    stats = ratings.groupBy("business_id").agg(
        count("*").alias("ratings"), avg("rating").alias("mean_rating")
    )
    adjusted_rating = (global_mean + col("offset")).alias("adjusted_rating")
    return stats.join(restaurant_biases, "business_id").select(
        *stats.columns, adjusted_rating
    )
