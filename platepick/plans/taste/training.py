"""Taste model training, hyperparameter tuning, export and incremental updates."""

from dataclasses import replace
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platepick.functions.json_values import as_decimal
from platepick.functions.splits import is_training
from platepick.models.taste import (
    RESTAURANT,
    USER,
    Evaluation,
    TasteGrid,
    TasteModel,
    TasteSettings,
    TrainingSet,
    select_best_model,
    evaluate_grid,
)
from platepick.operators.ranking import latest_per_key
from platepick.plans.loading.merge import seed_and_upsert
from platepick.plans.taste.ratings import materialize_ratings, with_split
from platepick.session import run_concurrently
from platepick.sources.catalog import Catalog, as_ratings
from platepick.sources.datasets import Folder, local_dataframe
from platepick.sources.dump import REVIEW, Dump, parse_records
from platepick.sources.schemas import ARRIVAL_ORDER, BUSINESS_USER_KEY
from platepick.sources.scratch import materialize

TASTE_MODEL = "taste_model"
TASTE_REPORT = "taste_report"

WIDE_GRID = TasteGrid(ranks=(4, 8), regularisations=(0.01, 0.1, 1.0))

# Parse stars at the dump's original precision; the stored table rounds them to one decimal place.
_REVIEW_WITH_EXACT_STARS = replace(
    REVIEW, values={"stars": ("stars", partial(as_decimal, precision=36, scale=27))}
)


def load_or_fit(
    catalog: Catalog, model_dir: str | None, ratings: DataFrame | None = None
) -> TasteModel:
    """Load the model from output folder ``model_dir`` if given, or fit one on ``ratings`` (default: the catalog's)."""
    if model_dir:
        return TasteModel.load(Folder(catalog.spark, model_dir)[TASTE_MODEL])
    return TasteModel.fit(materialize_ratings(catalog) if ratings is None else ratings)


def train_taste_model(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: TasteSettings = TasteSettings(),
) -> DataFrame:
    """Train on 60% of the ratings, save the model and its metrics, and return predictions for all ratings.

    ``predicted`` is null where the user or the restaurant has no training rating.
    """
    folder = Folder(spark, output)
    ratings = with_split(materialize_ratings(Catalog(spark, tables)))
    model = TasteModel.fit(
        ratings.filter(is_training()), settings, save_to=folder[TASTE_MODEL]
    )
    predictions = materialize(model.predict(ratings))
    folder[TASTE_REPORT].write_report(Evaluation.of(model, predictions).figures())
    return predictions


def select_taste_model(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    grid: TasteGrid = WIDE_GRID,
) -> DataFrame:
    """Run a grid search over rank and regularisation, and save the model with the lowest validation error.

    Test error is reported only for the best model, to keep the test set out of model selection.
    """
    folder = Folder(spark, output)
    evaluations = evaluate_grid(
        with_split(materialize_ratings(Catalog(spark, tables))), grid
    )
    best = select_best_model(evaluations)
    best.model.save(folder[TASTE_MODEL])
    folder[TASTE_REPORT].write_report(best.figures())

    def to_row(result: Evaluation) -> tuple:
        settings = result.model.settings
        row_counts = (
            sum(result.rows.values()),
            result.rows["train"],
            result.rows["validation"],
            result.rows["test"],
        )
        errors = (
            result.errors["train"],
            result.errors["validation"],
            result.errors["test"] if result is best else None,
        )
        return (
            settings.rank,
            Decimal(f"{settings.regularisation:.2f}"),
            *row_counts,
            *errors,
            result is best,
        )

    return local_dataframe(
        spark,
        [to_row(result) for result in evaluations],
        "factor_rank int, regularisation decimal(3,2), ratings bigint, train_rows bigint, validation_rows bigint, "
        "test_rows bigint, train_rmse double, validation_rmse double, test_rmse double, chosen boolean",
    )


def export_taste_factors(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: TasteSettings = TasteSettings(),
) -> DataFrame:
    """Train on all ratings and publish user and restaurant factors for serving, keyed by their original IDs."""
    ratings = materialize_ratings(Catalog(spark, tables))
    return TasteModel.fit(
        ratings, settings, save_to=Folder(spark, output)[TASTE_MODEL]
    ).vectors


def score_tipped_pairs(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict ratings for user-restaurant pairs that have a tip, alongside the actual rating if there is one."""
    catalog = Catalog(spark, tables)
    ratings = materialize_ratings(catalog)
    model = TasteModel.fit(ratings, save_to=Folder(spark, output)[TASTE_MODEL])
    pairs = (
        catalog.table("tips")
        .select(*BUSINESS_USER_KEY)
        .distinct()
        .join(ratings, BUSINESS_USER_KEY, "left")
    )
    return model.predict(pairs).filter(col("predicted").isNotNull())


def fold_in_new_users(
    spark: SparkSession, tables: str, output: str | None = None, dump: str | None = None
) -> DataFrame:
    """Compute factors for a dump's new users from their reviews, and add them to the saved model.

    Restaurant factors are held fixed. If the output folder has no model, one is trained first.
    Returns the new users' ratings with the user and restaurant factors.
    """
    stored_ratings = materialize_ratings(Catalog(spark, tables))
    model_dataset = Folder(spark, output)[TASTE_MODEL]
    if model_dataset.exists():
        model = TasteModel.load(model_dataset)
        known_users = materialize(stored_ratings.select("user_id").distinct())
    else:
        # A newly trained model contains exactly the users with a stored rating; an older model may not.
        model = TasteModel.fit(stored_ratings, save_to=model_dataset)
        known_users = model.side(USER).select(col("id").alias("user_id"))
    reviews = latest_per_key(
        parse_records(Dump(spark, dump or tables).lines(), _REVIEW_WITH_EXACT_STARS),
        BUSINESS_USER_KEY,
        ARRIVAL_ORDER,
    )
    new_user_ratings = materialize(
        as_ratings(reviews)
        .join(known_users, "user_id", "left_anti")
        .select(*BUSINESS_USER_KEY, "rating")
    )
    new_user_model = TasteModel(
        materialize(model.fold_in(new_user_ratings)), model.settings
    )
    TasteModel.table(model_dataset).write(new_user_model.vectors)
    ratings_with_factors = new_user_model.with_factors(
        model.with_factors(new_user_ratings, RESTAURANT), USER
    )
    return ratings_with_factors.select(
        *BUSINESS_USER_KEY, "rating", "restaurant_factors", "user_factors"
    )


def refresh_taste_model(
    spark: SparkSession, tables: str, output: str | None = None, dump: str | None = None
) -> DataFrame:
    """Upsert a dump's reviews and retrain the model with a warm start from its saved factors.

    If the output folder has no model, one is first trained on the stored reviews. The old model stays current until
    the new one is fully written. Returns each ID's old and new rating counts and factors; factors are null where
    the count is 0.
    """
    catalog = Catalog(spark, tables)
    folder = Folder(spark, output)
    model_dataset = folder[TASTE_MODEL]

    def build_training_set() -> TrainingSet:
        reviews = seed_and_upsert(
            catalog,
            folder,
            REVIEW.table,
            parse_records(Dump(spark, dump or tables).lines(), REVIEW),
        )
        ratings = as_ratings(
            reviews.read().join(catalog.restaurants(), "business_id", "left_semi")
        )
        return TrainingSet(materialize(ratings.select(*BUSINESS_USER_KEY, "rating")))

    def load_or_fit_old_model() -> TasteModel:
        return (
            TasteModel.load(model_dataset)
            if model_dataset.exists()
            else TasteModel.fit(materialize_ratings(catalog), save_to=model_dataset)
        )

    training_set, old_model = run_concurrently(
        spark, build_training_set, load_or_fit_old_model
    )
    new_model = training_set.fit(
        old_model.settings, start=old_model, save_to=model_dataset
    )
    comparison = old_model.vectors.toDF(
        "side", "id", "old_ratings", "old_factors"
    ).join(new_model.vectors, ["side", "id"], "full")
    return comparison.select(
        "side", "id", "old_ratings", "ratings", "old_factors", "factors"
    ).fillna(0)
