"""Collaborative filtering with user and restaurant latent factors learned by alternating least squares (ALS).

The predicted rating is the dot product of the user's and the restaurant's factor vectors.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    create_map,
    element_at,
    lit,
    shiftrightunsigned,
    stack,
    when,
    xxhash64,
)

from platepick.errors import InvalidArgumentError, InsufficientDataError
from platepick.functions.arrays import dot
from platepick.functions.metrics import rmse
from platepick.functions.splits import TRAIN_VALIDATION_TEST
from platepick.operators.als import (
    CHUNK_ENTRIES,
    Chunking,
    Objective,
    PackedFactors,
    factorise,
    build_initial_messages,
    build_layouts,
)
from platepick.operators.residuals import Residuals
from platepick.operators.ridge import normal_sums, solve_ridge_column
from platepick.session import map_concurrently
from platepick.sources.datasets import Dataset
from platepick.sources.scratch import materialize
from platepick.sources.tables import KeyedTable

USER, RESTAURANT = "user", "restaurant"
ID_COLUMNS = {USER: "user_id", RESTAURANT: "business_id"}

# Sentinel user id for a guest known only by their posts. Real ids never contain a NUL character.
GUEST_USER_ID = "\0guest"

# User vectors are initialised almost identically, so a restaurant's first vector reflects its mean rating.
_COMMON_START, _START_NOISE = 2.0, 0.05


@dataclass(frozen=True)
class TasteSettings:
    """ALS hyperparameters. Regularisation is scaled by each user's or restaurant's rating count.

    ``nonnegative`` constrains all factors to be at least 0.
    """

    rank: int = 8
    regularisation: float = 0.1
    iterations: int = 10
    seed: int = 1
    nonnegative: bool = False

    def __post_init__(self):
        if self.rank < 1 or self.iterations < 1 or self.regularisation <= 0:
            raise InvalidArgumentError(
                "rank, iterations and regularisation must all be positive"
            )


@dataclass(frozen=True)
class TasteGrid:
    """Hyperparameter values for a grid search."""

    ranks: tuple[int, ...] = (TasteSettings.rank,)
    regularisations: tuple[float, ...] = (TasteSettings.regularisation,)
    iterations: tuple[int, ...] = (TasteSettings.iterations,)

    def settings(self) -> list[TasteSettings]:
        """Return the settings for every hyperparameter combination."""
        return [
            TasteSettings(*values)
            for values in product(self.ranks, self.regularisations, self.iterations)
        ]


@dataclass(frozen=True)
class TasteModel:
    """A trained ALS model.

    ``vectors`` has ``side``, ``id``, ``ratings`` and ``factors`` for each user and restaurant with a training rating.
    """

    vectors: DataFrame
    settings: TasteSettings

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        settings: TasteSettings = TasteSettings(),
        save_to: Dataset | None = None,
    ) -> "TasteModel":
        """Train on ``user_id``, ``business_id`` and ``rating``. The input is scanned twice and is not deduplicated.

        If ``save_to`` is given, the model is saved and reloaded, which avoids an intermediate copy.
        """
        return TrainingSet(ratings).fit(settings, save_to=save_to)

    def materialized(self) -> "TasteModel":
        """Return the model with its vectors materialized, for jobs that read them repeatedly."""
        return TasteModel(materialize(self.vectors), self.settings)

    def side(self, side: str) -> DataFrame:
        """Return ``id`` and ``vector`` for all users or all restaurants."""
        return self.vectors.filter(col("side") == side).select(
            "id", col("factors").alias("vector")
        )

    def with_factors(self, rows: DataFrame, side: str, how: str = "inner") -> DataFrame:
        """Add ``user_factors`` or ``restaurant_factors`` to ``rows``, joining on that side's id column."""
        return rows.join(
            self.side(side).toDF(ID_COLUMNS[side], f"{side}_factors"),
            ID_COLUMNS[side],
            how,
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add an unclipped ``predicted`` rating, which is null if the user or restaurant is unknown."""
        joined_df = self.with_factors(
            self.with_factors(pairs, RESTAURANT, "left"), USER, "left"
        )
        return joined_df.select(
            *pairs.columns, dot("user_factors", "restaurant_factors").alias("predicted")
        )

    def rating_sums(self, ratings: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Aggregate ratings by ``keys`` into normal equation ``sums``. Unknown restaurants are excluded."""
        matched_df = self.with_factors(ratings, RESTAURANT)
        return normal_sums(
            matched_df, keys, "restaurant_factors", "rating", self.settings.rank
        )

    def best_vector(self, sums: Column | str) -> Column:
        """Solve the ridge regression for a user's factor vector, given their ``rating_sums``."""
        return solve_ridge_column(
            sums,
            self.settings.rank,
            self.settings.regularisation,
            self.settings.nonnegative,
        )

    def fold_in(self, ratings: DataFrame) -> DataFrame:
        """Fit user factors to ``ratings`` with restaurant factors fixed. The result has the schema of ``vectors``."""
        count = element_at("sums", -1).cast("bigint")
        users = self.rating_sums(ratings, ["user_id"]).select(
            lit(USER), "user_id", count, self.best_vector("sums")
        )
        return users.toDF(*self.vectors.columns)

    @staticmethod
    def table(dataset: Dataset) -> KeyedTable:
        """Return a saved model's factor table, into which folded-in users can be upserted."""
        return KeyedTable(dataset, ["side", "id"])

    def save(self, dataset: Dataset, **metadata) -> "TasteModel":
        """Publish the vectors keyed by their string ids and return the reloaded model."""
        self.table(dataset).replace(
            self.vectors, settings=asdict(self.settings), **metadata
        )
        return self.load(dataset)

    @classmethod
    def load(
        cls, dataset: Dataset, restaurants: DataFrame | None = None
    ) -> "TasteModel":
        """Load the saved model, including folded-in users. If ``restaurants`` is given, load only their vectors."""
        keys_df = (
            restaurants
            and restaurants.select(lit(RESTAURANT), "business_id")
            .toDF("side", "id")
            .distinct()
        )
        return cls(
            cls.table(dataset).read(keys_df), TasteSettings(**dataset.notes["settings"])
        )


def _seeded_vector(settings: TasteSettings) -> Column:
    scale = _START_NOISE / 2**63
    noise = [
        xxhash64(lit(settings.seed), lit(dim), "id") * scale
        for dim in range(settings.rank)
    ]
    return array(noise[0] + _COMMON_START, *noise[1:])


def _number(side: Column, key: Column, salt: int) -> Column:
    hashed = shiftrightunsigned(xxhash64(lit(salt), side, key), 1)
    return when((side == USER) & (key == GUEST_USER_ID), 0).otherwise(hashed)


def _assign_numeric_ids(ids: DataFrame) -> tuple[DataFrame, int]:
    """Hash each ``side`` and ``id`` to a surrogate key, ``number``, using the first salt that has no collisions."""
    for salt in count():
        hashed_df = ids.withColumn("number", _number(col("side"), col("id"), salt))
        if not hashed_df.groupBy("number").count().filter(col("count") > 1).count():
            return hashed_df, salt


class TrainingSet:
    """A user-by-restaurant rating matrix with numeric ids, materialized once for reuse across fits.

    Numeric ids are collision-checked hashes, so they can be added to ratings without a join. The guest's is 0.
    Pass ``counted`` to reuse precomputed ``ratings`` counts per ``side`` and ``id``. It should include ids that appear
    only in held-out ratings, with a count of 0, so that they are checked for collisions too.
    """

    def __init__(
        self,
        ratings: DataFrame,
        chunk_ratings: int = CHUNK_ENTRIES,
        counted: DataFrame | None = None,
    ):
        if counted is None:
            stacked_ids = stack(
                lit(2), lit(USER), "user_id", lit(RESTAURANT), "business_id"
            ).alias("side", "id")
            ids = ratings.select(stacked_ids, lit(1).alias("ratings"))
            counted = materialize(
                ids.groupBy("side", "id").agg(F.sum("ratings").alias("ratings"))
            )
        id_mapping, salt = _assign_numeric_ids(counted)
        self.numbers = id_mapping.filter(col("ratings") > 0)
        self._salt = salt
        size = counted.filter(col("side") == USER).agg(F.sum("ratings")).first()[0] or 0
        self._chunking = Chunking(
            size, chunk_ratings, ratings.sparkSession.sparkContext.defaultParallelism
        )
        # Counts are only needed for skewed keys that must be split. There are at most a few of these per chunk.
        skewed = (
            self.numbers.filter(self._chunking.parts(col("ratings")) > 1)
            .select("number", "ratings")
            .collect()
        )
        counts = create_map(*[lit(value) for row in skewed for value in row]).cast(
            "map<bigint, bigint>"
        )

        entries_df = ratings.select(
            *ID_COLUMNS.values(), "rating", xxhash64(*ratings.columns).alias("hash")
        )
        for side, axis in {USER: "row", RESTAURANT: "column"}.items():
            key = col(ID_COLUMNS[side])
            numeric_id = _number(lit(side), key, salt)
            placement = self._chunking.place(
                numeric_id, key, coalesce(counts[numeric_id], lit(1)), col("hash")
            )
            entries_df = entries_df.filter(key.isNotNull()).withColumn(axis, placement)
        self.entries = materialize(
            entries_df.select(
                "row", "column", col("rating").cast("double").alias("value")
            )
        )
        self._layouts = build_layouts(self.entries, self._chunking)
        self._place = self._chunking.place(
            col("number"), col("id"), col("ratings"), lit(0)
        )

    def fit(
        self,
        settings: TasteSettings,
        start: TasteModel | None = None,
        save_to: Dataset | None = None,
    ) -> TasteModel:
        """Train a model, optionally warm-starting from the user factors of ``start`` (zeros for missing users).

        An empty training set gives an empty model. If ``save_to`` is given, the model is saved and reloaded.
        """
        model = self.named(
            *self.learn(settings, self.opening(settings, start)), settings
        )
        return model.materialized() if save_to is None else model.save(save_to)

    def opening(
        self, settings: TasteSettings, start: TasteModel | None = None
    ) -> DataFrame:
        """Build the initial user factor messages for ``learn``. Only the rank and seed of ``settings`` are used."""
        users = (
            self.numbers.filter(col("side") == USER)
            .select("id", self._place.alias("row"))
            .select("id", "row.*")
        )
        if start is None:
            # Vectors are larger than their ids, so generate them after repartitioning to reduce shuffle size.
            users = users.repartition("chunk").withColumn(
                "vector", _seeded_vector(settings)
            )
        else:
            users = users.join(start.side(USER), "id", "left")
            users = users.withColumn(
                "vector", coalesce("vector", lit([0.0] * settings.rank))
            )
        return build_initial_messages(
            self._layouts, users.drop("id"), self._chunking, settings.rank
        )

    def learn(
        self, settings: TasteSettings, initial_messages: DataFrame
    ) -> tuple[PackedFactors, PackedFactors]:
        """Run ALS and return the packed user and restaurant factors."""
        objective = Objective(
            settings.rank, settings.regularisation, settings.nonnegative
        )
        return factorise(
            self._layouts,
            initial_messages,
            self._chunking,
            objective,
            settings.iterations,
        )

    def named(
        self, users: PackedFactors, restaurants: PackedFactors, settings: TasteSettings
    ) -> TasteModel:
        """Build a model from the factors returned by ``learn``, lazily mapping them back to their string ids."""

        def attach_ids(side: str, factors: PackedFactors) -> DataFrame:
            factors_df = factors.labelled(
                self.numbers.filter(col("side") == side), self._place
            )
            return factors_df.select(
                "side", "id", "ratings", col("vector").alias("factors")
            )

        return TasteModel(
            attach_ids(USER, users).union(attach_ids(RESTAURANT, restaurants)), settings
        )

    def residuals(
        self, held_out: DataFrame, size: int, user_counts: DataFrame
    ) -> Residuals:
        """Combine the training ratings (as split ``train``) with the ``held_out`` splits for evaluation.

        Ratings whose user or restaurant was not seen in training are ignored. ``size`` is the row count of
        ``held_out``, and ``user_counts`` has the ``count`` of ratings per ``user_id`` across all splits.
        """
        row, column = (
            _number(lit(side), col(ID_COLUMNS[side]), self._salt)
            for side in (USER, RESTAURANT)
        )
        eval_df = held_out.select(row, column, col("rating").cast("double"), "split")
        train_df = self.entries.selectExpr(
            "row.number AS row", "column.number AS column", "value", "'train' AS split"
        )
        chunking = Chunking(self._chunking.entries + size, self._chunking.chunk_entries)
        row_counts = user_counts.select(row.alias("row"), "count")
        return Residuals(
            train_df.union(eval_df).dropna(subset="value"), row_counts, chunking
        )


@dataclass(frozen=True)
class Evaluation:
    """A model with the row count and RMSE of each split. The RMSE is None for a split with no predictions."""

    model: TasteModel
    rows: dict[str, int]
    errors: dict[str, float | None]

    @classmethod
    def of(cls, model: TasteModel, predicted: DataFrame) -> "Evaluation":
        """Compute each split's row count and RMSE from the ``split``, ``rating`` and ``predicted`` columns."""
        row_counts = dict.fromkeys(TRAIN_VALIDATION_TEST, 0)
        errors = dict.fromkeys(TRAIN_VALIDATION_TEST)
        for split, size, error in (
            predicted.groupBy("split")
            .agg(F.count("*"), rmse("rating", "predicted"))
            .collect()
        ):
            row_counts[split], errors[split] = size, error
        return cls(model, row_counts, errors)

    def figures(self) -> dict[str, float | None]:
        """Return split sizes, hyperparameters and RMSEs for reporting."""
        return {
            **{f"{split}_rows": size for split, size in self.rows.items()},
            **asdict(self.model.settings),
            **{f"{split}_rmse": error for split, error in self.errors.items()},
        }


def _aggregate_ratings(ratings: DataFrame, is_train: Column) -> DataFrame:
    """Count training rows (``ratings``) and all rows (``count``) per user, restaurant and split in a single pass."""
    renamed_df = ratings.select(*ID_COLUMNS.values(), "split", is_train).toDF(
        *ID_COLUMNS, "split", "is_trained"
    )
    grouped = renamed_df.unpivot(
        "is_trained", [*ID_COLUMNS, "split"], "side", "id"
    ).groupBy("side", "id")
    return materialize(
        grouped.agg(
            count_if("is_trained").alias("ratings"), F.count("*").alias("count")
        )
    )


def evaluate_grid(ratings: DataFrame, grid: TasteGrid) -> list[Evaluation]:
    """Fit a model for each hyperparameter combination on the ``train`` split and evaluate it on every split.

    Candidate models are not materialized, because most are never read.
    """
    is_train = col("split").eqNullSafe("train")
    side = col("side")
    stats = _aggregate_ratings(ratings, is_train)
    train_set = TrainingSet(
        ratings.filter(is_train), counted=stats.filter(side != "split").drop("count")
    )
    sizes = dict.fromkeys(TRAIN_VALIDATION_TEST, 0) | dict(
        stats.filter(side == "split").select("id", "count").collect()
    )
    user_counts = stats.filter(side == USER).select(col("id").alias("user_id"), "count")
    residuals = train_set.residuals(
        ratings.filter(~is_train), sum(sizes.values()) - sizes["train"], user_counts
    )
    settings_by_rank = {settings.rank: settings for settings in grid.settings()}
    initial_messages_by_rank = {
        rank: train_set.opening(settings) for rank, settings in settings_by_rank.items()
    }

    def evaluate(settings: TasteSettings) -> Evaluation:
        factors = train_set.learn(settings, initial_messages_by_rank[settings.rank])
        errors = dict.fromkeys(sizes) | residuals.rmse(
            *[side_factors.numbered() for side_factors in factors]
        )
        return Evaluation(train_set.named(*factors, settings), sizes, errors)

    return map_concurrently(ratings.sparkSession, evaluate, grid.settings())


def select_best_model(evaluations: Sequence[Evaluation]) -> Evaluation:
    """Return the evaluation with the lowest validation RMSE, breaking ties by lower rank, then lower regularisation."""
    candidates = [
        result for result in evaluations if result.errors["validation"] is not None
    ]
    if not candidates:
        raise InsufficientDataError(
            "no model has a validation RMSE, because none can predict any validation rating"
        )
    return min(
        candidates,
        key=lambda e: (
            e.errors["validation"],
            e.model.settings.rank,
            e.model.settings.regularisation,
        ),
    )
