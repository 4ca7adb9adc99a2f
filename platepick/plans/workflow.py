"""End-to-end pipeline from a dump to a recommendation, run in dependency order and resumable at any point."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from platepick.errors import InvalidArgumentError
from platepick.plans.loading.extracts import (
    RESTAURANT_REVIEWS,
    RESTAURANTS,
    extract_restaurants_and_reviews,
)
from platepick.plans.loading.ingest import ingest_dump
from platepick.plans.loading.merge import compact_tables, sync_from_catalog
from platepick.plans.popularity.rankings import (
    ANSWER,
    DEFAULT_CITY,
    SUNDAY,
    check_weekday,
    eligible_in_city,
)
from platepick.plans.popularity.tables import (
    CITY_CHECKINS,
    GOOD_BAD,
    write_popularity_tables,
)
from platepick.plans.posts.ratings import POST_RATINGS, read_post_ratings
from platepick.plans.posts.tags import MATCHED_POSTS, UNTAGGED_POSTS
from platepick.plans.taste.guest import (
    ALL_RATINGS,
    GUEST_FAVOURITES,
    GUEST_LIST,
    publish_guest_ranking,
    learn_guest_favourites,
    match_guest_posts,
)
from platepick.plans.taste.training import TASTE_REPORT
from platepick.plans.text.features import (
    BUCKET_WEIGHTS,
    FEATURES,
    prepare_review_features,
)
from platepick.plans.text.predictor import RATING_PREDICTOR, train_from_features
from platepick.session import map_concurrently
from platepick.sources import files
from platepick.sources.catalog import Catalog, keyed_table
from platepick.sources.datasets import Folder
from platepick.sources.dump import LOADED_TYPES, Dump
from platepick.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

_TABLES = [record_type.table for record_type in LOADED_TYPES]


@dataclass(frozen=True)
class Step:
    """A pipeline step with its input and output datasets in the work folder."""

    name: str
    run: Callable[[], Any]
    reads: Sequence[str]
    writes: Sequence[str]
    arguments: Mapping[str, Any] = field(default_factory=dict)

    def ensure(self, folder: Folder) -> None:
        """Run the step unless it already completed with the same inputs and its outputs are still current.

        Fails fast if an input is missing or partially written.
        """

        def get_state() -> dict[str, Any]:
            return {
                "arguments": dict(self.arguments),
                "reads": folder.require(*self.reads),
                "writes": {name: folder[name].version for name in self.writes},
            }

        checkpoint = folder[f"steps/{self.name}"]
        if checkpoint.notes == get_state():
            logger.info("step %s is up to date", self.name)
            return
        logger.info("running step %s", self.name)
        with scratch_scope(folder.spark):
            self.run()
        checkpoint.write_report(get_state())


# A stage is a list of independent branches that run concurrently. Steps within a branch run sequentially.
Stage = list[list[Step]]


def _load(
    catalog: Catalog, table_names: Sequence[str], dump: str, folder: Folder
) -> None:
    spark = folder.spark
    # Ingest the dump first so that the much larger stored tables are shuffled and written only once.
    ingest_dump(spark, dump, folder.path)
    map_concurrently(
        spark, lambda name: sync_from_catalog(catalog, folder, name), table_names
    )
    # Several downstream steps read these tables, so deduplicate them by key once here.
    compact_tables(spark, folder.path)


def _build_stages(
    folder: Folder, dump: str, tables: str, posts: str, city: str, weekday: int
) -> list[Stage]:
    spark, path = folder.spark, folder.path
    post_catalog = Catalog(spark, posts)
    post_path = (
        post_catalog.parquet_path("posts") if post_catalog.has("posts") else posts
    )
    catalog = Catalog(spark, tables)
    is_separate_folder = tables.rstrip("/") != path
    source_tables = [
        name
        for name in [*_TABLES, "stop_words"]
        if is_separate_folder and catalog.has(name)
    ]
    load = Step(
        "load",
        lambda: _load(catalog, source_tables, dump, folder),
        reads=[],
        writes=_TABLES,
        arguments={
            "dump": files.fingerprint(spark, Dump(spark, dump).path),
            "stored": map_concurrently(spark, catalog.fingerprint, source_tables),
        },
    )
    extracts = Step(
        "extracts",
        lambda: extract_restaurants_and_reviews(spark, path, path, overwrite=True),
        reads=["businesses", "reviews"],
        writes=[RESTAURANTS, RESTAURANT_REVIEWS],
    )
    features = Step(
        "features",
        lambda: prepare_review_features(spark, path, path, extracts=path),
        reads=[RESTAURANT_REVIEWS],
        writes=[FEATURES, BUCKET_WEIGHTS],
    )
    popularity = Step(
        "popularity",
        lambda: write_popularity_tables(
            Catalog(spark, path).with_extract(folder[RESTAURANT_REVIEWS].read_table()),
            folder,
        ),
        reads=["businesses", "checkins", RESTAURANT_REVIEWS],
        writes=[GOOD_BAD, CITY_CHECKINS],
    )
    predictor = Step(
        "predictor",
        lambda: train_from_features(spark, path, path),
        reads=features.writes,
        writes=[RATING_PREDICTOR],
    )
    matching = Step(
        "matching",
        lambda: match_guest_posts(folder, posts, folder),
        reads=[RESTAURANTS],
        writes=[MATCHED_POSTS, UNTAGGED_POSTS],
        arguments={"posts": files.fingerprint(spark, post_path)},
    )
    tastes = Step(
        "tastes",
        lambda: learn_guest_favourites(folder, folder),
        reads=[*extracts.writes, RATING_PREDICTOR, MATCHED_POSTS],
        writes=[POST_RATINGS, ALL_RATINGS, TASTE_REPORT, GUEST_FAVOURITES, GUEST_LIST],
    )
    answer = Step(
        "answer",
        lambda: publish_guest_ranking(eligible_in_city(folder, city, weekday), folder),
        reads=[RESTAURANTS, *popularity.writes, GUEST_FAVOURITES],
        writes=[ANSWER],
        arguments={"city": city, "weekday": weekday},
    )
    return [
        [[load, extracts]],
        [[features, predictor], [matching], [popularity]],
        [[tastes, answer]],
    ]


def _row_counts(folder: Folder) -> DataFrame:
    """Return the row count of each main dataset written so far."""
    datasets = {
        record_type.name: keyed_table(folder, record_type.table).read()
        for record_type in LOADED_TYPES
    }
    for name in (
        RESTAURANTS,
        RESTAURANT_REVIEWS,
        FEATURES,
        GOOD_BAD,
        POST_RATINGS,
        ALL_RATINGS,
    ):
        if folder[name].exists():
            datasets[name] = (
                read_post_ratings(folder)
                if name == POST_RATINGS
                else folder[name].read_table()
            )
    counts = [df.agg(lit(name), count("*")) for name, df in datasets.items()]
    return reduce(DataFrame.union, counts).toDF("dataset", "row_count")


def run_all_steps(
    spark: SparkSession,
    dump: str,
    output: str | None = None,
    city: str = DEFAULT_CITY,
    weekday: int = SUNDAY,
    tables: str | None = None,
    post_files: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Run the pipeline from dump to recommendation in one work folder, and return row counts for its main datasets.

    The dump is upserted into the stored ``tables``, which default to the dump's location and may be absent.
    Reruns skip completed steps and repeat any that were interrupted or whose inputs changed: a different city
    reruns only the last step, while a new dump, stored table or stop word list reruns all of them.
    """
    check_weekday(weekday)
    folder = Folder(spark, output)
    tables = tables or dump
    if not post_files and not Catalog(spark, tables).has("posts"):
        raise InvalidArgumentError(f"{tables} has no posts table; name the post files")
    stages = _build_stages(folder, dump, tables, post_files or tables, city, weekday)
    names = [step.name for stage in stages for branch in stage for step in branch]
    if stop_after not in (None, *names):
        raise InvalidArgumentError(f"stop_after must be one of {', '.join(names)}")
    steps_to_run = names[: names.index(stop_after) + 1] if stop_after else names

    def run_branch(branch: list[Step]) -> None:
        for step in branch:
            if step.name in steps_to_run:
                step.ensure(folder)

    for stage in stages:
        map_concurrently(spark, run_branch, stage)
    return _row_counts(folder)
