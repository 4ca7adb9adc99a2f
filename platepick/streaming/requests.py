"""Streaming job that answers visit requests with popularity-based recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from platepick.operators.ranking import top_per_group
from platepick.plans.popularity.rankings import eligible_restaurants, popularity_order
from platepick.plans.popularity.requests import CITY_DAY, with_question
from platepick.sources.catalog import Catalog
from platepick.sources.datasets import Folder
from platepick.sources.scratch import materialize
from platepick.sources.tables import AppendTable
from platepick.streaming.runner import (
    Batch,
    Pace,
    for_each_batch,
    once_per_id,
    table_stream,
)


def stream_answer_requests(
    spark: SparkSession, tables: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Answer each incoming request exactly once with the most popular restaurant for its city and weekday.

    ``status`` is ``answered``, ``no_match`` if no restaurant is eligible, or ``invalid``.
    """
    catalog = Catalog(spark, tables)
    folder = Folder(spark, output)
    top_restaurants = materialize(
        top_per_group(eligible_restaurants(catalog), CITY_DAY, popularity_order(), 1)
    )
    answers = AppendTable(folder["popular_answers"])
    status = (
        when(col("question").isNull(), "invalid")
        .when(col("business_id").isNull(), "no_match")
        .otherwise("answered")
    )

    def process_batch(batch: Batch) -> None:
        answered = with_question(batch.rows).join(top_restaurants, CITY_DAY, "left")
        batch.write_once(
            answers,
            answered.select(
                "request_id", status.alias("status"), "business_id", "checkins"
            ),
        )

    dedup_and_process = once_per_id(
        AppendTable(folder["popular_answers_seen"]), ["request_id"], process_batch
    )
    for_each_batch(
        table_stream(catalog, "visit_requests", pace),
        folder,
        "popular_answers",
        pace,
        dedup_and_process,
    )
    return answers.read()
