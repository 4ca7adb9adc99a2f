"""Tests that streaming results are unaffected by batch boundaries, arrival order, duplicates and crashes."""

import time
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from platepick.sources.datasets import Folder
from platepick.sources.schemas import SCHEMAS
from platepick.streaming.dump import stream_city_checkins, stream_ingest_dump
from platepick.streaming.posts import stream_post_mentions
from platepick.streaming.requests import stream_answer_requests
from platepick.streaming.reviews import (
    stream_good_bad_counts,
    stream_monthly_review_trend,
    stream_review_upsert,
)
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    crashing_at,
    measuring,
    write_lines,
)
from tests.town import generate_town_tables


class StreamingSource:
    """File source for the town dataset. Tables in ``streamed_tables`` start empty and grow one file at a time."""

    def __init__(self, base_dir: Path, *streamed_tables: str):
        self.path = str(base_dir / "inbox")
        self.output = str(base_dir / "output")
        self.rows = generate_town_tables()
        for table_name, rows in self.rows.items():
            Path(self.path, f"{table_name}.parquet").mkdir(parents=True)
            if table_name not in streamed_tables:
                self.deliver(table_name, rows)

    def deliver(self, table_name: str, rows: list[tuple]) -> None:
        table_dir = Path(self.path, f"{table_name}.parquet")
        pq.write_table(
            create_arrow_table(SCHEMAS[table_name], rows), table_dir / ".arriving"
        )
        (table_dir / ".arriving").rename(
            table_dir / f"part{len(list(table_dir.iterdir()))}.parquet"
        )


@pytest.mark.parametrize(
    ("job", "source", "last_table"),
    [
        (stream_review_upsert, "reviews", "current_reviews"),
        (stream_good_bad_counts, "reviews", "live_good_bad"),
        (stream_monthly_review_trend, "reviews", "monthly_reviews"),
        (stream_ingest_dump, "dump_lines", "rejected_lines"),
        (stream_city_checkins, "dump_lines", "hourly_city_checkins"),
        (stream_post_mentions, "posts", "daily_authors"),
        (stream_answer_requests, "visit_requests", "popular_answers"),
    ],
)
def test_stream_recovers_from_mid_batch_crash(
    spark, town, tmp_path, job, source, last_table
):
    file_source = StreamingSource(tmp_path, source)
    file_source.deliver(source, file_source.rows[source][1::2])
    job(spark, file_source.path, file_source.output)
    file_source.deliver(source, file_source.rows[source][::2])
    with pytest.raises(StreamingQueryException, match="Crash"), crashing_at(last_table):
        job(spark, file_source.path, file_source.output)
    assert_matches_sql(
        job(spark, file_source.path, file_source.output), job.__name__, town
    )


def test_late_duplicate_does_not_trigger_full_scan_of_seen_ids(spark, tmp_path):
    file_source = StreamingSource(tmp_path, "reviews")
    reviews = [
        (n, "b000", "u", Decimal(4), None, datetime(2024, 1, 1)) for n in range(200_001)
    ]
    file_source.deliver("reviews", reviews[:-1])
    stream_monthly_review_trend(spark, file_source.path, file_source.output)
    file_source.deliver("reviews", [reviews[0], reviews[-1]])
    with measuring(spark) as metrics:
        trend_df = stream_monthly_review_trend(
            spark, file_source.path, file_source.output
        )
    assert trend_df.first().good_count == len(reviews) and 0 < metrics["read"] < 20_000


def test_resolved_tag_is_not_looked_up_again(spark, tmp_path):
    file_source = StreamingSource(tmp_path, "posts")
    versions = []
    for post_id in (1, 2):
        # This post is synthetic test data.
        file_source.deliver(
            "posts", [(post_id, "u001", datetime(2025, 3, 1), "nice #the-light-house")]
        )
        mentions_df = stream_post_mentions(spark, file_source.path, file_source.output)
        versions.append(Folder(spark, file_source.output)["resolved_tags"].version)
    assert_rows_equal(mentions_df.drop("day"), [("island", 2, 0, 1)])
    assert versions[0] == versions[1]
