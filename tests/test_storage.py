"""Tests for versioned outputs, keyed tables, city partitions, text formats and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error, when

from platepick.errors import InvalidArgumentError, ConcurrentWriteError, MissingInput
from platepick.sources.catalog import Catalog
from platepick.sources.city_table import CityTable
from platepick.sources.datasets import Folder
from platepick.sources.labeled_vectors import read_labeled_vectors
from platepick.sources.scratch import checkpoint_root, materialize, scratch_scope
from platepick.sources.tables import SEGMENTS_PER_MERGE, KeyedTable, refresh_aggregates
from platepick.sources.text_lines import read_post_lines
from tests.support import (
    assert_rows_equal,
    measuring,
    read_csv_output,
    create_dataframe,
    write_lines,
)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


def test_failed_write_preserves_previous_version(spark, folder):
    dataset = folder["numbers"]
    with pytest.raises(MissingInput):
        dataset.read_table()
    initial_df = dataset.write_table(spark.range(3))
    with pytest.raises(PySparkException, match="stopped"):
        dataset.write_table(
            initial_df.select(
                when(initial_df.id < 2, 9).otherwise(raise_error("stopped")).alias("id")
            )
        )
    assert_rows_equal(dataset.read_table(), [(0,), (1,), (2,)])
    assert_rows_equal(dataset.write_table(initial_df.filter("id > 1")), [(2,)])


def test_concurrent_write_raises(folder):
    with pytest.raises(ConcurrentWriteError), folder["report"].publish():
        folder["report"].write_report({"rows": 1})
    assert folder["report"].notes == {"rows": 1}


def test_listing_is_one_file_in_rank_order(spark, folder):
    names = ['say "hi", twice', " padded ", "two\nlines"]
    df = create_dataframe(spark, "rank int, name string", enumerate(names)).repartition(
        3
    )
    folder["list"].write_listing(df, {"name": "Restaurant name"})
    assert list(read_csv_output(folder["list"])["Restaurant name"]) == names


def test_upserts_and_aggregates_are_correct_across_segment_merges(spark, folder):
    table = KeyedTable(folder["rows"], ["key"], order=["arrival"])
    totals, expected = KeyedTable(folder["totals"], ["value"], sums=["keys"]), {}

    def aggregate_changes(changes_df):
        return changes_df.groupBy("value").agg(F.sum("sign").alias("keys"))

    for batch in range(SEGMENTS_PER_MERGE + 2):
        rows = [
            (key, batch * key % 5, batch % 3 or None) for key in range(batch, batch + 6)
        ]
        table.write(create_dataframe(spark, "key int, arrival int, value int", rows))
        expected |= {
            row[0]: row for row in rows if row[1] >= expected.get(row[0], row)[1]
        }
        if batch % 3 == 0:
            refresh_aggregates(totals, table, ["value"], aggregate_changes)
    refresh_aggregates(totals, table, ["value"], aggregate_changes)
    assert len(table.dataset.notes["segments"]) == 3
    assert_rows_equal(
        totals.read().filter("keys > 0"),
        table.read().groupBy("value").count().collect(),
    )
    assert_rows_equal(table.read(), expected.values())
    table.compact()
    assert_rows_equal(table.read(), expected.values())


def test_changes_from_excerpt_match_table_lookup_across_segment_merges(spark, folder):
    table = KeyedTable(folder["rows"], ["key"], order=["arrival"])
    schema = "key int, arrival int, value int"
    for value in (7, None):
        table.write(
            create_dataframe(
                spark, schema, [(key, 2, value) for key in range(value or 3)]
            )
        )
    excerpt = table.excerpt(
        create_dataframe(spark, "key int", zip(range(1, 20))), ["value"]
    )
    for batch in range(1, SEGMENTS_PER_MERGE):
        previous_version = table.dataset.version
        table.write(
            create_dataframe(
                spark,
                schema,
                [(key, batch * key % 5, batch % 3 or None) for key in range(batch, 9)],
            )
        )
        assert_rows_equal(
            table.changes(previous_version, ["value"], excerpt),
            table.changes(previous_version, ["value"]).collect(),
        )
    assert len(table.dataset.notes["segments"]) == 2


def test_changes_for_few_keys_read_only_matching_pages(spark, folder):
    table = KeyedTable(folder["rows"], ["id"])
    num_rows = 2_000_000
    table.replace(spark.range(num_rows).withColumn("value", lit(1)))
    table.write(spark.range(0, num_rows, num_rows // 50).withColumn("value", lit(2)))
    with measuring(spark) as metrics:
        assert_rows_equal(
            table.changes(1, ["value"]).groupBy("value", "sign").count(),
            [(1, -1, 50), (2, 1, 50)],
        )
    assert 0 < metrics["read"] < num_rows / 5 and metrics["shuffled"] < 5000


def test_changes_since_unknown_version_raises(spark, folder):
    table = KeyedTable(folder["rows"], ["id"])
    table.write(spark.range(1).withColumn("value", lit(1)))
    with pytest.raises(MissingInput, match="v00007"):
        table.changes(7, ["value"])


def test_read_city_scans_only_matching_partition(spark, folder):
    keys = [
        "oakby",
        "a/b",
        "a_b",
        "l'anse",
        "josé",
        "007",
        "null",
        "x=%41*",
        "..",
        "long" * 100,
    ]
    cities = CityTable(folder["cities"])
    cities.write(
        create_dataframe(spark, "city_key string, business_id string", zip(keys, keys))
    )
    assert_rows_equal(cities.read(), zip(keys, keys))
    for key in keys:
        city_df = cities.read_city(f" {key.upper()}")
        assert_rows_equal(city_df, [(key, key)])
        assert len(city_df.inputFiles()) == 1
    assert cities.read_city("Atlantis").isEmpty() and cities.read_city(" ").isEmpty()


# These lines are malformed on purpose.
@pytest.mark.parametrize(
    "line",
    ["1\t(4.0,(100,[1,2],[1.0]))", "1\t(4.0,(100,[100],[1.0]))", "1\t(4.0,(100,[", ""],
)
def test_malformed_vector_line_raises_on_read(spark, tmp_path, line):
    write_lines(tmp_path / "vectors.txt", [line, "2\t(4.0,(100,[],[]))"])
    with pytest.raises(PySparkException, match="malformed labelled vector"):
        read_labeled_vectors(spark, str(tmp_path)).select("id").collect()


def test_line_order_is_preserved_across_splits_and_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    lines = [f"line number {i}" for i in range(900)]
    write_lines(tmp_path / "z.txt", lines[:500], arrived=1)
    write_lines(tmp_path / "a.txt", lines[500:], arrived=2)
    assert_rows_equal(
        read_post_lines(session, str(tmp_path)).select("post_id", "line"),
        enumerate(lines, 1),
    )


def test_scratch_scope_removes_only_its_own_files(spark):
    def write_scratch_file(df) -> Path:
        return Path(materialize(df).inputFiles()[0].removeprefix("file://"))

    unscoped_path = write_scratch_file(spark.range(1))
    with scratch_scope(spark):
        scoped_path = write_scratch_file(spark.range(1))
        assert scoped_path.exists() and scoped_path.is_relative_to(
            checkpoint_root(spark).removeprefix("file:")
        )
    assert unscoped_path.exists() and not scoped_path.exists()


def test_cluster_without_shared_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InvalidArgumentError, match="spark.checkpoint.dir"):
        checkpoint_root(cluster_session)


def test_missing_table_raises_and_stop_words_default_to_english(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path))
    with pytest.raises(MissingInput, match="reviews"):
        catalog.table("reviews")
    assert "the" in catalog.stop_words
