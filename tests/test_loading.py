"""Tests that loads are idempotent and recover from failures without losing or duplicating data."""

import gzip
from pathlib import Path

import pytest

from platepick.errors import MissingInput, OutputExists
from platepick.plans.audit.integrity import profile_dump_fields
from platepick.plans.loading.deliveries import load_delivery
from platepick.plans.loading.extracts import extract_restaurants_and_reviews
from platepick.plans.loading.ingest import (
    ingest_businesses,
    ingest_dump,
    ingest_reviews,
    load_in_instalments,
)
from platepick.plans.loading.merge import merge_reviews
from platepick.plans.loading.refresh import (
    extend_user_ordinals,
    refresh_city_checkins,
    refresh_good_bad_counts,
    refresh_label_word_counts,
)
from platepick.sources.catalog import Catalog
from platepick.sources.datasets import Folder
from platepick.sources.tables import AppendTable
from tests.support import (
    Crash,
    assert_matches_sql,
    assert_rows_equal,
    crashing_at,
    collect_sorted_tuples,
    write_dump_table,
    write_lines,
)
from tests.town import record


@pytest.mark.parametrize(
    "job",
    [
        ingest_dump,
        refresh_good_bad_counts,
        refresh_label_word_counts,
        extend_user_ordinals,
    ],
)
def test_job_is_idempotent(spark, town, tmp_path, job):
    job(spark, town, str(tmp_path))
    assert_matches_sql(job(spark, town, str(tmp_path)), job.__name__, town)


def test_deduplication_keeps_last_line_of_latest_file_regardless_of_load_order(
    spark, tmp_path
):
    def make_review(stars: int) -> str:
        return record("review", business_id="b", user_id="u", stars=stars)

    write_lines(tmp_path / "new" / "z.json", [make_review(2)], arrived=2)
    write_lines(
        tmp_path / "new" / "a.json", [make_review(3), "", make_review(4)], arrived=3
    )
    write_lines(tmp_path / "old" / "m.json", [make_review(1)] * 9, arrived=1)
    tables = str(tmp_path / "tables")
    assert_rows_equal(
        ingest_dump(spark, str(tmp_path / "new"), tables),
        [("review", 3, 0, 2, 1), ("other", 1, 1, 0, 0)],
    )
    assert_rows_equal(
        ingest_reviews(spark, str(tmp_path / "old"), tables).select("stars"), [(4,)]
    )


def _write_dump(folder: Path, dump_format: str, stars: int, arrived: int) -> str:
    """Write a dump with one repeated review and one intentionally malformed line. Later dumps have lower line numbers."""
    lines = [record("review", business_id="b", user_id="u", stars=stars)] * (
        9 - arrived
    ) + [f"broken {stars}"]
    if dump_format == "table":
        return write_dump_table(folder, lines, arrived)
    write_lines(folder / "dump.json", lines, arrived)
    return str(folder)


@pytest.mark.parametrize(
    "forms", [("file", "table"), ("table", "table"), ("table", "file")]
)
def test_merge_prefers_latest_dump_regardless_of_format(spark, town, tmp_path, forms):
    old_dump = _write_dump(tmp_path / "z", forms[0], 1, arrived=1)
    new_dump = _write_dump(tmp_path / "a", forms[1], 5, arrived=2)
    for dump, expected_stars in [(old_dump, 1), (new_dump, 5), (old_dump, 5)]:
        merged_df = merge_reviews(spark, town, str(tmp_path / "tables"), dump)
        assert_rows_equal(
            merged_df.filter("business_id = 'b'").select("stars"), [(expected_stars,)]
        )


@pytest.mark.parametrize(
    ("job", "form"),
    [(ingest_dump, "table"), (load_in_instalments, "file"), (load_delivery, "table")],
)
def test_reused_file_name_is_loaded_and_rejects_are_quarantined_exactly_once(
    spark, tmp_path, job, form
):
    old_dump = _write_dump(tmp_path / "z", form, 1, arrived=1)
    new_dump = _write_dump(tmp_path / "a", form, 5, arrived=2)
    tables = Folder(spark, str(tmp_path / "tables"))
    for dump in (old_dump, new_dump, old_dump):
        job(spark, dump, tables.path)
    assert_rows_equal(
        Catalog(spark, tables.path).table("reviews").select("stars"), [(5,)]
    )
    assert_rows_equal(
        AppendTable(tables["quarantine"]).read().select("line"),
        [("broken 1",), ("broken 5",)],
    )
    assert job is ingest_dump or tables["reviews"].version == 2


def test_duplicate_json_field_uses_last_value(spark, tmp_path):
    line = '{"type": "tip", "business_id": 7, "name": "first", "type": "business", "business_id": "8", "name": null}'
    write_lines(tmp_path / "dump.json", [line])
    assert_rows_equal(
        ingest_businesses(spark, str(tmp_path)).select("business_id", "name"),
        [("8", None)],
    )
    field_types = {"type": "string", "business_id": "string", "name": "null"}
    assert_rows_equal(
        profile_dump_fields(spark, str(tmp_path)),
        [("business", *field, 1, 1.0) for field in field_types.items()],
    )


def test_missing_dump_error_includes_path(spark, tmp_path):
    with pytest.raises(MissingInput, match="nowhere"):
        ingest_dump(spark, str(tmp_path / "nowhere"))


def test_interrupted_merge_leaves_table_intact(spark, town, tmp_path):
    with pytest.raises(Crash), crashing_at("reviews/v00002"):
        merge_reviews(spark, town, str(tmp_path))
    original_df = Catalog(spark, town).current("reviews").drop("review_id")
    assert_rows_equal(
        Catalog(spark, str(tmp_path)).table("reviews"),
        collect_sorted_tuples(original_df),
    )
    merged_df = merge_reviews(spark, town, str(tmp_path))
    assert_matches_sql(merged_df, "merge_reviews", town)
    assert_rows_equal(
        merge_reviews(spark, town, str(tmp_path)).drop("change"),
        collect_sorted_tuples(merged_df.drop("change")),
    )


def test_batch_not_recorded_in_loaded_files_is_reprocessed(spark, town, tmp_path):
    with pytest.raises(Crash), crashing_at("loaded_files/v00002"):
        load_in_instalments(spark, town, str(tmp_path), files_per_instalment=4)
    assert_matches_sql(
        load_in_instalments(spark, town, str(tmp_path)), "resume_dump_load", town
    )
    version_dirs = set(tmp_path.glob("*/v*"))
    assert_matches_sql(
        load_in_instalments(spark, town, str(tmp_path)), "resume_dump_load", town
    )
    assert set(tmp_path.glob("*/v*")) == version_dirs


def test_batched_load_terminates_with_empty_files_and_special_characters_in_names(
    spark, tmp_path
):
    write_lines(tmp_path / "dump" / "empty.json", [])
    (tmp_path / "dump" / "empty.json.gz").write_bytes(gzip.compress(b""))
    write_lines(tmp_path / "dump" / "café 1.json", [record("checkin", business_id="b")])
    loaded_files_df = load_in_instalments(
        spark, str(tmp_path / "dump"), str(tmp_path / "tables"), 1, max_instalments=4
    )
    assert_rows_equal(
        loaded_files_df.filter("lines > 0").drop("file_name"), [(1, 1, 1)]
    )
    assert Folder(spark, str(tmp_path / "tables"))["loaded_files"].version <= 2


def test_only_affected_city_partitions_are_rewritten(spark, town, tmp_path):
    city_update = record(
        "business", business_id="pop-up", city="Oakby", categories=["Restaurants"]
    )
    write_lines(tmp_path / "dump" / "move.json", [city_update])
    refreshed_df = refresh_city_checkins(
        spark, town, str(tmp_path / "out"), str(tmp_path / "dump")
    )
    partition_versions = {
        Path(file).parent.name: Path(file).parents[1].name
        for file in refreshed_df.inputFiles()
    }
    assert (
        partition_versions["city=portvelmara"],
        partition_versions["city=oakby"],
    ) == ("v00001", "v00002")
    assert not any(partition.startswith("city=a_b") for partition in partition_versions)
    assert_rows_equal(
        refreshed_df.filter("business_id = 'pop-up'"), [("pop-up", 0, "oakby", 0)]
    )


def test_replacing_extracts_requires_overwrite_flag(spark, town, tmp_path):
    extract_restaurants_and_reviews(spark, town, str(tmp_path))
    with pytest.raises(OutputExists):
        extract_restaurants_and_reviews(spark, town, str(tmp_path))
    overwritten_df = extract_restaurants_and_reviews(
        spark, town, str(tmp_path), overwrite=True
    )
    assert_matches_sql(overwritten_df, "extract_restaurants_and_reviews", town)
