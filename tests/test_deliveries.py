"""Tests that multiple deliveries of one dump share scans of the dump and the stored reviews."""

from decimal import Decimal
from pathlib import Path

import pytest

from platepick.plans.loading.deliveries import RANKINGS, refresh_rankings_per_delivery
from tests.support import (
    Crash,
    assert_rows_equal,
    crashing_at,
    measuring,
    without_broadcasts,
    write_tables,
)
from tests.town import record

# Expected (good, bad) review counts for the only restaurant after each delivery.
DELIVERY_COUNTS = {"d1": (3, 1), "d10": (2, 3), "d2": (2, 3), "d3": (3, 2)}
EXPECTED_ROWS = [
    (name, "oakby", 0, 1, "b", 4, *counts) for name, counts in DELIVERY_COUNTS.items()
]


def _write_delivery_tables(folder: Path, num_unrelated_reviews: int = 0) -> str:
    """Write synthetic tables with duplicate rows, nulls, and a delivery containing only malformed lines."""

    def make_review(user_id: str | None, stars: int | None) -> str:
        return record("review", business_id="b", user_id=user_id, stars=stars)

    stored_ratings = [
        (1, "fan", 5),
        (2, "critic", 1),
        (3, "fickle", 4),
        (4, "fickle", 2),
        (4, "fickle", 2),
        (5, "mute", None),
    ]
    reviews = [
        (review_id, "b", user_id, stars and Decimal(stars), None, None)
        for review_id, user_id, stars in stored_ratings
    ]
    reviews += [
        (9 + i, "far away", str(i), Decimal(3), None, None)
        for i in range(num_unrelated_reviews)
    ]
    lines_by_file = {
        "d1_a.json": [
            make_review("fickle", 1),
            make_review("fickle", 5),
            make_review("new", 4),
            make_review(None, 1),
        ],
        "d10_a.json": [
            make_review("fickle", 2),
            make_review("mute", 1),
            make_review("mute", 1),
        ],
        "d2_a.json": ["", None, "broken"],
        "d3": [make_review("fickle", None), make_review("newer", 3)],
        None: [make_review("fan", 1)],
    }
    dump_rows = [
        (file_name, line)
        for file_name, lines in lines_by_file.items()
        for line in lines
    ]
    return write_tables(
        folder,
        businesses=[("b", "Pie Stop", "Oakby", *[None] * 6, "Restaurants")],
        checkins=[("b", "{'9-0': 4}")],
        reviews=reviews,
        dump_lines=[(line_number, *row) for line_number, row in enumerate(dump_rows)],
    )


def test_stored_review_lookup_is_shared_across_deliveries_and_skipped_on_rerun(
    spark, tmp_path
):
    num_reviews = 1900
    output_dir = str(tmp_path / "output")
    tables = _write_delivery_tables(tmp_path / "tables", num_reviews)
    with without_broadcasts(spark), measuring(spark) as first_run_metrics:
        assert_rows_equal(
            refresh_rankings_per_delivery(spark, tables, output_dir), EXPECTED_ROWS
        )
    with measuring(spark) as rerun_metrics:
        assert_rows_equal(
            refresh_rankings_per_delivery(spark, tables, output_dir), EXPECTED_ROWS
        )
    # The reviews fit in one page, so lookups skip no data. Expect three scans: initial load, count and lookup.
    assert (
        first_run_metrics["read"] < 3.5 * num_reviews
        and rerun_metrics["read"] < num_reviews / 10
    )


@pytest.mark.parametrize("dataset", ["business_good_bad/v00003", f"{RANKINGS}/v00003"])
def test_interrupted_deliveries_are_counted_once(spark, tmp_path, dataset):
    tables = _write_delivery_tables(tmp_path / "tables")
    output_dir = str(tmp_path / "output")
    with pytest.raises(Crash), crashing_at(dataset):
        refresh_rankings_per_delivery(spark, tables, output_dir)
    assert_rows_equal(
        refresh_rankings_per_delivery(spark, tables, output_dir), EXPECTED_ROWS
    )
