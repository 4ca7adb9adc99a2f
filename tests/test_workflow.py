"""End-to-end tests for the workflow, from loading a dump to generating recommendations."""

import shutil

import pyarrow.parquet as pq
import pytest

from platepick.cli import build_parser, main
from platepick.errors import MissingInput
from platepick.jobs import discover_jobs
from platepick.models.taste import TasteGrid
from platepick.plans.posts.ratings import CLEAN_POSTS_OPTIONS, read_post_ratings
from platepick.plans.taste.guest import recommend
from platepick.plans.workflow import run_all_steps
from platepick.sources.catalog import Catalog
from platepick.sources.datasets import Folder
from platepick.sources.schemas import SCHEMAS
from tests.support import (
    Crash,
    create_arrow_table,
    assert_matches_sql,
    crashing_at,
    read_csv_output,
    query_to_pandas,
    write_lines,
)

STEPS = [
    "load",
    "features",
    "predictor",
    "extracts",
    "matching",
    "popularity",
    "tastes",
    "answer",
]


def _get_step_versions(work_folder: Folder) -> list[int]:
    return [work_folder[f"steps/{step}"].version for step in STEPS]


@pytest.fixture(scope="module")
def work(spark, town, tmp_path_factory) -> Folder:
    """Return a work folder where the first run crashed while saving the predictor and the rerun succeeded."""
    work_folder = Folder(spark, str(tmp_path_factory.mktemp("work")))
    with pytest.raises(Crash), crashing_at("rating_predictor"):
        run_all_steps(spark, town, work_folder.path)
    assert _get_step_versions(work_folder)[-2:] == [0, 0]
    run_all_steps(spark, town, work_folder.path)
    return work_folder


def test_steps_rerun_only_when_inputs_change(spark, town, work):
    assert_matches_sql(run_all_steps(spark, town, work.path), "run_all_steps", town)
    assert _get_step_versions(work) == [1, 1, 1, 1, 1, 1, 1, 1]
    run_all_steps(spark, town, work.path, city="Oakby")
    assert _get_step_versions(work) == [1, 1, 1, 1, 1, 1, 1, 2]


def test_cli_recommends_from_small_guest_posts_file(spark, work, tmp_path, capsys):
    # The posts are synthetic test data.
    write_lines(
        tmp_path / "posts.txt",
        ["Superb  pies at #Pie Stop #yum", "no tag", "rancid fish#LightHouse"],
    )
    output = Folder(spark, str(tmp_path / "output"))
    options = [
        "--output",
        output.path,
        "--ranks",
        "2",
        "3",
        "--refit-weights",
        "--order-by-taste",
        "--show",
        "0",
    ]
    assert (
        main(
            [
                "recommend",
                work.path,
                str(tmp_path / "posts.txt"),
                "OAK by",
                "3",
                *options,
            ]
        )
        == 0
    )
    assert "No of Checkin" in capsys.readouterr().out
    result_names = list(read_csv_output(output["answer"])["Restaurant name"])
    assert result_names and result_names == [
        name
        for name in read_csv_output(output["guest_recommendations"]).name
        if name in result_names
    ]
    assert output["untagged_posts"].read_table().first().line == "no tag"


def test_opposite_sentiment_posts_produce_different_recommendations(
    spark, town, work, tmp_path
):
    names = query_to_pandas(
        town,
        "SELECT name FROM restaurants WHERE business_id LIKE 'b00_' ORDER BY business_id",
    ).name[:7]
    texts = query_to_pandas(
        town,
        "SELECT string_agg(text, ' ') FROM ratings WHERE stars IN (2, 5) GROUP BY stars",
    ).squeeze()
    top_ids, ratings = [], []
    for offset in (0, 1):
        # Build synthetic posts from the text of positive and negative reviews.
        write_lines(
            tmp_path / "posts.txt",
            [f"{texts[(i + offset) % 2]} #{name}" for i, name in enumerate(names)],
        )
        output, grid = Folder(spark, str(tmp_path / str(offset))), TasteGrid(
            regularisations=(30.0, 0.1), iterations=(3,)
        )
        result_df = recommend(
            spark,
            work.path,
            str(tmp_path / "posts.txt"),
            "Oakby",
            3,
            output.path,
            CLEAN_POSTS_OPTIONS,
            grid,
        )
        assert (
            result_df.where("rank = 1").count() == 1
            and output["taste_report"].notes["regularisation"] == 0.1
        )
        top_ids.append(
            list(read_csv_output(output["guest_recommendations"]).business_id[:10])
        )
        ratings.append(
            [
                row.rating
                for row in read_post_ratings(output).orderBy("post_id").collect()
            ]
        )
    assert all(first != second for first, second in zip(*ratings, strict=True)) and set(
        top_ids[0]
    ) != set(top_ids[1])


def test_changed_tables_are_reloaded_and_dump_rows_take_precedence(
    spark, town, tmp_path
):
    tables_dir = shutil.copytree(town, tmp_path / "tables")
    output_dir = str(tmp_path / "work")
    run_all_steps(spark, town, output_dir, tables=str(tables_dir), stop_after="load")
    changes = {
        "stop_words": [("pie",)],
        "checkins": [("extra", "{'1-1': 1}"), ("b003", "{'2-2': 2}")],
    }
    for name, rows in changes.items():
        pq.write_table(
            create_arrow_table(SCHEMAS[name], rows), tables_dir / f"{name}.parquet"
        )
    run_all_steps(spark, town, output_dir, tables=str(tables_dir), stop_after="load")
    catalog = Catalog(spark, output_dir)
    checkins = dict(catalog.table("checkins").collect())
    assert catalog.stop_words == ["pie"]
    assert (checkins["extra"], checkins["b003"], "shop" in checkins) == (
        "{'1-1': 1}",
        "{}",
        False,
    )


def test_step_raises_on_missing_inputs(spark, town, tmp_path):
    with pytest.raises(MissingInput, match="restaurants"):
        recommend(spark, str(tmp_path), town, "Oakby", 0)


def test_cli_saves_result(spark, town, tmp_path):
    assert main(["city_keys", town, "--save", str(tmp_path / "result")]) == 0
    assert_matches_sql(spark.read.parquet(str(tmp_path / "result")), "city_keys", town)


def test_cli_reports_error_without_traceback(spark, tmp_path, capsys):
    assert main(["stream_review_upsert", str(tmp_path), "--files-per-batch", "1"]) == 1
    assert "reviews.parquet" in capsys.readouterr().err


def test_every_job_has_help(capsys):
    parser = build_parser()
    for arguments in [["--help"], *([name, "--help"] for name in discover_jobs())]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(arguments)
    assert "--follow-seconds" in capsys.readouterr().out
