"""Helpers for building test tables, computing expected values without Spark, and comparing results."""

import inspect
import math
import os
import re
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from itertools import takewhile
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from platepick.jobs import Job
from platepick.plain_sql import plain_sql, with_shared_terms
from platepick.sources import files
from platepick.sources.datasets import Dataset, Folder
from platepick.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "array<double>": pa.list_(pa.float64()),
    "decimal(3,1)": pa.decimal128(3, 1),
    "decimal(3,2)": pa.decimal128(3, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


@dataclass(frozen=True)
class JobRun:
    """A job's result and its output folder."""

    result: pa.Table
    output: Folder

    @classmethod
    def of(
        cls, job: Job, spark: SparkSession, tables: str, output_dir: str
    ) -> "JobRun":
        kwargs = (
            {"output": output_dir}
            if "output" in inspect.signature(job).parameters
            else {}
        )
        return cls(job(spark, tables, **kwargs).toArrow(), Folder(spark, output_dir))

    @property
    def rows(self) -> pd.DataFrame:
        return self.result.to_pandas()


class Crash(Exception):
    """A failure injected by a test."""


@contextmanager
def crashing_at(dataset: str):
    """Fail any job after it writes the dataset's files but before it commits them."""
    original_create_text = files.create_text

    def create_text_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if f"/{dataset}/" in path:
            raise Crash(path)
        original_create_text(spark, path, text)

    with mock.patch.object(files, "create_text", create_text_or_fail):
        yield


def get_sample_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def create_arrow_table(schema: str, rows) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(", "))
    ]
    return pa.Table.from_pylist(
        [dict(zip(dict(fields), row, strict=True)) for row in rows], pa.schema(fields)
    )


def create_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to a folder as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_lines(path: Path, lines: list[str], arrived: int = 0) -> None:
    """Write a text file and set its modification time to ``arrived`` minutes after a fixed timestamp."""
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines), encoding="utf-8")
    os.utime(path, (1_700_000_000 + 60 * arrived,) * 2)


def write_dump_table(folder: Path, lines: list[str], arrived: int) -> str:
    """Write one file's lines, numbered from 0, to ``dump_lines``, setting the mtime as in ``write_lines``."""
    folder.mkdir(exist_ok=True)
    rows = [(line_number, "dump.json", line) for line_number, line in enumerate(lines)]
    pq.write_table(
        create_arrow_table(SCHEMAS["dump_lines"], rows), folder / "dump_lines.parquet"
    )
    os.utime(folder / "dump_lines.parquet", (1_700_000_000 + 60 * arrived,) * 2)
    return str(folder)


@contextmanager
def measuring(spark: SparkSession):
    """Yield a dict that is populated on exit with metrics for the stages run within the block.

    ``read``, ``written`` and ``shuffled`` count input, output and shuffle write records;
    ``shuffled_bytes`` is the shuffle write size.
    """
    scala_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    def list_stages() -> list:
        scala_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        stages_newest_first = scala_context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        return jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages_newest_first)

    last_stage_id = next((stage.stageId() for stage in list_stages()), -1)
    metrics = {}
    yield metrics
    new_stages = list(
        takewhile(lambda stage: stage.stageId() > last_stage_id, list_stages())
    )
    metrics["read"] = sum(stage.inputRecords() for stage in new_stages)
    metrics["shuffled"] = sum(stage.shuffleWriteRecords() for stage in new_stages)
    metrics["written"] = sum(stage.outputRecords() for stage in new_stages)
    metrics["shuffled_bytes"] = sum(stage.shuffleWriteBytes() for stage in new_stages)


@contextmanager
def without_broadcasts(spark: SparkSession):
    """Disable automatic broadcast joins within the block, to simulate tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def read_csv_output(dataset: Dataset) -> pd.DataFrame:
    (csv_path,) = Path(dataset.current().path).glob("*.csv")
    return pd.read_csv(csv_path, keep_default_na=False)


def run_sql(tables: str, statement: str) -> tuple[list[str], list[tuple]]:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')"
        )
    result = connection.sql(statement)
    return list(result.columns), result.fetchall()


def query_to_pandas(tables: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query with the shared SQL definitions in scope and return a pandas DataFrame."""
    columns, rows = run_sql(tables, with_shared_terms(query))
    return pd.DataFrame(rows, columns=columns)


@cache
def stop_words(tables: str) -> set[str]:
    return set(query_to_pandas(tables, "FROM stop_words").word)


def reference_tokenize(text: str, stop_word_set: set[str]) -> tuple[str, ...]:
    tokens = [
        token
        for token in re.sub("[^a-zA-Z]", " ", text).lower().split(" ")
        if token not in stop_word_set
    ]
    while tokens and not tokens[-1]:
        tokens.pop()
    return tuple(tokens)


def add_token_columns(
    df: pd.DataFrame, tables: str, text_col: str = "text"
) -> pd.DataFrame:
    """Tokenize a text column, adding ``tokens`` (all tokens) and ``words`` (non-empty tokens)."""
    tokens = [
        reference_tokenize(text, stop_words(tables)) for text in df[text_col].fillna("")
    ]
    return df.assign(
        tokens=tokens, words=[tuple(filter(None, row_tokens)) for row_tokens in tokens]
    )


@cache
def true_ratings(tables: str) -> pd.DataFrame:
    return add_token_columns(
        query_to_pandas(
            tables, "SELECT review_id, business_id, user_id, rating, text FROM ratings"
        ),
        tables,
    )


def compute_mean_ratings(tables: str) -> pd.Series:
    return true_ratings(tables).groupby("business_id").rating.mean()


def join_one_to_one(
    actual_df: pd.DataFrame, expected_df: pd.DataFrame, join_keys: list[str]
) -> pd.DataFrame:
    """Join two DataFrames, asserting that their join keys are unique and identical on both sides."""
    joined_df = actual_df.merge(
        expected_df, on=join_keys, validate="one_to_one", suffixes=("", "_expected")
    )
    assert len(joined_df) == len(actual_df) == len(expected_df)
    return joined_df


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((actual - predicted) ** 2)))


def assert_binomial_count(count: int, trials: int, probability: float) -> None:
    """Assert that a count is within four standard deviations of the binomial mean."""
    assert abs(count - trials * probability) <= 4 * math.sqrt(
        trials * probability * (1 - probability)
    )


def _sort_key(row: tuple) -> tuple:
    return tuple(repr(value) for value in row if not isinstance(value, float))


def collect_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted by their non-float values."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows_equal(result: DataFrame | pa.Table, expected) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    actual = collect_sorted_tuples(result)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, job_name: str, tables: str
) -> None:
    expected_columns, expected_rows = run_sql(tables, plain_sql()[job_name])
    assert result.schema.names == expected_columns
    assert_rows_equal(result, expected_rows)
