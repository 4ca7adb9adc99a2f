"""Evaluate matrix factorisation error without joining a factor vector to every entry."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from platepick.operators.als import Chunking
from platepick.operators.dot_products import to_vector_matrix
from platepick.sources.scratch import materialize

_ENTRY_BATCH_SIZE = 65_536


def _squared_errors(entries: pa.Table, vectors: pa.Table) -> pa.Table:
    has_row, has_column = (
        pc.is_in(entries[axis], vectors["number"]) for axis in ("row", "column")
    )
    entries = entries.filter(pc.and_(has_row, has_column))
    if not len(entries):
        return pa.table({})
    factors = to_vector_matrix(vectors)
    errors = entries["value"].to_numpy().astype(np.float64)
    rows, columns = (
        pc.index_in(entries[axis], vectors["number"]).to_numpy()
        for axis in ("row", "column")
    )
    for start in range(0, len(errors), _ENTRY_BATCH_SIZE):
        batch = slice(start, start + _ENTRY_BATCH_SIZE)
        errors[batch] -= (factors[rows[batch]] * factors[columns[batch]]).sum(axis=1)
    squared_errors = pa.table({"split": entries["split"], "square": errors * errors})
    return squared_errors.group_by("split", use_threads=False).aggregate(
        [("square", "sum"), ("square", "count")]
    )


class Residuals:
    """Matrix entries with a ``value`` and a ``split``, materialized once to evaluate any number of factorisations.

    ``row`` and ``column`` are disjoint sets of numeric ids. Each task evaluates one chunk of rows and receives each
    required vector once. A row's chunk is derived from its id, so its vector is routed without a join. Skewed rows,
    at most a few per chunk, are distributed across all chunks. They are identified from ``row_counts``, which holds
    the entry ``count`` of each ``row``.
    """

    def __init__(self, entries: DataFrame, row_counts: DataFrame, chunking: Chunking):
        self._chunks = chunking.chunks
        round_robin_chunk = (monotonically_increasing_id() % self._chunks).alias(
            "chunk"
        )
        entries = materialize(
            entries.select(round_robin_chunk, "row", "column", "value", "split")
        )
        skewed_rows = row_counts.filter(chunking.parts(col("count")) > 1)
        self._crowded = [row_id for row_id, _ in skewed_rows.collect()]
        self._entries = entries.withColumn(
            "chunk", coalesce(self._home("row"), "chunk")
        )
        self._needs = materialize(
            self._entries.select("chunk", col("column").alias("number")).distinct()
        )

    def _home(self, id_col: str) -> Column:
        """Return the chunk a row hashes to, or null for a skewed row."""
        return when(
            ~col(id_col).isin(self._crowded), pmod(xxhash64(id_col), lit(self._chunks))
        )

    def rmse(
        self, row_factors: DataFrame, column_factors: DataFrame
    ) -> dict[str, float]:
        """Return the RMSE per split, skipping entries with a missing factor. Inputs have ``number`` and ``vector``."""
        assigned_chunk = self._home("number")
        chunk = explode(
            sequence(
                zeroifnull(assigned_chunk),
                coalesce(assigned_chunk, lit(self._chunks - 1)),
            )
        ).alias("chunk")
        chunk_factors = row_factors.select(chunk, "number", "vector").unionByName(
            self._needs.join(column_factors, "number")
        )
        cogrouped = self._entries.groupBy("chunk").cogroup(
            chunk_factors.groupBy("chunk")
        )
        partial_sums = cogrouped.applyInArrow(
            _squared_errors, "split string, square_sum double, square_count bigint"
        )
        return dict(
            partial_sums.groupBy("split")
            .agg(sqrt(F.sum("square_sum") / F.sum("square_count")))
            .collect()
        )
