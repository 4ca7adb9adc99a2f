"""Alternating least squares (ALS) on a sparse matrix, with exact results regardless of data skew.

Each side's entries are partitioned into evenly sized chunks. A half-step joins every chunk with the factor vectors
it needs from the other side, each sent once per chunk, and solves the chunk's rows. A row with too many entries for
one chunk is split across several. Its parts send partial normal-equation sums instead of a vector, which the
recipients aggregate and solve, giving the same vector as solving the row in a single task.

The routing of vectors to chunks never changes, so it is precomputed as each chunk's *layout*. Vectors can then be
sent without ids, in an order known to both sender and recipient.

A shuffle writes a copy of each vector per recipient, and a copy of the layouts per half-step. Large matrices avoid
both: chunks are grouped into *teams* of bounded size, and each vector is written once per team. Each chunk reads its
layout directly from storage, scans its team's vectors and filters them by a recipient bitmask.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, least, lit, pmod, struct, when, xxhash64

from platepick.operators.ridge import (
    solve_normal_equations,
    normal_sums_length,
    segmented_normal_sums,
)
from platepick.sources.scratch import materialize, materialize_all

# More chunks mean more vector replication, so chunks are as large as comfortably fits in one task.
CHUNK_ENTRIES = 4_000_000
MIN_CHUNKS = 4

# Below this many entries, writing a table per half-step is slower than shuffling the replicated vectors.
MIN_TEAM_ENTRIES = 200_000

# Extra chunks within a team add no replication, so an idle core gets a chunk if there are this many entries for it.
MIN_CORE_ENTRIES = 250_000

# Bitmask with one bit per chunk in a team, set if that chunk receives the vector.
_RECIPIENTS_DTYPE = np.uint16

# Maximum fraction of a chunk that one part of a split row may fill.
_PART_FRACTION = 0.25
_HALF_STEPS_PER_CHECKPOINT = 10
_ENTRIES_PER_BATCH = 8192
_PIECE_BYTES = 256 * 1024

# Each row is one ``piece`` of the serialized array ``name``, sent from chunk ``source`` to the chunk or team ``chunk``.
# Negative chunk ids are reserved for results.
_PACKED_ARRAYS_SCHEMA = (
    "chunk bigint, name string, source bigint, piece bigint, data binary"
)


@dataclass(frozen=True)
class Objective:
    """Least-squares objective for vectors of size ``rank``, with an L2 ``penalty`` per entry of their row or column."""

    rank: int
    penalty: float
    nonnegative: bool = False

    def solve(self, sums: np.ndarray) -> np.ndarray:
        """Return the optimal vector for each row of normal-equation sums."""
        return solve_normal_equations(sums, self.rank, self.penalty, self.nonnegative)


@dataclass(frozen=True)
class Chunking:
    """Partitioning scheme for the entries of a matrix, given the number of available ``cores``."""

    entries: int
    chunk_entries: int = CHUNK_ENTRIES
    cores: int = 1

    @property
    def chunks(self) -> int:
        """The number of chunks per side, kept below ``sqrt(entries)`` because chunks exchange rows all-to-all."""
        required_chunks = math.ceil(
            min(self.entries / self.chunk_entries, math.sqrt(self.entries) / 4)
        )
        return max(
            required_chunks,
            min(self.cores, self.team_size, self.entries // MIN_CORE_ENTRIES),
            MIN_CHUNKS,
        )

    @property
    def team_size(self) -> int:
        """The number of chunks that share one copy of a vector."""
        return (
            np.iinfo(_RECIPIENTS_DTYPE).bits if self.entries >= MIN_TEAM_ENTRIES else 1
        )

    @property
    def teams(self) -> range:
        """All team ids. Split rows are broadcast to every team, since no part knows the other parts' recipients."""
        return range(math.ceil(self.chunks / self.team_size))

    def parts(self, count: Column) -> Column:
        """Return the number of chunks that a row with ``count`` entries is split across."""
        return least(
            ceil(count * self.chunks / (_PART_FRACTION * max(self.entries, 1))),
            lit(self.chunks),
        )

    def place(
        self, number: Column, key: Column, count: Column, entry_hash: Column
    ) -> Column:
        """Assign an entry to a chunk on one side, given its row's index ``number``, ``key`` and entry ``count``."""
        num_parts = self.parts(count)
        chunk = (
            pmod(xxhash64(key), lit(self.chunks)) + pmod(entry_hash, num_parts)
        ) % self.chunks
        return struct(
            number.alias("number"),
            chunk.alias("chunk"),
            (num_parts > 1).alias("is_split"),
        )


def _group_starts(numbers: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(numbers, prepend=-1))


def _lookup_indices(lookup_keys: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return pc.index_in(lookup_keys, pa.array(numbers)).to_numpy()


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _pack_arrays(source: int, chunk: int, **arrays: np.ndarray) -> pa.Table:
    names, pieces = [], []
    for name, array in arrays.items():
        data = array.ravel()
        piece_length = math.ceil(_PIECE_BYTES / array.itemsize)
        for offset in range(0, len(data), piece_length):
            names.append(name)
            pieces.append(data[offset : offset + piece_length].tobytes())
    targets, sources = (
        np.full(len(names), chunk_id, np.int64) for chunk_id in (chunk, source)
    )
    columns = [
        targets,
        pa.array(names, pa.string()),
        sources,
        np.arange(len(names)),
        pa.array(pieces, pa.binary()),
    ]
    return pa.table(columns, ["chunk", "name", "source", "piece", "data"])


def _unpack_arrays(packed: pa.Table, name: str, dtype: type = np.float64) -> np.ndarray:
    """Deserialize and concatenate all arrays called ``name``, ordered by source chunk."""
    rows = pc.sort_indices(
        packed, [("source", "ascending"), ("piece", "ascending")]
    ).to_pylist()
    names = packed["name"].to_pylist()
    data = packed["data"]
    return np.frombuffer(
        b"".join(data[row].as_buffer() for row in rows if names[row] == name), dtype
    )


def _build_chunk_layout(entries: pa.Table, num_chunks: int) -> pa.Table:
    """Build one chunk's layout, with rows sorted by index and unsplit rows first.

    ``slots`` index into the received vectors, and ``routes`` index into the solved vectors.
    """
    chunk = entries["chunk"][0].as_py()
    sort_keys = ["is_split", "number", "other", "value"]
    entries = entries.drop_columns("chunk").sort_by(
        [(name, "ascending") for name in sort_keys]
    )
    is_split, numbers, other_numbers, values = (
        entries[name].to_numpy() for name in sort_keys
    )
    other_chunks = entries["other_chunk"].to_numpy()
    other_is_split = entries["other_is_split"].to_numpy()
    starts = _group_starts(numbers)
    counts = np.diff(starts, append=len(numbers))

    route_keys = np.sort(
        (other_chunks * len(starts) + np.repeat(np.arange(len(starts)), counts))[
            ~is_split
        ]
    )
    recipients, routes = np.divmod(route_keys[_group_starts(route_keys)], len(starts))
    receive_order = np.lexsort(
        (other_numbers, np.where(other_is_split, num_chunks, other_chunks))
    )
    slots = np.empty(len(other_numbers), np.int32)
    slots[receive_order] = (
        np.cumsum(np.diff(other_numbers[receive_order], prepend=-1) != 0) - 1
    )
    return _pack_arrays(
        chunk,
        chunk,
        whole=numbers[starts[~is_split[starts]]],
        split=numbers[starts[is_split[starts]]],
        counts=counts.astype(np.int32),
        values=values.astype(np.float64, copy=False),
        slots=slots,
        split_others=np.unique(other_numbers[other_is_split]),
        routes=routes.astype(np.int32),
        route_bounds=np.searchsorted(recipients, np.arange(num_chunks + 1)),
    )


def build_layouts(entries: DataFrame, chunking: Chunking) -> list[DataFrame]:
    """Build the row and column chunk layouts, materialized for reuse across fits.

    ``entries`` is read twice. It must have a ``value``, and ``row`` and ``column`` structs from ``chunking.place``.
    Row and column indices must be non-negative.
    """

    def build_side_layout(side: str, other: str) -> DataFrame:
        other_exprs = [
            f"{other}.number AS other",
            f"{other}.chunk AS other_chunk",
            f"{other}.is_split AS other_is_split",
        ]
        grouped = entries.selectExpr(f"{side}.*", *other_exprs, "value").groupBy(
            "chunk"
        )
        return grouped.applyInArrow(
            lambda group: _build_chunk_layout(group, chunking.chunks),
            _PACKED_ARRAYS_SCHEMA,
        )

    partition_cols = ["chunk"] if chunking.team_size > 1 else []
    return materialize_all(
        build_side_layout("row", "column"),
        build_side_layout("column", "row"),
        partition_by=partition_cols,
    )


def _routed_vector_dtype(rank: int) -> np.dtype:
    return np.dtype([("takers", _RECIPIENTS_DTYPE), ("vector", np.float64, (rank,))])


def _route_vectors(
    chunk: int, layout: pa.Table, vectors: np.ndarray, team_size: int
) -> Iterator[pa.Table]:
    """Yield a message per team with the vectors it needs from this chunk's unsplit rows."""
    routes = _unpack_arrays(layout, "routes", np.int32)
    rows_by_chunk = [
        routes[low:high]
        for low, high in pairwise(_unpack_arrays(layout, "route_bounds", np.int64))
    ]
    for team, first_chunk in enumerate(range(0, len(rows_by_chunk), team_size)):
        if team_size == 1:
            yield _pack_arrays(
                chunk, team, routed=vectors.take(rows_by_chunk[first_chunk], axis=0)
            )
            continue
        recipient_masks = np.zeros(len(vectors), _RECIPIENTS_DTYPE)
        for member_index, rows in enumerate(
            rows_by_chunk[first_chunk : first_chunk + team_size]
        ):
            recipient_masks[rows] |= 1 << member_index
        routed_rows = np.flatnonzero(recipient_masks)
        records = np.empty(len(routed_rows), _routed_vector_dtype(vectors.shape[1]))
        records["takers"], records["vector"] = (
            recipient_masks[routed_rows],
            vectors[routed_rows],
        )
        yield _pack_arrays(chunk, team, marked=records)


def _filter_for_recipient(
    batches: Iterable[pa.RecordBatch], member_index: int, rank: int
) -> pa.Table:
    """Collect the packed arrays for one chunk of a team, dropping other chunks' vectors as batches stream in."""
    filtered_tables = [_pack_arrays(0, 0)]
    for batch in batches:
        pieces = batch.to_pylist()
        for piece in pieces:
            if piece["name"] == "marked":
                records = np.frombuffer(piece["data"], _routed_vector_dtype(rank))
                piece.update(
                    name="routed",
                    data=records["vector"][
                        (records["takers"] & (1 << member_index)) > 0
                    ].tobytes(),
                )
        filtered_tables.append(pa.Table.from_pylist(pieces, filtered_tables[0].schema))
    return pa.concat_tables(filtered_tables)


def _unpack_indexed_vectors(
    messages: pa.Table, objective: Objective
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and vectors of explicitly indexed rows, solving split rows from their partial sums.

    Partial sums are added in a deterministic order, so all recipients get identical results.
    """
    split_numbers = _unpack_arrays(messages, "parts", np.int64)
    sums = _unpack_arrays(messages, "sums")
    order = np.argsort(split_numbers, kind="stable")
    starts = _group_starts(split_numbers[order])
    split_vectors = objective.solve(
        np.add.reduceat(
            sums.reshape(-1, normal_sums_length(objective.rank))[order], starts
        )
    )
    numbers = np.concatenate(
        [_unpack_arrays(messages, "numbers", np.int64), split_numbers[order[starts]]]
    )
    return numbers, np.concatenate(
        [_unpack_arrays(messages, "vectors").reshape(-1, objective.rank), split_vectors]
    )


def _solve_chunk(
    layout: pa.Table, messages: pa.Table, objective: Objective
) -> tuple[np.ndarray, np.ndarray]:
    """Return the solved vectors of a chunk's unsplit rows and the partial normal-equation sums of its split rows."""
    numbers, indexed_vectors = _unpack_indexed_vectors(messages, objective)
    split_vectors = indexed_vectors[
        _lookup_indices(_unpack_arrays(layout, "split_others", np.int64), numbers)
    ]
    received = np.concatenate(
        [_unpack_arrays(messages, "routed").reshape(-1, objective.rank), split_vectors]
    )
    slots = _unpack_arrays(layout, "slots", np.int32)
    values = _unpack_arrays(layout, "values")
    offsets = np.append(0, np.cumsum(_unpack_arrays(layout, "counts", np.int32)))
    num_unsplit = len(_unpack_arrays(layout, "whole", np.int64))
    num_rows = len(offsets) - 1

    vectors = np.empty((num_unsplit, objective.rank))
    partial_sums = np.empty(
        (num_rows - num_unsplit, normal_sums_length(objective.rank))
    )
    batch_starts = np.searchsorted(
        offsets, np.arange(0, len(slots), _ENTRIES_PER_BATCH)
    )
    for low, high in pairwise(np.union1d(batch_starts, [num_unsplit, num_rows])):
        batch = slice(offsets[low], offsets[high])
        sums = segmented_normal_sums(
            received.take(slots[batch], axis=0),
            values[batch],
            offsets[low:high] - batch.start,
        )
        if low < num_unsplit:
            vectors[low:high] = objective.solve(sums)
        else:
            partial_sums[low - num_unsplit : high - num_unsplit] = sums
    return vectors, partial_sums


class PackedFactors:
    """Row or column factor vectors, still serialized and grouped by the chunk that solved them."""

    def __init__(self, messages: DataFrame, objective: Objective):
        self._results = messages.filter(col("chunk") < 0).groupBy("chunk")
        self._objective = objective

    def numbered(self) -> DataFrame:
        """Unpack the factors into rows of ``number`` and ``vector``."""
        objective = self._objective

        def unpack(results: pa.Table) -> pa.Table:
            numbers, vectors = _unpack_indexed_vectors(results, objective)
            return pa.table(
                {"number": numbers, "vector": _matrix_to_list_array(vectors)}
            )

        return self._results.applyInArrow(unpack, "number bigint, vector array<double>")

    def labelled(self, labels: DataFrame, placement: Column) -> DataFrame:
        """Join each ``vector`` to ``labels`` on ``number``. ``placement`` comes from ``Chunking.place``.

        Labels are cogrouped by chunk, because a regular join would reshuffle the vectors when ``labels`` is large.
        """
        objective = self._objective
        label_cols = labels.columns

        def attach_labels(results: pa.Table, chunk_labels: pa.Table) -> pa.Table:
            if not len(results):
                return pa.table({})
            numbers, vectors = _unpack_indexed_vectors(results, objective)
            matched = chunk_labels.select(label_cols).take(
                _lookup_indices(numbers, chunk_labels["number"].to_numpy())
            )
            return matched.append_column("vector", _matrix_to_list_array(vectors))

        result_chunk = when(placement["is_split"], -1).otherwise(
            -2 - placement["chunk"]
        )
        grouped = labels.select(result_chunk.alias("chunk"), *label_cols).groupBy(
            "chunk"
        )
        return self._results.cogroup(grouped).applyInArrow(
            attach_labels, f"{labels.schema.toDDL()}, vector array<double>"
        )


def _cogroup_by_chunk(
    layout: DataFrame, messages: DataFrame, step: Callable[..., pa.Table]
) -> DataFrame:
    # Re-alias the columns to avoid an ambiguous self-join when the messages derive from the same layout.
    grouped_layout = layout.toDF(*layout.columns).groupBy("chunk")
    return grouped_layout.cogroup(messages.groupBy("chunk")).applyInArrow(
        step, _PACKED_ARRAYS_SCHEMA
    )


def build_initial_messages(
    layouts: list[DataFrame], start: DataFrame, chunking: Chunking, rank: int
) -> DataFrame:
    """Build the messages that send the initial row vectors to the column chunks. They can be reused across fits.

    ``layouts`` comes from ``build_layouts``. ``start`` has each row's initial ``vector`` and ``Chunking.place`` fields.
    """

    def route_initial_vectors(
        key: tuple, layout: pa.Table, initial: pa.Table
    ) -> pa.Table:
        chunk = key[0].as_py()
        numbers = initial["number"].to_numpy()
        is_split = initial["is_split"].to_numpy()
        vectors = (
            initial["vector"].combine_chunks().flatten().to_numpy().reshape(-1, rank)
        )
        unsplit_vectors = vectors[
            _lookup_indices(_unpack_arrays(layout, "whole", np.int64), numbers)
        ]
        split_messages = [
            _pack_arrays(
                chunk, team, numbers=numbers[is_split], vectors=vectors[is_split]
            )
            for team in chunking.teams
        ]
        return pa.concat_tables(
            [
                *_route_vectors(chunk, layout, unsplit_vectors, chunking.team_size),
                *split_messages,
            ]
        )

    messages = _cogroup_by_chunk(layouts[0], start, route_initial_vectors)
    return (
        materialize(messages, partition_by=["chunk"])
        if chunking.team_size > 1
        else messages
    )


def factorise(
    layouts: list[DataFrame],
    messages: DataFrame,
    chunking: Chunking,
    objective: Objective,
    iterations: int,
) -> tuple[PackedFactors, PackedFactors]:
    """Run ALS and return the row and column factors. Each iteration solves the columns, then the rows.

    ``layouts`` comes from ``build_layouts``, and ``messages`` from ``build_initial_messages``.
    """
    (row_layout, column_layout), team_size = layouts, chunking.team_size

    def apply_by_team(
        layout: DataFrame, messages: DataFrame, step: Callable[..., pa.Table]
    ) -> DataFrame:
        def process_chunk(
            chunk: int, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            packed = _filter_for_recipient(batches, chunk % team_size, objective.rank)
            yield from step((pa.scalar(chunk),), packed, packed).to_batches()

        def plan_chunk(chunk: int) -> DataFrame:
            packed = layout.filter(f"chunk = {chunk}").union(
                messages.filter(f"chunk = {chunk // team_size}")
            )
            return packed.coalesce(1).mapInArrow(
                partial(process_chunk, chunk), _PACKED_ARRAYS_SCHEMA
            )

        # Start with an empty scan, because Spark would run a union of only single-partition inputs as one task.
        return reduce(
            lambda acc, chunk: acc.union(plan_chunk(chunk)),
            range(chunking.chunks),
            layout.filter("chunk < 0"),
        )

    def run_half_step(
        side_layout: DataFrame, messages: DataFrame, steps_left: int
    ) -> DataFrame:
        def solve(key: tuple, layout: pa.Table, incoming: pa.Table) -> pa.Table:
            chunk = key[0].as_py()
            split_numbers = _unpack_arrays(layout, "split", np.int64)
            outgoing = []
            vectors, sums = _solve_chunk(layout, incoming, objective)
            if steps_left > 0:
                outgoing += _route_vectors(chunk, layout, vectors, team_size)
                outgoing += [
                    _pack_arrays(chunk, team, parts=split_numbers, sums=sums)
                    for team in chunking.teams
                ]
            if steps_left < 2:
                outgoing.append(
                    _pack_arrays(
                        chunk,
                        -2 - chunk,
                        numbers=_unpack_arrays(layout, "whole", np.int64),
                        vectors=vectors,
                    )
                )
                outgoing.append(_pack_arrays(chunk, -1, parts=split_numbers, sums=sums))
            return pa.concat_tables(outgoing)

        return (apply_by_team if team_size > 1 else _cogroup_by_chunk)(
            side_layout, messages, solve
        )

    def maybe_materialize(messages: DataFrame, steps_left: int) -> DataFrame:
        if team_size > 1:
            return materialize(messages, partition_by=["chunk"])
        return (
            materialize(messages)
            if steps_left % _HALF_STEPS_PER_CHECKPOINT == 1
            else messages
        )

    for steps_left in range(2 * iterations - 1, 0, -1):
        messages = maybe_materialize(
            run_half_step(
                column_layout if steps_left % 2 else row_layout, messages, steps_left
            ),
            steps_left,
        )
    row_results = run_half_step(
        row_layout, messages.filter(col("chunk") >= 0), steps_left=0
    )
    return PackedFactors(row_results, objective), PackedFactors(messages, objective)
