"""Tests that check packing plans against exhaustive search and packed sequences against their source documents."""

from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platepick.errors import InvalidArgumentError
from platepick.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from platepick.llm.packing_plan import (
    PackingPattern,
    best_fit_decreasing,
    plan_packing,
    reduce_by_dominance,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    sorted_rows,
    edge_case_documents,
    reference_token_ids,
    make_prose,
    table,
    tokenizer_file,
    with_conflicting_columns,
)

CAPACITY = 30
LENGTHS = st.lists(st.integers(1, CAPACITY) | st.integers(7, 15), max_size=10)


@cache
def fewest_sequences(lengths: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
    if not lengths:
        return len(rooms)
    candidates = [
        (*rooms[:i], free_space - lengths[0], *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, CAPACITY))
    ]
    return min(
        fewest_sequences(lengths[1:], tuple(sorted(candidate)))
        for candidate in candidates
        if min(candidate) >= 0
    )


def expand_patterns(patterns: list[PackingPattern]) -> list[list[int]]:
    expanded = [
        ([length for length, count in runs for _ in range(count)], repeats)
        for runs, repeats in patterns
    ]
    return [lengths for lengths, repeats in expanded for _ in range(repeats)]


@settings(max_examples=300, deadline=None, database=None)
@given(LENGTHS)
def test_dominance_reduction_preserves_optimum(lengths):
    fixed_patterns, remaining_counts = reduce_by_dominance(Counter(lengths), CAPACITY)
    remaining_lengths = tuple(
        sorted(Counter(remaining_counts).elements(), reverse=True)
    )
    assert len(expand_patterns(fixed_patterns)) + fewest_sequences(
        remaining_lengths
    ) == fewest_sequences(tuple(sorted(lengths, reverse=True)))


@settings(max_examples=200, deadline=None, database=None)
@given(LENGTHS, st.integers(1, 9))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths, repeats):
    loads = []
    for length in sorted(lengths * repeats, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= CAPACITY), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    assert sorted(
        map(
            sum,
            expand_patterns(best_fit_decreasing(Counter(lengths * repeats), CAPACITY)),
        )
    ) == sorted(loads)
    sequences = expand_patterns(plan_packing(Counter(lengths * repeats), CAPACITY))
    assert sorted(sum(sequences, [])) == sorted(lengths * repeats) and all(
        sum(sequence) <= CAPACITY for sequence in sequences
    )


def test_dominance_reduction_fixes_patterns_of_one_to_three_pieces():
    fixed_patterns, remaining_counts = reduce_by_dominance(
        {100: 1, 60: 1, 40: 1, 35: 1, 33: 1, 30: 1}, 100
    )
    assert (expand_patterns(fixed_patterns), remaining_counts) == (
        [[100], [60, 40], [35, 33, 30]],
        {},
    )


def test_plan_for_trillions_of_pieces_is_compact_and_near_optimal():
    counts = {length: 10**12 // (length + 50) for length in range(1, 2049)}
    patterns = plan_packing(counts, 2048)
    assert len(patterns) < 4 * 2048
    total_tokens = sum(length * count for length, count in counts.items())
    assert sum(pattern.sequences for pattern in patterns) < 1.001 * total_tokens / 2048


def test_packs_every_piece_exactly_once_including_edge_cases(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    capacity = 256
    rows = [(n, make_prose(n, 3 * n), "web") for n in range(80)] + edge_case_documents()
    rows += [(100, " the" * (capacity - 1), "web"), (101, " the" * capacity, "web")]
    expected = []
    for doc_id, text, _ in rows:
        ids = reference_token_ids(path, text, 0)
        ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        expected += [
            (doc_id, n, start, ids[start:end])
            for n, (start, end) in enumerate(zip([0, *ends], ends))
        ]

    pieces_df = split_into_pieces(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows), "ids", "piece"),
        path,
        0,
        capacity,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "number", "rank", "offset"), capacity
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual, loads = [], defaultdict(int)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert row.offset == loads[row.sequence_id] and row.rank == "clutter"
        loads[row.sequence_id] += row.length
        ids = sequences[row.sequence_id][row.offset :][: row.length]
        actual.append((row.doc_id, row.piece, row.start, ids.tolist()))
    assert sorted_rows(actual) == sorted_rows(expected)
    assert sorted(loads) == list(range(len(loads))) and max(loads.values()) <= capacity
    assert len(loads) <= sum(loads.values()) / capacity + 3


def test_empty_input_produces_no_pieces(spark):
    pieces_df = split_into_pieces(
        table(spark, DOCUMENT_SCHEMA, []), tokenizer_file("byte_bpe_50k.json"), 0
    )
    assert pack_pieces(pieces_df).count() == 0


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(InvalidArgumentError):
        pack_pieces(
            table(spark, "doc_id bigint, piece int, length bigint", [(1, 0, 11)]),
            capacity=10,
        )
