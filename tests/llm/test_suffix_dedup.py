"""Tests that check run merging against a full sort and removed bytes against brute-force sliding-window counts."""

import os
import random
from collections import defaultdict
from itertools import pairwise
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platepick.llm import suffix_dedup, suffix_runs
from platepick.llm.suffix_dedup import find_repeats, remove_repeats
from platepick.llm.suffix_runs import common_prefix, decode_run, encode_run, merge_runs
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    sorted_rows,
    edge_case_documents,
    make_prose,
    repeat_masks,
    mask_to_spans,
    table,
    with_conflicting_columns,
)

BYTE_STRINGS = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"a" * 11]), max_size=6
).map(b"".join)


def merge_encoded_runs(runs: list[list[bytes]]) -> list[tuple]:
    suffixes = [
        [(text, text[::-1], -(2**63), 2**63 - 1, len(text)) for text in sorted(run)]
        for run in runs
    ]
    return list(
        merge_runs(
            [decode_run(encode_run(run)) if run else iter([]) for run in suffixes]
        )
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.lists(BYTE_STRINGS, max_size=8), max_size=9))
def test_merge_sorts_and_reports_common_prefixes(runs):
    texts = sorted(text for run in runs for text in run)
    lcp_lengths = [len(os.path.commonprefix(pair)) for pair in pairwise([b"", *texts])]
    assert merge_encoded_runs(runs) == [
        (n, (text, text[::-1], -(2**63), 2**63 - 1, len(text)))
        for n, text in zip(lcp_lengths, texts)
    ]


def test_merge_does_not_recompare_known_prefixes():
    rng, matched_lengths = random.Random(0), []
    texts = [
        sorted(b"x" * 300 + rng.randbytes(4) for _ in range(100)) for _ in range(16)
    ]
    runs = [encode_run([(text, b"", 0, 0, 0) for text in run]) for run in texts]

    def common_prefix_spy(first: bytes, second: bytes, known_length: int) -> int:
        matched_lengths.append(
            common_prefix(first, second, known_length) - known_length
        )
        return known_length + matched_lengths[-1]

    with mock.patch.object(suffix_runs, "common_prefix", common_prefix_spy):
        merged_lcp_total = sum(
            lcp for lcp, _ in merge_runs([decode_run(run) for run in runs])
        )
    assert sum(matched_lengths) == merged_lcp_total - sum(
        lcp for run in runs for lcp, _ in decode_run(run)
    )


def assert_matches_brute_force(
    spark, rows: list[tuple], min_length: int, run_suffixes: int
) -> None:
    docs = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows), "start", "data", "gaps", "kept"
    )
    actual = find_repeats(docs, min_length, run_suffixes).collect()
    masks = repeat_masks([text for _, text, _ in rows], min_length)
    expected = [
        (row[0], len(data), mask_to_spans(repeat_mask), data[~repeat_mask].tobytes())
        for row, (data, repeat_mask) in zip(rows, masks)
    ]
    actual = [
        (row.doc_id, row.n_bytes, [list(span) for span in row.removed], bytes(row.kept))
        for row in actual
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_injected_repeats_and_edge_cases_match_brute_force(spark):
    letters = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=3000))
    long_text = make_prose(900, 40_000)
    texts = [
        f"{sep}{letters[:399]}{sep}{letters[500:900]}{sep}{letters[1000:1401]}{sep}"
        for sep in "12"
    ]
    texts += [
        letters[2000:2300],
        letters[2300:2600],
        letters[2000:2600],
        "é" * 201,
        "z" * 400,
        "y" * 70_000,
    ]
    texts += [
        f"{make_prose(7, 90)} ! {make_prose(7, 90)}",
        *(long_text[start : start + 700] for start in range(55_000, 70_000, 600)),
    ]
    assert_matches_brute_force(
        spark,
        [(n, text, "a") for n, text in enumerate(texts)] + edge_case_documents(),
        400,
        500,
    )


def test_frequent_cores_trigger_extra_passes_and_match_brute_force(spark):
    rng = random.Random(1)
    frequent_counts = defaultdict(int)
    passages = [
        make_prose(seed, 200)[:size] for seed, size in enumerate((80, 380, 395, 600))
    ]
    contexts = [
        "".join(rng.choices("ab", k=rng.randint(0, 9)))
        + make_prose(rng.randrange(40), 60)
        for _ in range(600)
    ]
    texts = [
        prefix[::-1] + rng.choice(passages) + suffix
        for prefix, suffix in zip(contexts[::2], contexts[1::2])
    ]
    sort_and_scan = suffix_dedup._sort_and_scan

    def sort_and_scan_spy(slices, length, core, ranges, run_suffixes):
        frequent_counts[core] = len(ranges.frequent)
        return sort_and_scan(slices, length, core, ranges, run_suffixes)

    with mock.patch.object(suffix_dedup, "_sort_and_scan", sort_and_scan_spy):
        assert_matches_brute_force(
            spark, [(n, text, "a") for n, text in enumerate(texts)], 400, 64
        )
    assert len(frequent_counts) == 3 and all(frequent_counts.values())


@pytest.mark.parametrize("length", [1, 16])
def test_two_letter_alphabet_with_many_partial_matches(spark, length):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.randint(0, 200))) + chr(0x100 + n), "a")
        for n in range(100)
    ]
    assert_matches_brute_force(spark, rows, length, 32_768)


def test_remove_repeats_preserves_valid_utf8_and_other_columns(spark):
    passage = "x" + make_prose(1, 100) + "x"
    # The multi-byte characters on either side of the passage differ by only one byte between the two documents.
    rows = [
        (1, f"one 東{passage}🍜 two", "a"),
        (2, f"uno 睱{passage}🍝 dos", None),
        (3, None, "a"),
        (4, "é", "a"),
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows), "gaps", "data")
    cleaned_df = remove_repeats(docs)
    assert cleaned_df.columns == docs.columns
    expected = [(1, "one  two", "a"), (2, "uno  dos", None), *rows[2:]]
    assert sorted_rows(row[:3] for row in cleaned_df.collect()) == sorted_rows(expected)


def test_empty_input(spark):
    assert find_repeats(table(spark, DOCUMENT_SCHEMA, [])).count() == 0
