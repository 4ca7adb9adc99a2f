"""Sorted suffix runs: front coding for the shuffle, and a longest common prefix (LCP) aware k-way merge.

Based on Bingmann, Sanders and Schimek, "Communication-efficient string sorting" (2020).
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import zstandard

# (suffix bytes, left context bytes, id hash, text hash, start offset in the document). The hashes are the document key.
Suffix = tuple[bytes, bytes, int, int, int]

# (LCP length with the previous suffix, suffix) pairs in sorted order.
SortedRun = Iterator[tuple[int, Suffix]]

_HEADER_FIELDS = 6
_EXHAUSTED = -1


def common_prefix(first: bytes, second: bytes, known_lcp: int = 0) -> int:
    """Return the common prefix length, assuming the first ``known_lcp`` bytes match."""
    end = min(len(first), len(second))
    for stop in (min(known_lcp + 8, end), end):
        difference = int.from_bytes(first[known_lcp:stop]) ^ int.from_bytes(
            second[known_lcp:stop]
        )
        if difference:
            return stop - (difference.bit_length() + 7) // 8
        known_lcp = stop
    return end


def encode_run(suffixes: Sequence[Suffix]) -> bytes:
    """Front-code sorted suffixes, omitting the prefix each one shares with its predecessor."""
    texts, left_contexts, *locations = zip(*suffixes, strict=True)
    lcps = [0, *(common_prefix(*pair) for pair in pairwise(texts))]
    header = np.array(
        [lcps, list(map(len, texts)), list(map(len, left_contexts)), *locations], "<i8"
    )
    body = b"".join(
        context + text[lcp:]
        for context, text, lcp in zip(left_contexts, texts, lcps, strict=True)
    )
    # Group bytes by significance (byte shuffle) to improve compression, since most of them are zero.
    header = zstandard.compress(header.view(np.uint8).reshape(-1, 8).T.tobytes())
    return len(header).to_bytes(4) + header + zstandard.compress(body)


def decode_run(encoded: bytes) -> SortedRun:
    """Decode a run produced by ``encode_run``."""
    body_start = 4 + int.from_bytes(encoded[:4])
    header = (
        np.frombuffer(zstandard.decompress(encoded[4:body_start]), np.uint8)
        .reshape(8, -1)
        .T.copy()
    )
    body = zstandard.decompress(encoded[body_start:])
    text = b""
    offset = 0
    for lcp, length, context_length, *location in (
        header.view("<i8").reshape(_HEADER_FIELDS, -1).T.tolist()
    ):
        context_end = offset + context_length
        end = offset + context_length + length - lcp
        text = text[:lcp] + body[context_end:end]
        yield lcp, (text, body[offset:context_end], *location)
        offset = end


def merge_runs(runs: Sequence[SortedRun]) -> SortedRun:
    """Merge sorted runs using a loser tree that stores each suffix's LCP with the suffix it lost to.

    Every suffix on the previous winner's path lost to that winner, so of any two, the one with the longer LCP sorts
    first. Bytes are compared only on a tie, starting after the common prefix.
    """
    num_runs = len(runs)
    if not num_runs:
        return
    lcps, heads = map(
        list, zip(*(next(run, (_EXHAUSTED, None)) for run in runs), strict=True)
    )

    def compare_heads(first: int, second: int) -> tuple[int, int]:
        known_lcp = lcps[first]
        if known_lcp != lcps[second] or known_lcp == _EXHAUSTED:
            return (first, second) if known_lcp > lcps[second] else (second, first)
        lcp = common_prefix(heads[first][0], heads[second][0], known_lcp)
        if heads[first][0][lcp : lcp + 1] > heads[second][0][lcp : lcp + 1]:
            first, second = second, first
        lcps[second] = lcp
        return first, second

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1]
    while lcps[winner] != _EXHAUSTED:
        yield lcps[winner], heads[winner]
        lcps[winner], heads[winner] = next(runs[winner], (_EXHAUSTED, None))
        node = (num_runs + winner) // 2
        while node:
            if lcps[winner] <= lcps[losers[node]]:
                winner, losers[node] = compare_heads(winner, losers[node])
            node //= 2
