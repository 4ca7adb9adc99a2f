"""Select a sparse set of suffixes to sort, and use their sorted order to find all repeated fixed-length substrings.

Each *window* of ``window_size`` bytes is anchored at its *core*, the ``core_size``-byte substring with the smallest
hash (a minimizer; Roberts et al., 2004). Identical windows select the same core at the same offset, and adjacent
windows usually share an anchor. Sorting only the suffixes at the anchors is therefore enough to find every repeat.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from platepick.llm.suffix_runs import SortedRun, Suffix, common_prefix

# Number of windows anchored per block, chosen to keep the arrays in the CPU cache.
_BLOCK_SIZE = 1 << 16


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that aggregate ``width`` bytes by repeatedly combining a per-byte array with a shifted copy."""
    covered = 1
    while covered < width:
        yield (shift := min(covered, width - covered))
        covered += shift


def _find_window_anchors(
    data: np.ndarray, window_size: int, core_size: int
) -> np.ndarray:
    hashes = data.astype(np.uint32)
    for shift in _doubling_shifts(core_size):
        hashes = (hashes[:-shift] ^ (hashes[:-shift] >> 15)) * np.uint32(
            0x9E3779B1
        ) + hashes[shift:]
    # Store the position in the low bits so that ties resolve to the leftmost core.
    keys = (hashes * np.uint32(0x85EBCA6B)).astype(np.uint64) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    for shift in _doubling_shifts(window_size - core_size + 1):
        keys = np.minimum(keys[:-shift], keys[shift:])
    return keys.astype(np.int32)


def iter_anchored_spans(
    data: np.ndarray, offsets: np.ndarray, window_size: int, core_size: int
) -> Iterator[np.ndarray]:
    """Yield blocks of (start, anchor, end) rows, each the byte span of consecutive windows that share an anchor.

    Every window fully contained in one of the texts delimited by ``offsets`` belongs to exactly one row.
    """
    crosses_boundary = np.zeros(len(data), bool)
    for end in offsets.tolist():
        crosses_boundary[max(end - window_size + 1, 0) : end] = True
    for start in range(0, len(data) - window_size + 1, _BLOCK_SIZE):
        anchors = _find_window_anchors(
            data[start : start + _BLOCK_SIZE + window_size - 1], window_size, core_size
        )
        anchors[crosses_boundary[start : start + len(anchors)]] = -1
        boundaries = np.flatnonzero(
            np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        )
        spans = np.stack(
            [
                boundaries[:-1],
                anchors[boundaries[:-1]],
                boundaries[1:] + window_size - 1,
            ],
            axis=1,
        )
        yield spans[spans[:, 1] >= 0] + start


def _filter_shared_cores(
    sorted_run: SortedRun, core_size: int
) -> list[tuple[int, Suffix]]:
    candidates, pending = [], []
    for entry in sorted_run:
        if entry[0] >= core_size:
            candidates += [*pending, entry]
        pending = [] if entry[0] >= core_size else [entry]
    return candidates


def find_repeated_spans(
    sorted_run: SortedRun, window_size: int, core_size: int
) -> np.ndarray:
    """Return (key, key, start, end) rows for the byte spans covered by repeated windows.

    ``sorted_run`` must contain all the suffixes for each of its cores.

    Two windows starting ``lookback`` bytes before their anchors are equal if their suffixes match for the rest of the
    window and the preceding ``lookback`` bytes also match. Each condition holds over contiguous ranges of a sorted
    order, so longest common prefix (LCP) lengths determine equality without comparing windows directly.
    """
    candidates = _filter_shared_cores(sorted_run, core_size)
    if not candidates:
        return np.empty((0, 4), np.int64)
    right_lcp, suffixes = zip(*candidates, strict=True)
    texts, left_contexts, *locations = zip(*suffixes, strict=True)
    reversed_contexts = [context[::-1] for context in left_contexts]
    order = sorted(range(len(reversed_contexts)), key=reversed_contexts.__getitem__)
    left_lcp = np.array(
        [
            0,
            *(
                common_prefix(reversed_contexts[a], reversed_contexts[b])
                for a, b in pairwise(order)
            ),
        ]
    )
    right_lcp = np.array(right_lcp)
    rank = np.argsort(order)
    min_lookback = window_size - np.array(list(map(len, texts)))
    max_lookback = np.array(list(map(len, left_contexts)))

    min_repeat_lookback = np.full(len(texts), window_size)
    max_repeat_lookback = np.full(len(texts), -1)
    for lookback in range(min_lookback.min(), max_lookback.max() + 1):
        suffix_idx = np.flatnonzero(
            (min_lookback <= lookback) & (lookback <= max_lookback)
        )
        right_group = np.cumsum(right_lcp < window_size - lookback)[suffix_idx]
        left_group = np.cumsum(left_lcp < lookback)[rank[suffix_idx]]
        _, window_ids, counts = np.unique(
            right_group * (len(texts) + 1) + left_group,
            return_inverse=True,
            return_counts=True,
        )
        repeated = suffix_idx[counts[window_ids] > 1]
        min_repeat_lookback[repeated], max_repeat_lookback[repeated] = (
            np.minimum(min_repeat_lookback[repeated], lookback),
            lookback,
        )
    *keys, anchors = np.array(locations, np.int64)
    return np.stack(
        [
            *keys,
            anchors - max_repeat_lookback,
            anchors - min_repeat_lookback + window_size,
        ],
        axis=1,
    )[max_repeat_lookback >= 0]
