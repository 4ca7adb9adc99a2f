"""Bin packing on a histogram of lengths: dominance reduction, then best fit decreasing.

Pieces of equal length are interchangeable, so planning works on counts. Plan size and running time depend only on
the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A sequence layout, as ordered ``runs`` of (length, piece count), and the number of ``sequences`` that use it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def _find_dominant_lengths(
    other_counts: np.ndarray, free_space: int
) -> list[int] | None:
    """Return the dominant set of lengths for the ``free_space`` beside a piece, or None if none can be proved dominant.

    Set A dominates set B if B's pieces can be grouped so that each group is no longer than a distinct piece of A.
    Swapping them never requires an extra sequence (Martello and Toth, 1990). ``other_counts`` is indexed by length.
    """
    lengths = np.flatnonzero(other_counts[: free_space + 1])
    candidates = np.repeat(lengths, np.minimum(other_counts[lengths], 3))
    if not len(candidates):
        return []
    longest = int(candidates[-1])
    if (
        longest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return [longest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None
    # At most two more pieces fit. Pair each candidate with the longest preceding candidate that also fits.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    longer = candidates[pair_idx >= 0]
    shorter = candidates[pair_idx[pair_idx >= 0]]
    if (longer + shorter).max() <= longest:
        return [longest]
    if longer[-1] == longest and shorter[-1] == shorter.max():
        return [longest, int(shorter[-1])]
    return None


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return patterns of up to three pieces that belong to some optimal packing, and the remaining piece counts."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    patterns, prev_pattern_count = [], None
    while len(patterns) != prev_pattern_count:
        prev_pattern_count = len(patterns)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[length]:
                other_counts = remaining.copy()
                other_counts[length] -= 1
                dominant_lengths = _find_dominant_lengths(
                    other_counts, capacity - length
                )
                if dominant_lengths is None:
                    break
                # Removing pieces only removes alternatives, so the set stays dominant as long as it can be formed.
                runs = Counter([length, *dominant_lengths])
                n_sequences = int(
                    min(
                        remaining[piece_length] // count
                        for piece_length, count in runs.items()
                    )
                )
                remaining[list(runs)] -= n_sequences * np.array(list(runs.values()))
                patterns.append(PackingPattern(tuple(runs.items()), n_sequences))
    return patterns, {
        length: int(remaining[length]) for length in np.flatnonzero(remaining).tolist()
    }


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence it fits, updating identical sequences in bulk."""
    bins = [(capacity, PackingPattern((), sum(counts.values())))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, pattern = bins.pop(bisect_left(bins, (length,)))
            per_bin = min(free_space // length, remaining)
            n_filled = min(pattern.sequences, remaining // per_bin)
            insort(
                bins,
                (
                    free_space - per_bin * length,
                    PackingPattern((*pattern.runs, (length, per_bin)), n_filled),
                ),
            )
            if n_filled < pattern.sequences:
                insort(
                    bins,
                    (
                        free_space,
                        PackingPattern(pattern.runs, pattern.sequences - n_filled),
                    ),
                )
            remaining -= per_bin * n_filled
    return [pattern for _, pattern in bins if pattern.runs]


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack exactly the pieces in ``counts``. Lengths must be between 1 and ``capacity``."""
    dominant_patterns, remaining = reduce_by_dominance(counts, capacity)
    return dominant_patterns + best_fit_decreasing(remaining, capacity)
