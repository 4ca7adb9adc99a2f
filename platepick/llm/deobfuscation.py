"""Normalize leetspeak, homoglyphs, inserted spaces and repeated letters with a noisy-channel model.

The source is a character language model trained on the unobfuscated words of the whole corpus. The channel may
replace a letter with a look-alike, repeat it, or insert a separator after it. Viterbi decoding finds the most likely
plain text in the lattice of all candidates.

Any space could be splitting a word, and any doubled letter could be a typo, but few are. These positions are scored
for a whole batch at once, and a lattice is built only where the gain from a correction exceeds the channel cost.
"""

import math
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from platepick.llm.batches import (
    Words,
    chunks,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    get_bytes_and_offsets,
)
from platepick.llm.columns import sanitize_utf8_text

NGRAM_ORDER = 4

# N-gram counts are indexed by this many bits of the n-gram's hash, so the model size is fixed.
SLOT_BITS = 22

# The letters that each digit or symbol may stand for.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}

# Cyrillic and Greek letters mapped to the Latin letters they resemble.
HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіј", "abekmhopctyxsij", strict=True)),
    **dict(zip("αβεικνορτυχ", "abeikvoptux", strict=True)),
}

# Channel costs, as negative natural log probabilities.
SUBSTITUTION_COST = 1.5
REPEAT_COST = 1.0
SEPARATOR_COST = 1.0
LITERAL_COST = 5.0
DIGIT_COST = math.log(10)

# Cost of an edit that leaves ordinary-looking words: one doubled letter, or a space between longer fragments.
TYPO_COST = 8.0

_START, _END = "\x02", "\x03"
_WORD_START = _START * (NGRAM_ORDER - 1)
_WORD_END = _END * (NGRAM_ORDER - 1)
_GAP = "\t"
_FACTOR, _MASK = 0x9E3779B97F4A7C15, 2**64 - 1
_BACKOFF = 2.0
_UNSEEN_PROBABILITY = 1e-4
_LETTER = r"\p{L}\p{M}"
_MIN_SPACED_LETTERS = 3

# Circled, full-width and mathematical forms of the Latin letters.
_STYLED_LETTERS = r"\x{24B6}-\x{24E9}\x{FF41}-\x{FF5A}\x{1D400}-\x{1D6A3}"


def _normalize_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase words and strip surrounding punctuation."""
    words = Words.of(pc.utf8_lower(texts))
    stripped = pc.utf8_rtrim(
        pc.utf8_ltrim(words.vocabulary, "\"'([{<¿¡«“‘*_-#"), "\"')]}>.,;:!?…»”’*_-#%&"
    )
    return words._replace(vocabulary=stripped)


def _code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    joined = get_bytes_and_offsets(strings)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


def _matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def _has_non_letter(strings: pa.Array) -> np.ndarray:
    mask = ~pc.utf8_is_alpha(strings).to_numpy(zero_copy_only=False)
    mask[mask] = _matches(strings.filter(mask), f"[^{_LETTER}]|^$")
    return mask


def _has_homoglyph(strings: pa.Array) -> np.ndarray:
    """Flag words that contain a styled letter, or a homoglyph from another script next to a Latin letter."""
    homoglyph_pattern = f"[{''.join(HOMOGLYPHS)}]"
    return _matches(
        strings,
        f"[{_STYLED_LETTERS}]|[a-z]{homoglyph_pattern}|{homoglyph_pattern}[a-z]",
    )


def _pad_words(words: pa.Array, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(_WORD_START, words.cast(pa.string()), suffix, "")


def _distinct_slices(
    strings: pa.Array, start: int, stop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct slices as rows of code points, and the row index for each string."""
    slices = pc.utf8_slice_codeunits(strings, start, stop).dictionary_encode()
    return _code_points(slices.dictionary)[0].reshape(
        -1, stop - start
    ), slices.indices.to_numpy().astype(np.int64)


def _extend_hashes(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    return (hashes + characters) * np.uint64(_FACTOR)


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def _count_repeated_chars(strings: pa.Array) -> np.ndarray:
    """Count the characters in each string that equal the preceding character."""
    characters, offsets = _code_points(strings)
    parent_indices = offsets_to_parent_indices(offsets)
    is_repeat = (characters[1:] == characters[:-1]) & (
        parent_indices[1:] == parent_indices[:-1]
    )
    return np.bincount(parent_indices[1:][is_repeat], minlength=len(strings))


def count_ngrams(text_batches: Iterable[pa.Array]) -> np.ndarray:
    """Return a hashed count table of the character n-grams, up to ``NGRAM_ORDER``, in unobfuscated words."""
    counts = np.zeros(1 << SLOT_BITS)
    for words in map(_normalize_words, text_batches):
        # Exclude obfuscated words, or the model would learn their spellings as valid.
        vocabulary = words.vocabulary
        is_clean = (
            ~_has_non_letter(vocabulary)
            & ~_has_homoglyph(vocabulary)
            & (_count_repeated_chars(vocabulary) <= 2)
        )
        characters, offsets = _code_points(
            _pad_words(vocabulary.filter(is_clean), _END)
        )
        weights = np.repeat(
            np.bincount(words.ids, minlength=len(is_clean))[is_clean].astype(
                np.float64
            ),
            np.diff(offsets),
        )
        counts[0] += weights[characters != ord(_START)].sum()
        # Count only the last start-padding character, as the context for a word's first letter.
        weights[offsets[:-1, None] + np.arange(NGRAM_ORDER - 2)] = 0
        hashes = np.zeros(len(characters), np.uint64)
        for _ in range(NGRAM_ORDER):
            hashes = _extend_hashes(np.roll(hashes, 1), characters)
            np.add.at(counts, _hashes_to_slots(hashes), weights)
    return counts


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Run ``count_ngrams`` over the corpus. Counts are pre-aggregated per task, so only nonzero slots are shuffled.

    N-grams that occur only once in the corpus are treated as unseen, so a misspelling does not inflate its own score.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = count_ngrams(chunk["text"] for chunk in chunks(batches))
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select(sanitize_utf8_text()).mapInArrow(
        count_partition, "slot bigint, count double"
    )
    totals = (
        partial_counts.groupBy("slot")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") > 1)
        .toArrow()
    )
    counts = np.zeros(1 << SLOT_BITS, np.float32)
    counts[totals["slot"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _readings(character: str, times: int) -> list[tuple[str, float]]:
    """Return candidate decodings and channel costs for a run of one character. A space marks a word boundary."""
    if character == _GAP:
        return [("", TYPO_COST), (" ", 0.0)]
    normalized = unicodedata.normalize("NFKC", character).lower()
    if len(normalized) == 1 and "a" <= normalized <= "z":
        character = normalized
    if unicodedata.category(character)[0] in "LM":
        shortened = [
            (character * length, REPEAT_COST * (1 if times > 2 else 3))
            for length in range(1, min(times, 3))
        ]
        candidates = [(character * times, 0.0), *shortened] if times <= 4 else shortened
        latin_candidates = (
            _readings(HOMOGLYPHS[character], times) if character in HOMOGLYPHS else []
        )
        return candidates + [
            (candidate, cost + SUBSTITUTION_COST)
            for candidate, cost in latin_candidates
        ]
    letters = LEET_SUBSTITUTIONS.get(character, "")
    candidates = [
        (letter, SUBSTITUTION_COST + REPEAT_COST * (times > 1)) for letter in letters
    ]
    if times > 1:
        candidates += [
            (first + second, 2 * SUBSTITUTION_COST)
            for first in letters
            for second in letters
        ]
    if not character.isdigit():
        candidates.append(
            ("", LITERAL_COST if letters and character not in "*|+" else SEPARATOR_COST)
        )
    return [*candidates, (" ", LITERAL_COST if letters else 0.0)]


def _literal_cost(token: str) -> float:
    """Return the cost of treating a letterless token as a literal: a base cost, plus costs per digit and symbol run."""
    n_symbol_runs = sum(
        character in LEET_SUBSTITUTIONS and not character.isdigit()
        for character, _ in groupby(token)
    )
    return LITERAL_COST * (1 + n_symbol_runs) + DIGIT_COST * sum(
        map(str.isdigit, token)
    )


class Decoder:
    """Deobfuscates text using the n-gram counts from ``fit_character_model``."""

    def __init__(self, counts: np.ndarray):
        self._counts = counts
        self._advance = lru_cache(1 << 17)(self._advance)
        self._readings = lru_cache(1 << 12)(_readings)

    def _count(self, ngram: str) -> float:
        ngram_hash = 0
        for character in ngram:
            ngram_hash = (ngram_hash + ord(character)) * _FACTOR & _MASK
        return float(self._counts[ngram_hash >> 64 - SLOT_BITS])

    def chance(self, context: str, character: str) -> float:
        """Return P(character | context), smoothing each n-gram order towards the next lower order."""
        prob = _UNSEEN_PROBABILITY
        for start in range(len(context), -1, -1):
            context_count = self._count(context[start:])
            prob = (
                min(self._count(context[start:] + character), context_count)
                + _BACKOFF * prob
            ) / (context_count + _BACKOFF)
        return prob

    def _advance(self, context: str, candidate: str) -> tuple[str, float]:
        if candidate == " ":
            return _WORD_START, (
                0.0 if context == _WORD_START else -math.log(self.chance(context, _END))
            )
        cost = 0.0
        for letter in candidate:
            cost -= math.log(self.chance(context, letter))
            context = context[1:] + letter
        return context, cost

    def decode(self, text: str) -> str:
        """Return the most likely plain text for a lowercase string."""
        return self._cheapest(self._lattice(text), math.inf)

    def _decode_letterless(self, token: str) -> str:
        """Decode a token that has no letters, or return a space if the whole token is more likely a literal."""
        lattice = (
            [pair for pair in candidates if pair[1] < LITERAL_COST]
            for candidates in self._lattice(token)
        )
        return self._cheapest(lattice, _literal_cost(token)) or " "

    def _lattice(self, text: str) -> Iterator[list[tuple[str, float]]]:
        return (
            self._readings(character, len(list(run)))
            for character, run in groupby(text)
        )

    def _cheapest(
        self, lattice: Iterable[list[tuple[str, float]]], max_cost: float
    ) -> str:
        """Viterbi-decode; return "" if no path is under ``max_cost``. States are contexts; paths are linked lists."""
        states = {_WORD_START: (0.0, None)}
        for candidates in (*lattice, [(" ", 0.0)]):
            next_states = {}
            for context, (cost, path) in states.items():
                for candidate, channel_cost in candidates:
                    next_context, source_cost = self._advance(context, candidate)
                    total_cost = cost + channel_cost + source_cost
                    if total_cost < (
                        next_states[next_context][0]
                        if next_context in next_states
                        else max_cost
                    ):
                        next_states[next_context] = total_cost, (candidate, path)
            if not (states := next_states):
                return ""
        path, backtrace = states[_WORD_START][1], []
        while path:
            candidate, path = path
            backtrace.append(candidate)
        return "".join(reversed(backtrace)).strip()

    def _costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Compute the negative log of ``chance``, vectorized over rows of ``NGRAM_ORDER`` code points."""
        probs = np.full(len(ngrams), _UNSEEN_PROBABILITY)
        for start in range(NGRAM_ORDER - 1, -1, -1):
            context_hashes = reduce(
                _extend_hashes, ngrams.T[start:-1], np.zeros(1, np.uint64)
            )
            context_counts = self._counts[_hashes_to_slots(context_hashes)]
            ngram_counts = self._counts[
                _hashes_to_slots(_extend_hashes(context_hashes, ngrams[:, -1]))
            ]
            probs = (np.minimum(ngram_counts, context_counts) + _BACKOFF * probs) / (
                context_counts + _BACKOFF
            )
        return -np.log(probs)

    def _onward_costs(
        self, contexts: np.ndarray, continuations: np.ndarray, with_end: bool = True
    ) -> np.ndarray:
        """Sum the costs of the characters a context affects: the next ``NGRAM_ORDER - 1``, up to the word's end."""
        sequences = np.vstack(
            [part.T for part in np.broadcast_arrays(contexts, continuations)]
        ).T
        ngrams = (
            sequences[:, start : start + NGRAM_ORDER]
            for start in range(NGRAM_ORDER - 1)
        )
        return sum(
            self._costs(ngram) * (ngram[:, -2 if with_end else -1] != ord(_END))
            for ngram in ngrams
        )

    def _has_odd_double(self, words: pa.Array) -> np.ndarray:
        """Flag words where collapsing a doubled letter lowers the cost by more than ``TYPO_COST``."""
        characters, offsets = _code_points(_pad_words(words, _WORD_END))
        repeat_indices = (
            np.flatnonzero(
                (characters[1:] == characters[:-1]) & (characters[1:] > ord(_END))
            )
            + 1
        )
        windows = characters[
            repeat_indices[:, None] + np.arange(1 - NGRAM_ORDER, NGRAM_ORDER)
        ]
        original_costs = self._costs(windows[:, :NGRAM_ORDER]) + self._onward_costs(
            windows[:, 1:NGRAM_ORDER], windows[:, NGRAM_ORDER:]
        )
        gains = original_costs - self._onward_costs(
            windows[:, : NGRAM_ORDER - 1], windows[:, NGRAM_ORDER:]
        )
        return (
            np.bincount(
                offsets_to_parent_indices(offsets)[repeat_indices[gains > TYPO_COST]],
                minlength=len(words),
            )
            > 0
        )

    def _gap_gains(self, words: Words) -> np.ndarray:
        """Return the gain from joining each word to the previous. The end cost is omitted, as the next may join too."""
        padded = _pad_words(words.vocabulary, _WORD_END)
        prefixes, word_to_prefix = _distinct_slices(
            padded, NGRAM_ORDER - 1, 2 * (NGRAM_ORDER - 1)
        )
        suffixes, word_to_suffix = _distinct_slices(
            padded, 2 * (1 - NGRAM_ORDER), 1 - NGRAM_ORDER
        )
        gaps = pa.array(
            word_to_suffix[np.roll(words.ids, 1)] << 32 | word_to_prefix[words.ids]
        ).dictionary_encode()
        suffix_ids = gaps.dictionary.to_numpy() >> 32
        prefix_ids = gaps.dictionary.to_numpy() & 0xFFFFFFFF
        start, end = (
            np.full((1, NGRAM_ORDER - 1), ord(marker), np.uint32)
            for marker in (_START, _END)
        )
        original_costs = (
            self._onward_costs(suffixes, end)[suffix_ids]
            + self._onward_costs(start, prefixes)[prefix_ids]
        )
        return (
            original_costs
            - self._onward_costs(
                suffixes[suffix_ids], prefixes[prefix_ids], with_end=False
            )
        )[gaps.indices.to_numpy()]

    def _follows_odd_gap(self, words: Words) -> np.ndarray:
        """Flag words whose preceding gap needs decoding. Gaps within one context are flagged together or not at all."""
        is_alpha = pc.utf8_is_alpha(words.vocabulary).to_numpy(zero_copy_only=False)[
            words.ids
        ]
        lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        can_merge = np.append(
            is_alpha & np.roll(is_alpha, 1) & (lengths + np.roll(lengths, 1) > 2), False
        )
        can_merge[words.offsets] = False
        can_merge = can_merge[:-1]
        group_ids = np.cumsum(~can_merge | (np.roll(lengths, 1) >= NGRAM_ORDER - 1))
        return can_merge & np.isin(
            group_ids, group_ids[can_merge & (self._gap_gains(words) > TYPO_COST)]
        )

    def _read_words(self, vocabulary: pa.Array) -> pa.Array:
        repeat_counts = _count_repeated_chars(vocabulary)
        needs_decoding = (
            _has_non_letter(vocabulary)
            | _has_homoglyph(vocabulary)
            | (repeat_counts > 1)
        )
        needs_decoding[repeat_counts == 1] |= self._has_odd_double(
            vocabulary.filter(repeat_counts == 1)
        )
        tokens = vocabulary.filter(needs_decoding)
        # Horizontal rules and caseless scripts are not obfuscated words.
        decoded = pc.replace_substring_regex(tokens, f"[^{_LETTER}]+", " ").to_numpy(
            zero_copy_only=False
        )
        is_cased = _matches(tokens, rf"[\p{{Ll}}{_STYLED_LETTERS}]")
        is_letterless = (
            ~is_cased
            & ~_matches(tokens, r"\p{L}")
            & _matches(tokens, f"[{re.escape(''.join(LEET_SUBSTITUTIONS))}]")
        )
        for mask, decode in (
            (is_cased, self.decode),
            (is_letterless, self._decode_letterless),
        ):
            decoded[mask] = np.fromiter(
                map(decode, tokens.filter(mask).to_pylist()), object
            )
        return pc.replace_with_mask(
            vocabulary, pa.array(needs_decoding), pa.array(decoded, vocabulary.type)
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate each text into lowercase words, with spaces for all non-letters. Nulls become empty strings."""
        words = _normalize_words(texts)
        is_single_char = (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.ids]
        words = _merge_word_runs(
            words,
            is_single_char & np.roll(is_single_char, 1),
            _MIN_SPACED_LETTERS,
            " ".join,
        )
        words = words._replace(vocabulary=self._read_words(words.vocabulary))
        words = _merge_word_runs(
            words,
            self._follows_odd_gap(words),
            2,
            lambda tokens: self.decode(_GAP.join(tokens)),
        )
        return pc.binary_join(
            to_list_array(
                words.vocabulary.take(words.ids).cast(pa.string()), words.offsets
            ),
            " ",
        )


def _merge_word_runs(
    words: Words,
    continues_run: np.ndarray,
    min_words: int,
    merge_fn: Callable[[list[str]], str],
) -> Words:
    """Merge each run of at least ``min_words`` words in a text, as marked by ``continues_run``, using ``merge_fn``."""
    continues_run = np.append(continues_run, False)
    continues_run[words.offsets] = False
    lengths = np.diff(np.flatnonzero(~continues_run))
    merge_mask = np.repeat(lengths >= min_words, lengths)
    runs = to_list_array(
        words.vocabulary.take(words.ids[merge_mask]),
        lengths_to_offsets(lengths[lengths >= min_words]),
    )
    ids = words.ids.copy()
    keep_mask = ~(merge_mask & continues_run[:-1])
    ids[merge_mask & keep_mask] = len(words.vocabulary) + np.arange(len(runs))
    vocabulary = pa.concat_arrays(
        [
            words.vocabulary,
            pa.array(map(merge_fn, runs.to_pylist()), words.vocabulary.type),
        ]
    )
    return Words(
        vocabulary, ids[keep_mask], lengths_to_offsets(keep_mask)[words.offsets]
    )
