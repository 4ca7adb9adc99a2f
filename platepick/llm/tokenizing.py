"""Fast document tokenization that produces the same token ids as the ``tokenizers`` library.

Subword tokenizers never merge across word boundaries. Texts are therefore split at those boundaries with NumPy, each
distinct fragment is encoded once by the library, and the token ids are reassembled from a cache.
"""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from platepick.errors import InvalidArgumentError, MissingInput
from platepick.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)

ENCODE_BYTES = 4 << 20
REMEMBERED_FRAGMENTS = 1 << 20
CACHE_BYTES = 32 << 20

_FRAGMENTS_PER_CALL = 256
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?*#$%&)"))

# If splitting this text changes its token ids, the encoder falls back to encoding whole texts.
_PROBE_TEXT = "It's one of the tests,  of\tthe CAFÉ.\n\n 12 345... in a; b!? (c) d: e* f# g$ h% i& 東京 \r\nend. "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InvalidArgumentError(
            "name the folder of the tokenizers, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return byte offsets of spaces or line feeds after a visible character, and punctuation after an ASCII letter."""
    space_idx = (
        np.flatnonzero(
            ((data[3:] == ord(" ")) | (data[3:] == ord("\n"))) & (data[2:-1] > ord(" "))
        )
        + 3
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    may_follow_space = (data[space_idx - 2] == 0xC2) | (
        (data[space_idx - 3] >= 0xE1) & (data[space_idx - 3] <= 0xE3)
    )
    punct_idx = (
        np.flatnonzero(
            np.frombuffer(data[1:].tobytes().translate(_IS_PUNCTUATION), bool)
        )
        + 1
    )
    lowered = data[punct_idx - 1] | 0x20
    return np.concatenate(
        [
            space_idx[~may_follow_space],
            punct_idx[(lowered >= ord("a")) & (lowered <= ord("z"))],
        ]
    )


def _batch_fragments(strings: pa.Array) -> list[pa.Array]:
    return [
        strings[start : start + _FRAGMENTS_PER_CALL]
        for start in range(0, len(strings), _FRAGMENTS_PER_CALL)
    ]


class Encoder:
    """A tokenizer with a bounded cache of encoded fragments."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._fragments = pa.array([], pa.large_string())
        self._fragment_ids = pa.array([], pa.list_(pa.int32()))
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE_TEXT + " a ".join(["", *added_tokens, ""])])
        self._may_cut = np.array_equal(
            self._encode_cut(probe)[0], self._encode_whole(probe).values
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        parts = [self._fragment_ids[:0]]
        for batch in _batch_fragments(texts):
            ids = [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    batch.to_pylist(), add_special_tokens=False
                )
            ]
            parts.append(
                to_list_array(
                    np.fromiter(chain.from_iterable(ids), np.int32),
                    lengths_to_offsets(list(map(len, ids))),
                )
            )
        return pa.concat_arrays(parts)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode space-prefixed words as one concatenated string, at half the cost of encoding them individually."""
        text = get_bytes_and_offsets(words)[0].tobytes().decode()
        (encoding,) = self._tokenizer.encode_batch([text], add_special_tokens=False)
        lengths = np.bincount(np.array(encoding.word_ids, np.int64))
        if len(lengths) != len(words):
            return self._encode_whole(words)
        return to_list_array(
            np.array(encoding.ids, np.int32), lengths_to_offsets(lengths)
        )

    def _look_up(self, fragments: pa.Array) -> pa.ListArray:
        # Frequent fragments tend to be cached early, so evict the newer half.
        while (
            len(self._fragments) > REMEMBERED_FRAGMENTS
            or self._fragment_ids.nbytes > CACHE_BYTES
        ):
            half = len(self._fragments) // 2
            self._fragments, self._fragment_ids = (
                self._fragments[:half],
                self._fragment_ids[:half],
            )
        match_idx = pc.fill_null(
            pc.index_in(self._fragments, value_set=fragments), -1
        ).to_numpy()
        cache_idx = np.full(len(fragments), -1)
        cache_idx[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        is_word = pc.match_substring_regex(
            fragments.take(misses), r"^ \p{L}+$"
        ).to_numpy(zero_copy_only=False)
        words = fragments.take(misses[is_word])
        non_words = fragments.take(misses[~is_word])
        cache_idx[np.append(misses[is_word], misses[~is_word])] = len(
            self._fragments
        ) + np.arange(len(misses))
        encoded = [self._encode_words(batch) for batch in _batch_fragments(words)] + [
            self._encode_whole(non_words)
        ]
        self._fragment_ids = pa.concat_arrays([self._fragment_ids, *encoded])
        self._fragments = pa.concat_arrays([self._fragments, words, non_words])
        return self._fragment_ids.take(cache_idx)

    def _encode_cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        fragments = fragments.dictionary_encode()
        ids = self._look_up(fragments.dictionary).take(fragments.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, appending ``end_id`` to each text. Nulls count as empty."""
        if self._may_cut:
            ids, offsets = self._encode_cut(texts)
        else:
            encoded = self._encode_whole(pc.fill_null(texts, ""))
            ids = encoded.values.to_numpy()
            offsets = encoded.offsets.to_numpy()
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def distribute_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a ``tokenizers`` JSON file and return an encoder getter for tasks. Executors do not need the file."""
    if not Path(path).is_file():
        raise MissingInput(f"there is no tokenizer at {path}")
    tokenizer_bc = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Python workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        if "encoder" not in tokenizer_bc.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        return tokenizer_bc.value["encoder"]

    return get_encoder
