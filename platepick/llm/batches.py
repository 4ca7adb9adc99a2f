"""Executor-side helpers to split Arrow batches into bounded chunks and expose text bytes and words as NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    _, offsets, data = (
        binary := pc.fill_null(texts.cast(pa.large_binary()), b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index for each element of a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``chunk_bytes`` plus one text, to bound memory use regardless of batch size."""
    start_offsets = lengths_to_offsets(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    )[:-1]
    boundaries = np.flatnonzero(
        np.diff(start_offsets // chunk_bytes, prepend=-1)
    ).tolist()
    for start, end in pairwise([*boundaries, len(texts)]):
        yield slice(start, end)
        # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by applying ``chunk_slices`` to their ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Compute once per ``vocabulary`` entry and look up by ``ids``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. Null texts yield no words."""
        return cls.of_lists(pc.ascii_split_whitespace(pc.fill_null(texts, "")))

    @classmethod
    def of_lists(cls, token_lists: pa.ListArray) -> "Words":
        """Build from one token list per text, dropping empty tokens."""
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one integer per word occurrence) for each text."""
        return np.diff(lengths_to_offsets(word_values)[self.offsets])
