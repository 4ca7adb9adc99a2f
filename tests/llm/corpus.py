"""Small test corpora and reference implementations. All texts are synthetic."""

import os
import random
import re
import zlib
from collections import Counter
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from platepick.llm.tokenizing import tokenizer_path

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

_SYLLABLES = [
    "ba",
    "den",
    "fi",
    "gor",
    "hu",
    "ka",
    "lem",
    "mi",
    "nor",
    "pé",
    "ras",
    "su",
    "ta",
    "vil",
    "we",
    "zo",
]


def make_prose(seed: int, num_words: int) -> str:
    """Generate text from random pseudo-words. Texts with different seeds have no overlapping passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_junk_text(seed: int) -> str:
    """Generate low-quality text: all caps, a navigation menu, a single repeated word, or symbol-heavy text."""
    words = make_prose(seed, 40 + seed % 200).split()
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        f"{words[0]} " * len(words),
        "$$$ ".join(words),
    ][seed % 4]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, a duplicate row and an ID with two texts."""
    duplicate_row = (first_id + 5, make_prose(901, 150), "web")
    return [
        (first_id, None, "web"),
        (first_id + 1, "", "web"),
        (first_id + 2, " \t\r\n", None),
        (first_id + 3, make_prose(900, 40_000), "books"),
        (first_id + 4, "東京 🍜 naïve CAFÉ   İstanbul\x00ß", "web"),
        duplicate_row,
        duplicate_row,
        (first_id + 6, make_prose(902, 90), "web"),
        (first_id + 6, make_prose(903, 90), None),
        (None, make_prose(904, 120), "web"),
        (None, make_prose(905, 3), "web"),
        (None, None, None),
    ]


def table(spark: SparkSession, ddl: str, rows, partitions: int = 3) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    data = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(data, schema).repartition(partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(
        {
            name: lit("clutter")
            for name in ("row", "id_hash", "text_hash", "count", *names)
        }
    )


def sorted_rows(rows) -> list[tuple]:
    """Return rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def tokenizer_file(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the tokenizer files")
    return tokenizer_path(name)


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def reference_token_ids(path: str, text: str | None, eos_id: int) -> list[int]:
    return [*_tokenizer(path).encode(text or "", add_special_tokens=False).ids, eos_id]


def crc_of(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def reference_components(ids: list[int | None], adjacency: np.ndarray) -> list[tuple]:
    """Return each node's ID, the minimum ID in its connected component, and its degree, given an adjacency matrix."""
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    for _ in range(len(ids).bit_length()):
        reachable = reachable.astype(np.float32) @ reachable.astype(np.float32) > 0
    components = [
        [ids[index] for index in np.flatnonzero(row) if ids[index] is not None]
        for row in reachable
    ]
    return [
        (node, min(members, default=None), int(row.sum()))
        for node, members, row in zip(ids, components, adjacency)
    ]


def shingles(text: str | None) -> set[tuple]:
    words = words_of((text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def text_similarity_matrix(texts: list[str | None]) -> np.ndarray:
    shingle_sets = [{hash(shingle) for shingle in shingles(text)} for text in texts]

    def is_similar(left: set, right: set) -> bool:
        passes_size_filter = (
            0 < 4 * max(len(left), len(right)) <= 5 * min(len(left), len(right))
        )
        return passes_size_filter and 9 * len(left & right) >= 4 * (
            len(left) + len(right)
        )

    return np.array(
        [[is_similar(left, right) for right in shingle_sets] for left in shingle_sets]
    )


def repeat_masks(
    texts: list[str | None], length: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's bytes and a mask covering every ``length``-byte substring that repeats in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(data[start : start + length]) for start in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(chain.from_iterable(window_hashes))
    masks = []
    for data, doc_hashes in zip(encoded, window_hashes):
        masks.append((np.frombuffer(data, np.uint8), mask := np.zeros(len(data), bool)))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                mask[start : start + length] = True
    return masks


def mask_to_spans(mask: np.ndarray) -> list[list[int]]:
    return (
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
