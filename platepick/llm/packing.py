"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence length.

A single global plan is built from the histogram of piece lengths. Each piece's sequence and offset are then derived
from its global rank, so packing efficiency does not depend on the number of executors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from platepick.errors import InvalidArgumentError
from platepick.llm.batches import chunks, lengths_to_offsets, offsets_to_parent_indices
from platepick.llm.columns import sanitize_utf8_text, row_struct
from platepick.llm.packing_plan import PackingPattern, plan_packing
from platepick.llm.tokenizing import ENCODE_BYTES, distribute_encoder
from platepick.operators.ordinals import with_ordinals
from platepick.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

_ID_BYTES = 4


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit integers) for each piece.

    Each document is encoded with ``tokenizer_file`` and terminated with ``eos_id``, so a null or empty text yields
    only that token. A document longer than ``capacity`` is split into full pieces, with the remainder first. Every
    row counts as a document, including duplicates and rows with null ids. Other columns are ignored.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, ENCODE_BYTES):
            ids, offsets = get_encoder().encode(chunk["text"], eos_id)
            first_piece = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            doc_idx = offsets_to_parent_indices(first_piece)
            piece_idx = np.arange(len(doc_idx))
            bounds = np.append(
                0,
                offsets[doc_idx + 1]
                - (first_piece[doc_idx + 1] - 1 - piece_idx) * capacity,
            )
            buffers = [
                None,
                pa.py_buffer((bounds * _ID_BYTES).astype(np.int32)),
                pa.py_buffer(ids.astype("<u4")),
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": (piece_idx - first_piece[doc_idx]).astype(np.int32),
                    "start": bounds[:-1] - offsets[doc_idx],
                    "length": np.diff(bounds),
                    "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
                }
            )

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_utf8_text())
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build a lookup table mapping each run of each pattern to a range of piece ranks, ordered by length."""
    runs, first_sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.runs:
            runs.append(
                (
                    length,
                    first_sequence,
                    offset,
                    per_sequence,
                    per_sequence * pattern.sequences,
                )
            )
            offset += length * per_sequence
        first_sequence += pattern.sequences
    *columns, piece_counts = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    ranks = lengths_to_offsets(piece_counts)
    names = [
        "slot_length",
        "first_sequence",
        "first_offset",
        "each",
        "first_rank",
        "end_rank",
    ]
    return pa.table([*columns, ranks[:-1], ranks[1:]], names)


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``sequence_id`` and an ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Existing columns with those two names are overwritten; all others are preserved. Pieces of equal length are
    assigned in id hash order, which makes reruns deterministic and separates adjacent documents. Duplicate rows each
    get a slot, and empty input gives empty output. Raises ``InvalidArgumentError`` if a length is null or not between
    1 and ``capacity``.
    """
    indexed = pieces.select(
        row_struct(),
        "doc_id",
        "piece",
        "length",
        monotonically_increasing_id().alias("number"),
    )
    indexed = materialize(indexed)
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(indexed.groupBy(valid_length).count().collect())
    if None in counts:
        raise InvalidArgumentError(
            f"{counts[None]} pieces have no length from 1 to {capacity}"
        )
    # Safe to broadcast: the plan has only a few patterns per possible length, regardless of corpus size.
    slots = broadcast(
        pieces.sparkSession.createDataFrame(
            _build_slot_table(plan_packing(counts, capacity))
        )
    )

    order_by = ["length", xxhash64(lit(seed), "doc_id", "piece"), "number"]
    ranked = with_ordinals(indexed.drop("row"), order_by, "rank", start=0)
    rank_in_slot = col("rank") - col("first_rank")
    in_slot = (
        (col("length") == col("slot_length"))
        & (rank_in_slot >= 0)
        & (col("rank") < col("end_rank"))
    )
    assignments = ranked.join(slots, in_slot).select(
        "number",
        (col("first_sequence") + call_function("div", rank_in_slot, col("each"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + rank_in_slot % col("each") * col("length")).alias(
            "offset"
        ),
    )
    packed_row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        indexed.join(assignments, "number")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the pieces of each ``sequence_id`` into unpadded ``ids``, with their ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
