"""Render chat turns into training text with a loss mask, using a compiled template.

Roles and texts are escaped before rendering, so a message cannot terminate its own turn or inject another,
regardless of the template. Escaping is reversible, so an audit can recover the turns from the rendered text alone.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    make_valid_utf8,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)

from platepick.errors import InvalidArgumentError
from platepick.llm.batches import chunks
from platepick.llm.columns import text_or_empty
from platepick.llm.running_totals import with_exclusive_running_totals
from platepick.llm.templates import (
    ConversationPart,
    compile_template,
    get_required_message_indices,
)
from platepick.sources.scratch import materialize

# Conversations larger than this are rendered in parts. Each turn adds a fixed overhead to the estimated size.
PART_BYTES = 4 << 20
_TURN_BYTES = 64

_ROWS_PER_BATCH = 256
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_AUDIT_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


@dataclass(frozen=True)
class ChatFormat:
    """A chat template over ``messages``, its reserved control strings, and a regex for parsing turns from its output.

    The last matched group of ``turn_pattern`` captures the turn's text. The role comes from the ``role`` group if it
    matched, and otherwise from the name of the text group.
    """

    template: str
    control_strings: tuple[str, ...]
    turn_pattern: str
    constants: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise InvalidArgumentError(
                "a control string needs at least two characters and no backslash"
            )

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        ]
        return re.compile("|".join([r"\\", *patterns]), re.IGNORECASE)

    def escape(self, text: str) -> str:
        """Insert a backslash after each backslash and each control string's first character (case-insensitive)."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` to recover the original text."""
        return re.sub(r"\\(\\?)", r"\1", text)

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into (role, text) pairs."""
        parsed = []
        for turn in re.finditer(self.turn_pattern, formatted, re.DOTALL):
            role = turn.groupdict().get("role")
            parsed.append(
                (
                    turn.lastgroup if role is None else self.unescape(role),
                    self.unescape(turn[turn.lastgroup]),
                )
            )
        return parsed


INSTRUCTION_FORMAT = ChatFormat(
    template="""
        {{- bos_token }}
        {%- for message in messages %}
            {%- if message.role == 'user' %}
                {{- '[INST] ' ~ message.content ~ ' [/INST]' }}
            {%- elif message.role == 'assistant' %}
                {{- '[ANSWER]' }}{% generation %}{{ message.content }}{% endgeneration %}{{ eos_token }}
            {%- else %}
                {{- '[ROLE]' ~ message.role ~ '[/ROLE]' ~ message.content ~ eos_token }}
            {%- endif %}
        {%- endfor %}
        {%- if add_generation_prompt %}[ANSWER]{% endif -%}
    """,
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[ANSWER]",
        "[ROLE]",
        "[/ROLE]",
    ),
    turn_pattern=(
        r"\[INST\] (?P<user>.*?) \[/INST\]|\[ANSWER\](?P<assistant>.*?)</s>"
        r"|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<text>.*?)</s>"
    ),
    constants={"bos_token": "<s>", "eos_token": "</s>", "add_generation_prompt": False},
)


def _split_conversations(
    turns: DataFrame, part_bytes: int, required_indices: list[int] | None
) -> DataFrame:
    """Collect ``messages`` by ``key`` and ``part``. Only oversized conversations need a global sort to assign parts.

    Their parts also include ``first`` (start index), ``total`` (message count) and ``at`` (required messages by index).
    """
    messages = sort_array(collect_list("message")).alias("messages")

    def group_as_single_part(df: DataFrame) -> DataFrame:
        return df.groupBy("key").agg(lit(0).cast("bigint").alias("part"), messages)

    if required_indices is None:
        return group_as_single_part(turns)
    size = octet_length("message.content") + octet_length("message.role") + _TURN_BYTES
    conversation_sizes = turns.groupBy("key").agg(
        F.sum(size).alias("size"), count("*").alias("total")
    )
    oversized = materialize(
        conversation_sizes.filter(col("size") > part_bytes).drop("size")
    )
    if oversized.isEmpty():
        return group_as_single_part(turns)
    turns_to_split = materialize(
        turns.join(oversized, "key", "left_semi").withColumn(
            "copy", monotonically_increasing_id()
        )
    )
    ordered = materialize(
        with_exclusive_running_totals(
            turns_to_split, ["key", "message", "copy"], start=size, number=lit(1)
        )
    )
    base_offsets = ordered.groupBy("key").agg(
        F.min("start").alias("first_start"), F.min("number").alias("first_number")
    )
    with_offsets = ordered.join(materialize(base_offsets.join(oversized, "key")), "key")
    part = floor((col("start") - col("first_start")) / part_bytes).alias("part")
    message_index = col("number") - col("first_number")
    parts = with_offsets.groupBy("key", part, "total").agg(
        messages, F.min(message_index).alias("first")
    )
    if required_indices:
        signed_index = explode(
            array(message_index, message_index - col("total"))
        ).alias("place")
        required = with_offsets.select("key", signed_index, "message").filter(
            col("place").isin(required_indices)
        )
        messages_by_index = map_from_entries(
            collect_list(struct("place", "message"))
        ).alias("at")
        parts = parts.join(
            materialize(required.groupBy("key").agg(messages_by_index)), "key", "left"
        )
    return group_as_single_part(turns.join(oversized, "key", "left_anti")).unionByName(
        parts, allowMissingColumns=True
    )


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCTION_FORMAT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows into ``(conv_id, part, text, loss_spans)`` rows.

    Spans are (start, end) code point offsets relative to their part. Each conversation produces one row (part 0)
    unless it exceeds ``part_bytes``, in which case it is split at turn boundaries. Concatenating the parts in order
    reproduces the full text exactly. If the template needs all turns at once (see ``get_required_message_indices``),
    conversations are never split, regardless of size.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null ID form one conversation. Other columns are ignored,
    and empty input produces empty output. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    render = compile_template(chat_format.template, chat_format.constants)
    escape = chat_format.escape

    def escape_turn(turn: dict) -> dict[str, str]:
        return {"role": escape(turn["role"]), "content": escape(turn["content"])}

    def format_row(row: dict) -> tuple[str, list[tuple[int, int]]]:
        messages_by_index = {
            index: escape_turn(turn) for index, turn in row.get("at") or []
        }
        part = (
            ConversationPart(row["first"], row["total"], messages_by_index)
            if row.get("total")
            else None
        )
        return render([escape_turn(turn) for turn in row["messages"]], part)

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch.slice(offset, _ROWS_PER_BATCH)
                texts, spans = zip(*map(format_row, chunk.to_pylist()), strict=True)
                with_text = chunk.select(["conv_id", "part"]).append_column(
                    "text", pa.array(texts, pa.string())
                )
                yield with_text.append_column(
                    "loss_spans", pa.array(spans, _SPANS_TYPE)
                )

    role, content = (make_valid_utf8(text_or_empty(name)) for name in ("role", "text"))
    message = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        role.alias("role"),
        content.alias("content"),
    )
    # Wrap the ID in a struct to make the join key null-safe.
    key = struct(col("conv_id").cast("bigint").alias("conv_id"))
    keyed = turns.select(key.alias("key"), message.alias("message"))
    parts = _split_conversations(
        keyed,
        part_bytes,
        get_required_message_indices(chat_format.template, chat_format.constants),
    )
    return (
        parts.withColumn("conv_id", col("key.conv_id"))
        .drop("key")
        .mapInArrow(
            format_batches,
            "conv_id bigint, part bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>",
        )
    )


def _audit_conversation(parts: Iterable[dict], chat_format: ChatFormat) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in chat_format.turns(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = chat_format.unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def audit_conversations(
    formatted: DataFrame, chat_format: ChatFormat = INSTRUCTION_FORMAT
) -> DataFrame:
    """Parse the output of ``format_conversations`` and compute checksums for validation against the source.

    Returns one row per ``conv_id`` with ``n_turns``, ``turns_sha256`` (over newline-terminated roles and texts),
    ``loss_chars`` and ``loss_sha256`` (over the unescaped loss span text), and ``formatted_chars``. Hashing is
    order-dependent, so a conversation's parts are streamed through a single task, one part at a time.
    """

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for chunk in chunks(batches) for part in chunk.to_pylist())
        audits = (
            (key, _audit_conversation(group, chat_format))
            for key, group in groupby(parts, lambda part: part["conv_id"])
        )
        while results := dict(islice(audits, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(list(results.values())).add_column(
                0, "conv_id", pa.array(results, pa.int64())
            )

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(audit_batches, _AUDIT_SCHEMA)
    )
