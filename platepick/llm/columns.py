"""Column expressions shared by the LLM operators."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_KEY = ["id_hash", "text_hash"]


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit("")).alias(col_name)


def sanitize_utf8_text() -> Column:
    """Replace invalid UTF-8 bytes in ``text`` with U+FFFD. Spark tolerates invalid UTF-8, but Arrow does not."""
    return make_valid_utf8("text").alias("text")


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns, used to join results back to documents even if IDs are null or duplicated."""
    return [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]


def row_struct() -> Column:
    """Nest all columns in a ``row`` struct to avoid name collisions with an operator's internal columns."""
    return struct("*").alias("row")
