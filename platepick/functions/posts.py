"""Parse post lines in the format ``<text>#<restaurant>[#<more tags>]``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, split, substring_index, when

from platepick.functions.text import trim_white_space


def has_tag(line: Column) -> Column:
    """Return whether the line contains a ``#``; false for a null line."""
    return line.isNotNull() & line.contains("#")


def extract_post_body(line: Column) -> Column:
    """Return the text before the first ``#``, or null if the line has no ``#``."""
    return when(has_tag(line), substring_index(line, "#", 1))


def post_tag(line: Column) -> Column:
    """Return the trimmed first tag, or null if the line has no ``#``. The tag may be empty or contain spaces."""
    first_tag = substring_index(substring_index(line, "#", 2), "#", -1)
    return when(has_tag(line), trim_white_space(first_tag))


def raw_tokens(body: Column, stop_words: Sequence[str]) -> Column:
    """Split on spaces and remove stop words case-insensitively, preserving case, punctuation and empty tokens."""
    return F.filter(
        split(body, " "), lambda token: ~lower(token).isin(list(stop_words))
    )
