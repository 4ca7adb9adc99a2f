"""Text cleaning and tokenization for reviews, tips and posts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_replace,
    replace,
    rtrim,
    split,
    when,
)

from platepick.functions.arrays import bind

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"

# Equivalent to [^a-zA-Z], but Java matches the named character class several times faster.
_NON_LETTER = r"\P{Alpha}"


def trim_white_space(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace; Spark's ``trim`` only strips spaces."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def drop_line_feeds(text: Column) -> Column:
    """Remove line feeds without inserting a separator."""
    return replace(text, lit("\n"), lit(""))


def _empty_string_array() -> Column:
    return array().cast("array<string>")


def _split_alpha_tokens(text: Column, excluded_tokens: Sequence[str]) -> Column:
    # Replace non-letters first: lowercasing would convert some of them, such as the Kelvin sign, to ASCII letters.
    all_tokens = split(lower(regexp_replace(text, _NON_LETTER, " ")), " ")
    return F.filter(all_tokens, lambda token: ~token.isin(list(excluded_tokens)))


def clean_text(text: Column, stop_words: Sequence[str]) -> Column:
    """Replace each non-letter with a space, lowercase, and remove stop words. Repeated spaces are not collapsed."""
    return array_join(_split_alpha_tokens(text, stop_words), " ")


def tokens(text: Column, stop_words: Sequence[str]) -> Column:
    """Clean the text and split it on spaces.

    Empty tokens are kept unless trailing: they represent punctuation and digits, which carry information about
    the tone of a review.
    """
    return bind(
        rtrim(clean_text(text, stop_words)),
        lambda cleaned: when(cleaned != "", split(cleaned, " ")).otherwise(
            _empty_string_array()
        ),
    )


def words(text: Column, stop_words: Sequence[str]) -> Column:
    """Extract lowercased runs of ASCII letters, excluding stop words. Null text yields an empty array."""
    return coalesce(_split_alpha_tokens(text, ["", *stop_words]), _empty_string_array())
