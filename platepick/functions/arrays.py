"""General-purpose expressions for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    collect_list,
    get,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    zeroifnull,
    zip_with,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``func``.

    Without this, an expression referenced inside a lambda is re-evaluated for every array element.
    """
    return transform(array(value), func)[0]


def count_terms(terms: Column | str, field_name: str) -> Column:
    """Count term occurrences per row without a shuffle, returning ``array<struct<{field_name}, occurrences>>``."""

    def run_length_encode(sorted_terms: Column) -> Column:
        indices = transform(sorted_terms, lambda _, i: i)
        run_ends = F.filter(
            indices, lambda i: ~sorted_terms[i].eqNullSafe(get(sorted_terms, i + 1))
        )
        return bind(
            run_ends,
            lambda ends: transform(
                ends, lambda end, i: encode_run(sorted_terms, end, ends, i)
            ),
        )

    def encode_run(
        sorted_terms: Column, end: Column, run_ends: Column, run_index: Column
    ) -> Column:
        previous_end = coalesce(get(run_ends, run_index - 1), lit(-1))
        return struct(
            sorted_terms[end].alias(field_name),
            (end - previous_end).alias("occurrences"),
        )

    return bind(sort_array(terms), run_length_encode)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of doubles, or null if either is null."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def l2_norm(vector: Column | str) -> Column:
    """Return the Euclidean norm of an array of doubles."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two arrays of doubles, or 0 if either is a zero vector."""
    return zeroifnull(try_divide(dot(left, right), l2_norm(left) * l2_norm(right)))


def collect_ranked(value_col: str, rank_col: str = "rank") -> Column:
    """Aggregate the rows of a top-k list into an array in rank order."""
    return sort_array(collect_list(struct(rank_col, value_col)))[value_col]
