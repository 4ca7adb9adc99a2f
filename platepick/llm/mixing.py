"""Mix sources according to target weights, with exact word budgets.

Each source's documents are ordered by a seeded hash using a range-partitioned sort, so a large source is spread over
many tasks. A source's budget is allocated to full epochs first. Prefix sums of the document sizes then determine
where the final epoch is truncated.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    when,
    xxhash64,
)

from platepick.errors import InvalidArgumentError
from platepick.llm.columns import ROW_KEY, WORD_PATTERN, row_key, row_struct, word_count
from platepick.llm.running_totals import with_exclusive_running_totals
from platepick.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise InvalidArgumentError("give at least one weight, and none below 0")
    if not isinstance(weights, Mapping):
        return lit([float(value) for value in values])[
            (col("rank") % len(values)).cast("int")
        ]
    cases = [
        when(col("source").eqNullSafe(name), float(value))
        for name, value in weights.items()
    ]
    return coalesce(*cases, lit(0.0))


def _solve_words_per_weight(
    sources: DataFrame, share: float, max_epochs: float
) -> float:
    """Find the words per unit weight by water-filling, redistributing the excess of capped sources to the others."""
    level = 0.0
    while True:
        capped = col("weight") * level > col("source_size") * max_epochs
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(capped, col("source_size"))),
            F.sum(when(~capped, col("weight"))),
        ).first()
        next_level = (
            (share * total_size - max_epochs * (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _source_targets(
    doc_sizes: DataFrame, weights: Weights, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` and ``source_start`` (total words in preceding sources)."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order_by = [col("source").asc_nulls_last()]
    ranked = with_exclusive_running_totals(
        totals, order_by, rank=lit(1), source_start=col("source_size")
    )
    sources = materialize(ranked.withColumn("weight", _source_weight(weights)))
    words_per_weight = _solve_words_per_weight(sources, share, max_epochs)
    target = least(
        col("weight") * words_per_weight, col("source_size") * float(max_epochs)
    )
    return sources.select(
        col("source").alias("source_name"),
        "source_size",
        "source_start",
        target.alias("target"),
    )


def _build_mix_plan(
    docs: DataFrame, weights: Weights, share: float, max_epochs: float, seed: int
) -> DataFrame:
    if share < 0 or max_epochs <= 0:
        raise InvalidArgumentError(
            "share must not be negative and max_epochs must be positive"
        )
    doc_sizes = materialize(
        docs.select(
            "doc_id", "source", word_count(col("text")).alias("size"), *row_key()
        )
    )
    # The last sort key is only there to let duplicate rows spread across range partitions.
    keyed = doc_sizes.withColumns(
        {"luck": xxhash64(lit(seed), *ROW_KEY), "copy": monotonically_increasing_id()}
    )
    order_by = [col("source").asc_nulls_last(), "luck", "doc_id", "copy"]
    doc_offsets = with_exclusive_running_totals(keyed, order_by, start=col("size"))
    targets = _source_targets(doc_sizes, weights, share, max_epochs)

    budget = F.round("target").cast("bigint")
    epoch_size = greatest("source_size", lit(1))
    last_epoch_remaining = budget % epoch_size - (col("start") - col("source_start"))
    allocated_words = call_function("div", budget, epoch_size) * col("size") + least(
        "size", greatest(last_epoch_remaining, lit(0))
    )
    return doc_offsets.join(
        targets, col("source").eqNullSafe(col("source_name"))
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        allocated_words.alias("taken"),
        "source",
        *ROW_KEY,
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Plan how many words to sample from each document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` per row, with sizes in words.

    A budget of ``share`` times the corpus word count is split across sources by weight. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed by weight. A source's ``taken`` values sum to its
    ``target``, rounded to a whole word. ``weights`` is either a mapping from source name to weight (unlisted sources
    get 0) or a list assigned round-robin in source name order.

    A null source is treated as a separate source and sorts last. Null and empty texts have size 0 and contribute
    nothing. Every row counts as a document, including duplicates and rows with null ids. Other columns are ignored,
    and empty input gives empty output. The result depends on the rows and ``seed``, not on row order or partitioning.
    """
    return _build_mix_plan(docs, weights, share, max_epochs, seed).drop(*ROW_KEY)


def _truncate_words(text: Column, max_words: Column) -> Column:
    spaced_words = regexp_extract_all(text, lit(rf"\G\s*+{WORD_PATTERN}"), 0)
    return array_join(F.slice(spaced_words, 1, max_words.cast("int")), "")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Apply the ``plan_mix`` plan, returning each sampled row with all its columns once per epoch that includes it.

    In each source, the document that crosses the budget limit is truncated after the last word that fits.
    """
    join_keys = [*ROW_KEY, "source_hash"]
    source_hash = xxhash64("source").alias("source_hash")
    plan = _build_mix_plan(docs, weights, share, max_epochs, seed).filter(
        col("taken") > 0
    )
    allocations = materialize(plan.select(*ROW_KEY, source_hash, "size", "taken"))
    sampled = (
        docs.select(row_struct(), *row_key(), source_hash)
        .dropDuplicates(join_keys)
        .join(allocations, join_keys)
    )
    epochs = sampled.select(
        "row", "size", explode(sequence("taken", lit(1), -col("size"))).alias("left")
    )
    text = col("row.text")
    text = when(
        col("left") < col("size"), _truncate_words(text, col("left"))
    ).otherwise(text)
    return epochs.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
