"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory. All stages except
the last preserve the ``documents`` schema.

    python corpus_pipeline.py run <tables> --save <folder>
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from platepick.cli import main
from platepick.llm.columns import WORD_PATTERN
from platepick.llm.jaccard_join import drop_near_duplicates
from platepick.llm.mixing import mix_sources
from platepick.llm.packing import split_into_pieces, pack_pieces
from platepick.llm.quality import fit_quality, quality_score
from platepick.llm.queries import (
    MIX,
    PACKING_END_ID,
    PACKING_TOKENIZER,
    SCORE_THRESHOLD,
)
from platepick.llm.suffix_dedup import remove_repeats
from platepick.llm.tables import read_table
from platepick.llm.tokenizing import tokenizer_path
from platepick.sources.scratch import materialize

# Minimum length of a duplicate passage, in words or bytes. Shorter repeats are mostly common phrases and are kept.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 250


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including those with null or blank text."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score(col("text"), model) >= SCORE_THRESHOLD)


def keep_one_of_each_kind(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID per group. All blank texts are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicated passages, then drop documents with null text or no remaining words."""
    deduplicated = remove_repeats(docs, PASSAGE_BYTES, min_words=PASSAGE_WORDS)
    return _refresh_char_count(deduplicated.filter(col("text").rlike(WORD_PATTERN)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled copies share an ID; texts without words are excluded."""
    return _refresh_char_count(mix_sources(docs, **MIX))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document piece with its token IDs and sequence position. Null text yields only the end token."""
    pieces = split_into_pieces(docs, tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID)
    return pack_pieces(pieces).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_kind),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))
