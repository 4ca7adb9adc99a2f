"""Queries that run each operator with production settings on a full table from the ``tables`` directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from platepick.llm.embedding_dedup import find_embedding_duplicates
from platepick.llm.jaccard_join import jaccard_join
from platepick.llm.mixing import plan_mix
from platepick.llm.packing import split_into_pieces, pack_pieces
from platepick.llm.quality import fit_quality, score_quality
from platepick.llm.sampling import in_fold
from platepick.llm.suffix_dedup import find_repeats
from platepick.llm.tables import read_table
from platepick.llm.token_store import build_token_manifest, write_token_store
from platepick.llm.tokenizing import tokenizer_path
from platepick.llm.toxicity import fit_toxicity, score_toxicity
from platepick.sources.scratch import scratch_path

MIX = {"weights": (5, 2, 1), "share": 1.5, "max_epochs": 2}
SCORE_THRESHOLD = 0.3
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Plan the words sampled per document for a mix of 150% of the corpus, with round-robin source weights 5, 2, 1."""
    return plan_mix(read_table(spark, tables, "documents"), **MIX)


def packed_pieces(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    docs = read_table(spark, tables, "documents")
    pieces = split_into_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizers), PACKING_END_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(read_table(spark, tables, "documents"))


def repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 400-byte substrings, and hash the remaining content."""
    return find_repeats(read_table(spark, tables, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a quarter of the documents from training."""
    docs = read_table(spark, tables, "documents")
    held_out = in_fold(4, 2)
    model = fit_toxicity(docs, read_table(spark, tables, "labels").filter(~held_out))
    return _select_predictions(score_toxicity(docs, model), held_out)


def embedding_components(spark: SparkSession, tables: str) -> DataFrame:
    """Return each embedding's link count and connected component, using a cosine similarity threshold of 0.9."""
    return find_embedding_duplicates(read_table(spark, tables, "embeddings"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality, holding out the labels of a fifth of the documents from training."""
    docs = read_table(spark, tables, "documents")
    held_out = in_fold(5, 0)
    model = fit_quality(docs, read_table(spark, tables, "labels").filter(~held_out))
    return _select_predictions(score_quality(docs, model), held_out)


def stored_token_ids(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents as ORC files, and return a manifest built by reading them back."""
    store_path = output or scratch_path(spark)
    docs = read_table(spark, tables, "documents")
    write_token_store(
        docs, store_path, tokenizer_path(STORE_TOKENIZER, tokenizers), STORE_END_ID
    )
    return build_token_manifest(spark, store_path)
