"""Pipeline tests on a small corpus with injected junk, duplicates and repeated passages, and on edge-case and empty inputs."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from platepick.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_junk_text,
    edge_case_documents,
    reference_token_ids,
    make_prose,
    table,
    tokenizer_file,
    with_conflicting_columns,
    words_of,
)

PASSAGE = make_prose(777, 52)
CLEAN_DOCUMENTS = [
    (n, make_prose(n, 60 + n), "web" if n % 3 else "news") for n in range(300)
]
JUNK_DOCUMENTS = [(n, make_junk_text(n), "web") for n in range(300, 360)]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCUMENTS[200][1], "news"),
    (401, f"{CLEAN_DOCUMENTS[200][1]} kami", "web"),
]
SHARED_PASSAGE_DOCS = [
    (
        n,
        f"{make_prose(n, 90)}{n % 10}\n{PASSAGE}\n{n % 10}{make_prose(-n - 99, 90)}",
        "web",
    )
    for n in (500, 501, 502)
]


def write_corpus(spark, data_dir, rows: list[tuple]) -> str:
    docs = table(spark, DOCUMENT_SCHEMA, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    with_conflicting_columns(docs, "score", "kept", "size", "start").write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels = table(
        spark, "doc_id bigint, quality int", [(row[0], 1) for row in rows[:300:2]]
    )
    labels.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return tokenizer_file("byte_bpe_50k.json")


def test_each_stage_produces_expected_output_and_preserves_clean_documents(
    spark, tmp_path, tokenizer
):
    data_dir = write_corpus(
        spark,
        tmp_path,
        CLEAN_DOCUMENTS
        + JUNK_DOCUMENTS
        + DUPLICATE_DOCS
        + SHARED_PASSAGE_DOCS
        + edge_case_documents(),
    )
    outputs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    filtered, deduplicated, trimmed, mixed, packed = (
        output.collect() for output in outputs[1:]
    )

    def exclude_edge_cases(rows: list) -> list[tuple]:
        return sorted(row[:3] for row in rows if row.doc_id in range(1000))

    assert (
        exclude_edge_cases(filtered)
        == CLEAN_DOCUMENTS + DUPLICATE_DOCS + SHARED_PASSAGE_DOCS
    )
    assert exclude_edge_cases(deduplicated) == CLEAN_DOCUMENTS + SHARED_PASSAGE_DOCS
    assert exclude_edge_cases(trimmed) == CLEAN_DOCUMENTS + [
        (n, text.replace(f"\n{PASSAGE}\n", ""), source)
        for n, text, source in SHARED_PASSAGE_DOCS
    ]
    words_before, words_after = (
        sum(len(words_of(row.text)) for row in rows) for rows in (trimmed, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert all(
        row.n_chars == len(row.text) and row.score == "clutter"
        for row in trimmed + mixed
    )
    token_counts = Counter()
    for row in mixed:
        token_counts[row.doc_id] += len(reference_token_ids(tokenizer, row.text, 0))
    for piece in packed:
        token_counts[piece.doc_id] -= len(piece.ids) // 4
    assert set(token_counts.values()) == {0}


def test_downstream_stages_handle_null_and_blank_texts(spark, tokenizer):
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [(1, None, None), (None, " ", "web"), (2, "ka mi", None), (2, "ka mi", None)],
    )
    assert [
        stage(spark, docs, "unused").count() for _, stage in corpus_pipeline.STAGES[1:]
    ] == [3, 2, 3, 4]


def test_removes_repeats_over_fifty_words_regardless_of_word_length(spark):
    # Synthetic passages of very short words.
    shortest_repeat = " ".join(chr(65 + n) for n in range(51))
    fifty_words = " ".join(f"x{n}" for n in range(50))
    intra_doc_repeat = "\n".join(f"é{chr(65 + n)}" for n in range(55))
    halves = [" ".join(f"{letter}{n}" for n in range(30)) + " " for letter in "yz"]
    trimmed_by_input = {
        shortest_repeat: None,
        f"one {shortest_repeat} two": "one  two",
        f"{intra_doc_repeat} and {intra_doc_repeat}": " and ",
    }
    unchanged_texts = [
        f"uno {fifty_words} dos",
        f"eins {fifty_words} zwei",
        *halves,
        "".join(halves),
    ]
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [
            (n, text, "web")
            for n, text in enumerate([*trimmed_by_input, *unchanged_texts, None, ""])
        ],
    ).coalesce(1)
    trimmed = corpus_pipeline.cut_repeated_passages(spark, docs, "unused").collect()
    assert sorted(row.text for row in trimmed) == sorted(
        [*filter(None, trimmed_by_input.values()), *unchanged_texts]
    )


def test_empty_corpus(spark, tmp_path, tokenizer):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0
