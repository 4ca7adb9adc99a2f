"""Tests for operators with production settings on the sample tables, checked against brute force and held-out labels."""

import zlib
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest

from platepick.cli import main
from platepick.jobs import get_module_jobs
from platepick.llm import queries
from tests.llm.corpus import (
    crc_of,
    sorted_rows,
    reference_token_ids,
    repeat_masks,
    shingles,
    mask_to_spans,
    tokenizer_file,
    words_of,
)
from tests.support import get_sample_data_path


@pytest.fixture(scope="module")
def samples() -> str:
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="module")
def texts(samples) -> pd.Series:
    return (
        pd.read_parquet(f"{samples}/documents.parquet")
        .set_index("doc_id")
        .text.sort_index()
    )


def test_source_mix_samples_one_and_a_half_times_the_corpus(
    samples, texts, spark, tmp_path
):
    assert (
        main(
            ["source_mix", samples, "--save", str(tmp_path / "mix"), "--show", "0"],
            get_module_jobs(queries),
        )
        == 0
    )
    mix = pd.read_parquet(tmp_path / "mix").set_index("doc_id").sort_index()
    assert (
        mix["size"].equals(texts.map(words_of).map(len))
        and (mix.taken <= 2 * mix["size"]).all()
    )
    source_totals = mix.groupby("source").agg({"target": "first", "taken": "sum"})
    assert source_totals.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (source_totals.taken - source_totals.target).abs().max() <= 0.5


def test_packing_efficiency_exceeds_99_percent(spark, samples, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    ids = texts.map(lambda text: reference_token_ids(path, text, 0))
    pieces = queries.packed_pieces(spark, samples).toPandas()
    assert all(
        row.ids_crc32 == crc_of(ids[row.doc_id][row.start :][: row.length])
        for row in pieces.itertuples()
    )
    loads = pieces.groupby("sequence_id").length.sum()
    assert (
        loads.sum() == ids.map(len).sum()
        and loads.max() == 2048
        and loads.mean() > 0.99 * 2048
    )


def test_stored_token_ids_match_reference_tokenizer(spark, samples, texts):
    path = tokenizer_file("word_bpe_49k.json")
    ids = texts.map(lambda text: reference_token_ids(path, text, 2))
    expected = zip(
        ids.index, ids.map(len).cumsum() - ids.map(len), ids.map(len), ids.map(crc_of)
    )
    assert sorted_rows(
        queries.stored_token_ids(spark, samples).collect()
    ) == sorted_rows(expected)


def test_finds_all_near_duplicate_links(spark, samples, texts):
    doc_shingles = (
        texts.map(lambda text: list(map(hash, shingles(text))))
        .explode()
        .dropna()
        .astype("int64")
        .reset_index()
    )
    overlaps = (
        doc_shingles.merge(doc_shingles, on="text")
        .groupby(["doc_id_x", "doc_id_y"])
        .size()
    )
    sizes = doc_shingles.doc_id.value_counts()
    links = [
        pair
        for pair, overlap in overlaps.items()
        if 9 * overlap >= 4 * (sizes[pair[0]] + sizes[pair[1]])
    ]
    actual = (
        queries.near_duplicate_classes(spark, samples).toPandas().set_index("doc_id")
    )
    assert (
        actual.n_links.to_dict()
        == (pd.Series([left_id for left_id, _ in links]).value_counts() - 1).to_dict()
    )
    assert (
        all(
            actual.class_id[left_id] == actual.class_id[right_id]
            for left_id, right_id in links
        )
        and actual.n_links.sum() > 100
    )


def test_repeated_bytes_match_brute_force(spark, samples, texts):
    expected = [
        (
            doc_id,
            len(data),
            int(repeat_mask.sum()),
            len(mask_to_spans(repeat_mask)),
            sha256(data[~repeat_mask]).hexdigest(),
        )
        for doc_id, (data, repeat_mask) in zip(texts.index, repeat_masks(texts, 400))
    ]
    assert sorted_rows(queries.repeated_bytes(spark, samples).collect()) == sorted_rows(
        expected
    )


def test_embedding_link_counts_match_brute_force_cosine_similarity(spark, samples):
    vectors = np.stack(
        pd.read_parquet(f"{samples}/embeddings.parquet").sort_values("vec_id").embedding
    ).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    actual = (
        queries.embedding_components(spark, samples).toPandas().sort_values("vec_id")
    )
    assert list(actual.n_links) == list(
        (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 4, 2, 0.99),
        (queries.quality_scores, "quality", 5, 0, 0.99),
    ],
)
def test_classifiers_predict_held_out_labels(
    spark, query, label, folds, fold, accuracy
):
    large_sample_dir = get_sample_data_path("sf0.1")
    scored = query(spark, large_sample_dir).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and scored.predicted.eq(scored.score >= 0.3).all()
    )
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{large_sample_dir}/labels.parquet")
    )
    assert (held_out.predicted == held_out[label]).mean() >= accuracy
