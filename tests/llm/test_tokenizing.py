"""Tests for the fragment encoder, using full-text encoding by the tokenizers library as the reference."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from platepick.llm import tokenizing
from platepick.llm.tokenizing import Encoder
from tests.llm.corpus import reference_token_ids, make_prose, tokenizer_file

TEXT_FRAGMENTS = [
    *" \n\t\r.,'!1aSΣé東🍜 \u0085  　́\x1c\x00\x7f",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none()
    | st.text(max_size=20)
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)


def encode_to_id_lists(encoder: Encoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:], 7)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def path(request) -> str:
    return tokenizer_file(request.param)


@pytest.fixture(scope="module")
def encoder(path) -> Encoder:
    return Encoder(Path(path).read_text(encoding="utf-8"))


@settings(max_examples=400, deadline=None, database=None)
@given(texts=TEXTS)
def test_token_ids_match_full_text_encoding(encoder, path, texts):
    assert encode_to_id_lists(encoder, texts) == [
        reference_token_ids(path, text, 7) for text in texts
    ]


def test_fragment_cache_eviction_does_not_change_token_ids(encoder, path, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_FRAGMENTS", 50)
    for seed in (1, 2, 1, 3):
        assert encode_to_id_lists(encoder, [make_prose(seed, 300)]) == [
            reference_token_ids(path, make_prose(seed, 300), 7)
        ]


def test_split_sensitive_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(
        Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(definition)
    text = "One line.\nAnother, longer line."
    assert encode_to_id_lists(Encoder(definition), [text, None]) == [
        [*Tokenizer.from_str(definition).encode(text).ids, 7],
        [7],
    ]
