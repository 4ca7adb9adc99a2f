"""Tests that check the decoder against exhaustive search and the classifier on obfuscations unseen in training.

The insults and their obfuscated spellings are synthetic test data.
"""

import math
from itertools import groupby, pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platepick.llm import deobfuscation
from platepick.llm.deobfuscation import Decoder, count_ngrams
from platepick.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    edge_case_documents,
    make_prose,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["nitwit", "lout", "buffoon", "useless"]
OBFUSCATED_INSULTS = {
    "n1tw1t": "nitwit",
    "N!TW!T!": "nitwit",
    "10u7": "lout",
    "u$ele$$": "useless",
    "n i t w i t": "nitwit",
    "n 1 t w 1 t.": "nitwit",
    "l.o.u.t": "lout",
    "buf-foon": "buffoon",
    "buf\u200bfoon": "buffoon",
    "b*ffoon": "buffoon",
    "looooout": "lout",
    "nniittwwiitt": "nitwit",
    "buuuffffooooon": "buffoon",
    "a l o u t": "a lout",
    "lout/buffoon": "lout buffoon",
    "nit wit": "nitwit",
    "us el ess": "useless",
    "buf f00n": "buffoon",
    "nittwit": "nitwit",
    "louut": "lout",
    "l\u043eut": "lout",
    "n\u03b9tw\u03b9t": "nitwit",
    "ｌｏｕｔ": "lout",
    "𝐋𝐎𝐔𝐓": "lout",
    "ⓛⓞⓤⓣ": "lout",
}


@pytest.fixture(scope="module")
def decoder() -> Decoder:
    return Decoder(
        count_ngrams([pa.array([make_prose(0, 5000), " a ".join(INSULTS * 20), None])])
    )


def test_restores_obfuscated_words(decoder):
    restored = decoder.restore(
        pa.array([f"Kami {obfuscated} sutaba." for obfuscated in OBFUSCATED_INSULTS])
    )
    assert restored.to_pylist() == [
        f"kami {plain} sutaba" for plain in OBFUSCATED_INSULTS.values()
    ]


def test_preserves_plain_text_and_does_not_join_letters_across_texts(decoder):
    texts = [make_prose(1, 300), "l o", "u t", "", None, "1007 -- 42"]
    assert [text.strip() for text in decoder.restore(pa.array(texts)).to_pylist()] == [
        *texts[:3],
        "",
        "",
        "",
    ]


def test_decodes_pure_leetspeak_but_not_ordinary_numbers():
    decoder = Decoder(
        count_ngrams([pa.array([make_prose(0, 5000), "ass a sot " * 20])])
    )
    # Synthetic obfuscations, numbers and symbols.
    obfuscations = {
        "@$$": "ass",
        "4$$": "ass",
        "455": "ass",
        "@$$!": "ass",
        "@.$.$": "ass",
        "@ $ $": "ass",
        "$0+": "sot",
    }
    non_words = [
        "1984",
        "42",
        "3.14",
        "$50",
        "100%",
        "2024-01-05",
        "555-0100",
        "---",
        "|",
        "+++",
        "$$$",
    ]
    assert decoder.restore(pa.array(list(obfuscations))).to_pylist() == list(
        obfuscations.values()
    )
    assert [
        text.strip() for text in decoder.restore(pa.array(non_words)).to_pylist()
    ] == [""] * len(non_words)


def test_conditional_probabilities_sum_to_one(decoder):
    alphabet = {*make_prose(0, 5000), *"".join(INSULTS), "\x03"} - {" "}
    for context in ("\x02\x02\x02", "\x02\x02n", "nit", "den"):
        assert sum(
            decoder.chance(context, character) for character in alphabet
        ) == pytest.approx(1, abs=0.01)


@pytest.mark.parametrize(
    "written",
    ["n1tw1t", "k4-m1", "d3nnn0r", "9*r.b@", "1$$1", "ni\ttw\tit", "l\u043eu\u0442"],
)
def test_viterbi_finds_minimum_cost_path(decoder, written):
    def path_cost(path: tuple) -> float:
        words = [
            f"\x02\x02\x02{word}\x03"
            for word in "".join(candidate for candidate, _ in path).split()
        ]
        probabilities = [
            decoder.chance(word[i - 3 : i], word[i])
            for word in words
            for i in range(3, len(word))
        ]
        return sum(channel_cost for _, channel_cost in path) - sum(
            map(math.log, probabilities)
        )

    lattice = [
        deobfuscation._readings(character, len(list(run)))
        for character, run in groupby(written)
    ]
    assert (
        decoder.decode(written)
        == "".join(
            candidate for candidate, _ in min(product(*lattice), key=path_cost)
        ).strip()
    )


def test_batch_restore_matches_lattice_decoding_for_spaces_and_doubled_letters(decoder):
    words = [*INSULTS, *make_prose(2, 150).split()]
    pairs = [
        *pairwise(words),
        *((word[:i], word[i:]) for word in words for i in range(1, len(word))),
    ]
    pairs = [
        pair
        for pair in pairs
        if len("".join(pair)) > 2 and all(a != b for a, b in pairwise(" ".join(pair)))
    ]
    restored = decoder.restore(pa.array(map(" ".join, pairs))).to_pylist()
    assert restored == [decoder.decode("\t".join(pair)) for pair in pairs]
    assert 0 < sum(" " in text for text in restored) < len(pairs)

    doubled = [
        word[: i + 1] + word[i:]
        for word in ("nitwit", "lout", "kamisu")
        for i in range(len(word))
    ]
    assert decoder.restore(pa.array(doubled)).to_pylist() == [
        decoder.decode(word) for word in doubled
    ]


def test_in_vocabulary_words_are_not_joined_shortened_or_latinised():
    known_words = "to too in into привет сорт"
    decoder = Decoder(
        count_ngrams(
            [pa.array([make_prose(0, 2000), "to " * 500, f"{known_words} " * 20])]
        )
    )
    assert decoder.restore(pa.array([f"{known_words} in to"])).to_pylist() == [
        f"{known_words} in to"
    ]


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text() | st.text("lout 1\t\x02\x03\u043eｌ東"), max_size=5)
)
def test_restore_is_independent_of_batching(decoder, texts):
    unbatched = [
        decoder.restore(pa.array([text], pa.string()))[0].as_py() for text in texts
    ]
    assert decoder.restore(pa.array(texts, pa.string())).to_pylist() == unbatched


def test_flags_obfuscated_insults_but_not_clean_or_edge_case_texts(spark):
    rows = [
        (
            n,
            f"{make_prose(n, 60)} {INSULTS[n % 4] * (n % 5 == 0)} {make_prose(-n, 20)}",
            "web",
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (3, None),
        (5, 0),
        (77_777, 1),
        (9000, 0),
    ]
    obfuscated_rows = [
        (n, f"{make_prose(n, 80)} {word} {make_prose(-n, 9)}", None)
        for n, word in enumerate(OBFUSCATED_INSULTS, 1000)
    ]
    obfuscated_rows.append((2000, f"{make_prose(1, 40_000)} n1tw1t", "books"))
    clean_rows = [
        (n, make_prose(n, 500) + " 3-4 a.m. b52", "web") for n in range(3000, 3050)
    ] + edge_case_documents()
    docs = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows + obfuscated_rows + clean_rows),
        "score",
        "label",
        "toxic",
    )
    model = fit_toxicity(docs, table(spark, LABELS_SCHEMA, labels), training_rows=300)
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == len(rows + obfuscated_rows + clean_rows) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {row.doc_id for row in scored if row.score >= 0.3} == {
        *range(0, 400, 5),
        *(row[0] for row in obfuscated_rows),
    }


@pytest.mark.parametrize("rows", [[], [(1, "kami", None), (2, None, None)]])
def test_scores_are_near_zero_without_labels(spark, rows):
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    scores = [
        row.score
        for row in score_toxicity(
            docs, fit_toxicity(docs, table(spark, LABELS_SCHEMA, []))
        ).collect()
    ]
    assert scores == pytest.approx([0] * len(rows), abs=0.001)
