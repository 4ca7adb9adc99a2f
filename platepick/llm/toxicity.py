"""Toxicity scoring on deobfuscated text.

Texts are first normalised by ``deobfuscation``, then scored by logistic regression over a lexicon of words and stems
learned from labelled data in any language. Term weights are non-negative, so a toxic term contributes the same
regardless of document length and cannot be diluted by non-toxic text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, count_if, inline, log

from platepick.llm.batches import (
    CHUNK_BYTES,
    Words,
    chunk_slices,
    chunks,
    to_list_array,
    offsets_to_parent_indices,
)
from platepick.llm.columns import sanitize_utf8_text
from platepick.llm.deobfuscation import Decoder, fit_character_model
from platepick.llm.descent import minimise_with_adam, sigmoid
from platepick.llm.sampling import bounded_sample, clean_labels, join_texts
from platepick.sources.scratch import materialize

TRAINING_ROWS = 20_000
LEXICON_TERMS = 20_000
STEM_LETTERS = range(4, 9)

# Candidate term thresholds: minimum lift in toxic over non-toxic texts, and minimum log-likelihood ratio.
_LEAST_LIFT, _LEAST_EVIDENCE = 3, 8
_LEARNING_RATE = 0.3
_SPARSITY = 0.3
_WEIGHT_DECAY = 0.1

# Toxic examples often contain several insults, so each is augmented with single-word examples that share this weight.
_SINGLE_WORD_WEIGHT = 0.1


class ToxicityModel(NamedTuple):
    """Character counts for the decoder, plus lexicon terms and their weights. The last weight is the intercept."""

    characters: np.ndarray
    terms: list[str]
    weights: np.ndarray


class _Features(NamedTuple):
    """A sparse (COO) feature matrix with ``texts`` rows: row index ``text``, column index ``term`` and ``value``."""

    texts: int
    text: np.ndarray
    term: np.ndarray
    value: np.ndarray

    @classmethod
    def of(
        cls,
        n_texts: int,
        text_idx: np.ndarray,
        term_idx: np.ndarray,
        counts: np.ndarray,
    ) -> "_Features":
        """Build features from term counts using sublinear term frequency scaling."""
        return cls(n_texts, text_idx, term_idx, np.log2(1 + counts))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(
            np.bincount(self.text, weights[self.term] * self.value, self.texts)
            + weights[-1]
        )

    def gradient(
        self,
        weights: np.ndarray,
        labels: np.ndarray | int,
        sample_weights: np.ndarray | int,
    ) -> np.ndarray:
        """Return the gradient of the weighted logistic loss."""
        errors = (self.scores(weights) - labels) * sample_weights
        return np.append(
            np.bincount(self.term, errors[self.text] * self.value, len(weights) - 1),
            errors.sum(),
        )


def _term_forms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words and their prefix stems suffixed with ``*``. A stem is null if the word is too short."""
    forms = [vocabulary]
    lengths = pc.utf8_length(vocabulary)
    for stem_length in STEM_LETTERS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, stem_length), "*", ""
        )
        forms.append(pc.if_else(pc.greater_equal(lengths, stem_length), stems, None))
    return forms


def _count_terms(
    words: Words, terms: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return text indices, term indices, counts and ``terms`` (default: all). Entries are sorted by text, then term."""
    forms = _term_forms(words.vocabulary)
    text_idx = offsets_to_parent_indices(words.offsets)
    pairs = []
    terms = pc.unique(pa.concat_arrays(forms)).drop_null() if terms is None else terms
    for form in forms:
        term_idx = pc.fill_null(pc.index_in(form, value_set=terms), -1).to_numpy()[
            words.ids
        ]
        pairs.append(text_idx[term_idx >= 0] << 32 | term_idx[term_idx >= 0])
    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts, terms


def _extract_features(deobfuscated_texts: pa.Array, terms: pa.Array) -> _Features:
    return _Features.of(
        len(deobfuscated_texts), *_count_terms(Words.of(deobfuscated_texts), terms)[:3]
    )


def _extract_labelled_terms(sample_df: DataFrame, char_counts: np.ndarray) -> DataFrame:
    char_counts_bc = sample_df.sparkSession.sparkContext.broadcast(char_counts)

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(char_counts_bc.value)
        for chunk in chunks(batches, CHUNK_BYTES // len(STEM_LETTERS)):
            text_idx, term_idx, counts, terms = _count_terms(
                Words.of(decoder.restore(chunk["text"]))
            )
            term_counts = pa.StructArray.from_arrays(
                [terms.take(term_idx), counts], ["term", "times"]
            )
            terms_per_doc = to_list_array(
                term_counts, np.searchsorted(text_idx, np.arange(len(chunk) + 1))
            )
            yield chunk.drop_columns("text").append_column("terms", terms_per_doc)

    texts_df = sample_df.select(
        col("doc_id").cast("bigint"), "label", sanitize_utf8_text()
    )
    schema = (
        "doc_id bigint, label boolean, terms array<struct<term: string, times: bigint>>"
    )
    return materialize(texts_df.mapInArrow(extract_terms, schema))


def _select_candidate_terms(df: DataFrame, n_toxic: int, n_texts: int) -> DataFrame:
    """Select up to ``LEXICON_TERMS`` terms that are significantly overrepresented in toxic texts."""
    counts = df.groupBy("term").agg(
        count_if("label").alias("toxic"), count_if(~col("label")).alias("clean")
    )
    toxic = col("toxic") + 0.1
    clean = col("clean") + 0.1
    toxic_rate = toxic / (n_toxic + 1)
    clean_rate = clean / (n_texts - n_toxic + 1)
    overall_rate = (toxic + clean) / (n_texts + 2)
    log_likelihood_ratio = toxic * log(toxic_rate / overall_rate) + clean * log(
        clean_rate / overall_rate
    )
    candidates = counts.filter(
        (toxic_rate >= _LEAST_LIFT * clean_rate)
        & (log_likelihood_ratio >= _LEAST_EVIDENCE)
    )
    return materialize(
        candidates.orderBy(log_likelihood_ratio.desc(), "term")
        .limit(LEXICON_TERMS)
        .select("term")
    )


def _fit_weights(
    features: _Features, labels: np.ndarray, terms: pa.Array
) -> np.ndarray:
    is_word = ~pc.ends_with(terms, "*").to_numpy(zero_copy_only=False)
    is_toxic_word = is_word[features.term] & labels[features.text]
    shares = 1 / np.bincount(features.text[is_toxic_word])[features.text[is_toxic_word]]
    word_sample_weights = (
        _SINGLE_WORD_WEIGHT
        * np.bincount(features.term[is_toxic_word], shares, len(terms))[is_word]
    )
    word_features = _extract_features(terms.filter(is_word), terms)
    is_term = np.arange(len(terms) + 1) < len(terms)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        gradient = features.gradient(weights, labels, 1) + word_features.gradient(
            weights, 1, word_sample_weights
        )
        # One non-toxic pseudo-observation keeps scores low when there are no training examples.
        gradient[-1] += sigmoid(weights[-1])
        return gradient + is_term * (_SPARSITY + _WEIGHT_DECAY * weights)

    return minimise_with_adam(
        compute_gradient,
        len(is_term),
        _LEARNING_RATE,
        lowest=np.where(is_term, 0, -np.inf),
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the character model on all of ``docs`` and the lexicon on ``labels`` (``doc_id``, ``toxic``).

    The lexicon is fitted on a sample of at most ``training_rows`` labelled documents. Labels that are null or have
    no matching document are dropped, and conflicting labels for an id resolve to 1. Without toxic examples, all
    texts score close to 0.
    """
    char_counts = fit_character_model(docs)
    sample_df = bounded_sample(
        clean_labels(labels, "toxic"), "doc_id", training_rows, seed
    )
    labelled_df = _extract_labelled_terms(join_texts(sample_df, docs), char_counts)
    ids, is_toxic = (
        column.to_numpy()
        for column in labelled_df.drop("terms").toArrow().sort_by("doc_id")
    )

    terms = labelled_df.select("doc_id", "label", inline("terms"))
    entries = terms.join(
        broadcast(_select_candidate_terms(terms, int(is_toxic.sum()), len(ids))), "term"
    ).toArrow()
    entries = entries.sort_by([("term", "ascending"), ("doc_id", "ascending")])
    encoded = entries["term"].combine_chunks().dictionary_encode()
    text_idx = np.searchsorted(ids, entries["doc_id"].to_numpy())
    features = _Features.of(
        len(ids), text_idx, encoded.indices.to_numpy(), entries["times"].to_numpy()
    )
    weights = _fit_weights(features, is_toxic, encoded.dictionary)
    nonzero = weights[:-1] > 0
    return ToxicityModel(
        char_counts,
        encoded.dictionary.filter(nonzero).to_pylist(),
        weights[np.append(nonzero, True)],
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column with the toxicity of each row's full text. Duplicate rows are preserved.

    The score depends only on the text. Null and empty texts score the same as texts with no lexicon terms.
    No shuffle is required.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        char_counts, terms, weights = model_bc.value
        decoder = Decoder(char_counts)
        terms = pa.array(terms, pa.string())
        for texts in batches:
            scores = np.empty(len(texts))
            for row_slice in chunk_slices(texts):
                scores[row_slice] = _extract_features(
                    decoder.restore(texts[row_slice]), terms
                ).scores(weights)
            yield pa.array(scores)

    return docs.withColumn(
        "score", arrow_udf(score_batches, "double")(sanitize_utf8_text())
    )
