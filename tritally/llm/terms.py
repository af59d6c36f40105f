"""Term extraction and feature selection for text classification.

A term is a lowercased word, a stem, or an indicator that a given word or stem occurs more than once in the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.llm.arrays import expand_ranges, offsets_to_row_indices, run_starts
from tritally.llm.text import Spans, Texts, chunk_batches
from tritally.session import materialize

# A stem is a byte prefix of a word. It lets a term match inflected forms that are missing from the labelled data.
STEM_BYTES = (4, 5, 6, 7, 8, 10)
TERM_KINDS = ("word", *(f"stem{size}" for size in STEM_BYTES), "repeat")
# The lowest three bits of a term's hash encode its kind (word or stem length), and the next bit flags a repeat.
_KIND_MASK, _REPEAT = 7, 8

# Lead byte and sequence length of the two UTF-8 blocks of punctuation and symbols.
_PUNCTUATION_BLOCKS = ((0xC2, 2), (0xE2, 3))

# Sentinel for a stem longer than its word. In the term counts, it is the key of the total over all texts.
_NO_TERM = 0
_COUNT_CHUNK_BYTES = 2 << 20


class TermOccurrences(NamedTuple):
    """A batch's sparse document-term matrix: text `rows[i]` contains `vocabulary[columns[i]]`. Pairs are unique."""

    rows: np.ndarray
    columns: np.ndarray
    vocabulary: pd.Index

    @classmethod
    def of(
        cls, column: pa.Array, vocabulary: pd.Index | None = None
    ) -> TermOccurrences:
        """Extract term occurrences, restricted to `vocabulary` if given. The texts must be valid UTF-8."""
        texts = Texts.of(pc.utf8_lower(column))
        words = Spans.where(_is_alphanumeric(texts), texts.offsets)
        word_codes, unique_hashes = pd.factorize(texts.hashes(words.starts, words.ends))
        representatives = np.empty(len(unique_hashes), np.int64)
        representatives[word_codes] = np.arange(len(word_codes))
        terms = _encode_words_and_stems(
            texts, words.starts[representatives], words.ends[representatives]
        )
        base_terms = pd.Index(
            terms[terms != _NO_TERM] if vocabulary is None else vocabulary & ~_REPEAT
        ).unique()

        term_idx = base_terms.get_indexer(terms.ravel()).reshape(terms.shape)
        matched = np.flatnonzero((term_idx >= 0).any(axis=1)[word_codes])
        pairs = (
            term_idx[word_codes[matched]] * len(column)
            + offsets_to_row_indices(words.offsets)[matched, None]
        )
        pairs = np.sort(pairs[pairs >= 0])
        group_starts = run_starts(pairs)
        term_idx, rows = np.divmod(pairs[group_starts], max(len(column), 1))
        is_repeat = np.diff(group_starts, append=len(pairs)) > 1
        rows = np.append(rows, rows[is_repeat])
        term_hashes = np.append(
            base_terms[term_idx], base_terms[term_idx[is_repeat]] | _REPEAT
        )
        if vocabulary is None:
            return cls(rows, *pd.Index(term_hashes).factorize())
        columns = vocabulary.get_indexer(term_hashes)
        return cls(rows[columns >= 0], columns[columns >= 0], vocabulary)


def encode_word_terms(words: Iterable[str]) -> np.ndarray:
    """Encode lowercase words as whole-word terms."""
    texts = Texts.of(list(words))
    return _encode_words_and_stems(texts, texts.offsets[:-1], texts.offsets[1:])[:, 0]


def get_term_kinds(terms: np.ndarray) -> np.ndarray:
    """Return each term's index into `TERM_KINDS`."""
    return np.where(terms & _REPEAT, len(TERM_KINDS) - 1, terms & _KIND_MASK)


def select_discriminative_terms(
    examples: DataFrame,
    min_precision: float,
    min_strength: float,
    among: DataFrame | None = None,
) -> pd.Series:
    """Return the terms that are predictive of a class, strongest first, using counts over all of `examples`.

    `examples` has `text` and `label`, the class probability. At least `min_precision` of the texts containing a term
    must belong to the class. A term's strength is the log-likelihood ratio of that rate against the base rate.
    The counts stay distributed. Only terms that occur in `among` (by default, `examples`) are collected to the
    driver, so those texts must be a bounded sample.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _COUNT_CHUNK_BYTES):
            rows, columns, terms = TermOccurrences.of(chunk["text"])
            labels = chunk["label"].to_numpy()
            yield pa.record_batch(
                {
                    "term": np.append(terms, _NO_TERM),
                    "texts": np.append(
                        np.bincount(columns, minlength=len(terms)), len(labels)
                    ),
                    "hits": np.append(
                        np.bincount(columns, labels[rows], len(terms)), labels.sum()
                    ),
                }
            )

    def get_partial_counts(df: DataFrame) -> DataFrame:
        return df.select("text", "label").mapInArrow(
            count_terms, "term long, texts long, hits double"
        )

    counts = (
        get_partial_counts(examples)
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.round(F.sum("hits"), 6).alias("hits"))
    )
    counts = materialize(
        counts.where(f"hits >= {min_precision} * texts OR term = {_NO_TERM}")
    )
    base_rate = (
        counts.where(F.col("term") == _NO_TERM)
        .selectExpr("max((hits + 1) / (texts + 2))")
        .first()[0]
        or 0.5
    )

    def build_llr_sql(observed: str, expected_rate: float) -> str:
        return (
            f"coalesce(({observed}) * ln(({observed}) / (texts * {expected_rate}D)), 0)"
        )

    strength = F.expr(
        f"round({build_llr_sql('hits', base_rate)} + {build_llr_sql('texts - hits', 1 - base_rate)}, 6)"
    )
    scored = counts.where(f"hits > {base_rate}D * texts AND term != {_NO_TERM}").select(
        "term", strength.alias("strength")
    )
    selected = scored.where(F.col("strength") >= min_strength)
    if among is not None:
        selected = selected.join(
            get_partial_counts(among).select("term").distinct(), "term"
        )
    ranked = selected.toArrow().sort_by(
        [("strength", "descending"), ("term", "ascending")]
    )
    return pd.Series(ranked["strength"].to_numpy(), ranked["term"].to_numpy())


def _is_alphanumeric(texts: Texts) -> np.ndarray:
    mask = texts.between("a", "z") | texts.between("0", "9") | (texts.data >= 0x80)
    for lead_byte, length in _PUNCTUATION_BLOCKS:
        starts = np.flatnonzero(texts.data == lead_byte)
        mask[expand_ranges(starts, np.full(len(starts), length))] = False
    return mask


def _encode_words_and_stems(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one row per word, holding its whole-word term followed by its stem terms."""
    terms = np.full((len(starts), 1 + len(STEM_BYTES)), _NO_TERM, np.int64)
    for kind, size in enumerate((0, *STEM_BYTES)):
        eligible = np.flatnonzero(ends - starts >= size)
        hashes = texts.hashes(
            starts[eligible], starts[eligible] + size if size else ends[eligible]
        )
        terms[eligible, kind] = hashes.view(np.int64) & ~(_KIND_MASK | _REPEAT) | kind
    return terms
