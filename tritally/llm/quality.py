"""Quality filtering by weak supervision.

Each rule is a labelling function that checks one text signal and votes low quality, votes high quality or abstains.
The label model estimates each rule's accuracy from their agreement across the corpus. Documents are scored by their
posterior probability of being high quality, so a false positive from a single rule does not remove a document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.llm.arrays import (
    combine_hashes,
    range_coverage_mask,
    offsets_to_row_indices,
    row_sums,
    run_starts,
    window_hashes,
)
from tritally.llm.label_model import LabelModel, fit_label_model
from tritally.llm.text import Spans, Texts, hash_terms, chunk_batches
from tritally.session import materialize, ship_library

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?\"'"
REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to in a is that for it with as was on be by
    der die das und den von zu mit ist nicht des auf für ein eine sich
    de la le et les en un une du que est pour dans qui au sur
    el y los las del se por con para es al no su
""".split()

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among `SYMBOLS`",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of `REPEAT_WINDOW` words that the text has twice or more",
    "n_lines": "lines with a word",
    "n_sentence_lines": "lines whose last word ends in one of `SENTENCE_ENDS`",
    "n_letters": "ASCII letters and characters beyond ASCII",
    "n_capitals": "letters from A to Z",
    "n_letter_words": "words that begin with a letter",
    "n_marked_words": "words that end in anything but a letter",
    "n_stop_words": "words among `STOP_WORDS`",
    "n_top_word": "uses of the most frequent word",
    "n_single_words": "words that the text has only once",
    "n_echo_words": "words equal to the word before",
}


class QualityRule(NamedTuple):
    """A labelling function defined by two SQL predicates on the `SIGNALS`. It abstains when neither holds."""

    name: str
    junk_if: str
    sound_if: str

    def vote(self) -> Column:
        """Return a column that is true for low quality, false for high quality and null to abstain."""
        return F.when(F.expr(self.junk_if), True).when(F.expr(self.sound_if), False)


RULES = (
    QualityRule("too_short", "n_words < 20", "n_words >= 50"),
    QualityRule(
        "odd_word_length",
        "word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words",
        "n_words > 0 AND word_chars BETWEEN 3 * n_words AND 8 * n_words",
    ),
    QualityRule(
        "many_symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"
    ),
    QualityRule(
        "few_letters", "n_letters < 0.75 * word_chars", "n_letters > 0.9 * word_chars"
    ),
    QualityRule(
        "few_real_words",
        "n_letter_words < 0.8 * n_words",
        "n_letter_words > 0.9 * n_words",
    ),
    QualityRule(
        "much_punctuation",
        "n_marked_words > 0.45 * n_words",
        "n_marked_words < 0.3 * n_words",
    ),
    QualityRule(
        "shouting", "n_capitals > 0.3 * n_letters", "n_capitals < 0.1 * n_letters"
    ),
    QualityRule(
        "few_stop_words",
        "n_stop_words <= 0.03 * n_words",
        "n_stop_words > 0.1 * n_words",
    ),
    QualityRule(
        "one_word_dominates",
        "n_top_word > 0.25 * n_words",
        "n_top_word < 0.15 * n_words",
    ),
    QualityRule(
        "few_fresh_words",
        "n_single_words < 0.1 * n_words",
        "n_single_words > 0.25 * n_words",
    ),
    QualityRule(
        "stuttering", "n_echo_words > 0.25 * n_words", "n_echo_words < 0.05 * n_words"
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
    QualityRule(
        "unfinished_lines",
        "n_sentence_lines <= 0.3 * n_lines",
        "n_sentence_lines > 0.7 * n_lines",
    ),
)


class QualityResult(NamedTuple):
    """The scored documents and the fitted label model with each rule's estimated accuracy."""

    scores: DataFrame
    model: LabelModel


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> QualityResult:
    """Score each document: `doc_id`, the `SIGNALS`, each rule's vote and `quality`, the probability of high quality.

    Texts are read once, in full, and are not shuffled. A null or empty text has all signals 0 and is scored by the
    rules that vote on those values. Duplicate rows and null ids are preserved and included in model fitting. Other
    columns are ignored, and empty input returns no rows.
    """
    with_votes = materialize(compute_text_signals(docs)).withColumns(
        {rule.name: rule.vote() for rule in rules}
    )
    model = fit_label_model(with_votes, [rule.name for rule in rules])
    return QualityResult(
        with_votes.withColumn("quality", 1 - model.probability()), model
    )


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `SIGNALS` for each row."""

    def compute_batch_signals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            texts = Texts.of(chunk["text"])
            words = texts.words()
            signals = (
                _character_signals(texts, words)
                | _word_signals(texts, words)
                | _line_signals(texts, words)
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"]} | {name: signals[name] for name in SIGNALS}
            )

    ship_library(docs.sparkSession)
    typed_docs = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return typed_docs.mapInArrow(
        compute_batch_signals,
        ", ".join(f"{name} long" for name in ["doc_id", *SIGNALS]),
    )


def _character_mask(data: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce([data == byte for byte in characters.encode()])


def _character_signals(texts: Texts, words: Spans) -> dict[str, np.ndarray]:
    is_upper = texts.between("A", "Z")
    is_letter = is_upper | texts.between("a", "z") | (texts.data >= 0x80)
    is_char_start = texts.data & 0xC0 != 0x80
    return {
        "word_chars": row_sums(texts.in_words() & is_char_start, texts.offsets),
        "n_symbols": row_sums(_character_mask(texts.data, SYMBOLS), texts.offsets),
        "n_letters": row_sums(is_letter & is_char_start, texts.offsets),
        "n_capitals": row_sums(is_upper, texts.offsets),
        "n_letter_words": row_sums(is_letter[words.starts], words.offsets),
        "n_marked_words": row_sums(~is_letter[words.ends - 1], words.offsets),
    }


def _word_signals(texts: Texts, words: Spans) -> dict[str, np.ndarray]:
    hashes = texts.hashes(words.starts, words.ends)
    text_indices = offsets_to_row_indices(words.offsets)

    ngram_starts = np.flatnonzero(
        np.arange(len(hashes)) + REPEAT_WINDOW <= words.offsets[text_indices + 1]
    )
    ngram_hashes = combine_hashes(
        window_hashes(hashes, REPEAT_WINDOW), text_indices.view(np.uint64)
    )[ngram_starts]
    dup_starts = ngram_starts[pd.Index(ngram_hashes).duplicated(keep=False)]

    # A chunk has fewer than 2 ** 16 texts, so the text index fits in the high bits and sorting groups words by text.
    sorted_keys = np.sort(
        text_indices.view(np.uint64) << np.uint64(48) | hashes >> np.uint64(16)
    )
    group_starts = run_starts(sorted_keys)
    max_freqs = np.zeros(len(words.counts), np.int64)
    word_freqs = np.diff(group_starts, append=len(sorted_keys))
    np.maximum.at(max_freqs, text_indices[group_starts], word_freqs)
    adjacent_dup_rows = text_indices[1:][
        (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    ]
    return {
        "n_words": words.counts,
        "n_repeat_words": row_sums(
            range_coverage_mask(dup_starts, dup_starts + REPEAT_WINDOW, len(hashes)),
            words.offsets,
        ),
        "n_stop_words": row_sums(
            pd.Index(hashes).isin(hash_terms(STOP_WORDS)), words.offsets
        ),
        "n_top_word": max_freqs,
        "n_single_words": np.bincount(
            text_indices[group_starts[word_freqs == 1]], minlength=len(max_freqs)
        ),
        "n_echo_words": np.bincount(adjacent_dup_rows, minlength=len(max_freqs)),
    }


def _line_signals(texts: Texts, words: Spans) -> dict[str, np.ndarray]:
    lines = Spans.where(texts.data != ord("\n"), texts.offsets)
    words_before_end = np.searchsorted(words.starts, lines.ends)
    has_word = words_before_end > np.searchsorted(words.starts, lines.starts)
    line_hashes = combine_hashes(
        texts.hashes(lines.starts, lines.ends),
        offsets_to_row_indices(lines.offsets).view(np.uint64),
    )
    ends_sentence = has_word.copy()
    ends_sentence[has_word] = _character_mask(
        texts.data[words.ends[words_before_end[has_word] - 1] - 1], SENTENCE_ENDS
    )
    return {
        "n_lines": row_sums(has_word, lines.offsets),
        "n_dup_lines": row_sums(
            has_word & pd.Index(line_hashes).duplicated(), lines.offsets
        ),
        "n_sentence_lines": row_sums(ends_sentence, lines.offsets),
    }
