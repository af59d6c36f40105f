"""Detect periodic runs of words, such as repetition loops in generated text, by internal pattern matching.

A run repeats its first `period` words at least three times. It therefore contains a full dyadic block, longer than
half a period, that recurs one period later (Kociumaka et al., "Internal Pattern Matching Queries in a Text", 2015).

1. A block's occurrences form one range of the suffix array. Range-successor queries on a wavelet tree over that array
   give the first two in the neighbouring window; any others there continue the same arithmetic progression.
2. The distance to the first occurrence is a candidate period. With multiple occurrences, the block and its occurrences
   each lie in a span whose period is the progression's step, and only a shift that aligns the spans' starts or ends
   can be a period.
3. Each candidate is verified by extending it in both directions. Words are compared exactly, never by hash.

Each task indexes about a megabyte of documents at a time. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.llm.arrays import (
    range_coverage_mask,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_starts,
    to_binary_array,
    to_list_array,
)
from tritally.llm.frames import row_as_struct
from tritally.llm.suffixes import SuffixArray, WaveletTree
from tritally.llm.text import Spans, Texts, chunk_batches
from tritally.session import ship_library

_RESULT_SCHEMA = "n_words long, n_dropped long, runs array<struct<start: long, length: long, period: long>>, text binary"


@dataclass(frozen=True)
class RunSettings:
    """Detection thresholds: a run must span at least `least_words` words and `least_repeats` full periods."""

    least_words: int = 24
    least_repeats: int = 3

    def __post_init__(self):
        if self.least_words < 1 or self.least_repeats < 3:
            raise ValueError("A run has at least one word and at least three repeats.")


class Runs(NamedTuple):
    """Periodic spans of a sequence and their minimal periods, sorted by start and then period."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray


def collapse_runs(docs: DataFrame, settings: RunSettings = RunSettings()) -> DataFrame:
    """Find every run of words in each `text` and collapse it to its first period.

    A run is a maximal span: no adjacent word extends it with the same minimal period. Runs may overlap or nest. The
    result contains the document as the struct `row`, with the collapsed text; `runs`, each with `start` (a 0-based
    word index), `length` and `period`, sorted by start and then period; `n_words`; and `n_dropped`. A word and its
    preceding separator are dropped if it falls after the first period of any run. All other bytes are preserved.

    Null, empty and blank texts have no words and are unchanged. Long texts are processed whole, using about 200 bytes
    of memory per word. Duplicate rows and null ids are preserved, extra columns stay inside `row` regardless of their
    names, and empty input returns no rows.
    """

    def collapse_texts(texts: pa.Array) -> pa.Array:
        chunks = chunk_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                _collapse_batch_runs(Texts.of(chunk["text"]), settings)
                for chunk in chunks
            ]
        )

    ship_library(docs.sparkSession)
    result_col = F.arrow_udf(collapse_texts, _RESULT_SCHEMA)(
        F.expr("binary(string(text))")
    ).alias("found")
    text = F.expr("if(found.n_dropped > 0, string(found.text), string(row.text))")
    with_runs = docs.select(row_as_struct(docs), result_col)
    collapsed_row = F.col("row").withField("text", text).alias("row")
    return with_runs.select(
        collapsed_row, "found.runs", "found.n_words", "found.n_dropped"
    )


def find_maximal_runs(
    symbols: np.ndarray, settings: RunSettings = RunSettings()
) -> Runs:
    """Return all maximal runs in an integer sequence that meet the thresholds in `settings`."""
    suffixes = SuffixArray(symbols)
    tree = WaveletTree(suffixes.order)
    # Even in the shortest run, two thirds of the symbols recur a period later and contain an aligned block of this level.
    min_level = max(settings.least_words // 3, 1).bit_length() - 1
    windows = [
        (level, range(1 << level, 2 << level))
        for level in range(min_level, suffixes.levels)
    ]
    if windows:
        windows.append((min_level, range(1, 1 << min_level)))

    run_batches = [np.empty((3, 0), np.int64)]
    for level, distances in windows:
        blocks, periods = _find_candidate_periods(suffixes, tree, level, distances)
        starts, ends = suffixes.periodic_stretch(blocks, periods)
        is_run = ends - starts >= np.maximum(
            settings.least_words, settings.least_repeats * periods
        )
        run_batches.append(np.stack([starts, ends, periods])[:, is_run])

    # Deduplicate, keeping the minimal period: many blocks find the same span, some with a multiple of its period.
    runs = np.concatenate(run_batches, axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, run_starts(runs[0] << 32 | runs[1])]
    return Runs(*runs[:, np.lexsort((runs[2], runs[0]))])


def _find_candidate_periods(
    suffixes: SuffixArray, tree: WaveletTree, level: int, distances: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts of blocks of `2 ** level` symbols, each with up to three candidate periods from `distances`."""
    blocks = np.arange(0, len(suffixes), 1 << level)
    queries = np.stack([blocks, *suffixes.occurrences(blocks, level)])
    blocks, low, high = queries[:, queries[2] - queries[1] > 1]
    first = tree.successor(low, high, blocks + distances.start)
    blocks, low, high, first = np.stack([blocks, low, high, first])[
        :, first < blocks + distances.stop
    ]

    second = tree.successor(low, high, first + 1)
    has_second = second < blocks + distances.stop
    step = (second - first)[has_second]
    block_span = suffixes.periodic_stretch(blocks[has_second], step)
    match_span = suffixes.periodic_stretch(first[has_second], step)
    periods = np.concatenate(
        [first - blocks, match_span[0] - block_span[0], match_span[1] - block_span[1]]
    )
    blocks = np.concatenate([blocks, blocks[has_second], blocks[has_second]])
    in_range = (
        (periods >= distances.start)
        & (periods < distances.stop)
        & (blocks + periods < len(suffixes))
    )
    return blocks[in_range], periods[in_range]


def _collapse_batch_runs(texts: Texts, settings: RunSettings) -> pa.StructArray:
    """Compute the `_RESULT_SCHEMA` fields for a batch. The `text` field is empty for texts without a run."""
    word_mask = texts.in_words()
    words = Spans.where(word_mask, texts.offsets)
    encoded_words = to_binary_array(
        texts.data[word_mask], lengths_to_offsets(words.ends - words.starts)
    ).dictionary_encode()
    # Prefix each symbol with its text index to prevent matches across texts.
    text_indices = offsets_to_row_indices(words.offsets)
    starts, ends, periods = find_maximal_runs(
        text_indices << 32 | encoded_words.indices.to_numpy(), settings
    )

    offsets = np.searchsorted(starts, words.offsets)
    run_fields = {
        "start": starts - words.offsets[text_indices[starts]],
        "length": ends - starts,
        "period": periods,
    }
    keep_mask = np.repeat(np.diff(offsets) > 0, np.diff(texts.offsets))
    keep_mask &= ~range_coverage_mask(
        words.ends[starts + periods - 1], words.ends[ends - 1], len(texts.data)
    )
    result = {
        "n_words": words.counts,
        "n_dropped": row_sums(
            range_coverage_mask(starts + periods, ends, len(text_indices)),
            words.offsets,
        ),
        "runs": to_list_array(pa.record_batch(run_fields).to_struct_array(), offsets),
        "text": to_binary_array(
            texts.data[keep_mask],
            lengths_to_offsets(row_sums(keep_mask, texts.offsets)),
        ),
    }
    return pa.record_batch(result).to_struct_array()
