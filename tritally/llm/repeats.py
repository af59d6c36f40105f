"""Exact substring deduplication: use recompression to remove every passage that occurs more than once in the corpus.

1. Recompression assigns each word window a high-level symbol as its anchor, about one per ten words.
   A window whose anchor is unique in the corpus cannot be a duplicate.
2. Consecutive windows with the same anchor form a span. The remaining spans are compared by signature. If all spans
   of an anchor have the same signature, as inside a long repeat, all their windows are duplicates.
3. Where signatures differ, as at the ends of a repeat, one span per signature is verified window by window.
4. Words covered by any window that was not proven unique are removed.

Every step looks for unique keys, because a single-row group still identifies its location after aggregation. This
avoids joins on symbols or windows, and even a hot key shared by a third of the corpus reduces to one sum per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.llm.arrays import (
    range_coverage_mask,
    expand_ranges,
    from_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_starts,
    to_list_array,
)
from tritally.llm.corpus import select_with_digest, split_by_verdicts, with_texts
from tritally.llm.recompression import parse, spellings, window_anchors
from tritally.llm.text import Spans, Texts, chunk_batches
from tritally.operators.relations import split_by_keys
from tritally.session import materialize, ship_library

# A span of windows is packed into one integer: its first window in the high bits and its length in the low bits.
_LENGTH_BITS = 32
_LENGTH_MASK = (1 << _LENGTH_BITS) - 1
# Sentinel hash for spans with no anchor, e.g. inside a long run. Their windows are always verified.
_NO_ANCHOR = 0


def find_repeats(docs: DataFrame, window: int) -> DataFrame:
    """Return a materialized table of the distinct texts containing a word window that also occurs anywhere else.

    Each row has the text's `digest`, its number of copies in `members`, the `passages` covered by duplicate windows
    as word ranges `[start, end)`, and their total word count in `n_removed`.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    ship_library(docs.sparkSession)
    anchored = materialize(
        _anchors(docs, window).withColumn("id", F.monotonically_increasing_id())
    )
    texts = anchored.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.min("n_windows").alias("n_windows"),
        F.count("*").alias("members"),
    )
    texts = texts.withColumns(
        {"cleared": F.array().cast("array<long>"), "n_cleared": F.lit(0)}
    )
    anchors = anchored.selectExpr(
        "id", "inline(arrays_zip(name, stretch))", "1 AS times"
    )
    candidates = materialize(
        _exclude_unique_spans(texts, anchors.where(F.col("name") != _NO_ANCHOR), "name")
    )
    windows = _windows(
        with_texts(materialize(_find_candidate_spans(anchored, candidates)), docs),
        window,
    )
    return materialize(
        _windows_to_passages(
            _exclude_unique_spans(candidates, windows, "high", "low"), window
        )
    )


def remove_repeats(docs: DataFrame, window: int) -> DataFrame:
    """Remove duplicate passages. Return each document as a `row` struct, with the removed word count in `n_removed`.

    All occurrences are removed, including the first, whether they repeat within a text or across texts. Duplicates
    are detected on the original input. The separator after a passage is removed with it; all other text is preserved.

    Null texts and texts shorter than the window are unchanged, and long texts are searched in full. Duplicate rows
    count as repeats of each other. Ids are ignored and may be null. Extra columns pass through regardless of name,
    and empty input produces empty output.
    """
    matched, unmatched = split_by_verdicts(docs, find_repeats(docs, window))
    deduplicated_text = F.arrow_udf(_remove_passages, "string")(
        F.col("row.text").cast("string"), F.col("passages")
    )
    text = F.when(F.col("passages").isNull(), F.col("row.text")).otherwise(
        deduplicated_text
    )
    cleaned = matched.select(
        F.col("row").withField("text", text).alias("row"), "n_removed"
    )
    return cleaned.unionByName(unmatched, allowMissingColumns=True).fillna(
        0, ["n_removed"]
    )


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    """Return the anchor hashes (`name`), spans (`stretch`) and span signatures of each row with at least one window."""

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            texts = Texts.of(chunk["text"])
            words = texts.words()
            counts = np.maximum(words.counts - window + 1, 0)
            hashes = texts.hashes(words.starts, words.ends)
            text_offsets = lengths_to_offsets(counts)
            levels = parse(hashes, window)
            window_starts = expand_ranges(words.offsets[:-1], counts)
            anchors, anchor_hashes = window_anchors(hashes, window, levels)
            starts = np.union1d(
                run_starts(anchors[window_starts]), text_offsets[:-1][counts > 0]
            )
            lengths, offsets = np.diff(
                starts, append=len(window_starts)
            ), np.searchsorted(starts, text_offsets)
            first_words = window_starts[starts]
            high, low = spellings(
                hashes, levels[0], first_words, first_words + lengths + window - 1
            )
            flat_columns = {
                "name": np.append(anchor_hashes.view(np.int64), _NO_ANCHOR)[
                    anchors[first_words]
                ],
                "stretch": starts - text_offsets[offsets_to_row_indices(offsets)]
                << _LENGTH_BITS
                | lengths,
                "high": high,
                "low": low,
            }
            columns = {
                name: to_list_array(values, offsets)
                for name, values in flat_columns.items()
            }
            yield pa.record_batch(
                {"digest": chunk["digest"], "n_windows": counts} | columns
            )

    schema = "digest binary, n_windows long, name array<long>, stretch array<long>, high array<long>, low array<long>"
    return (
        select_with_digest(docs)
        .mapInArrow(compute_anchors, schema)
        .where("n_windows > 0")
    )


def _find_candidate_spans(anchored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each text's spans that need per-window verification, with each signature's occurrence count in `times`."""
    _, candidate_anchors = split_by_keys(
        anchored.drop("digest", "n_windows"), candidates, ["id"]
    )

    def filter_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, sizes=lambda batch: batch["n_windows"]):
            (spans, offsets), window_offsets = from_list_array(
                chunk["stretch"]
            ), lengths_to_offsets(chunk["n_windows"].to_numpy())
            rows = offsets_to_row_indices(offsets)
            mask = _candidate_window_mask(chunk["cleared"], window_offsets)[
                window_offsets[rows] + (spans.to_numpy() >> _LENGTH_BITS)
            ]
            flat = {
                name: chunk[name].flatten()
                for name in ("name", "stretch", "high", "low")
            }
            yield pa.record_batch(
                flat | {name: chunk[name].take(rows) for name in ("id", "members")}
            ).filter(mask)

    schema = "name long, stretch long, high long, low long, id long, members long"
    signatures = (
        candidate_anchors.join(candidates, "id")
        .mapInArrow(filter_spans, schema)
        .groupBy("name", "high", "low")
    )
    signatures = materialize(
        signatures.agg(
            F.sum("members").alias("times"),
            F.min(F.struct("id", "stretch")).alias("first"),
        )
    )
    by_anchor = signatures.groupBy("name").agg(
        F.count("*").alias("spellings"), F.min("first").alias("first")
    )
    confirmed_duplicates = by_anchor.where(
        f"spellings = 1 AND name != {_NO_ANCHOR}"
    ).select("first.*")
    unverified = signatures.select("first.*", "times").join(
        confirmed_duplicates, ["id", "stretch"], "anti"
    )
    by_text = unverified.groupBy("id").agg(
        F.collect_list(F.struct("stretch", "times")).alias("stretches")
    )
    return by_text.join(candidates.select("id", "digest"), "id")


def _exclude_unique_spans(
    texts: DataFrame, occurrences: DataFrame, *key: str
) -> DataFrame:
    """Append spans with a unique `key` to their text's `cleared`, and keep texts that still have candidate windows."""
    key_counts = occurrences.groupBy(*key).agg(
        F.sum("times").alias("times"),
        F.min("id").alias("id"),
        F.min("stretch").alias("stretch"),
    )
    unique = (
        key_counts.where("times = 1")
        .groupBy("id")
        .agg(
            F.collect_list("stretch").alias("single"),
            F.expr(f"sum(stretch & {_LENGTH_MASK}) AS n_single"),
        )
    )
    updates = {
        "cleared": F.expr("coalesce(concat(cleared, single), cleared)"),
        "n_cleared": F.expr("n_cleared + coalesce(n_single, 0)"),
    }
    return (
        texts.join(unique, "id", "left")
        .withColumns(updates)
        .select(texts.columns)
        .where("n_cleared < n_windows")
    )


def _candidate_window_mask(cleared: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the windows not yet proven unique. `offsets` delimits each text's windows."""
    spans, span_offsets = from_list_array(cleared)
    spans = spans.to_numpy()
    starts = offsets[offsets_to_row_indices(span_offsets)] + (spans >> _LENGTH_BITS)
    return ~range_coverage_mask(starts, starts + (spans & _LENGTH_MASK), offsets[-1])


def _windows(doubtful: DataFrame, window: int) -> DataFrame:
    """Return the signature of each window in the candidate spans, with its span's occurrence count in `times`."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            texts = Texts.of(chunk["text"])
            words = texts.words()
            hashes = texts.hashes(words.starts, words.ends)
            spans, offsets = from_list_array(chunk["stretches"])
            starts, lengths = np.divmod(
                spans.field("stretch").to_numpy(), 1 << _LENGTH_BITS
            )
            window_indices = expand_ranges(starts, lengths)
            rows = np.repeat(offsets_to_row_indices(offsets), lengths)
            window_starts = words.offsets[rows] + window_indices
            high, low = spellings(
                hashes, parse(hashes, window)[0], window_starts, window_starts + window
            )
            yield pa.record_batch(
                {
                    "high": high,
                    "low": low,
                    "id": chunk["id"].take(rows),
                    "stretch": window_indices << _LENGTH_BITS | 1,
                    "times": np.repeat(spans.field("times").to_numpy(), lengths),
                }
            )

    return doubtful.mapInArrow(
        compute_signatures, "high long, low long, id long, stretch long, times long"
    )


def _windows_to_passages(duplicates: DataFrame, window: int) -> DataFrame:
    """Merge the windows that were not proven unique into word ranges."""

    def merge_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, sizes=lambda batch: batch["n_windows"]):
            counts = chunk["n_windows"].to_numpy()
            offsets = lengths_to_offsets(counts)
            word_offsets = lengths_to_offsets(counts + window - 1)
            starts = expand_ranges(word_offsets[:-1], counts)[
                _candidate_window_mask(chunk["cleared"], offsets)
            ]
            spans = Spans.where(
                range_coverage_mask(starts, starts + window, word_offsets[-1]),
                word_offsets,
            )
            bases = word_offsets[offsets_to_row_indices(spans.offsets)]
            passages = pa.StructArray.from_arrays(
                [spans.starts - bases, spans.ends - bases], ["start", "end"]
            )
            yield pa.record_batch(
                {
                    "digest": chunk["digest"],
                    "members": chunk["members"],
                    "passages": to_list_array(passages, spans.offsets),
                    "n_removed": row_sums(spans.ends - spans.starts, spans.offsets),
                }
            )

    schema = "digest binary, members long, passages array<struct<start: long, end: long>>, n_removed long"
    return duplicates.mapInArrow(merge_windows, schema)


def _remove_passages(text: pa.Array, passages: pa.Array) -> pa.Array:
    """Remove the given word ranges from each text."""
    parts = [pa.array([], pa.string())]
    for chunk in chunk_batches([pa.record_batch({"text": text, "passages": passages})]):
        texts = Texts.of(chunk["text"])
        words = texts.words()
        ranges, offsets = from_list_array(chunk["passages"])
        rows = offsets_to_row_indices(offsets)
        word_starts = np.append(words.starts, len(texts.data))
        starts, ends = (
            word_starts[words.offsets[rows] + ranges.field(name).to_numpy()]
            for name in ("start", "end")
        )
        ends = np.minimum(ends, texts.offsets[rows + 1])
        lengths = np.diff(texts.offsets) - row_sums(ends - starts, offsets)
        parts.append(
            Texts(
                texts.data[~range_coverage_mask(starts, ends, len(texts.data))],
                lengths_to_offsets(lengths),
            ).to_arrow()
        )
    return pa.concat_arrays(parts)
