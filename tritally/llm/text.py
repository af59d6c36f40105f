"""Text and word utilities, as Spark expressions and as vectorised byte-span operations within a task.

A word is a maximal run of characters other than ASCII whitespace (space, or tab through carriage return). Null
texts are treated as empty strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tritally.functions.columns import ColumnOrName
from tritally.llm.arrays import combine_hashes, mix64, run_starts, to_binary_array

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 20
_BYTES_PER_ROW = 64
_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
_LONG_SPAN_THRESHOLD = 32


def split_words(text: ColumnOrName) -> Column:
    """Split a text into an array of words."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def normalise_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), whitespace_pattern, " ")
    )


def text_digest(text: ColumnOrName) -> Column:
    """Return a 16-byte digest of a text. An 8-byte digest would collide across billions of documents."""
    return F.unhex(F.substring(F.sha1(F.coalesce(text, F.lit(""))), 1, 32))


def chunk_batches(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    sizes: Callable[[pa.RecordBatch], pa.Array] = lambda batch: pc.binary_length(
        batch["text"]
    ),
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about `chunk_bytes`, measured on `text` by default."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            sizes(batch).fill_null(0).to_numpy().astype(np.int64) + _BYTES_PER_ROW
        )
        for start, end in pairwise(
            [*run_starts(cumulative_bytes // chunk_bytes), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


class Spans(NamedTuple):
    """Half-open ranges grouped by row. The spans of row `i` are at indices `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def where(cls, mask: np.ndarray, offsets: np.ndarray) -> Spans:
        """Find the maximal runs of true values within each row of a ragged array."""
        is_first, is_last = mask.copy(), mask.copy()
        is_first[1:] &= ~mask[:-1]
        is_last[:-1] &= ~mask[1:]
        boundaries = offsets[(offsets > 0) & (offsets < len(mask))]
        is_first[boundaries], is_last[boundaries - 1] = (
            mask[boundaries],
            mask[boundaries - 1],
        )
        starts = np.flatnonzero(is_first)
        return cls(
            starts, np.flatnonzero(is_last) + 1, np.searchsorted(starts, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each row."""
        return np.diff(self.offsets)


class Texts(NamedTuple):
    """A batch of texts stored as a single ragged array of UTF-8 bytes."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Sequence[str | None]) -> Texts:
        """Build a batch from an Arrow array or a sequence of strings."""
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        column = column.fill_null("").cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow string array."""
        return to_binary_array(self.data, self.offsets).view(pa.string())

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes in the inclusive ASCII range from `low` to `high`."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def in_words(self) -> np.ndarray:
        """Return a mask of the bytes that belong to a word."""
        return (self.data != ord(" ")) & ~self.between("\t", "\r")

    def words(self) -> Spans:
        """Return the byte spans of the words in each text."""
        return Spans.where(self.in_words(), self.offsets)

    def ascii_lowered(self) -> Texts:
        """Return a copy with ASCII letters lowercased."""
        return Texts(
            self.data + self.between("A", "Z").view(np.uint8) * np.uint8(32),
            self.offsets,
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte span. Hashes depend only on content, so they are stable across tasks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = ends - starts
        hashes = mix64(uint64_windows[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        hashes = combine_hashes(hashes, lengths.view(np.uint64))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_SPAN_THRESHOLD, 8):
            remaining_bytes = lengths[pending] - offset
            blocks = (
                uint64_windows[starts[pending] + offset]
                & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = combine_hashes(hashes[pending], blocks)
            pending = pending[remaining_bytes > 8]
        view = memoryview(padded)
        spans = zip(starts[pending].tolist(), ends[pending].tolist())
        hashes[pending] = np.array(
            [xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans],
            np.uint64,
        )
        return hashes


def hash_terms(terms: Iterable[str]) -> np.ndarray:
    """Hash each term to the value that `Texts.hashes` returns for any occurrence of it."""
    texts = Texts.of(list(terms))
    return texts.hashes(texts.offsets[:-1], texts.offsets[1:])
