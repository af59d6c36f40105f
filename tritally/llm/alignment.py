"""Align two tokenizations of the same texts, for model distillation or embedding transfer.

Each text is split into groups at the byte offsets where tokenizers A and B share a token boundary. A group is thus a
minimal span that both tokenizers cover with whole tokens. The last A token and last B token of a group form a link.

Each task concatenates its texts and merges all token end offsets along a single merge path, so no text is shuffled and
the cost per byte is independent of text length. Only id pair counts are sent over the network.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tritally.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_starts,
    to_binary_array,
    to_list_array,
)
from tritally.llm.encoders import Encoder, add_leading_space
from tritally.llm.merge_path import Overlaps, compute_overlaps
from tritally.llm.text import Texts, chunk_batches
from tritally.session import materialize, ship_library

_CHUNK_BYTES = 2 << 20
_PACKED_CHUNK_BYTES = 1 << 20
# Keep row groups small, since a reader holds an entire row group in memory.
_TOKEN_PARQUET = {
    "compression": "zstd",
    "parquet.block.size": str(4 << 20),
    "parquet.enable.dictionary": "false",
}


class _TokenBatch(NamedTuple):
    """One tokenizer's output for a batch. `ends` holds token end offsets in bytes across the concatenated texts."""

    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray


class _GroupedTokens(NamedTuple):
    """One tokenizer's output for a batch, as a ragged array with both document and group offsets."""

    ids: np.ndarray
    offsets: np.ndarray
    group_offsets: np.ndarray

    @classmethod
    def unpack(cls, column: pa.Array) -> _GroupedTokens:
        data, offsets = Texts.of(column)
        packed = data.view("<i4")
        return cls(
            packed >> 1,
            offsets // packed.itemsize,
            np.append(np.flatnonzero(packed & 1), len(packed)),
        )

    def pack(self) -> pa.Array:
        """Pack each token into four bytes, opaque to Spark: `id << 1`, with the low bit set if it starts a group."""
        packed = self.ids.astype("<i4") << 1
        packed[self.group_offsets[:-1]] |= 1
        return to_binary_array(packed, self.offsets)

    @property
    def groups_of_documents(self) -> np.ndarray:
        return np.searchsorted(self.group_offsets, self.offsets)


@dataclass(frozen=True)
class Alignment:
    """The aligned tokens of a corpus, materialized in `packed` with one row per document."""

    packed: DataFrame

    def groups(self) -> DataFrame:
        """Return `a_ids` and `b_ids` per document. Group `g` spans the next `a_sizes[g]` and `b_sizes[g]` tokens."""

        def build_group_columns(a: _GroupedTokens, b: _GroupedTokens) -> list[pa.Array]:
            sizes = (
                to_list_array(
                    np.diff(side.group_offsets).astype(np.int32), a.groups_of_documents
                )
                for side in (a, b)
            )
            return [
                to_list_array(a.ids, a.offsets),
                to_list_array(b.ids, b.offsets),
                *sizes,
            ]

        return self._per_document(
            build_group_columns,
            "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>",
        )

    def link_counts(self) -> DataFrame:
        """Count the `links` for each (`a_id`, `b_id`) pair. `is_best` flags the top count per `b_id`, including ties.

        In any linked pair, one token is a suffix of the other. The row count is therefore bounded by the number of
        suffix pairs in the two vocabularies (on the order of 100,000), regardless of corpus size.
        """

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, a, b in _unpack_batches(batches):
                pair_counts = pc.value_counts(_group_end_pairs(a, b))
                yield pa.record_batch(
                    {
                        "pair": pair_counts.field("values"),
                        "links": pair_counts.field("counts"),
                    }
                )

        partial_counts_df = self.packed.mapInArrow(count_pairs, "pair long, links long")
        totals_df = partial_counts_df.groupBy("pair").agg(F.sum("links").alias("links"))
        counts_df = totals_df.selectExpr(
            "int(pair >> 32) AS a_id", f"int(pair % {1 << 32}) AS b_id", "links"
        )
        return counts_df.withColumn(
            "is_best", F.col("links") == F.max("links").over(Window.partitionBy("b_id"))
        )

    def describe(self) -> DataFrame:
        """Summarize each document: token counts `n_a` and `n_b`, `n_groups`, and `groups`, e.g. `a1,a2|b1;a3|b2,b3`.

        `n_best` and `count_sum` are the sums of `is_best` and `links` over the document's links. The bounded
        `link_counts` result is collected eagerly and sent to every task to avoid shuffling the links.
        """
        counts_pdf = self.link_counts().toPandas()
        pair_index = pd.Index(
            _pack_id_pairs(counts_pdf.a_id.to_numpy(), counts_pdf.b_id.to_numpy())
        )
        link_metrics = counts_pdf.is_best.to_numpy(bool), counts_pdf.links.to_numpy(
            np.int64
        )

        def build_summary_columns(
            a: _GroupedTokens, b: _GroupedTokens
        ) -> list[np.ndarray | pa.Array]:
            offsets = a.groups_of_documents
            row_indices = pair_index.get_indexer(_group_end_pairs(a, b))
            sides = (
                pc.binary_join(
                    to_list_array(pc.cast(side.ids, pa.string()), side.group_offsets),
                    ",",
                )
                for side in (a, b)
            )
            formatted_groups = pc.binary_join(
                to_list_array(pc.binary_join_element_wise(*sides, "|"), offsets), ";"
            )
            sizes = map(np.diff, (a.offsets, b.offsets, offsets))
            return [
                *sizes,
                *(row_sums(values[row_indices], offsets) for values in link_metrics),
                formatted_groups,
            ]

        columns_ddl = "n_a long, n_b long, n_groups long, n_best long, count_sum long, groups string"
        return self._per_document(build_summary_columns, columns_ddl)

    def _per_document(
        self,
        build_columns: Callable[[_GroupedTokens, _GroupedTokens], list],
        columns_ddl: str,
    ) -> DataFrame:
        schema = StructType.fromDDL(f"doc_id long, {columns_ddl}")

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_ids, a, b in _unpack_batches(batches):
                yield pa.record_batch([doc_ids, *build_columns(a, b)], schema.names)

        return self.packed.mapInArrow(process_batches, schema)


def align_tokens(docs: DataFrame, a: Encoder, b: Encoder) -> Alignment:
    """Tokenize each `text` with both encoders, group the tokens, and materialize the result in the shared directory.

    A text has no tokens if it is null or empty, or if either tokenization does not decode to the text with a leading
    space (e.g. due to normalisation). Long texts are aligned in full. Duplicate rows and null ids are preserved, other
    columns are ignored, and empty input produces no rows.
    """

    def pack_groups(
        a_tokens: _TokenBatch, b_tokens: _TokenBatch, overlaps: Overlaps
    ) -> list[pa.Array]:
        group_starts = run_starts(overlaps.group)
        sides = (a_tokens, overlaps.a[group_starts]), (
            b_tokens,
            overlaps.b[group_starts],
        )
        return [
            _GroupedTokens(
                side.ids, side.offsets, np.append(starts, len(side.ids))
            ).pack()
            for side, starts in sides
        ]

    return Alignment(
        materialize(
            _map_token_overlaps(docs, a, b, pack_groups, "a binary, b binary"),
            **_TOKEN_PARQUET,
        )
    )


def compute_token_overlaps(docs: DataFrame, a: Encoder, b: Encoder) -> DataFrame:
    """Return each document's token ids and a sparse matrix of token-level byte overlaps.

    Token `a_positions[i]` of `a_ids` and token `b_positions[i]` of `b_ids` (zero-based) overlap by `shared_bytes[i]`.
    Use these as weights to map per-token values between tokenizations. Edge cases are handled as in `align_tokens`.
    """

    def build_overlap_columns(
        a_tokens: _TokenBatch, b_tokens: _TokenBatch, overlaps: Overlaps
    ) -> list[pa.Array]:
        offsets = np.searchsorted(overlaps.a, a_tokens.offsets)
        row_indices = offsets_to_row_indices(offsets)
        columns = (
            overlaps.a - a_tokens.offsets[row_indices],
            overlaps.b - b_tokens.offsets[row_indices],
            overlaps.n_bytes,
        )
        ids = (to_list_array(side.ids, side.offsets) for side in (a_tokens, b_tokens))
        return [
            *ids,
            *(to_list_array(values.astype(np.int32), offsets) for values in columns),
        ]

    names = ("a_ids", "b_ids", "a_positions", "b_positions", "shared_bytes")
    return _map_token_overlaps(
        docs,
        a,
        b,
        build_overlap_columns,
        ", ".join(f"{name} array<int>" for name in names),
    )


def _map_token_overlaps(
    docs: DataFrame,
    a: Encoder,
    b: Encoder,
    build_columns: Callable[[_TokenBatch, _TokenBatch, Overlaps], list],
    columns_ddl: str,
) -> DataFrame:
    """Return `doc_id` and the columns that `build_columns` derives from both tokenizations and their overlaps."""
    schema = StructType.fromDDL(f"doc_id long, {columns_ddl}")

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            sides = _encode_lossless(Texts.of(chunk["text"]), (a, b))
            columns = build_columns(
                *sides, compute_overlaps(*(side.ends for side in sides))
            )
            yield pa.record_batch([chunk["doc_id"], *columns], schema.names)

    ship_library(docs.sparkSession)
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(string(text)) AS text"
    ).mapInArrow(process_batches, schema)


def _encode_lossless(
    texts: Texts, encoders: tuple[Encoder, Encoder]
) -> list[_TokenBatch]:
    """Tokenize with both encoders, dropping all tokens of any text that fails to round-trip through either one."""
    expected = to_binary_array(*add_leading_space(texts))
    is_lossless = True
    encoded = []
    for encoder in encoders:
        ids, offsets = encoder.encode(texts)
        data, byte_offsets = Texts.of(encoder.spellings.take(ids))
        is_lossless &= pc.equal(
            to_binary_array(data, byte_offsets[offsets]), expected
        ).to_numpy(zero_copy_only=False)
        encoded.append((ids, np.diff(offsets), np.diff(byte_offsets)))
    sides = []
    for ids, counts, lengths in encoded:
        token_mask = np.repeat(is_lossless, counts)
        sides.append(
            _TokenBatch(
                ids[token_mask],
                lengths_to_offsets(counts * is_lossless),
                np.cumsum(lengths[token_mask]),
            )
        )
    return sides


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _group_end_pairs(a: _GroupedTokens, b: _GroupedTokens) -> np.ndarray:
    """Return the packed id pair of the last tokens in each group."""
    return _pack_id_pairs(
        a.ids[a.group_offsets[1:] - 1], b.ids[b.group_offsets[1:] - 1]
    )


def _unpack_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, _GroupedTokens, _GroupedTokens]]:
    """Yield the document ids and both unpacked tokenizations in chunks of bounded size."""
    for chunk in chunk_batches(
        batches, _PACKED_CHUNK_BYTES, lambda batch: pc.binary_length(batch["a"])
    ):
        yield chunk["doc_id"], _GroupedTokens.unpack(chunk["a"]), _GroupedTokens.unpack(
            chunk["b"]
        )
