"""Best-fit decreasing bin packing of documents into training sequences of several allowed lengths.

Pieces are placed longest first, each into the open sequence that it leaves with the least remaining capacity. If none
fits, a new sequence is opened at the length with the lowest cost per token it can still be filled with. Finally, each
sequence is resized to the cheapest length that holds its contents (Crainic et al., 2011).

Pieces are hash-partitioned into groups of bounded size, which tasks pack independently. Only the last few sequences
of each group are underfilled, so the efficiency loss compared with global packing is negligible.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.llm.arrays import (
    expand_ranges,
    from_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_binary_array,
)
from tritally.llm.frames import explode_range
from tritally.llm.text import Texts, chunk_batches
from tritally.llm.tokens import TOKEN_CHUNK_BYTES, ByteBpe, count_tokens
from tritally.operators.relations import join_skewed_groups, split_by_keys
from tritally.session import materialize, ship_library, get_shuffle_partitions

_PLACEMENT_SCHEMA = "bin_id long, bin_offset int, bin_size int"
# Up to this many copies of a piece (e.g. one per epoch in a mix) are guaranteed separate sequences.
_MAX_UNGROUPED_COPIES = 4
_HOT_KEY_THRESHOLD = 256


class Packing(NamedTuple):
    """The bin and offset assigned to each piece, and the final size of each bin."""

    bins: list[int]
    offsets: list[int]
    sizes: list[int]


def training_costs(
    lengths: Iterable[int], overhead: float = 64, attention_span: float = 49_152
) -> dict[int, float]:
    """Return the training cost of each sequence length, in units of one token's pass through the dense layers.

    Each sequence has a fixed `overhead`, and attention doubles the cost of a token at a length of `attention_span`.
    """
    return {
        length: overhead + length * (1 + length / attention_span) for length in lengths
    }


def pack_best_fit(lengths: Sequence[int], costs: Mapping[int, float]) -> Packing:
    """Pack pieces of the given lengths, in that order, into bins whose sizes are the keys of `costs`."""
    bins, offsets, bin_loads = [], [], []
    free_capacities: list[int] = []
    bins_by_capacity: dict[int, list[int]] = defaultdict(list)
    remaining_tokens = sum(lengths)
    for length in lengths:
        index = bisect_left(free_capacities, length)
        if index < len(free_capacities):
            capacity = free_capacities[index]
            bin_id = bins_by_capacity[capacity].pop()
            if not bins_by_capacity[capacity]:
                del free_capacities[index]
        else:
            _, capacity = min(
                (cost / min(size, remaining_tokens), size)
                for size, cost in costs.items()
                if size >= length
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        remaining_tokens -= length
        if not bins_by_capacity[capacity - length]:
            insort(free_capacities, capacity - length)
        bins_by_capacity[capacity - length].append(bin_id)
    sizes = [
        min((cost, size) for size, cost in costs.items() if size >= load)[1]
        for load in bin_loads
    ]
    return Packing(bins, offsets, sizes)


def pack_documents(
    lengths: DataFrame,
    costs: Mapping[int, float],
    pieces_per_group: int = 20_000,
    named_by: Sequence[str] = (),
) -> DataFrame:
    """Deterministically pack all tokens of the documents in `lengths` (`doc_id`, `n_tokens`) into sequences.

    A document stays whole if it fits the maximum allowed length; a longer one is split into pieces of that length
    and a remainder. The result has one row per piece: `n_tokens` tokens starting at the document's `first_token` are
    placed at `bin_offset` in sequence `bin_id`, whose length is `bin_size`.

    A document's key is `doc_id`, its length `doc_tokens`, any columns in `named_by`, and `copy`, which distinguishes
    duplicate rows. Pieces of equal length are ordered by that key, and null ids are packed like any other. Up to four
    copies of a piece are guaranteed separate sequences. A row with a null or non-positive length is returned once,
    with `n_tokens` 0 and no bin. Other columns are ignored, and empty input returns no rows.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "Give at least one length, and only positive lengths and costs."
        )
    ship_library(lengths.sparkSession)
    max_length = max(costs)
    doc_lengths = lengths.selectExpr(
        "bigint(doc_id) AS doc_id",
        "greatest(bigint(n_tokens), 0L) AS doc_tokens",
        *named_by,
    )
    doc_counts = materialize(doc_lengths.groupBy(doc_lengths.columns).count())
    num_pieces, max_copies = doc_counts.selectExpr(
        f"sum(count * ceil(doc_tokens / {max_length}))", "max(count)"
    ).first()
    num_groups = max(
        -(-(num_pieces or 1) // pieces_per_group),
        min(max_copies or 1, _MAX_UNGROUPED_COPIES),
    )
    pieces = _split_documents(doc_counts.where("doc_tokens > 0"), max_length)
    sort_keys = [
        ("n_tokens", "descending"),
        *((name, "ascending") for name in pieces.drop("n_tokens").columns),
    ]

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        ordered = group.drop_columns(["group"]).sort_by(sort_keys)
        packing = pack_best_fit(ordered["n_tokens"].to_pylist(), costs)
        bins = np.array(packing.bins, np.int64)
        placements = {
            "bin_id": bins * num_groups + key[0].as_py(),
            "bin_offset": np.array(packing.offsets, np.int32),
            "bin_size": np.array(packing.sizes, np.int32)[bins],
        }
        return pa.table(dict(zip(ordered.column_names, ordered.columns)) | placements)

    base_group = F.pmod(F.xxhash64(*pieces.drop("copy").columns), F.lit(num_groups))
    with_group = pieces.withColumn("group", (base_group + F.col("copy")) % num_groups)
    # Repartition explicitly: the rows are so narrow that AQE would coalesce many groups into one task.
    grouped = with_group.repartition(
        get_shuffle_partitions(lengths.sparkSession), "group"
    ).groupBy("group")
    packed = grouped.applyInArrow(
        pack_group, ", ".join([*map(" ".join, pieces.dtypes), _PLACEMENT_SCHEMA])
    )
    return packed.unionByName(
        _split_documents(doc_counts.where("doc_tokens = 0"), max_length),
        allowMissingColumns=True,
    )


def pack_tokens(
    docs: DataFrame, tokenizer: ByteBpe, end_token: int, costs: Mapping[int, float]
) -> DataFrame:
    """Tokenize each text, append `end_token` and run `pack_documents`, adding each piece's `tokens`.

    `tokens` holds raw ids of the tokenizer's `id_type`; concatenate a `bin_id`'s pieces in `bin_offset` order to get
    its sequence. Packing needs only lengths, so texts are shuffled once, to join their placements, and then
    re-encoded. A null or empty text yields only the end token. Different texts that share an id are kept separate.
    """
    hashed_docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(text) AS text",
        "xxhash64(string(text)) AS variant",
    )
    lengths = count_tokens(hashed_docs, tokenizer, "variant").withColumn(
        "n_tokens", F.col("n_tokens") + 1
    )
    packed = pack_documents(lengths, costs, named_by=["variant"])
    join_key = F.expr("concat_ws(' ', variant, doc_id) AS key")
    pieces_df = packed.drop("variant")
    placements = materialize(
        packed.groupBy(join_key, "copy").agg(
            F.collect_list(F.struct(*pieces_df.columns)).alias("pieces")
        )
    )
    id_type = tokenizer.id_type(end_token)

    def extract_piece_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, TOKEN_CHUNK_BYTES):
            tokens, offsets = tokenizer.encode(Texts.of(chunk["text"]))
            terminated_tokens = np.insert(
                tokens.astype(id_type), offsets[1:], end_token
            )
            pieces, piece_offsets = from_list_array(chunk["pieces"])
            text_indices = offsets_to_row_indices(piece_offsets)
            sizes = pieces.field("n_tokens").to_numpy()
            starts = (
                offsets[text_indices]
                + text_indices
                + pieces.field("first_token").to_numpy()
            )
            piece_tokens = to_binary_array(
                terminated_tokens[expand_ranges(starts, sizes)],
                lengths_to_offsets(sizes),
            )
            yield pa.RecordBatch.from_struct_array(pieces).append_column(
                "tokens", piece_tokens
            )

    # Salt only hot keys (rows with many copies), so the other rows avoid a second shuffle.
    hot_keys = materialize(
        placements.groupBy("key")
        .agg(F.count("*").alias("members"))
        .where(f"members > {_HOT_KEY_THRESHOLD}")
    )
    texts = hashed_docs.select(join_key, "text")
    (regular_placements, hot_placements), (regular_texts, hot_texts) = (
        split_by_keys(df, hot_keys, ["key"]) for df in (placements, texts)
    )
    regular_joined = regular_placements.join(
        regular_texts.dropDuplicates(["key"]), "key"
    )
    hot_joined = join_skewed_groups(
        hot_placements,
        hot_texts.dropDuplicates(["key"]),
        "key",
        F.col("copy"),
        sizes=hot_keys,
    )
    with_texts = regular_joined.unionByName(hot_joined).select("pieces", "text")
    return with_texts.mapInArrow(
        extract_piece_tokens,
        ", ".join([*map(" ".join, pieces_df.dtypes), "tokens binary"]),
    )


def _split_documents(documents: DataFrame, max_length: int) -> DataFrame:
    """Split each of a document's `count` copies into pieces of up to `max_length`; an empty copy yields one piece."""
    return (
        explode_range(documents, F.col("count"), "copy")
        .drop("count")
        .withColumn(
            "first_token",
            F.expr(f"explode(sequence(0L, greatest(doc_tokens - 1, 0), {max_length}))"),
        )
        .withColumn(
            "n_tokens", F.expr(f"least(doc_tokens - first_token, {max_length})")
        )
    )
