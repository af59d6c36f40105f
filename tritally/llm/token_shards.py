"""Write and read token shards in training order.

Documents are tokenised and packed into fixed-length sequences. A keyed Feistel permutation assigns each sequence
a global slot, and each range of slots is written to one file of raw little-endian token ids. Records have a fixed
size, so a trainer can read the files sequentially and resume from any slot with a single seek.

    <folder>/shard-000000.bin ...   the sequences
    <folder>/index/                 Parquet: each sequence's location, checksum and document ids
    <folder>/manifest.json          the layout; written last, so it also serves as the commit marker
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.llm.arrays import mix64, lengths_to_offsets, run_starts
from tritally.llm.text import Texts, chunk_batches
from tritally.llm.tokens import TOKEN_CHUNK_BYTES, ByteBpe
from tritally.session import materialize, ship_library, get_shuffle_partitions
from tritally.sinks.folder import Folder

MANIFEST_FILE = "manifest.json"
_FEISTEL_ROUNDS = 6
_TASKS_PER_SHUFFLE_PARTITION = 8

_PACKED_SCHEMA = (
    "part int, number long, n_tokens int, doc_ids array<long>, tokens binary"
)
_PLACEMENT_SCHEMA = (
    "slot long, shard int, sequence long, n_tokens int, doc_ids array<long>"
)
_INDEX_SCHEMA = f"{_PLACEMENT_SCHEMA}, byte_offset long, crc32 long"
# Token ids compress poorly with the fast codecs, and two intermediate copies are on disk alongside the shards.
_COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "7",
    "parquet.page.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class ShardLayout:
    """The on-disk layout of `sequences` records of `sequence_length` token ids each."""

    sequences: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_token: int

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.sequences_per_shard)

    def bytes_of(self, shard: int) -> int:
        """Return the expected size of a shard file in bytes."""
        return (
            min(
                self.sequences - shard * self.sequences_per_shard,
                self.sequences_per_shard,
            )
            * self.stride
        )


def feistel_permutation(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` determined by `key`.

    The Feistel network's domain is `size` rounded up to a power of four. Out-of-range values are permuted again
    until they are in range (cycle walking), which takes fewer than four passes on average.
    """
    half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = [
        np.uint64(xxhash.xxh3_64_intdigest(key, seed=i)) for i in range(_FEISTEL_ROUNDS)
    ]
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ mix64(right + round_key) & mask
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def write_token_shards(
    docs: DataFrame,
    tokenizer: ByteBpe,
    end_token: int,
    output_dir: str,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
) -> DataFrame:
    """Write `docs` as token shards to a new directory shared by all executors, and return the index.

    The index has one row per sequence: `slot`, `shard`, `byte_offset`, `crc32`, `sequence` (its position before the
    permutation), `n_tokens` (excluding padding) and `doc_ids` (the documents that contribute tokens to it).

    Each document is followed by `end_token` and may span multiple sequences. Input partitions are packed
    independently, and only the last sequence of each is padded, also with `end_token`. The same key and input
    partitions therefore produce identical bytes. A null or empty text yields only the end token. Duplicate rows and
    null ids are kept, and extra columns are ignored. Empty input produces a manifest and no shards.

    `output_dir` is resolved by Spark and is rejected if PyArrow cannot open its file system. The manifest is written
    only after Spark confirms that every shard exists with the expected size.
    """
    if min(sequence_length, sequences_per_shard) < 1:
        raise ValueError("Sequences and shards need a positive length.")
    target = Folder(docs.sparkSession, output_dir)
    if target.has("index"):
        raise FileExistsError(f"{output_dir} already holds token shards.")
    uri = target.uri()
    dtype = tokenizer.id_type(end_token)
    try:
        _resolve_filesystem(uri)
    except (OSError, pa.ArrowException) as error:
        raise ValueError(f"Token shards cannot be written to {uri}.") from error

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_sequences(
            _token_stream(batches, tokenizer, end_token, dtype),
            sequence_length,
            end_token,
        )

    ship_library(docs.sparkSession)
    input_df = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    packed_df = materialize(
        input_df.mapInArrow(pack_partition, _PACKED_SCHEMA), **_COMPACT_PARQUET_OPTIONS
    )
    partition_counts = dict(packed_df.groupBy("part").count().collect())
    partition_offsets = lengths_to_offsets(
        np.array(
            [
                partition_counts.get(i, 0)
                for i in range(max(partition_counts, default=0) + 1)
            ]
        )
    )
    layout = ShardLayout(
        int(partition_offsets[-1]),
        sequence_length,
        sequences_per_shard,
        dtype,
        end_token,
    )

    assigned_df = packed_df.mapInArrow(
        lambda batches: _assign_shards(batches, partition_offsets, layout, key),
        f"{_PLACEMENT_SCHEMA}, tokens binary",
    )
    # Slots are contiguous, so the range partition boundaries are known exactly without sampling.
    num_partitions = min(
        max(layout.shards, 1),
        _TASKS_PER_SHUFFLE_PARTITION * get_shuffle_partitions(docs.sparkSession),
    )
    partition_id = F.expr(
        f"int(bigint(shard) * {num_partitions} div {max(layout.shards, 1)})"
    )
    sorted_df = assigned_df.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("slot")
    sorted_df.mapInArrow(
        lambda batches: _write(batches, uri, layout), _INDEX_SCHEMA
    ).write.parquet(f"{target.path}/index")
    sizes = target.file_sizes()
    if invalid_shards := [
        shard
        for shard in range(layout.shards)
        if sizes.get(_shard_name(shard)) != layout.bytes_of(shard)
    ]:
        raise RuntimeError(
            f"{len(invalid_shards)} shards are missing or incomplete in {uri}; do all executors share it?"
        )
    target.create_text(MANIFEST_FILE, json.dumps(asdict(layout)))
    return docs.sparkSession.read.schema(_INDEX_SCHEMA).parquet(
        target.for_reading("index")
    )


def read_sequences(shard_dir: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order from `start_slot`. Intended for the trainer; does not require Spark."""
    fs, root = _resolve_filesystem(shard_dir)
    with fs.open_input_stream(f"{root}/{MANIFEST_FILE}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    start_shard, start_record = divmod(
        min(start_slot, layout.sequences), layout.sequences_per_shard
    )
    for shard in range(start_shard, layout.shards):
        with fs.open_input_file(f"{root}/{_shard_name(shard)}") as file:
            file.seek(start_record * layout.stride if shard == start_shard else 0)
            while record := file.read(layout.stride):
                yield np.frombuffer(record, layout.dtype)


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if ":/" in path:
        return pyarrow.fs.FileSystem.from_uri(path)
    return pyarrow.fs.LocalFileSystem(), os.path.abspath(path)


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def _token_stream(
    batches: Iterable[pa.RecordBatch], tokenizer: ByteBpe, end_token: int, dtype: str
) -> Iterator[Iterable[tuple[int | None, np.ndarray]]]:
    """Yield chunks of `(doc_id, tokens)` pairs, with `end_token` appended to each document."""
    for chunk in chunk_batches(batches, TOKEN_CHUNK_BYTES):
        tokens, offsets = tokenizer.encode(Texts.of(chunk["text"]))
        terminated_tokens = np.insert(tokens.astype(dtype), offsets[1:], end_token)
        yield zip(
            chunk["doc_id"].to_pylist(),
            np.split(terminated_tokens, offsets[1:-1] + np.arange(1, chunk.num_rows)),
        )


def _pack_sequences(
    chunks: Iterable[Iterable[tuple[int | None, np.ndarray]]],
    sequence_length: int,
    end_token: int,
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's token stream into fixed-length sequences, numbered from 0."""
    doc_ids, segments, remaining, num_emitted = [], [], sequence_length, 0

    def build_batch(sequences: list[tuple[list, np.ndarray]]) -> pa.RecordBatch:
        padded = (
            np.pad(
                tokens, (0, sequence_length - len(tokens)), constant_values=end_token
            )
            for _, tokens in sequences
        )
        return pa.record_batch(
            {
                "part": np.full(
                    len(sequences), TaskContext.get().partitionId(), np.int32
                ),
                "number": num_emitted + np.arange(len(sequences)),
                "n_tokens": pa.array(
                    [len(tokens) for _, tokens in sequences], pa.int32()
                ),
                "doc_ids": pa.array(
                    [ids for ids, _ in sequences], pa.list_(pa.int64())
                ),
                "tokens": pa.array(
                    [tokens.tobytes() for tokens in padded], pa.binary()
                ),
            }
        )

    for documents in chunks:
        full_sequences = []
        for doc_id, tokens in documents:
            while len(tokens):
                doc_ids.append(doc_id)
                segments.append(tokens[:remaining])
                tokens, remaining = tokens[remaining:], remaining - len(segments[-1])
                if remaining == 0:
                    full_sequences.append((doc_ids, np.concatenate(segments)))
                    doc_ids = []
                    segments = []
                    remaining = sequence_length
        yield build_batch(full_sequences)
        num_emitted += len(full_sequences)
    if segments:
        yield build_batch([(doc_ids, np.concatenate(segments))])


def _assign_shards(
    batches: Iterable[pa.RecordBatch],
    partition_offsets: np.ndarray,
    layout: ShardLayout,
    key: str,
) -> Iterator[pa.RecordBatch]:
    """Assign each sequence a slot and shard, and compress its tokens for the shuffle."""
    compress = zstandard.ZstdCompressor().compress
    for batch in batches:
        sequence_ids = (
            partition_offsets[batch["part"].to_numpy()] + batch["number"].to_numpy()
        )
        slots = feistel_permutation(sequence_ids, layout.sequences, key)
        yield pa.record_batch(
            {
                "slot": slots,
                "shard": (slots // layout.sequences_per_shard).astype(np.int32),
                "sequence": sequence_ids,
                "n_tokens": batch["n_tokens"],
                "doc_ids": batch["doc_ids"],
                "tokens": pa.array(
                    [compress(tokens.as_py()) for tokens in batch["tokens"]],
                    pa.binary(),
                ),
            }
        )


def _write(
    batches: Iterable[pa.RecordBatch], output_dir: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Stream sorted sequences to their shard files and yield their index rows.

    Each shard is written to a temporary file, then renamed. Task retries write identical bytes, so they are idempotent.
    """
    fs, root = _resolve_filesystem(output_dir)
    decompress = zstandard.ZstdDecompressor().decompress
    for shard, shard_batches in groupby(
        _split_batches_by_shard(batches), lambda batch: batch["shard"][0].as_py()
    ):
        fs.create_dir(root)
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for batch in shard_batches:
                checksums = []
                for tokens in batch["tokens"]:
                    file.write(record := decompress(tokens.as_py()))
                    checksums.append(zlib.crc32(record))
                offsets = (
                    batch["slot"].to_numpy()
                    % layout.sequences_per_shard
                    * layout.stride
                )
                index = batch.drop_columns(["tokens"]).append_column(
                    "byte_offset", pa.array(offsets)
                )
                yield index.append_column("crc32", pa.array(checksums, pa.int64()))
        fs.move(temp_path, f"{root}/{_shard_name(shard)}")


def _split_batches_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = run_starts(batch["shard"].to_numpy())
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
