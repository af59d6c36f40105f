"""Test token IDs against the Hugging Face tokenizers library, and token shards with a write/read round trip."""

from __future__ import annotations

import os
import random
import string
import time
import zlib
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from tests.builders import session_settings
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_documents
from tritally.llm.arrays import mix64
from tritally.llm.queries import TOKENIZER_FILE
from tritally.llm.text import Texts
from tritally.llm.token_shards import (
    feistel_permutation,
    read_sequences,
    write_token_shards,
)
from tritally.llm.tokens import TOKENIZER_DIR_ENV_VAR, ByteBpe, count_tokens
from tritally.sinks.folder import Folder

END = 50256
FRAGMENTS = [
    *"ab  ''stremvld1²\n\t\r!.é中😀 \u0085 \x1c\x00",
    "'ll",
    "aaaa",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> ByteBpe:
    return ByteBpe.load(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_ids():
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], TOKENIZER_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@settings(max_examples=300)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_token_ids_match_reference_tokenizer(tokenizer, library_ids, texts):
    tokens, offsets = tokenizer.encode(Texts.of(texts))
    assert [tokens[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(library_ids, texts)
    )


def test_token_counts_match_reference_on_edge_cases_and_long_words(
    spark, tokenizer, library_ids
):
    rows = [
        *make_edge_case_documents(),
        (1, "a" * 100_001),
        (2, " " * 50_000 + "x"),
        (3, "thequickbrownfox" * 3000),
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text, *_ in rows
    ]
    assert collect_sorted_rows(
        count_tokens(documents(spark, rows), tokenizer)
    ) == sort_rows(expected)


def test_encodes_million_letter_word_within_time_limit(tokenizer, library_ids):
    text = "".join(random.Random(0).choices(string.ascii_lowercase, k=1_000_000))
    start_time = time.process_time()
    tokens, _ = tokenizer.encode(Texts.of([text]))
    assert time.process_time() - start_time < 10 and tokens.tolist() == library_ids(
        text
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteBpe.load("word_bpe_49k.json")


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1025])
def test_feistel_permutation_is_bijective_for_any_size(size):
    assert sorted(feistel_permutation(np.arange(size), size, "key")) == list(
        range(size)
    )


def test_feistel_permutation_matches_scalar_cycle_walking():
    def cycle_walk(value: int) -> int:
        left, right = divmod(value, 16)
        for round_idx in range(6):
            keyed = (right + xxh3_64_intdigest("key", seed=round_idx)) % 2**64
            left, right = right, left ^ int(mix64(np.array([keyed], np.uint64))[0]) % 16
        return (
            16 * left + right
            if 16 * left + right < 70
            else cycle_walk(16 * left + right)
        )

    assert feistel_permutation(np.arange(70), 70, "key").tolist() == list(
        map(cycle_walk, range(70))
    )


def test_feistel_permutation_shuffles_by_key_and_supports_random_access():
    indexes = np.arange(5000)
    order_a, order_b = (
        feistel_permutation(indexes, 5000, key) for key in ("one", "other")
    )
    assert (
        np.abs(
            np.corrcoef([indexes, order_a, order_b, np.roll(order_a, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )
    assert (
        feistel_permutation(indexes[77:80], 5000, "one").tolist()
        == order_a[77:80].tolist()
    )
    assert feistel_permutation(np.array([10**15 - 1]), 10**15, "one")[0] < 10**15


def test_shards_round_trip_and_resume_from_any_slot(
    spark, tmp_path, tokenizer, library_ids
):
    rows = make_edge_case_documents(5000)
    output_dir = str(tmp_path / "token shards")
    docs = documents(spark, rows).coalesce(3)
    index_df = write_token_shards(
        docs,
        tokenizer,
        END,
        output_dir,
        "key",
        sequence_length=32,
        sequences_per_shard=50,
    )
    index = index_df.toPandas().sort_values("slot")
    sequences = list(read_sequences(output_dir))

    assert index.slot.tolist() == list(range(len(sequences))) != index.sequence.tolist()
    assert index.crc32.tolist() == [zlib.crc32(sequence) for sequence in sequences]
    assert index.byte_offset.tolist() == [slot % 50 * 64 for slot in index.slot]
    file_sizes = [
        file.stat().st_size
        for file in sorted((tmp_path / "token shards").glob("*.bin"))
    ]
    assert set(file_sizes[:-1]) == {50 * 64} and sum(file_sizes) == 64 * len(sequences)

    unshuffled = index.sort_values("sequence")
    stream = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in unshuffled.itertuples()]
    )
    assert stream.tolist() == [
        token for _, text, *_ in rows for token in [*library_ids(text), END]
    ]
    assert (index.n_tokens < 32).sum() <= 3
    assert set(collect_sorted_rows(index_df.selectExpr("explode(doc_ids)"))) == {
        row[:1] for row in rows
    }
    for slot in (49, 50, 123, len(sequences), len(sequences) + 7):
        assert list(map(bytes, read_sequences(output_dir, slot))) == list(
            map(bytes, sequences[slot:])
        )

    write_token_shards(
        docs, tokenizer, END, (tmp_path / "again").as_uri(), "key", 32, 50
    )
    assert list(map(bytes, read_sequences((tmp_path / "again").as_uri()))) == list(
        map(bytes, sequences)
    )
    with pytest.raises(FileExistsError):
        write_token_shards(docs, tokenizer, END, output_dir, "key")


def test_shard_write_fails_on_unsupported_or_executor_local_file_system(
    spark, tmp_path, tokenizer, monkeypatch
):
    docs = documents(spark, [(1, "some words")])
    # Configure a fake default file system that only Hadoop can open.
    viewfs_conf = {
        "fs.defaultFS": "viewfs://shared/",
        "fs.viewfs.mounttable.shared.link./data": tmp_path.as_uri(),
    }
    with session_settings(spark, viewfs_conf), pytest.raises(
        ValueError, match="viewfs://shared/data/shards"
    ):
        write_token_shards(docs, tokenizer, END, "/data/shards", "key")

    monkeypatch.setattr(
        Folder, "uri", lambda folder: (tmp_path / "an executor's own disk").as_uri()
    )
    with pytest.raises(RuntimeError, match="1 shards are missing"):
        write_token_shards(docs, tokenizer, END, str(tmp_path / "shards"), "key")
    assert not list(tmp_path.glob("*/manifest.json"))
