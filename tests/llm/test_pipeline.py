"""Test the pipeline stages on a corpus with injected defects. All text, including the toxic content, is synthetic."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    words,
    write_corpus,
)
from tritally.llm.queries import END_OF_TEXT, TOKENIZER_FILE
from tritally.llm.text import Texts
from tritally.llm.tokens import ByteBpe
from tritally.session import materialize

PASSAGE = generate_text("passage", 55)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 80) for doc_id in range(60)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 80)} pathetic idiot" for doc_id in range(100, 112)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: CLEAN_DOCS[1] + " with a tail"}
SHARED_PASSAGE_DOCS = {
    300: f"{generate_text(300, 90)}\n{PASSAGE}",
    301: f"{PASSAGE} {generate_text(301, 90)}",
    302: PASSAGE,
}
SYNTHETIC_ROWS = [
    (n, text, "en", f"source{n % 3}", len(text))
    for n, text in (
        CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS
    ).items()
]
ROWS = SYNTHETIC_ROWS + make_edge_case_documents(30_000)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, DataFrame]:
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id in [*CLEAN_DOCS, *TOXIC_DOCS][:-3]
    ]
    data_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=ROWS, labels=labels
    )
    stage_outputs = {"input": (docs := documents(spark, ROWS))}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_outputs[name] = docs = materialize(stage(spark, docs, data_dir))
    return stage_outputs


def get_dropped_ids(
    results: dict[str, DataFrame], before: str, after: str
) -> list[int]:
    id_counts = {
        name: Counter(
            doc_id for (doc_id,) in collect_sorted_rows(results[name], "doc_id")
        )
        for name in (before, after)
    }
    return sorted((id_counts[before] - id_counts[after]).elements())


def test_all_stages_except_last_return_document_schema(results):
    for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]:
        assert results[name].dtypes == results["input"].dtypes[:5]


def test_each_filter_drops_only_its_target_documents(results):
    assert get_dropped_ids(results, "input", "toxicity") == list(TOXIC_DOCS)
    assert get_dropped_ids(results, "toxicity", "near_duplicates") == [
        -5,
        *DUPLICATE_DOCS,
    ]
    assert get_dropped_ids(results, "near_duplicates", "repeated_passages") == [302]


def test_removes_only_the_shared_passage(results):
    changed_df = results["repeated_passages"].exceptAll(results["near_duplicates"])
    expected = {300: generate_text(300, 90) + "\n", 301: generate_text(301, 90)}
    assert collect_sorted_rows(changed_df, "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in expected.items()
    ]


def test_source_mix_reaches_target_size_and_is_fully_packed(results):
    before, after = (
        collect_sorted_rows(results[name], "doc_id", "text")
        for name in ("repeated_passages", "source_mix")
    )
    word_counts = [
        sum(len(words(text)) for _, text in rows) for rows in (before, after)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=3)
    assert collect_sorted_rows(
        results["packing"].where("first_token = 0"), "doc_id"
    ) == [(doc_id,) for doc_id, _ in after]


def test_packing_preserves_tokens_and_puts_copies_in_separate_bins(results):
    tokenizer = ByteBpe.load(TOKENIZER_FILE)
    expected = []
    for doc_id, text in collect_sorted_rows(results["source_mix"], "doc_id", "text"):
        token_ids = [
            *tokenizer.encode(Texts.of([text]))[0].tolist(),
            tokenizer.special_ids[END_OF_TEXT],
        ]
        expected += [
            (doc_id, start, token_ids[start : start + 8192])
            for start in range(0, len(token_ids), 8192)
        ]
    chunks = collect_sorted_rows(
        results["packing"], "bin_id", "bin_offset", "doc_id", "first_token", "tokens"
    )
    assert sort_rows(
        (*chunk[2:4], np.frombuffer(chunk[4], "<u2").tolist()) for chunk in chunks
    ) == sort_rows(expected)

    tokens_per_bin = Counter()
    for bin_id, offset, *_, tokens in chunks:
        assert offset == tokens_per_bin[bin_id]
        tokens_per_bin[bin_id] += len(tokens) // 2
    assert (
        len({(chunk[0], *chunk[2:]) for chunk in chunks})
        == len(chunks)
        > len({chunk[2:] for chunk in chunks})
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
