"""Test the quality signals against brute force and the label model against ground truth."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_documents, generate_text, words
from tritally.llm.label_model import fit_label_model
from tritally.llm.quality import score_quality, compute_text_signals


def reference_base_signals(text: str | None) -> tuple[int, ...]:
    text_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [
        tuple(text_words[start : start + 8]) for start in range(len(text_words) - 7)
    ]
    window_counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(text_words),
        sum(map(len, text_words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_base_signals_match_brute_force(spark):
    ngram = "a b c d e f g h"
    texts = [
        "x " * 8,
        "x " * 9,
        f"{ngram} i {ngram}",
        ngram,
        ngram,
        "a\n \na\n \na \na\r\na",
        "<#é> &|",
    ]
    rows = [*make_edge_case_documents(), *enumerate(texts)]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = sort_rows(
        (doc_id, *reference_base_signals(text)) for doc_id, text, *_ in rows
    )
    assert (
        collect_sorted_rows(
            compute_text_signals(documents(spark, rows).coalesce(1)), *columns
        )
        == expected
    )


def test_scoring_tolerates_one_false_positive_rule_but_rejects_junk(spark):
    clean_texts = [generate_text(seed, 150) for seed in range(80)] + [
        generate_text("no full stops", 150).replace(".", "")
    ]
    word_lists = [words(generate_text(f"junk {seed}", 150)) for seed in range(5)]
    junk_texts = [
        text
        for tokens in word_lists
        for text in ("### ".join(tokens), " | ".join(tokens), " ".join(tokens[:3] * 50))
    ]
    scores_df, model = score_quality(
        documents(spark, enumerate([*clean_texts, *junk_texts, "", None]))
    )

    assert [
        quality >= 0.5
        for _, quality in collect_sorted_rows(scores_df, "doc_id", "quality")
    ] == [True] * 81 + [False] * 17
    assert collect_sorted_rows(scores_df.where("doc_id = 80"), "unfinished_lines") == [
        (True,)
    ]
    assert model.share == pytest.approx(17 / 98, abs=0.01)


def generate_noisy_votes(
    accuracies: dict[str, float],
) -> tuple[np.ndarray, pd.DataFrame]:
    rng = np.random.default_rng(0)
    labels = rng.random(20_000) < 0.25
    return labels, pd.DataFrame(
        {
            name: labels == (rng.random(len(labels)) < accuracy)
            for name, accuracy in accuracies.items()
        }
    )


def test_recovers_accuracies_without_labels_despite_abstentions(spark):
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.75, "d": 0.6}
    _, votes = generate_noisy_votes(accuracies)
    votes["b"] = votes["b"].astype("boolean").mask(votes.index % 3 == 0)
    model = fit_label_model(spark.createDataFrame(pa.table(votes)), list(accuracies))
    assert model.accuracies == pytest.approx(
        accuracies, abs=0.02
    ) and model.share == pytest.approx(0.25, abs=0.02)


def test_correlated_voters_are_not_double_counted(spark):
    labels, votes = generate_noisy_votes({"a": 0.9, "b": 0.9, "c": 0.9, "poor": 0.6})
    votes = votes.assign(echo=votes.poor, again=votes.poor, more=votes.poor)
    known_labels = pd.Series(labels, dtype="boolean").where(votes.index < 300)
    votes_df = spark.createDataFrame(pa.table(votes.assign(known=known_labels)))

    def compute_accuracy(model) -> float:
        return np.mean((model.probability_of(votes.to_numpy(int)) >= 0.5) == labels)

    correlated_model = fit_label_model(
        votes_df, list(votes), known="known", correlated=True
    )
    assert {name for pair in correlated_model.correlated_pairs for name in pair} == {
        "poor",
        "echo",
        "again",
        "more",
    }
    assert (
        compute_accuracy(correlated_model) > 0.96
        and compute_accuracy(fit_label_model(votes_df, list(votes))) < 0.7
    )
    spark_rows = collect_sorted_rows(
        votes_df.limit(50).select(*votes, correlated_model.probability())
    )
    assert [row[-1] for row in spark_rows] == pytest.approx(
        correlated_model.probability_of(np.array(spark_rows)[:, :-1].astype(int))
    )


def test_fit_matches_reference_em_and_warns_when_not_converged(spark):
    _, votes = generate_noisy_votes({"a": 0.95, "b": 0.85, "c": 0.75})
    votes_df = spark.createDataFrame(pa.table(votes))
    flags = votes.to_numpy()
    posterior = flags.mean(axis=1)
    for _ in range(200):
        weights = np.stack([1 - posterior, posterior])
        # The prior adds pseudocounts equivalent to two documents.
        class_counts = weights.sum(axis=1, keepdims=True)
        rates = (weights @ flags + [[0.04], [0.8]]) / (class_counts + 2)
        joint = (class_counts + [[1.7], [0.3]]) * np.where(
            flags, rates[:, None], 1 - rates[:, None]
        ).prod(axis=2)
        posterior = joint[1] / joint.sum(axis=0)
    model = fit_label_model(votes_df, list(votes))
    assert model.converged and model.probability_of(flags.astype(int)) == pytest.approx(
        posterior, abs=1e-4
    )
    with pytest.warns(RuntimeWarning, match="after 2 rounds"):
        assert not fit_label_model(votes_df, list(votes), most_rounds=2).converged
