"""Toxicity scoring with weak supervision.

1. Lexicons mined from the labelled documents are combined with the hand-written lexicons and patterns.
2. These voters (labelling functions) vote on every distinct text. A generative label model estimates their accuracies
   and correlations, and assigns each text a posterior probability of being toxic. Known labels take precedence.
3. A logistic regression on term and pattern features is fitted to those probabilities. It generalises to terms that
   co-occur with the voters' terms, and produces the final scores from the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.functions.columns import ColumnOrName, as_column
from tritally.llm.arrays import from_list_array, offsets_to_row_indices, to_list_array
from tritally.llm.corpus import select_with_digest, with_texts
from tritally.llm.label_model import LabelModel, fit_label_model
from tritally.llm.terms import TermOccurrences, select_discriminative_terms
from tritally.llm.text import chunk_batches
from tritally.llm.toxicity_voters import Voters, mine_lexicons
from tritally.operators.relations import join_skewed_groups, split_by_keys
from tritally.session import materialize, ship_library

_MIN_FEATURE_TOXIC_FRACTION = 0.6
_MIN_FEATURE_STRENGTH = 7.0
# Sample weight of a pseudo-labelled text, relative to a text with a known label.
_PSEUDO_LABEL_WEIGHT = 0.2
_L2_PENALTY = 0.5
_GRADIENT_STEPS = 500
_GRADIENT_DECAY = 0.98


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. The classifier uses at most `sample_size` distinct texts, up to half reserved for known labels.

    `sample_size` also caps the number of toxic documents used for lexicon mining. There is no separate limit on the
    number of terms. Term counts, votes and the label model use all rows.
    """

    sample_size: int = 30_000


@dataclass(frozen=True)
class Features:
    """The classifier's binary features: which selected terms a text contains and which patterns it matches."""

    terms: pd.Index
    voters: Voters

    def __len__(self) -> int:
        return len(self.terms) + len(self.voters.patterns)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's active feature indices as a ragged array."""
        rows, columns, _ = TermOccurrences.of(texts, self.terms)
        for column, matches in enumerate(
            self.voters.match(texts).values(), len(self.terms)
        ):
            rows = np.append(rows, np.flatnonzero(matches))
            columns = np.append(columns, np.full(matches.sum(), column))
        order = np.argsort(rows, kind="stable")
        return columns[order], np.searchsorted(rows[order], np.arange(len(texts) + 1))


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier and the label model that generated its pseudo-labels."""

    features: Features
    weights: np.ndarray
    intercept: float
    label_model: LabelModel

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is toxic, without truncation. Null or empty texts get the lowest score."""

        def score_batch(texts: pa.Array) -> pa.Array:
            scores = [np.empty(0)]
            for chunk in chunk_batches([pa.record_batch({"text": texts})]):
                columns, offsets = self.features.of(chunk["text"])
                scores.append(
                    np.bincount(
                        offsets_to_row_indices(offsets),
                        self.weights[columns],
                        chunk.num_rows,
                    )
                )
            return pa.array(_sigmoid(self.intercept + np.concatenate(scores)))

        return F.arrow_udf(score_batch, "double")(_to_valid_utf8(text))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    voters: Voters | None = None,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a toxicity model on `docs`. `labels` provides `doc_id` and `toxic` (0 or 1) for a subset of them.

    Labels with a null id or value are ignored. Conflicting labels for an id or text resolve to toxic. Null texts are
    treated as empty, and texts are deduplicated for the label model and the classifier. Other columns are ignored.
    With no labels, the hand-written `voters` are the only supervision. With no documents, every score is low.
    """
    ship_library(docs.sparkSession)
    corpus_df = select_with_digest(docs)
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "boolean(toxic) AS known"
    ).dropna()
    id_counts = corpus_df.groupBy("doc_id").agg(F.count("*").alias("members"))
    known_labels = materialize(
        valid_labels.groupBy("doc_id")
        .agg(F.max("known").alias("known"))
        .join(id_counts, "doc_id")
    )

    voters = voters or Voters.by_hand()
    toxic_sample = materialize(
        known_labels.where("known")
        .orderBy(F.xxhash64("doc_id"))
        .limit(settings.sample_size)
    )
    mined_lexicons = mine_lexicons(
        _build_labelled_examples(corpus_df, known_labels),
        materialize(_build_labelled_examples(corpus_df, toxic_sample)),
    )
    voters = Voters({**voters.lexicons, **mined_lexicons}, voters.patterns)

    votes = join_skewed_groups(
        _apply_voters(corpus_df, voters),
        known_labels,
        "doc_id",
        F.col("digest"),
        "left",
    )
    votes = materialize(
        votes.groupBy("digest").agg(
            *(F.max(name).alias(name) for name in ["known", *voters.names])
        )
    )
    label_model = fit_label_model(votes, voters.names, known="known", correlated=True)

    label = F.coalesce(F.col("known").cast("double"), label_model.probability()).alias(
        "label"
    )
    weight = (
        F.when(F.isnull("known"), _PSEUDO_LABEL_WEIGHT).otherwise(1.0).alias("weight")
    )
    sampled_labels = materialize(
        sample_training_rows(votes, settings.sample_size).select(
            "digest", label, weight
        )
    )
    training_df = materialize(
        with_texts(sampled_labels, docs).withColumn("text", _to_valid_utf8("text"))
    )
    term_strengths = select_discriminative_terms(
        training_df, _MIN_FEATURE_TOXIC_FRACTION, _MIN_FEATURE_STRENGTH
    )
    features = Features(voters.terms.union(term_strengths.index), voters)
    return ToxicityModel(features, *_fit_classifier(training_df, features), label_model)


def sample_training_rows(votes: DataFrame, size: int) -> DataFrame:
    """Sample at most `size` rows, reserving up to half for texts with a `known` label, however rare they are.

    Taking the smallest digests gives a uniform sample that is deterministic across runs.
    """
    reserved_df = (
        votes.where("known IS NOT NULL").orderBy("digest").limit(-(-size // 2))
    )
    is_reserved = F.isnotnull("known") & (
        F.col("digest") <= F.lit(reserved_df.select(F.max("digest")).first()[0])
    )
    return votes.orderBy(is_reserved.desc(), "digest").limit(size)


def _to_valid_utf8(text: ColumnOrName) -> Column:
    return F.make_valid_utf8(as_column(text).cast("string"))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _build_labelled_examples(
    corpus_df: DataFrame, known_labels: DataFrame
) -> DataFrame:
    _, candidates = split_by_keys(corpus_df, known_labels, ["doc_id"])
    labelled_df = join_skewed_groups(candidates, known_labels, "doc_id", F.col("text"))
    return labelled_df.select(
        _to_valid_utf8("text").alias("text"),
        F.col("known").cast("double").alias("label"),
    )


def _apply_voters(corpus_df: DataFrame, voters: Voters) -> DataFrame:
    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "digest": chunk["digest"]}
                | voters.vote(chunk["text"])
            )

    schema = ", ".join(
        ["doc_id long", "digest binary", *(f"{name} boolean" for name in voters.names)]
    )
    return corpus_df.withColumn("text", _to_valid_utf8("text")).mapInArrow(
        compute_votes, schema
    )


def _fit_classifier(
    training_df: DataFrame, features: Features
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression on soft labels and return its weights and intercept.

    Uses adaptive gradient descent. Weights are constrained to be non-negative, so benign text cannot offset an
    insult. Texts with identical features are aggregated into one row before fitting.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield chunk.select(["label", "weight"]).append_column(
                "features", to_list_array(*features.of(chunk["text"]))
            )

    grouped = training_df.mapInArrow(
        extract_features, "label double, weight double, features array<long>"
    ).groupBy("features")
    aggregated = grouped.agg(
        F.expr("round(sum(weight), 6) AS texts"),
        F.expr("round(sum(weight * label), 6) AS toxic"),
    )
    aggregated = (
        aggregated.withColumn("order", F.xxhash64("features"))
        .toArrow()
        .sort_by("order")
    )
    columns, offsets = from_list_array(aggregated["features"].combine_chunks())
    columns = columns.to_numpy()
    rows = offsets_to_row_indices(offsets)
    total_weights = aggregated["texts"].to_numpy()
    toxic_weights = aggregated["toxic"].to_numpy()

    # The intercept is the last parameter. A featureless non-toxic pseudo-observation keeps it defined for empty input.
    params = np.zeros(len(features) + 1)
    squared_gradients = np.ones(len(features) + 1)
    for _ in range(_GRADIENT_STEPS):
        errors = (
            total_weights
            * _sigmoid(
                params[-1] + np.bincount(rows, params[columns], len(total_weights))
            )
            - toxic_weights
        )
        gradients = (
            np.bincount(columns, errors[rows], len(features))
            + _L2_PENALTY * params[:-1]
        )
        gradients = np.append(gradients, errors.sum() + _sigmoid(params[-1]))
        squared_gradients = _GRADIENT_DECAY * squared_gradients + gradients**2
        params -= gradients / np.sqrt(squared_gradients + 1)
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])
