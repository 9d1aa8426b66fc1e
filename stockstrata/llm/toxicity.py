"""Toxicity scoring with weak supervision (Ratner et al., "Data Programming", 2016).

1. Extend the voters (labeling functions) with lexicons learned from any labels, to cover unlisted languages and slang.
2. Apply every voter to every document and fit a generative label model of their accuracies and correlations.
3. Use its posteriors to select predictive terms and train a logistic regression, the only model used for scoring.

Text is never shuffled, and each step scans the corpus once. Steps 1 and 3 each use a materialized sample of at most
``sample_size`` documents.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
)

from stockstrata.llm.arrays import (
    RaggedArray,
    iter_blocks,
    to_ragged_array,
    mix64,
    lengths_to_offsets,
    is_run_start,
    parent_indices,
    matrix_to_list_array,
)
from stockstrata.llm.corpus import (
    sample_by_hash,
    stored,
    materialize_with_metrics,
    select_texts,
)
from stockstrata.llm.hyperminhash import shingle_sets
from stockstrata.llm.label_model import LabelModel, logit, sigmoid
from stockstrata.llm.voters import LEXICONS, PATTERNS, Panel, Terms

SAMPLE_SIZE = 50_000

# Maximum vocabulary size of a learned lexicon or the classifier.
MAX_TERMS = 5_000

# Counts per vote combination are collected to the driver; this caps them at a few million rows in the worst case.
MAX_VOTERS = 20

_MIN_PRECISION = 0.6
_MAX_WORD_FORMS = 4
_NEAR_DUPLICATE_HASHES = 8
_L2_PENALTY = 0.1
_TRAINING_STEPS = 400

# Features pooled over all terms, as (minimum count, minimum fraction) of matching words. The first is the intercept.
_POOLED_FEATURES = ((0, 0.0), (1, 0.0), (1, 0.01), (1, 0.02), (2, 0.0), (2, 0.005))


@dataclass(frozen=True)
class Features:
    """Binary classifier features: the pooled features, then one per base voter, then one per term."""

    panel: Panel
    vocabulary: np.ndarray

    @property
    def votes(self) -> list[int]:
        """Indices of the vote features."""
        return list(
            range(len(_POOLED_FEATURES), len(_POOLED_FEATURES) + len(self.panel.names))
        )

    def weights_implied_by(self, label_model: LabelModel) -> np.ndarray:
        """Return the prior weights: voters are weighted by their precision, and term weights are zero."""
        intercept = logit(label_model.prevalence)
        voter_weights = (
            logit(label_model.precisions[: len(self.panel.names)]) - intercept
        )
        return np.concatenate(
            [
                [intercept],
                np.zeros(len(_POOLED_FEATURES) - 1),
                voter_weights,
                np.zeros(len(self.vocabulary)),
            ]
        )

    def of(self, texts: pa.Array) -> RaggedArray:
        """Return the active feature indices for each text."""
        terms = Terms.of(texts)
        matched = terms.among(self.vocabulary)
        dense_features = np.column_stack(
            [
                *(matched.reach(*thresholds) for thresholds in _POOLED_FEATURES),
                self.panel.votes(texts, terms),
            ]
        )
        term_hashes, text_idx, _ = matched.per_text()
        term_features = text_idx, dense_features.shape[1] + np.searchsorted(
            self.vocabulary, term_hashes
        )
        row_idx, feature_idx = np.concatenate(
            [np.nonzero(dense_features), term_features], axis=1
        )
        return RaggedArray(
            feature_idx[np.argsort(row_idx, kind="stable")],
            lengths_to_offsets(np.bincount(row_idx)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear text classifier, with the label model used to train it and that model's voter names."""

    features: Features
    weights: np.ndarray
    label_model: LabelModel
    voter_names: list[str]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` per document, scored from 0 to 1 on text alone. Null text is treated as empty."""
        return select_texts(docs).mapInArrow(
            partial(_score_batches, self.features, self.weights),
            "doc_id bigint, score double",
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_size: int = SAMPLE_SIZE,
) -> ToxicityModel:
    """Train a toxicity model on ``docs (doc_id, text)``, with optional ``labels (doc_id, toxic)`` for a subset.

    Null labels and labels with no matching document are ignored; conflicting labels resolve to toxic. With no
    votes or labels, every text scores near 0.
    """
    texts = select_texts(docs)
    if labels is None:
        labels = docs.sparkSession.range(0).selectExpr("id AS doc_id", "0 AS toxic")
    labels = stored(
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).cast("double").alias("toxic"))
        .join(texts, "doc_id", "left_semi")
    )
    base_panel = Panel.of(lexicons, patterns)
    panel = base_panel.with_learned(
        _select_predictive_terms(
            _build_examples(texts, sample_by_hash(labels, sample_size))
        )
    )
    if len(panel.names) > MAX_VOTERS:
        raise ValueError(
            f"{len(panel.names)} voters are more than {MAX_VOTERS}; merge some lexicons or patterns"
        )

    votes = texts.mapInArrow(
        partial(_apply_voters, panel), "doc_id bigint, votes bigint"
    )
    votes_with_labels = stored(votes.join(labels, "doc_id", "left"))
    vote_counts = votes_with_labels.groupBy("votes", "toxic").count().toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("toxic", "ascending")])
    label_model = LabelModel.fit(
        _unpacked(vote_counts["votes"], panel),
        vote_counts["toxic"].to_numpy(),
        vote_counts["count"].to_numpy(),
    )

    def fill_missing_labels(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posterior = pa.array(
                label_model.posterior(_unpacked(batch["votes"], panel))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "toxic": batch["toxic"].fill_null(posterior),
                }
            )

    soft_labels = sample_by_hash(votes_with_labels, sample_size).mapInArrow(
        fill_missing_labels, "doc_id bigint, toxic double"
    )
    examples = _build_examples(texts, soft_labels)
    features = Features(base_panel, _select_predictive_terms(examples))
    return ToxicityModel(
        features,
        _fit_classifier(examples, features, label_model),
        label_model,
        panel.names,
    )


def _score_batches(
    features: Features, weights: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "score": _predict(features.of(block["text"]), weights),
            }
        )


def _apply_voters(
    panel: Panel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        votes = panel.votes(block["text"], Terms.of(block["text"]))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "votes": votes @ (1 << np.arange(votes.shape[1])),
            }
        )


def _unpacked(votes: pa.Array, panel: Panel) -> np.ndarray:
    return votes.to_numpy()[:, None] >> np.arange(len(panel.names)) & 1 == 1


def _build_examples(texts: DataFrame, sample: DataFrame) -> DataFrame:
    """Build ``(doc_id, text, toxic, weight)`` training examples from a bounded ``sample (doc_id, toxic)``.

    Exact and near-duplicates share a total weight of about 1; otherwise every word in a heavily duplicated text would
    look predictive. The duplicate count is estimated as the median MinHash bucket size over several hash functions.
    """

    def compute_minhashes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            shingles = shingle_sets(block["text"], 3)
            minhashes = np.full(
                (_NEAR_DUPLICATE_HASHES, len(block)), np.iinfo(np.uint64).max, np.uint64
            )
            for seed in range(_NEAR_DUPLICATE_HASHES):
                np.minimum.at(
                    minhashes[seed],
                    parent_indices(shingles.lengths),
                    mix64(shingles.values + seed),
                )
            yield block.drop_columns("text").append_column(
                "least", matrix_to_list_array(minhashes.T)
            )

    sampled = stored(texts.join(broadcast(sample), "doc_id"))
    signatures = stored(
        sampled.drop("toxic").mapInArrow(
            compute_minhashes, "doc_id bigint, least array<bigint>"
        )
    )
    doc_buckets = signatures.selectExpr(
        "doc_id", "posexplode(least) AS (seed, shingle)"
    )
    shared_buckets = doc_buckets.groupBy("seed", "shingle").count().filter("count > 1")
    doc_weights = (
        doc_buckets.join(broadcast(shared_buckets), ["seed", "shingle"], "left")
        .groupBy("doc_id")
        .agg(expr("1 / median(coalesce(count, 1)) AS weight"))
    )
    return sampled.join(broadcast(stored(doc_weights)), "doc_id")


def _select_predictive_terms(examples: DataFrame) -> np.ndarray:
    """Return the sorted hashes of terms significantly associated with toxicity, correcting for multiple testing.

    A document contributes to a stem once per distinct word form, capped at ``_MAX_WORD_FORMS``.
    """

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, 2**22):
            term_hashes, text_idx, form_counts = Terms.of(block["text"]).per_text()
            toxic, weight = (
                block[name].to_numpy()[text_idx] for name in ("toxic", "weight")
            )
            weighted_counts, term_starts = weight * np.minimum(
                form_counts, _MAX_WORD_FORMS
            ), np.flatnonzero(is_run_start(term_hashes))
            sums = {
                "toxic": weighted_counts * toxic,
                "weight": weighted_counts,
                "toxic_documents": weight * toxic,
            }
            sums = {
                name: np.add.reduceat(values, term_starts)
                for name, values in sums.items()
            }
            yield pa.record_batch({"term": term_hashes[term_starts], **sums})

    toxic_weight, total_weight = examples.selectExpr(
        "coalesce(sum(toxic * weight), 0)", "coalesce(sum(weight), 0)"
    ).first()
    base_rate = (toxic_weight + 0.5) / (total_weight + 1)
    term_stats, metrics = materialize_with_metrics(
        examples.mapInArrow(
            count_terms,
            "term bigint, toxic double, weight double, toxic_documents double",
        )
        .groupBy("term")
        .agg(
            expr("round(sum(toxic) / sum(weight), 6) AS share"),
            expr("round(sum(weight), 6) AS weight"),
            expr("round(sum(toxic_documents), 6) > 2 AS is_spread"),
        )
        .filter("weight >= 3"),
        terms=count("*"),
    )
    # Log-likelihood ratio against the base rate. Under the null hypothesis, at most one term in exp(x) exceeds x.
    llr_expr = f"weight * (share * ln(share / {base_rate}D) + coalesce((1 - share) * ln((1 - share) / {1 - base_rate}D), 0))"
    predictive_terms = (
        term_stats.filter("is_spread")
        .withColumn("surprise", expr(llr_expr))
        .filter(col("share") >= max(_MIN_PRECISION, base_rate))
        .filter(col("surprise") >= math.log(metrics["terms"] + 1) + 1)
        .orderBy(desc("surprise"), "term")
        .limit(MAX_TERMS)
    )
    return np.sort(predictive_terms.toArrow()["term"].to_numpy())


def _fit_classifier(
    examples: DataFrame, features: Features, label_model: LabelModel
) -> np.ndarray:
    """Fit ridge logistic regression on soft labels with AdaGrad, after aggregating examples with identical features.

    Each example is also included without its vote features, so the classifier does not just replicate the voters.
    """

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            yield block.select(["toxic", "weight"]).append_column(
                "features", features.of(block["text"]).to_arrow()
            )

    aggregated = (
        examples.mapInArrow(
            featurize, "toxic double, weight double, features array<bigint>"
        )
        .withColumn(
            "features",
            explode(array("features", array_except("features", lit(features.votes)))),
        )
        .groupBy("features")
        .agg(expr("sum(toxic * weight) AS toxic"), F.sum("weight").alias("weight"))
        .toArrow()
    )
    feature_rows = to_ragged_array(aggregated["features"])
    toxic_weight = aggregated["toxic"].to_numpy()
    total_weight = aggregated["weight"].to_numpy()
    prior = features.weights_implied_by(label_model)
    weights = prior.copy()
    squared_grad_sum = np.ones(len(prior))
    for _ in range(_TRAINING_STEPS):
        error = np.repeat(
            total_weight * _predict(feature_rows, weights) - toxic_weight,
            feature_rows.lengths,
        )
        gradient = np.bincount(feature_rows.values, error, len(prior)) + _L2_PENALTY * (
            weights - prior
        )
        squared_grad_sum += gradient**2
        weights -= gradient / np.sqrt(squared_grad_sum)
    return weights.round(6)


def _predict(feature_rows: RaggedArray, weights: np.ndarray) -> np.ndarray:
    return sigmoid(
        np.add.reduceat(weights[feature_rows.values], feature_rows.offsets[:-1])
    )
