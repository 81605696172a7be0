"""Toxicity scoring with weak supervision.

1. Mine lexicons for the corpus's languages from a bounded sample of labelled documents.
2. Apply labeling functions (mined lexicons, fixed lexicons and patterns) to every document.
3. Fit a label model on vote pattern counts to estimate the accuracies and dependencies of the
   labeling functions, giving every unlabelled document a posterior label.
4. Fit a logistic regression on real-valued features to the posterior labels of all documents.

No text is shuffled: the sampled labels are broadcast, and later steps read a narrow table of votes
and features. Only pattern counts and fixed-size aggregates are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.arrays import list_parts
from quarterbook.llm.columns import (
    apply_in_chunks,
    map_chunks,
    sum_batches,
    sanitize_text,
)
from quarterbook.llm.label_model import LabelModel, fit_label_model, logistic
from quarterbook.llm.lexicon_mining import mine_terms
from quarterbook.llm.toxicity_voters import LabelingFunctions
from quarterbook.operators.execution import materialize

MAX_LABELS = 50_000
TOXICITY_THRESHOLD = 0.5

# Initial classifier weights. L2 regularization shrinks towards them when there is little data.
_PRIOR_WEIGHTS = {"bias": -5.0, "density": 4.0, "repeats": 4.0}
_L2_PENALTY = 0.5
_MAX_STEPS, _SMALL_GAIN = 25, 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Labeling functions, the fitted label model and the classifier's feature weights."""

    voters: LabelingFunctions
    label_model: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(logistic(self.voters.read(texts)[1] @ self.weights).round(6))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> ToxicityModel:
    """Fit a model on the ``text`` of all ``docs`` and at most ``max_labels`` of the ``labels``.

    ``labels`` has ``doc_id`` and ``toxic`` columns and is sampled by doc_id hash. Labels with a
    null id, a value other than 0 or 1, or a conflicting label for the same id are ignored. With no
    labels, only the fixed labeling functions are used; with no documents, the model keeps the
    prior weights.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    docs_with_labels = texts.join(
        F.broadcast(_sample_labels(labels, max_labels)), "doc_id", "left"
    )
    labeling_fns = LabelingFunctions(
        mine_terms(docs_with_labels.filter(F.col("toxic").isNotNull()))
    )

    vote_counts = _count_vote_patterns(docs_with_labels, labeling_fns)
    patterns = (
        vote_counts.groupBy("toxic", "pattern")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    patterns = patterns.sort_by([("pattern", "ascending"), ("toxic", "ascending")])
    label_model = fit_label_model(
        *_unpack_votes(patterns, len(labeling_fns.sides)), labeling_fns.sides
    )
    prior = np.array(
        [_PRIOR_WEIGHTS.get(name, 0.0) for name in labeling_fns.feature_names]
    )
    return ToxicityModel(
        labeling_fns, label_model, _fit_classifier(vote_counts, label_model, prior)
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score in [0, 1] based only on ``text``. Null text is treated as empty."""
    return docs.withColumn(
        "toxicity", apply_in_chunks(model.scores, sanitize_text(), "double")
    )


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep rows that score below ``TOXICITY_THRESHOLD`` and drop the ``toxicity`` column."""
    return (
        with_toxicity(docs, model)
        .filter(F.col("toxicity") < TOXICITY_THRESHOLD)
        .drop("toxicity")
    )


def _sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    sample = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("toxic").alias("toxic"))
        .filter(F.col("toxic").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
        .select("doc_id", F.col("toxic").cast("int"))
    )
    return materialize(sample, "labels")


def _count_vote_patterns(
    docs_with_labels: DataFrame, labeling_fns: LabelingFunctions
) -> DataFrame:
    """Count documents by known label, vote bitmask (``pattern``) and features."""

    def featurize_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        votes, features = labeling_fns.read(chunk["text"])
        patterns = votes @ 2 ** np.arange(votes.shape[1])
        feature_lists = list_parts(
            features.ravel(), np.arange(len(chunk) + 1) * features.shape[1]
        )
        # Texts with no toxic votes default to 0, so the label model can identify the clean class.
        has_toxic_vote = votes @ labeling_fns.sides > 0
        toxic = pc.coalesce(
            chunk["toxic"], pa.array(np.zeros(len(chunk), "i4"), mask=has_toxic_vote)
        )
        return pa.record_batch(
            {"toxic": toxic, "pattern": patterns, "features": feature_lists}
        )

    featurized = map_chunks(
        docs_with_labels,
        featurize_chunk,
        "toxic int, pattern bigint, features array<float>",
    )
    # Most documents have no matches, so they aggregate into a single row.
    return materialize(featurized.groupBy(*featurized.columns).count(), "votes")


def _unpack_votes(
    rows: pa.Table | pa.RecordBatch, n_labeling_fns: int
) -> tuple[np.ndarray, ...]:
    """Return the vote matrix, counts and labels, with NaN for missing labels."""
    votes = np.asarray(rows["pattern"])[:, None] >> np.arange(n_labeling_fns) & 1
    return votes, np.asarray(rows["count"]), np.asarray(rows["toxic"].cast("double"))


def _fit_classifier(
    vote_counts: DataFrame, label_model: LabelModel, prior: np.ndarray
) -> np.ndarray:
    """Minimize L2-regularized cross-entropy by Newton's method, halving steps that overshoot."""
    n_features = len(prior)

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def evaluate_batch(batch: pa.RecordBatch) -> np.ndarray:
            votes, counts, labels = _unpack_votes(batch, len(label_model.sides))
            targets = np.where(np.isnan(labels), label_model.posterior(votes), labels)
            features = (
                batch["features"]
                .flatten()
                .to_numpy()
                .reshape(-1, n_features)
                .astype(np.float64)
            )
            logits = features @ weights
            probs = logistic(logits)
            loss = counts @ (np.logaddexp(0, logits) - targets * logits)
            gradient = features.T @ (counts * (probs - targets))
            hessian = (features.T * counts * probs * (1 - probs)) @ features
            return np.vstack((np.full(n_features, loss), gradient, hessian))

        sums = sum_batches(vote_counts, evaluate_batch, (n_features + 2, n_features))
        delta = weights - prior
        loss = sums[0, 0] + _L2_PENALTY * (delta @ delta) / 2
        return (
            loss,
            sums[1] + _L2_PENALTY * delta,
            sums[2:] + _L2_PENALTY * np.eye(n_features),
        )

    best_weights = prior
    best_loss = np.inf
    step = np.zeros(n_features)
    for _ in range(_MAX_STEPS):
        loss, gradient, hessian = evaluate_objective(best_weights - step)
        if loss > best_loss:
            step = step / 2
            continue
        best_weights = best_weights - step
        best_loss = loss
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < _SMALL_GAIN:
            break
    return best_weights
