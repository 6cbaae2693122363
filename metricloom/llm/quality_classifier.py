"""A linear quality classifier over hashed features, trained only on weak labels.

The label model is estimated from the votes on all documents. Its posteriors are the soft labels for
a logistic regression, which is fitted on a bounded sample and then scores every document. The score
no longer depends on the labellers' thresholds, and can be applied to any other corpus.
"""

import zlib
from collections.abc import Sequence
from itertools import cycle
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.corpus import document_key, materialize, text_bytes
from metricloom.llm.weak_labels import (
    LABELLERS,
    WORD_SHAPE_TRANSLATION,
    LabelModel,
    Labeller,
    fit_label_model,
    votes,
)

NUM_FEATURES = 1 << 16
MAX_TRAINING_DOCUMENTS = 10_000
STEPS, FIRST_STEP_SIZE = 60_000, 1.0
MIN_SCORE = 0.5


class QualityModel(NamedTuple):
    """Weights for the hashed features, and the label model that produced the training labels."""

    weights: np.ndarray
    intercept: float
    label_model: LabelModel


def _extract_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash words, word shapes and doubled words into an L2-normalized (indices, values) vector."""
    words = text.split()
    repeat_tokens = [b"doubled word"] * sum(map(eq, words, words[1:]))
    tokens = [*words, *text.translate(WORD_SHAPE_TRANSLATION).split(), *repeat_tokens]
    hashes = np.fromiter(map(zlib.crc32, tokens), np.uint32, len(tokens))
    indices, counts = np.unique(hashes % NUM_FEATURES, return_counts=True)
    return indices.astype(np.int32), np.sqrt(
        counts / max(len(tokens), 1), dtype=np.float32
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_sgd(examples: pa.Table) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept with SGD, minimizing cross-entropy against the soft labels."""
    rows = [
        (indices.values.to_numpy(), values.values.to_numpy(), label.as_py())
        for indices, values, label in zip(
            *examples.select(["indices", "values", "good"]).columns
        )
    ]
    weights, intercept = np.zeros(NUM_FEATURES), 0.0
    for learning_rate, (indices, values, label) in zip(
        np.linspace(FIRST_STEP_SIZE, 0, STEPS), cycle(rows)
    ):
        step = learning_rate * (label - _sigmoid(intercept + weights[indices] @ values))
        weights[indices] += step * values
        intercept += step
    return weights, intercept


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_training_documents: int = MAX_TRAINING_DOCUMENTS,
) -> QualityModel:
    """Fit on a hash-based sample of up to ``max_training_documents`` rows with at least one vote.

    Only the features are collected to the driver, a few kilobytes per row. The fit is independent
    of row order, and duplicate rows count once. If there are no votes, any text with words scores
    0.5.
    """

    @F.arrow_udf("indices array<int>, values array<float>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        indices, values = zip(*[_extract_features(text.as_py()) for text in texts])
        return pa.StructArray.from_arrays([indices, values], ["indices", "values"])

    doc_votes = materialize(
        docs.select(document_key(), votes(labellers).alias("votes")), "votes"
    )
    label_model = fit_label_model(doc_votes, len(labellers))
    sample = (
        doc_votes.filter(F.exists("votes", lambda vote: vote != 0))
        .distinct()
        .withColumn("draw", F.xxhash64("key"))
        .orderBy("draw")
        .limit(max_training_documents)
        .select("key", "draw", label_model.posterior(F.col("votes")).alias("good"))
    )
    examples = (
        docs.select(document_key(), text_bytes().alias("text"))
        .join(F.broadcast(sample), "key")
        .distinct()
        .select("draw", "good", extract_features_udf("text").alias("features"))
        .select("draw", "good", "features.*")
    )
    return QualityModel(*_fit_sgd(examples.toArrow().sort_by("draw")), label_model)


def quality_score(model: QualityModel) -> Column:
    """Return the probability that ``text`` is high quality. Null or blank text scores 0."""
    weights = model.weights
    intercept = model.intercept

    def compute_log_odds(text: bytes) -> float:
        indices, values = _extract_features(text)
        return intercept + weights[indices] @ values if len(indices) else -np.inf

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(np.array([compute_log_odds(text.as_py()) for text in texts]))
        )

    return score_udf(text_bytes())


def with_quality_scores(
    docs: DataFrame, model: QualityModel | None = None, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``quality_score`` and a ``kept`` flag that is true for scores of at least ``min_score``.

    If no model is given, one is fitted on ``docs``. Identical texts get identical scores.
    """
    scored = docs.withColumn(
        "quality_score", quality_score(model or fit_quality_model(docs))
    )
    return scored.withColumn("kept", F.col("quality_score") >= min_score)
