"""Weak supervision: combine overlapping, conflicting heuristics, weighted by estimated accuracy.

Each labeller votes good or bad on a text, or abstains. Expectation-maximisation estimates each
labeller's per-class accuracy without ground-truth labels (Dawid and Skene, 1979). It needs only the
document count for each vote pattern, which Spark aggregates over the whole corpus.
"""

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.corpus import text_bytes

# Limits the vote patterns collected to the driver to 3 ** 12.
MAX_LABELLERS = 12
# Prior pseudo-counts of correct and incorrect votes for each labeller and class.
PRIOR_RIGHT, PRIOR_WRONG = 2, 1
MAX_STEPS, TOLERANCE = 500, 1e-9

UPPER = string.ascii_uppercase.encode()
LOWER = string.ascii_lowercase.encode()
NON_ASCII = bytes(range(0x80, 0x100))
PROSE_PUNCTUATION = b".,;:'\"()-?"
# Maps a word to its shape: A for an uppercase letter, a for any other letter, 0 for a digit.
WORD_SHAPE_TRANSLATION = bytes.maketrans(
    UPPER + LOWER + NON_ASCII + string.digits.encode(),
    b"A" * 26 + b"a" * (26 + 128) + b"0" * 10,
)


class QualitySignals(NamedTuple):
    """Quality signals for one text. All except ``words`` are ratios, where higher is worse."""

    words: float
    capitals: float
    symbols: float
    odd_words: float
    long_words: float
    stutter: float
    commonest_word: float
    repeated_words: float
    repeated_lines: float
    compressibility: float


class Labeller(NamedTuple):
    """A labelling function that thresholds one signal on texts with at least ``min_words`` words."""

    signal: str
    good_up_to: float
    bad_from: float
    min_words: int = 1

    def vote(self, signals: Column) -> Column:
        """Return 1 for good, -1 for bad, or 0 to abstain."""
        value = signals[self.signal]
        label = F.when(value <= self.good_up_to, 1).when(value >= self.bad_from, -1)
        return F.zeroifnull(F.when(signals["words"] >= self.min_words, label))


LABELLERS = (
    Labeller("capitals", 0.2, 0.6, min_words=2),
    Labeller("symbols", 0.02, 0.05),
    Labeller("odd_words", 0.2, 0.35, min_words=3),
    Labeller("long_words", 0.9, 0.97, min_words=20),
    Labeller("stutter", 0.05, 0.3, min_words=3),
    Labeller("commonest_word", 0.12, 0.25, min_words=20),
    Labeller("repeated_words", 0.6, 0.8, min_words=10),
    Labeller("repeated_lines", 0.1, 0.3),
    Labeller("compressibility", 0.62, 0.75, min_words=20),
)


def _compute_signals(
    text: bytes, compressor: zstandard.ZstdCompressor
) -> QualitySignals:
    words = text.split()
    shapes = text.translate(WORD_SHAPE_TRANSLATION, PROSE_PUNCTUATION)
    word_counts = Counter(words)
    shape_counts = Counter(shapes.split())
    lines = [line for line in text.splitlines() if line.strip()]
    n_words = max(len(words), 1)
    n_bytes = max(len(text), 1)
    n_uppercase = shapes.count(b"A")
    return QualitySignals(
        words=len(words),
        capitals=n_uppercase / max(n_uppercase + shapes.count(b"a"), 1),
        symbols=len(shapes.translate(None, b"Aa0" + string.whitespace.encode()))
        / n_bytes,
        odd_words=sum(n for shape, n in shape_counts.items() if not shape.isalpha())
        / n_words,
        long_words=1
        - sum(shape_counts[b"a" * length] for length in (1, 2, 3)) / n_words,
        stutter=sum(map(eq, words, words[1:])) / n_words,
        commonest_word=max(word_counts.values(), default=0) / n_words,
        repeated_words=1 - len(word_counts) / n_words,
        repeated_lines=1 - len(set(lines)) / max(len(lines), 1),
        compressibility=1 - len(compressor.compress(text)) / n_bytes,
    )


def votes(labellers: Sequence[Labeller] = LABELLERS) -> Column:
    """Return an array of the labellers' votes on ``text``. All abstain if the text has no words."""
    if len(labellers) > MAX_LABELLERS:
        raise ValueError(f"At most {MAX_LABELLERS} labellers can vote")

    @F.arrow_udf(", ".join(f"{name} double" for name in QualitySignals._fields))
    def compute_signals_udf(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        signal_matrix = np.array(
            [_compute_signals(text.as_py(), compressor) for text in texts], np.float64
        )
        return pa.StructArray.from_arrays(list(signal_matrix.T), QualitySignals._fields)

    signals = compute_signals_udf(text_bytes())
    return F.array(*[labeller.vote(signals) for labeller in labellers])


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a text is good, and each labeller's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log-odds of good and per-labeller log-likelihood ratios for votes -1, 0, 1."""
        bad_vote_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        vote_weights = np.stack(
            [bad_vote_weights, np.zeros_like(bad_vote_weights), good_vote_weights],
            axis=1,
        )
        return float(np.log(self.good_share / (1 - self.good_share))), vote_weights

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its votes."""
        prior, vote_weights = self.log_odds()
        terms = [
            F.lit(weights)[votes[i] + 1]
            for i, weights in enumerate(vote_weights.tolist())
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(prior))))


def fit_label_model(votes_df: DataFrame, n_labellers: int) -> LabelModel:
    """Estimate labeller accuracies from a DataFrame with a ``votes`` column."""
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    patterns = np.array([pattern for pattern, _ in pattern_counts], np.int64).reshape(
        -1, n_labellers
    )
    doc_counts = np.array([count for _, count in pattern_counts], np.float64)

    def estimate_accuracy(class_counts: np.ndarray, label: int) -> np.ndarray:
        n_correct = class_counts @ (patterns == label)
        n_votes = class_counts @ (patterns != 0)
        return (n_correct + PRIOR_RIGHT) / (n_votes + PRIOR_RIGHT + PRIOR_WRONG)

    # Each labeller detects only some quality issues, so initially a few bad votes outweigh a majority.
    p_good = 0.5 ** (patterns == -1).sum(axis=1)
    for _ in range(MAX_STEPS):
        good_share = (doc_counts @ p_good + 1) / (doc_counts.sum() + 2)
        acc_good = estimate_accuracy(doc_counts * p_good, 1)
        acc_bad = estimate_accuracy(doc_counts * (1 - p_good), -1)
        model = LabelModel(good_share, acc_good, acc_bad)
        prior, vote_weights = model.log_odds()
        log_odds = prior + vote_weights[np.arange(n_labellers), patterns + 1].sum(
            axis=1
        )
        prev_p_good = p_good
        p_good = 1 / (1 + np.exp(-log_odds))
        if np.allclose(p_good, prev_p_good, rtol=0, atol=TOLERANCE):
            break
    return model
