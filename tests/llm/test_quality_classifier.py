"""Tests for the label model against known accuracies and the scorer against held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricloom.llm.corpus import read_corpus_table
from metricloom.llm.quality_classifier import fit_quality_model, with_quality_scores
from metricloom.llm.weak_labels import fit_label_model
from tests.llm.texts import EDGE_CASE_ROWS, to_multiset, documents, generate_text
from tests.support import make_df


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    """Fit the model on unlabelled documents so that all labelled documents are held out."""
    docs_df, labels_df = [
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    ]
    return fit_quality_model(docs_df.join(labels_df, "doc_id", "left_anti"))


def test_label_model_recovers_true_accuracies_from_votes(spark):
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.85, 0.6])
    accuracy_on_bad = np.array([0.8, 0.6, 0.9, 0.75, 0.65])
    is_good = rng.random((30_000, 1)) < 0.7
    is_correct = rng.random((30_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((30_000, 5)) < 0.8)
    label_model = fit_label_model(
        make_df(spark, "votes array<int>", zip(votes.tolist())), 5
    )
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    assert label_model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert label_model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_predictions_match_held_out_labels(spark, sample_dir, model):
    docs_df, labels_df = [
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    ]
    scored_df = with_quality_scores(docs_df.join(labels_df, "doc_id"), model)
    keep_rate_by_label = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] >= 0.97
    assert keep_rate_by_label[0] <= 0.1


def test_scores_all_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 200_000))]
    scored_rows = with_quality_scores(documents(spark, rows), model).collect()
    assert to_multiset((row.doc_id, row.text) for row in scored_rows) == to_multiset(
        rows
    )
    assert all(
        0 <= row.quality_score <= 1 and row.votes == "extra" for row in scored_rows
    )
    blank_rows = [row for row in scored_rows if not (row.text or "").strip()]
    assert [(row.quality_score, row.kept) for row in blank_rows] == [(0, False)] * 3


def test_capped_training_sample_is_independent_of_row_order(spark):
    # The uppercase texts with exclamation marks are synthetic low-quality examples.
    rows = [(k, generate_text(k, 50)) for k in range(40)] + EDGE_CASE_ROWS
    rows += [
        (k, generate_text(k, 50).upper().replace(" ", "!!! ")) for k in range(40, 50)
    ]
    forward_model, reversed_model = [
        fit_quality_model(documents(spark, training_rows), max_training_documents=30)
        for training_rows in (rows, rows[::-1])
    ]
    assert np.array_equal(forward_model.weights, reversed_model.weights)
    assert 0 < np.count_nonzero(forward_model.weights) < 30 * 50
