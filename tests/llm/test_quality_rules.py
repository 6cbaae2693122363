"""Tests for the Kneser-Ney model and quality rules against pure-Python references."""

import random
import re
from collections import Counter, defaultdict
from math import log2

import pytest
from pyspark.sql import functions as F

from metricloom.llm.batches import slices
from metricloom.llm.kneser_ney import compute_cross_entropy, fit_model
from metricloom.llm.quality_rules import (
    COUNT_COLUMNS,
    drop_low_quality,
    evaluate_document_quality,
)
from tests.llm.texts import EDGE_CASE_ROWS, to_multiset, documents, generate_text


def ngrams(text: str | None, order: int) -> list[tuple]:
    symbols = ["<s>"] * (order - 1) + [
        *re.sub("[0-9]", "0", text or "").encode(),
        "</s>",
    ]
    return [tuple(symbols[k : k + order]) for k in range(len(symbols) - order + 1)]


class ReferenceNgramModel:
    def __init__(self, texts: list[str | None], order: int):
        raw_counts = Counter(
            ngram[k:]
            for text in texts
            for ngram in ngrams(text, order)
            for k in range(order)
        )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.following = defaultdict(dict)
        self.discounts = {}
        counts_of_counts = Counter()
        for ngram, count in raw_counts.items():
            adjusted_count = (
                count
                if len(ngram) == order or ngram[0] == "<s>"
                else continuation_counts[ngram]
            )
            self.following[ngram[:-1]][ngram[-1]] = adjusted_count
            counts_of_counts[len(ngram), adjusted_count] += 1
        for length in range(1, order + 1):
            n = [counts_of_counts[length, k] for k in range(5)]
            estimates = [0]
            if all(n[1:4]):
                ratio = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3)]
            self.discounts[length] = [
                0,
                *(estimates if min(estimates) > 0 else (0.5, 1, 1.5)),
            ]

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        successor_counts = self.following.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not successor_counts:
            return lower_order_prob
        count = successor_counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(n, 3)] for n in successor_counts.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(successor_counts.values())


def reference_counts(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    window_counts = Counter(windows)
    repeated_positions = {
        k + j
        for k, window in enumerate(windows)
        if window_counts[window] > 1
        for j in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, failed


@pytest.mark.parametrize(("order", "array_entries"), [(5, 10**6), (3, 300)])
def test_cross_entropy_matches_reference_across_model_sizes(
    spark, monkeypatch, order, array_entries
):
    monkeypatch.setattr("metricloom.llm.kneser_ney.BLOCK_BYTES", 101)
    training_rows = [(k, generate_text(k, 60), "en") for k in range(20)] + [
        (*row, None) for row in EDGE_CASE_ROWS
    ]
    held_out_rows = [
        (50, generate_text(50, 60), "en"),
        (51, "Qz 42 é", "en"),
        (52, "wen", None),
        (53, "a", "xx"),
    ]
    model = fit_model(documents(spark, training_rows), order, array_entries)
    assert len(model.arrays.hashes) <= array_entries
    assert (model.rest is None) == (array_entries > 300)

    reference_models = {
        lang: ReferenceNgramModel(
            [text for _, text, doc_lang in training_rows if doc_lang == lang], order
        )
        for lang in ("en", None, "xx")
    }
    scored_df = compute_cross_entropy(
        documents(spark, training_rows + held_out_rows), model, F.struct("text", "lang")
    )
    rows = scored_df.select("row.*", "bits").collect()
    assert len(rows) == len(training_rows + held_out_rows)
    for text, lang, bits in rows:
        neg_log_probs = [
            -log2(reference_models[lang].probability(ngram))
            for ngram in ngrams(text, order)
        ]
        assert bits == pytest.approx(sum(neg_log_probs) / len(neg_log_probs), abs=1e-5)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    clean_rows = [(k, generate_text(k, 15 + k), "en") for k in range(200)] + [
        (200, generate_text(200, 100_000), "en")
    ]
    reversed_text_rows = [
        (k, generate_text(k, 120)[::-1], "ne") for k in range(201, 260)
    ]
    # Synthetic low-quality texts: noise, markup, wrong language, boilerplate and repetition.
    low_quality_texts = [
        "".join(rng.choices("qxzjwv ", k=900)),
        generate_text(301, 150).replace(" ", " | "),
        generate_text(302, 150)[::-1],
        "a b c d e f\n" * 4 + "\n\n" + generate_text(303, 70),
        *[
            " ".join(f"item {start + k}" for k in range(400))
            for start in range(1000, 1012)
        ],
    ]
    text_at_repetition_limit = (
        "ba de fi go hu " + generate_text(260, 40, line_words=99) + " ba de fi go hu"
    )
    rows = [
        *clean_rows,
        *reversed_text_rows,
        (260, text_at_repetition_limit),
        *enumerate(low_quality_texts, 300),
        *EDGE_CASE_ROWS,
    ]
    return [(*row, "en")[:3] for row in rows]


def test_counts_match_reference_and_only_low_quality_is_rejected(spark, corpus):
    evaluated_rows = evaluate_document_quality(documents(spark, corpus)).collect()
    actual_counts = [
        [row[name] for name in ("doc_id", *COUNT_COLUMNS, "base_failed")]
        for row in evaluated_rows
    ]
    assert to_multiset(actual_counts) == to_multiset(
        (doc_id, *reference_counts(text)) for doc_id, text, _ in corpus
    )
    rows_by_id = {row.doc_id: row for row in evaluated_rows}
    assert all(rows_by_id[k].kept for k in range(261))
    assert all(
        rows_by_id[k].perplexity > rows_by_id[k].max_perplexity for k in (300, 301, 302)
    )
    assert all(
        rows_by_id[k].perplexity < rows_by_id[k].min_perplexity for k in range(304, 316)
    )
    assert not any(rows_by_id[k].kept for k in [*range(300, 316), *range(900, 904)])


def test_same_text_is_evaluated_separately_per_language(spark, corpus):
    docs_df = documents(
        spark, [*corpus[:100], *corpus[201:260], (50, corpus[50][1], "ne"), corpus[0]]
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = [*corpus[:100], *corpus[201:260], corpus[0]]
    assert to_multiset(filtered_df.select("doc_id", "text", "lang")) == to_multiset(
        expected
    )


def test_arrow_batch_size_is_bounded_for_large_partitions(spark, monkeypatch):
    def slice_with_size_check(sizes, limit):
        if sizes.sum() > 5 << 20:
            raise ValueError(f"A batch holds {sizes.sum()} bytes of text")
        return slices(sizes, limit)

    for module in ("batches", "quality_rules"):
        monkeypatch.setattr(f"metricloom.llm.{module}.slices", slice_with_size_check)
    text = F.concat_ws(" ", "doc_id", F.lit(generate_text(0, 5_000)))
    docs_df = (
        spark.range(0, 400, 1, 1)
        .toDF("doc_id")
        .withColumns({"text": text, "lang": F.lit("en")})
    )
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    assert to_multiset(drop_low_quality(docs_df).select("doc_id")) == to_multiset(
        (k,) for k in range(400)
    )
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )
