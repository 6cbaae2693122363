"""Document quality filters based on length, repetition and per-language perplexity.

Under a model trained on the corpus's prose, gibberish, markup and text in another language have
high perplexity, while boilerplate has unusually low perplexity. A document must therefore fall
within a range around the median for its language.

A model overfits its training texts, so the corpus is split into two folds by text hash, and each
fold is scored by the model trained on the other.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.llm.batches import SLICE_BYTES, WHITESPACE, slices, split_words
from metricloom.llm.corpus import document_key, filter_by_keys, materialize, text_bytes
from metricloom.llm.kneser_ney import (
    NgramModel,
    compute_cross_entropy,
    fit_model,
    language_hash,
)
from metricloom.operators.frames import broadcast_if_small

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    ``below`` and ``above`` set the accepted range around the language's median log-perplexity, as
    fractions of that median. The mean over a short text is noisy, so the range is widened by a
    factor of sqrt(1 + short_text / bytes).

    A model trained on common low-quality text would assign it low perplexity. Training therefore
    uses only documents that pass the base rules and have at most ``max_symbol_percent`` symbols.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_symbol_percent: int = 3
    below: float = 0.3
    above: float = 0.3
    short_text: int = 300

    def base_failed(self, counts: Column) -> Column:
        """Check whether a text with these ``text_counts`` is too short or too repetitive."""
        is_repetitive = (
            100 * counts.n_repeat_words > self.max_repeat_percent * counts.n_words
        )
        return (counts.n_words < max(self.min_words, 1)) | is_repetitive

    def is_prose(self, counts: Column) -> Column:
        """Check whether a text with these ``text_counts`` qualifies as training data."""
        has_few_symbols = (
            100 * counts.n_symbols <= self.max_symbol_percent * counts.word_chars
        )
        return ~self.base_failed(counts) & has_few_symbols


def _count_repeated_words(words: pa.ListArray, ngram_size: int) -> np.ndarray:
    """Count the words in each text that are covered by n-grams repeated within that text.

    N-grams are grouped by prefix, adding one word at a time and pruning singleton groups.
    """
    text_idx = words.value_parent_indices().to_numpy()
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    end_text_idx = text_idx[ngram_size - 1 :]
    starts = np.flatnonzero(text_idx[: len(end_text_idx)] == end_text_idx)
    group_ids = text_idx[starts]
    for offset in range(ngram_size):
        prefix_keys = group_ids << 32 | word_ids[starts + offset]
        _, group_ids, sizes = np.unique(
            prefix_keys, return_inverse=True, return_counts=True
        )
        is_repeated = sizes[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    is_covered = np.zeros(len(text_idx), np.bool_)
    is_covered[starts[:, None] + np.arange(ngram_size)] = True
    return np.bincount(text_idx[is_covered], minlength=len(words))


def _character_counts(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(text.translate(None, WHITESPACE + CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
    )


def text_counts(repeat_window: int) -> Column:
    """Return a struct of counts for ``text``, splitting words on ASCII whitespace.

    The fields count words, code points in words, symbols from ``#*$%&|<>``, non-blank lines that
    duplicate an earlier line, and words covered by repeated n-grams of ``repeat_window`` words.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def counts_udf(texts: pa.Array) -> pa.Array:
        counts = np.empty((len(COUNT_COLUMNS), len(texts)), np.int64)
        for rows in slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
            words = split_words(texts[rows])
            counts[0, rows] = words.value_lengths()
            counts[1:4, rows] = list(
                zip(*map(_character_counts, texts[rows].to_pylist()))
            )
            counts[4, rows] = _count_repeated_words(words, repeat_window)
        return pa.StructArray.from_arrays(list(counts), COUNT_COLUMNS)

    return counts_udf(text_bytes())


def _compute_language_medians(prose: DataFrame) -> DataFrame:
    """Return (language, median) of bits per symbol, using a histogram with 0.001-bit bins."""
    bins = prose.groupBy("language", F.round("bits", 3).alias("bits")).count()
    window = Window.partitionBy("language")
    reached_median = 2 * F.sum("count").over(window.orderBy("bits")) >= F.sum(
        "count"
    ).over(window)
    upper_half = bins.withColumn("reached", reached_median).filter("reached")
    return materialize(
        upper_half.groupBy("language").agg(F.min("bits").alias("median")), "medians"
    )


def _verdict_key() -> Column:
    """Extend the document key with the language hash, since results also depend on language."""
    return document_key().withField("language", language_hash()).alias("key")


def _language_fold_hash(fold: Column) -> Column:
    """Build a (lang, fold) key so that the model treats each fold as a separate language."""
    return F.struct("lang", fold)


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, model: NgramModel | None
) -> DataFrame:
    counts, bits = F.col("counts"), F.col("bits")
    counts_expr = text_counts(rules.repeat_window).alias("counts")
    docs = docs.select(_verdict_key(), "text", "lang", counts_expr)
    if model is None:
        fold = F.col("key.digest") < 0
        model = fit_model(
            docs.filter(rules.is_prose(counts)).withColumn(
                "lang", _language_fold_hash(fold)
            )
        )
        docs = docs.withColumn("lang", _language_fold_hash(~fold))
    scored = compute_cross_entropy(docs, model, F.struct("key", counts))
    scored = materialize(
        scored.select("row.*", "row.key.language", "symbols", bits), "scores"
    )
    medians = _compute_language_medians(scored.filter(rules.is_prose(counts)))

    tolerance_factor = F.sqrt(1 + rules.short_text / F.col("symbols"))
    min_bits = F.col("median") * (1 - rules.below * tolerance_factor)
    max_bits = F.col("median") * (1 + rules.above * tolerance_factor)
    in_range = F.coalesce(bits.between(min_bits, max_bits), F.lit(False))
    return scored.join(
        broadcast_if_small(medians, medians.count()), "language", "left"
    ).select(
        "key",
        "counts.*",
        rules.base_failed(counts).alias("base_failed"),
        (~rules.base_failed(counts) & in_range).alias("kept"),
        F.pow(2, bits).alias("perplexity"),
        F.pow(2, min_bits).alias("min_perplexity"),
        F.pow(2, max_bits).alias("max_perplexity"),
    )


def evaluate_document_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: NgramModel | None = None,
) -> DataFrame:
    """Return doc_id, ``text_counts``, base_failed, kept, and perplexity with its bounds, per row.

    ``base_failed`` flags texts that are too short (including null or empty) or too repetitive.
    Other texts are kept if their perplexity is within the inclusive bounds. If no model is given,
    one is fitted on ``docs``. Rows with a null ``lang`` are evaluated together as one language. A
    language with no prose has no bounds, so all of its rows are rejected.
    """
    return (
        _apply_quality_rules(docs, rules, model).select("key.doc_id", "*").drop("key")
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: NgramModel | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_document_quality``, with all their columns."""
    rejected_keys = (
        _apply_quality_rules(docs, rules, model).filter(~F.col("kept")).select("key")
    )
    return filter_by_keys(
        docs, materialize(rejected_keys, "rejected"), "left_anti", _verdict_key()
    )
