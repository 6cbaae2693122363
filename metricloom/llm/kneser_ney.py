"""An interpolated modified Kneser-Ney n-gram model per language (Chen and Goodman, 1998).

The model's symbols are UTF-8 bytes, with every digit normalized to 0. This needs no word
boundaries or vocabulary, and the number of distinct n-grams grows far more slowly than the corpus.
Spark counts every n-gram of every text, without pruning.

A log-probability is a sum over the n-gram's suffixes and their contexts, each stored as a model
entry keyed by a 64-bit hash. Tasks look entries up in sorted hash arrays, which are broadcast and
therefore limited in size. If the model exceeds the limit, its rarest entries go to an overflow
table and their terms are added by a join. Weights are quantized to integer millionths of a bit, so
both paths give the same sum.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricloom.llm.batches import (
    SLICE_BYTES,
    SLICE_ROWS,
    to_list_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    slice_text_batches,
)
from metricloom.llm.corpus import build_top_frequency_filter, materialize, text_bytes
from metricloom.operators.frames import broadcast_if_small, union_by_name

ORDER = 5
MAX_ARRAY_ENTRIES = 8_000_000
BLOCK_BYTES = 4 << 20

UNITS_PER_BIT = 1_000_000
UNIFORM_LOG_PROB = -8 * UNITS_PER_BIT
ROW_MASK = SLICE_ROWS - 1
ROW_BITS = ROW_MASK.bit_length()
# These two bytes never occur in UTF-8, so they can serve as start- and end-of-text markers.
BEGIN, END = b"\xfe", b"\xff"
SYMBOL_TRANSLATION = bytes.maketrans(b"123456789" + BEGIN + END, b"000000000??")
# Discounts for counts of 1, 2 and 3+, used when there are too few rare n-grams to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]


class HashArrays(NamedTuple):
    """Parallel arrays of sorted hashes and their weights."""

    hashes: np.ndarray
    weights: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's weight (0 if missing) and a mask of the hashes found."""
        if not len(self.hashes):
            return np.zeros(hashes.shape, np.int64), np.zeros(hashes.shape, np.bool_)
        indices = np.searchsorted(self.hashes[:-1], hashes)
        found = self.hashes[indices] == hashes
        return self.weights[indices].astype(np.int64) * found, found


@dataclass(frozen=True)
class NgramModel:
    """A fitted model. ``rest`` holds any (hash, weight) entries that do not fit in ``arrays``.

    In the arrays, a highest-order n-gram stores its full log-probability, which avoids almost all
    further lookups. All other weights are individual terms of the sum.
    """

    order: int
    arrays: HashArrays
    rest: DataFrame | None


def language_hash() -> Column:
    """Hash ``lang`` into a ``language`` column, treating null as a separate language."""
    return F.xxhash64("lang").alias("language")


def _get_entry_tags(length: int) -> tuple[int, int]:
    """Return the high-bit tags that identify n-gram and context entries of this length."""
    return length << 56, (length + 8) << 56


def _entry_hashes(length: int) -> list[Column]:
    """Return the hashes of the ``length``-symbol suffix of ``gram`` and of that suffix's context."""
    suffix = F.col("gram") % 256**length
    tagged = zip((suffix, F.shiftright(suffix, 8)), _get_entry_tags(length))
    return [F.col("language").bitwiseXOR(entry + tag) for entry, tag in tagged]


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the packed n-grams ending at each byte and end-of-text marker, with their row indices.

    Output is split into blocks, so a very long text needs no more memory than a slice of short ones.
    """
    padded = [
        BEGIN * (order - 1) + text.translate(SYMBOL_TRANSLATION) + END
        for text in texts.to_pylist()
    ]
    offsets = sizes_to_offsets(list(map(len, padded)))
    symbols = b"".join([*padded, BEGIN * 8])
    for start in range(0, offsets[-1], BLOCK_BYTES):
        sizes = np.diff(offsets.clip(start, start + BLOCK_BYTES))
        byte_windows = np.ndarray(sizes.sum(), ">u8", symbols, start, strides=(1,))
        ngrams = (byte_windows >> 64 - 8 * order).view(np.int64)
        is_ngram = (
            np.frombuffer(symbols, np.uint8, len(ngrams), start + order - 1) != BEGIN[0]
        )
        yield ngrams[is_ngram], np.arange(len(texts)).repeat(sizes)[is_ngram]


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.int64, pa.RecordBatch]]:
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            yield language, batch.filter(languages == language)


def _count_ngrams_by_length(docs: DataFrame, order: int) -> dict[int, DataFrame]:
    """Return a (language, gram, count, adjusted) DataFrame for each n-gram length.

    For lower orders, the adjusted count is the continuation count: the number of distinct symbols
    that precede the n-gram. N-grams at the start of a text keep their raw count.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(
            slice_text_batches(batches, BLOCK_BYTES)
        ):
            for block, _ in _iter_ngram_blocks(batch["text"], order):
                ngrams, counts = np.unique(block, return_counts=True)
                languages = np.full(len(ngrams), language)
                yield pa.record_batch(
                    {"language": languages, "gram": ngrams, "count": counts}
                )

    texts = docs.select(language_hash(), text_bytes().alias("text"))
    partial_counts = texts.mapInArrow(
        count_ngrams, "language long, gram long, count long"
    )
    total = F.sum("count").alias("count")
    highest_order = materialize(
        partial_counts.groupBy("language", "gram").agg(total), "ngrams", BLOCK_BYTES
    )
    levels = {order: highest_order.withColumn("adjusted", F.col("count"))}
    for length in range(order - 1, 0, -1):
        suffix = (F.col("gram") % 256**length).alias("gram")
        by_suffix = levels[length + 1].groupBy("language", suffix)
        level = by_suffix.agg(total, F.count("*").alias("kinds"))
        is_text_start = F.shiftright("gram", 8 * length - 8) == BEGIN[0]
        adjusted = F.when(is_text_start, F.col("count")).otherwise(F.col("kinds"))
        levels[length] = materialize(
            level.withColumn("adjusted", adjusted).drop("kinds"), "ngrams"
        )
    return levels


def _estimate_discounts(levels: dict[int, DataFrame]) -> DataFrame:
    """Estimate (language, length, discounts) from the frequencies of adjusted counts 1 to 4."""
    n = {k: F.count_if(F.col("adjusted") == k) for k in (1, 2, 3, 4)}
    ratio = F.try_divide(n[1], n[1] + 2 * n[2])
    estimates = F.array(
        *[k - (k + 1) * ratio * F.try_divide(n[k + 1], n[k]) for k in (1, 2, 3)]
    )
    is_valid = F.forall(estimates, lambda discount: discount > 0)
    discounts = (
        F.when(is_valid, estimates)
        .otherwise(F.lit(FALLBACK_DISCOUNTS))
        .alias("discounts")
    )
    counts = union_by_name(
        level.withColumn("length", F.lit(length)) for length, level in levels.items()
    )
    return materialize(counts.groupBy("language", "length").agg(discounts), "discounts")


def _quantize_log_prob(prob_col: str) -> Column:
    return F.rint(F.log2(prob_col) * UNITS_PER_BIT).cast("int")


def _interpolate_probabilities(level: DataFrame) -> DataFrame:
    """Compute probabilities for n-grams of one length, given ``discounts`` and ``lower`` columns.

    ``gain`` is the n-gram's log-probability increase over backing off. The smallest n-gram of each
    context represents that context and carries the context's total count in ``uses``.
    """
    ngram, adjusted = F.col("gram"), F.col("adjusted")
    # Window partitions stay small: even a frequent context has at most 256 continuations.
    context_window = Window.partitionBy("language", F.shiftright(ngram, 8))
    discount = F.col("discounts")[F.least(adjusted, F.lit(3)).cast("int") - 1]
    total = F.sum(adjusted).over(context_window)
    backoff = F.sum(discount).over(context_window) / total
    estimates = {
        "backoff": backoff,
        "probability": (adjusted - discount) / total + backoff * F.col("lower"),
        "uses": F.when(
            ngram == F.min(ngram).over(context_window),
            F.sum("count").over(context_window),
        ),
    }
    return level.withColumns(estimates).select(
        "language",
        "gram",
        "count",
        "uses",
        "probability",
        (
            _quantize_log_prob("probability")
            - _quantize_log_prob("backoff")
            - _quantize_log_prob("lower")
        ).alias("gain"),
        _quantize_log_prob("backoff").alias("backoff"),
    )


def _build_model_entries(docs: DataFrame, order: int) -> DataFrame:
    """Return all model entries as (hash, count, weight, whole).

    ``whole`` is the full log-probability and is set only for highest-order n-grams.
    """
    levels = _count_ngrams_by_length(docs, order)
    discounts = _estimate_discounts(levels)
    discounts = broadcast_if_small(discounts, discounts.count())
    entries, lower_order = [], None
    for length in range(1, order + 1):
        level = levels[length].join(
            discounts.filter(F.col("length") == length), "language"
        )
        if lower_order is None:
            level = level.withColumn("lower", F.lit(1 / 256))
        else:
            level = level.withColumn("suffix", F.col("gram") % 256 ** (length - 1))
            level = level.join(
                lower_order.toDF("language", "suffix", "lower"), ["language", "suffix"]
            )
        level = materialize(_interpolate_probabilities(level), "ngram-probabilities")
        lower_order = level.select("language", "gram", "probability")
        ngram_hash, context_hash = _entry_hashes(length)
        full_log_prob = F.when(
            F.lit(length == order), _quantize_log_prob("probability")
        ).alias("whole")
        contexts = level.filter(F.col("uses").isNotNull())
        entries += [
            level.select(
                ngram_hash.alias("hash"),
                "count",
                F.col("gain").alias("weight"),
                full_log_prob,
            ),
            contexts.select(context_hash, "uses", "backoff").toDF(
                "hash", "count", "weight"
            ),
        ]
    return union_by_name(entries)


def fit_model(
    docs: DataFrame, order: int = ORDER, max_array_entries: int = MAX_ARRAY_ENTRIES
) -> NgramModel:
    """Fit a model for each ``lang`` using all rows. Each array entry takes 12 bytes."""
    if not 1 <= order <= 6:
        raise ValueError("The order must be from 1 to 6")
    entries = _build_model_entries(docs, order)
    is_frequent = build_top_frequency_filter(
        entries, F.col("count"), F.lit(1), max_array_entries
    )
    frequent_entries = entries.filter(is_frequent).select(
        "hash", F.coalesce("whole", "weight")
    )
    columns = frequent_entries.orderBy("hash").toArrow().columns
    arrays = HashArrays(*[column.to_numpy() for column in columns])
    overflow_entries = entries.filter(~is_frequent).select("hash", "weight")
    return NgramModel(
        order, arrays, None if overflow_entries.isEmpty() else overflow_entries
    )


def _lookup_ngram_weights(
    ngrams: np.ndarray, language: np.int64, order: int, arrays: HashArrays
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's total weight in the arrays and whether it is known to be complete."""
    weights, is_complete = arrays.find(language ^ (ngrams + _get_entry_tags(order)[0]))
    missing_ngrams = ngrams[~is_complete]
    partial_sums = UNIFORM_LOG_PROB
    for length in range(1, order + 1):
        suffix = missing_ngrams % 256**length
        for entry, tag in zip((suffix, suffix >> 8), _get_entry_tags(length)):
            partial_sums += arrays.find(language ^ (entry + tag))[0]
    weights[~is_complete] = partial_sums
    return weights, is_complete


def _score_texts(
    texts: pa.Array,
    language: np.int64,
    order: int,
    arrays: HashArrays,
    has_overflow: bool,
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's symbol count, weight in the arrays and n-grams needing overflow lookup."""
    totals = np.zeros(len(texts))
    unresolved = [np.empty(0, np.int64)]
    for ngrams, rows in _iter_ngram_blocks(texts, order):
        # Sort to group identical n-grams so that each is looked up only once.
        packed = np.sort(ngrams << ROW_BITS | rows)
        run_starts = np.flatnonzero(np.diff(packed >> ROW_BITS, prepend=-1))
        run_lengths = np.diff(run_starts, append=len(packed))
        weights, is_complete = _lookup_ngram_weights(
            packed[run_starts] >> ROW_BITS, language, order, arrays
        )
        totals += np.bincount(
            packed & ROW_MASK, weights.astype(float).repeat(run_lengths), len(texts)
        )
        if has_overflow:
            unresolved.append(packed[~is_complete.repeat(run_lengths)])
    ngrams, rows = np.divmod(np.concatenate(unresolved), SLICE_ROWS)
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
    return {
        "symbols": np.diff(to_bytes_and_offsets(texts)[1]) + 1,
        "weight": totals.astype(np.int64),
        "open": to_list_array(ngrams[np.argsort(rows)], offsets),
    }


def _sum_overflow_weights(scored: DataFrame, model: NgramModel) -> DataFrame:
    """Sum each text's weights from the overflow table, returning (number, rest)."""
    ngrams = scored.select("number", "language", F.explode("open").alias("gram"))
    hashes = [
        hash_col
        for length in range(1, model.order + 1)
        for hash_col in _entry_hashes(length)
    ]
    weights = (
        ngrams.select("language", "gram")
        .distinct()
        .withColumn("hash", F.explode(F.array(*hashes)))
        .join(model.rest, "hash")
        .groupBy("language", "gram")
        .agg(F.sum("weight").alias("weight"))
    )
    weighted_ngrams = ngrams.join(
        materialize(weights, "rare-ngrams"), ["language", "gram"]
    )
    return weighted_ngrams.groupBy("number").agg(F.sum("weight").alias("rest"))


def compute_cross_entropy(docs: DataFrame, model: NgramModel, row: Column) -> DataFrame:
    """Return (row, symbols, bits) for every document, passing the ``row`` column through.

    ``bits`` is the cross-entropy per symbol, so perplexity is 2 ** bits. The end-of-text marker
    counts, so a null or empty text has one symbol. Unseen languages cost 8 bits per symbol.
    """
    order = model.order
    has_overflow = model.rest is not None
    broadcast_arrays = docs.sparkSession.sparkContext.broadcast(tuple(model.arrays))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(slice_text_batches(batches)):
            scores = _score_texts(
                batch["text"],
                language,
                order,
                HashArrays(*broadcast_arrays.value),
                has_overflow,
            )
            yield pa.record_batch(
                {"row": batch["row"], "language": batch["language"]} | scores
            )

    texts = docs.select(row.alias("row"), language_hash(), text_bytes().alias("text"))
    score_schema = StructType.fromDDL(
        "language long, symbols long, weight long, open array<long>"
    )
    scored = texts.mapInArrow(
        score_partition, StructType([texts.schema["row"], *score_schema])
    )
    scored = scored.withColumn("number", F.monotonically_increasing_id())
    scored = materialize(scored, "ngram-scores", SLICE_BYTES)
    weight = F.col("weight")
    if has_overflow:
        scored = scored.join(_sum_overflow_weights(scored, model), "number", "left")
        weight += F.zeroifnull("rest")
    bits = -weight / UNITS_PER_BIT / F.col("symbols")
    return scored.select("row", "symbols", bits.alias("bits"))
