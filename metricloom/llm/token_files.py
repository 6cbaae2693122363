"""Write and read token ids as Parquet files laid out for selective reads by training jobs.

``tokens/`` has one row per document, sorted by document id, with the token ids in an array column.
``shards/`` has one row per file with its global token offset, and is written last. Row group and
page sizes are bounded and page indexes are written, so reads by document id or token position
skip irrelevant pages, and metadata-only reads never scan the token ids.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from types import SimpleNamespace
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metricloom.llm.batches import (
    to_binary_array,
    to_list_array,
    to_bytes_and_offsets,
    split_words,
    slice_text_batches,
)
from metricloom.llm.corpus import text_bytes
from metricloom.llm.vocabularies import (
    TOKEN_ID_DTYPE,
    encode_words,
    id_lists,
    batch_words,
    load_tokenizer,
)
from metricloom.operators.frames import broadcast_if_small

# Size limits for the per-worker word cache and for each slice of text to encode.
KNOWN_BYTES, SLICE_BYTES = 64 << 20, 8 << 20
WORD_DELIMITER = b" \x01 "
WHITESPACE_PROBE = b"One,  two\tit's\n3 4.\x0b\x0c\r(five) "


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet sizing and encoding settings for token files.

    Dictionary encoding takes about two bytes per id before compression. Use delta encoding when the
    vocabulary's dictionary would not fit in a page. Sorted metadata columns are always delta-encoded.
    """

    id_encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 128 << 10
    page_rows: int = 1024

    def options(self) -> dict[str, str | int | bool]:
        """Return the options for Spark's Parquet writer."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # A single row can be megabytes, so check the page size far more often than the default.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.id_encoding
            == "dictionary",
        }


def _encode_per_text(texts: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
    return id_lists(*to_bytes_and_offsets(encode_words(tokenizer, texts.to_pylist())))


def _encode_words_batched(tokenizer: Tokenizer, words: Sequence[bytes]) -> pa.Array:
    """Encode words in delimiter-joined batches, as a faster equivalent of ``encode_words``."""

    def encode_batch(batch: Sequence[bytes]) -> list[int]:
        text = WORD_DELIMITER.join([*batch, b""]).decode(errors="replace")
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    delimiter_ids = encode_batch([b""])
    ids = np.fromiter(
        chain.from_iterable(map(encode_batch, batch_words(words))), TOKEN_ID_DTYPE
    )
    word_ends = np.flatnonzero(np.isin(ids, delimiter_ids))
    if len(delimiter_ids) != 1 or len(word_ends) != len(words):
        return encode_words(tokenizer, words)
    offsets = np.append(0, word_ends - np.arange(len(word_ends)))
    return to_binary_array(np.delete(ids, word_ends), offsets * TOKEN_ID_DTYPE.itemsize)


def _encode_with_word_cache(
    texts: pa.Array, tokenizer: Tokenizer, cache: SimpleNamespace
) -> pa.ListArray:
    """Encode texts, tokenizing only uncached words. Requires a tokenizer that drops whitespace."""
    words = split_words(texts)
    dict_encoded = words.flatten().dictionary_encode()
    hit_indices = pc.index_in(cache.words, dict_encoded.dictionary)
    is_new = np.ones(len(dict_encoded.dictionary), np.bool_)
    is_new[hit_indices.drop_null()] = False
    new_words = dict_encoded.dictionary.filter(is_new)
    new_ids = _encode_words_batched(tokenizer, new_words.to_numpy(zero_copy_only=False))
    ids = pa.concat_arrays([cache.ids.filter(hit_indices.is_valid()), new_ids])
    if (
        sum(array.nbytes for array in (cache.words, cache.ids, new_words, new_ids))
        <= KNOWN_BYTES
    ):
        cache.words = pa.concat_arrays([cache.words, new_words])
        cache.ids = pa.concat_arrays([cache.ids, new_ids])

    sort_indices = np.argsort(
        np.concatenate([hit_indices.drop_null(), np.flatnonzero(is_new)])
    )
    packed, offsets = to_bytes_and_offsets(
        ids.take(sort_indices).take(dict_encoded.indices)
    )
    return id_lists(packed, offsets[words.offsets.to_numpy()])


def _build_text_encoder(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[pa.Array], pa.ListArray]:
    """Build the function that tasks use to encode texts as token ids."""
    probe = pa.array([WHITESPACE_PROBE])
    cache = SimpleNamespace(
        words=pa.array([], pa.binary()), ids=pa.array([], pa.binary())
    )
    if _encode_with_word_cache(probe, tokenizer, cache) != _encode_per_text(
        probe, tokenizer
    ):
        tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
        return lambda texts: _encode_per_text(texts, tokenizer_bc.value)
    # Each worker loads a broadcast value once, so its word cache persists across tasks.
    tokenizer_and_cache_bc = spark.sparkContext.broadcast((tokenizer, cache))
    return lambda texts: _encode_with_word_cache(texts, *tokenizer_and_cache_bc.value)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each document, append ``eos_id``, and write to ``path``, which must be a new directory.

    Null or empty text produces only ``eos_id``. Rows are sorted by ``doc_id`` with nulls last, and
    ties are broken by text hash. Duplicate rows are preserved.
    """
    spark = docs.sparkSession
    encode_texts = _build_text_encoder(spark, load_tokenizer(tokenizer_file))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in slice_text_batches(batches, SLICE_BYTES):
            encoded = encode_texts(batch["text"])
            text_offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.flatten().to_numpy(), text_offsets[1:], eos_id)
            offsets = text_offsets + np.arange(len(text_offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard_id, np.int32),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    tokens = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            encode_partition,
            "doc_id long, shard int, offset long, n_tokens long, ids array<int>",
        )
    )
    tokens.write.options(**layout.options()).parquet(f"{path}/tokens")

    # This unpartitioned window has only one row per file, so it stays small at any scale.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards = (
        spark.read.parquet(f"{path}/tokens")
        .groupBy("shard")
        .agg(
            F.sum("n_tokens").alias("shard_tokens"), F.max("n_tokens").alias("longest")
        )
        .withColumn(
            "shard_start", F.zeroifnull(F.sum("shard_tokens").over(preceding_shards))
        )
    )
    shards.write.parquet(f"{path}/shards")


def read_token_files(
    spark: SparkSession, path: str, predicate: Column | None = None
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)``, where ``start`` is the document's global token offset.

    ``predicate`` filters the stored columns. Filters on ``doc_id`` are pushed down even without it.
    """
    tokens, shards = [
        spark.read.parquet(f"{path}/{subdir}") for subdir in ("tokens", "shards")
    ]
    tokens = tokens if predicate is None else tokens.filter(predicate)
    start = (F.col("shard_start") + F.col("offset")).alias("start")
    joined = tokens.join(broadcast_if_small(shards, shards.count()), "shard")
    return joined.select("doc_id", start, "n_tokens", "ids")


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the documents that overlap the token range ``[start, end)``."""
    shard_start = F.col("shard_start")
    shard_tokens = F.col("shard_tokens")
    shards = spark.read.parquet(f"{path}/shards").filter(
        (shard_start < end) & (shard_start + shard_tokens > start)
    )
    shard_info = F.struct("shard", "shard_start", "longest")
    first, last = shards.agg(F.min(shard_info), F.max(shard_info)).first()
    predicate = F.lit(False)
    if first:
        shard_id, offset = F.col("shard"), F.col("offset")
        predicate = (
            shard_id.between(first.shard, last.shard)
            & (
                (shard_id > first.shard)
                | (offset > start - first.shard_start - first.longest)
            )
            & ((shard_id < last.shard) | (offset < end - last.shard_start))
        )
    return read_token_files(spark, path, predicate).filter(
        F.col("start") + F.col("n_tokens") > start
    )
