"""Byte-level BPE tokenization using a lookup table of distinct words.

A corpus has far fewer distinct words than word occurrences, so Spark splits the texts, encodes each
distinct word once, and joins the token ids back to every occurrence. The most frequent words, up to
a fixed byte budget, use a broadcast join. They cover nearly all of the text and all of the hot
keys. The remaining rare words use a shuffle join. Decoding joins each id to its vocabulary piece.
"""

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from metricloom.llm.batches import SLICE_BYTES, to_bytes_and_offsets
from metricloom.llm.corpus import (
    document_key,
    build_top_frequency_filter,
    materialize,
    text_bytes,
    text_or_empty,
)
from metricloom.llm.vocabularies import encode_words, id_lists, load_tokenizer

# A word is optional whitespace followed by either letters up to a space, full stop, comma or
# similar, or everything up to the next whitespace. The first branch is only a fast path for the
# most common case. The tokenizer also splits at these boundaries, and at additional ones when it
# encodes the word, so the ids match its own even if it supports newer Unicode letters than the JVM.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
WORD_PATTERN = rf" [a-z]+(?=[ -/])|{WHITESPACE_PATTERN}*(?:\p{{L}}+(?=[ -/])|[^{WHITESPACE_PATTERN}]+)|{WHITESPACE_PATTERN}+"
BROADCAST_BYTES = 48 << 20
ROW_OVERHEAD_BYTES = 64
# Array positions (lanes) handled per row, since emitting a row costs far more than joining it.
# Much larger values would make the generated method too long for the JVM to compile.
WORD_LANES, ID_LANES = 8, 16


def _load_byte_level_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer, raising ``ValueError`` if a word's ids could depend on adjacent words."""
    tokenizer = load_tokenizer(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    added_tokens_within_words = all(
        re.fullmatch(r"[^\w\s]\S*", token.content)
        and not (token.lstrip or token.rstrip or token.single_word)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        tokenizer.normalizer is not None
        or not is_plain_byte_level
        or not added_tokens_within_words
    ):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer that encodes word by word"
        )
    return tokenizer


def pre_tokenize(text: Column) -> Column:
    """Split text into words that concatenate back to the original text."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def build_word_table(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return (word, count, ids) for each distinct word in the corpus, with ids packed as binary."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        _load_byte_level_tokenizer(tokenizer_file)
    )

    @F.arrow_udf("binary")
    def encode_batch(words: pa.Array) -> pa.Array:
        return encode_words(tokenizer.value, words.to_pylist())

    word_counts = (
        docs.select(F.explode(pre_tokenize(text_or_empty())).alias("word"))
        .groupBy("word")
        .count()
    )
    return materialize(
        word_counts.withColumn("ids", encode_batch(text_bytes("word"))), "words"
    )


def _join_positions(
    df: DataFrame, keys_col: str, lookup_table: DataFrame, num_lanes: int
) -> tuple[DataFrame, list[Column]]:
    """Join each element of the array ``keys_col`` to one broadcast (key, value) lookup table.

    Returns a DataFrame and its lookup value columns. Each output row covers ``num_lanes`` positions
    starting at ``at``, and each input row produces at least one. Generated code passes the array by
    reference, so it is not copied for each output row.
    """
    chunk_starts = F.sequence(
        F.lit(0), F.greatest(F.size(keys_col) - 1, F.lit(0)), F.lit(num_lanes)
    )
    df = df.withColumn("at", F.explode_outer(chunk_starts))
    for lane in range(num_lanes):
        lookup = F.broadcast(lookup_table.toDF(f"key_{lane}", f"value_{lane}"))
        df = df.join(
            lookup, F.get(keys_col, F.col("at") + lane) == F.col(f"key_{lane}"), "left"
        )
    return df, [F.col(f"value_{lane}") for lane in range(num_lanes)]


def _reassemble_rows(
    df: DataFrame,
    lane_cols: Iterable[Column],
    result_type: DataType,
    build_array: Callable[[np.ndarray, np.ndarray], pa.Array],
) -> DataFrame:
    """Merge the chunks from ``_join_positions`` into one (row, whole) record per original row.

    ``whole`` is built from the concatenated bytes of all positions. A broadcast join keeps a row's
    chunks contiguous and in order. This avoids a group-by, which would shuffle and sort every token
    in the corpus.
    """

    def find_row_starts(batch: pa.RecordBatch) -> np.ndarray:
        return np.flatnonzero(batch["row"].value_lengths())

    def merge_chunks(pending: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(pending)
        data, offsets = to_bytes_and_offsets(batch["part"])
        merged = build_array(
            data, offsets[np.append(find_row_starts(batch), len(batch))]
        )
        return pa.record_batch({"row": batch["row"].flatten(), "whole": merged})

    def reassemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending, pending_bytes = [], 0
        for batch in batches:
            if pending_bytes >= SLICE_BYTES and len(
                row_starts := find_row_starts(batch)
            ):
                yield merge_chunks([*pending, batch[: row_starts[0]]])
                pending = []
                pending_bytes = 0
                batch = batch[row_starts[0] :]
            pending.append(batch)
            pending_bytes += batch.nbytes
        if pending:
            yield merge_chunks(pending)

    chunk_data = F.concat(*[F.coalesce(lane, F.lit(b"")) for lane in lane_cols])
    # Later chunks get an empty array, because Arrow is slow to write null lists.
    row_if_first_chunk = F.when(F.col("at") == 0, F.array("row")).otherwise(F.array())
    schema = StructType([df.schema["row"]]).add("whole", result_type)
    return df.select(
        row_if_first_chunk.alias("row"), chunk_data.alias("part")
    ).mapInArrow(reassemble_partition, schema)


def _collect_rare_words(
    docs: DataFrame, frequent_words: DataFrame, rare_words: DataFrame
) -> DataFrame:
    """Return (key, rare) with the positions and ids of each document's rare words, in order."""
    words = docs.select(document_key(), pre_tokenize(text_or_empty()).alias("words"))
    occurrences = words.select(
        "key", F.posexplode_outer("words").alias("position", "word")
    )
    rare_occurrences = occurrences.join(
        F.broadcast(frequent_words.select("word")), "word", "left_anti"
    )
    sorted_entries = F.sort_array(F.collect_set(F.struct("position", "ids")))
    return materialize(
        rare_occurrences.join(rare_words, "word")
        .groupBy("key")
        .agg(sorted_entries.alias("rare")),
        "rare-words",
    )


def _align_rare_word_ids(rare_words: Column) -> Column:
    """Return an array of rare-word ids indexed by word position, with nulls in the gaps."""

    def pad_to_position(word: Column, i: Column) -> Column:
        gap_size = word.position - F.coalesce(
            F.get(rare_words, i - 1).position + 1, F.lit(0)
        )
        return F.concat(
            F.array_repeat(F.lit(None).cast("binary"), gap_size), F.array(word.ids)
        )

    return F.flatten(F.transform(rare_words, pad_to_position))


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    broadcast_bytes: int = BROADCAST_BYTES,
    pack_texts: bool = True,
) -> DataFrame:
    """Tokenize each document and return (doc_id, ids).

    The ids match the tokenizer's encoding of the full text without adding special tokens. Null or
    empty text produces no ids. ``broadcast_bytes`` only controls which words use the broadcast
    join. ``pack_texts`` compresses the texts before the shuffle, which saves disk space but needs
    memory for one extra Python worker per task. Neither option changes the ids.
    """
    word_table = build_word_table(docs, tokenizer_file)
    row_bytes = F.octet_length("word") + F.length("ids") + ROW_OVERHEAD_BYTES
    is_frequent = build_top_frequency_filter(
        word_table, F.col("count"), row_bytes, broadcast_bytes
    )
    frequent_words, rare_words = [
        word_table.filter(condition).drop("count")
        for condition in (is_frequent, ~is_frequent)
    ]

    # Texts dominate the shuffle, and this makes them a third smaller than the shuffle codec does.
    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        codec = zstandard.ZstdCompressor(level=1)
        return pa.array((codec.compress(text.as_py()) for text in texts), pa.binary())

    @F.arrow_udf("binary")
    def decompress(texts: pa.Array) -> pa.Array:
        codec = zstandard.ZstdDecompressor()
        return pa.array((codec.decompress(text.as_py()) for text in texts), pa.binary())

    shuffle_payload = text_or_empty()
    restored_text = F.col("text")
    if pack_texts:
        shuffle_payload = compress(text_bytes())
        restored_text = decompress("text").cast("string")
    texts = docs.select(document_key(), shuffle_payload.alias("text"))
    texts = texts.join(
        _collect_rare_words(docs, frequent_words, rare_words).hint("merge"),
        "key",
        "left",
    )
    words = texts.select(
        F.struct("key.doc_id").alias("row"),
        pre_tokenize(restored_text).alias("words"),
        _align_rare_word_ids(F.col("rare")).alias("rare_ids"),
    )
    words, lane_cols = _join_positions(words, "words", frequent_words, WORD_LANES)
    lane_cols = [
        F.coalesce(ids, F.get("rare_ids", F.col("at") + lane))
        for lane, ids in enumerate(lane_cols)
    ]
    encoded_df = _reassemble_rows(words, lane_cols, ArrayType(IntegerType()), id_lists)
    return encoded_df.select("row.doc_id", F.col("whole").alias("ids"))


def _pieces(tokenizer: Tokenizer) -> pa.Table:
    """Return an (id, piece) table mapping each token id to its bytes.

    A byte-level vocabulary represents visible Latin-1 bytes as their own characters and maps the
    remaining bytes, in order, to code points starting at U+0100.
    """
    visible_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    remapped_bytes = sorted(set(range(0x100)) - set(visible_bytes))
    char_to_byte = {chr(b): b for b in visible_bytes} | {
        chr(0x100 + i): b for i, b in enumerate(remapped_bytes)
    }
    vocabulary = tokenizer.get_vocab()
    piece_bytes = [
        (
            bytes(map(char_to_byte.get, piece))
            if char_to_byte.keys() >= set(piece)
            else piece.encode()
        )
        for piece in vocabulary
    ]
    return pa.table(
        {"id": pa.array(vocabulary.values(), pa.int32()), "piece": piece_bytes}
    )


def _decode_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    spans = zip(offsets, offsets[1:])
    return pa.array(
        [data[start:end].tobytes().decode(errors="replace") for start, end in spans]
    )


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add a ``text`` column decoded from each row's ``ids``, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 is
    replaced with U+FFFD. Only the vocabulary is broadcast, and nothing is shuffled.
    """
    pieces = tokens.sparkSession.createDataFrame(
        _pieces(_load_byte_level_tokenizer(tokenizer_file))
    )
    df = tokens.select(F.struct("*").alias("row"), "ids")
    df, lane_cols = _join_positions(df, "ids", materialize(pieces, "pieces"), ID_LANES)
    decoded_df = _reassemble_rows(df, lane_cols, StringType(), _decode_texts)
    row = F.col("row").withField("text", F.col("whole"))
    return decoded_df.select(row.alias("row")).select("row.*")
