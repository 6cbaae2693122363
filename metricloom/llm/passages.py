"""Corpus-wide passage deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes of each text, and a chunk boundary is placed at each
strict local minimum. Boundaries depend only on the surrounding few dozen bytes, so a passage is
chunked the same way in every document, regardless of its offset. Chunks are matched by digest, so
matching shuffles only digests and positions.

Short chunks can also match by chance, so only contiguous runs of duplicate chunks count as a
passage. The first occurrence is kept. Later occurrences may leave a chunk or two at either end,
where the boundaries still depend on the surrounding text.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    slice_text_batches,
)
from metricloom.llm.corpus import apply_findings, document_key, materialize, text_bytes

# A byte no longer affects a 16-bit gear hash after 16 shifts.
GEAR_WINDOW = 16
GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
# In bytes. The average chunk size is twice this radius, and the maximum is four times.
CUT_RADIUS = 16
MIN_PASSAGE_BYTES = 128

FIRST_SPACE = re.compile(rb"\S{0,32}\s+")
LAST_WORD = re.compile(rb"(?<=\s)\S{1,32}\Z")


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at each byte, vectorized by window doubling."""
    hashes, window = GEAR[data], 1
    while window < GEAR_WINDOW:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the chunk start offsets in concatenated texts, followed by the final end offset."""
    hashes = gear_hashes(data)
    # window_min[i] is the minimum of the ``radius`` hashes starting at i.
    window_min, width = hashes, 1
    while width < radius:
        step = min(width, radius - width)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    inner = hashes[radius:-radius]
    is_local_min = (inner < window_min[: len(inner)]) & (
        inner < window_min[radius + 1 :]
    )
    minima = np.flatnonzero(is_local_min) + radius
    # Skip boundaries near either end of a text, which would depend on the adjacent text.
    text_idx = np.searchsorted(offsets, minima, side="right") - 1
    is_interior = (minima >= offsets[text_idx] + GEAR_WINDOW + radius) & (
        minima < offsets[text_idx + 1] - radius
    )
    bounds = np.sort(np.concatenate([minima[is_interior], offsets]))
    # A short repeating pattern has no strict minimum, so split it at the maximum chunk size.
    max_size = 4 * radius
    n_chunks = -(-np.diff(bounds) // max_size)
    chunk_idx = np.arange(n_chunks.sum()) - np.repeat(
        sizes_to_offsets(n_chunks)[:-1], n_chunks
    )
    return np.append(
        np.repeat(bounds[:-1], n_chunks) + chunk_idx * max_size, bounds[-1]
    )


def chunks(docs: DataFrame, radius: int = CUT_RADIUS) -> DataFrame:
    """Return (key, start, size, digest) for each chunk, in bytes. Empty texts have no chunks."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            data, offsets = to_bytes_and_offsets(batch["text"])
            bounds = find_chunk_boundaries(data, offsets, radius)
            spans = map(slice, bounds[:-1].tolist(), bounds[1:].tolist())
            digests = map(
                xxhash.xxh3_64_intdigest, map(data.tobytes().__getitem__, spans)
            )
            list_offsets = np.searchsorted(bounds, offsets)
            fields = {
                "start": (
                    bounds[:-1] - np.repeat(offsets[:-1], np.diff(list_offsets))
                ).astype(np.int32),
                "size": np.diff(bounds).astype(np.int32),
                "digest": np.fromiter(digests, np.uint64).view(np.int64),
            }
            chunk_lists = to_list_array(
                pa.record_batch(fields).to_struct_array(), list_offsets
            )
            yield pa.record_batch({"key": batch["key"], "chunks": chunk_lists})

    texts = docs.select(document_key(), text_bytes().alias("text"))
    key_type = texts.schema["key"].dataType.simpleString()
    schema = (
        f"key {key_type}, chunks array<struct<start: int, size: int, digest: long>>"
    )
    return texts.mapInArrow(chunk_batches, schema).select("key", F.inline("chunks"))


def _find_duplicate_chunks(docs: DataFrame, radius: int) -> DataFrame:
    """Return (key, start, size, is_later) for each chunk that occurs in multiple locations."""
    all_chunks = chunks(docs, radius)
    duplicate_digests = (
        all_chunks.groupBy("digest").count().filter(F.col("count") > 1).select("digest")
    )
    candidates = all_chunks.join(
        materialize(duplicate_digests, "recurring-digests"), "digest", "left_semi"
    )
    candidates = materialize(candidates, "recurring-chunks")
    location = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key", "start")
    # Duplicate rows repeat every chunk at the same location, so require two distinct locations.
    first_occurrences = (
        candidates.groupBy("digest")
        .agg(F.min(location).alias("first"), F.max(location).alias("last"))
        .filter(F.col("first") != F.col("last"))
    )
    joined = candidates.join(
        materialize(first_occurrences.drop("last"), "first-chunks"), "digest"
    )
    return joined.select(
        "key", "start", "size", (location != F.col("first")).alias("is_later")
    )


def repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_PASSAGE_BYTES, radius: int = CUT_RADIUS
) -> DataFrame:
    """Return (key, start, end, is_later) for each duplicate chunk run of at least ``min_bytes``.

    Positions are byte offsets. ``is_later`` is false for the first occurrence of the chunks,
    ordered by document id (nulls last) and then by position.
    """
    duplicate_chunks = _find_duplicate_chunks(docs, radius).distinct()
    doc_window = Window.partitionBy("key", "is_later").orderBy("start")
    # Gaps and islands: contiguous chunks have the same total gap length before them.
    run_id = F.col("start") + F.col("size") - F.sum("size").over(doc_window)
    return (
        duplicate_chunks.withColumn("run", run_id)
        .groupBy("key", "is_later", "run")
        .agg(
            F.min("start").alias("start"),
            F.max(F.col("start") + F.col("size")).alias("end"),
        )
        .filter(F.col("end") - F.col("start") >= min_bytes)
        .select("key", "start", "end", "is_later")
    )


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> str:
    """Remove the spans, narrowing each to word boundaries or else UTF-8 character boundaries."""
    segments, prev_end = [], 0
    for span in spans:
        start, end = span["start"], span["end"]
        if start and (leading_fragment := FIRST_SPACE.match(text, start - 1, end)):
            start = leading_fragment.end()
        if end < len(text) and (
            trailing_fragment := LAST_WORD.search(text, max(start, end - 32), end)
        ):
            end = trailing_fragment.start()
        while start < end and text[start] & 0xC0 == 0x80:
            start += 1
        while start < end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        segments.append(text[prev_end:start])
        prev_end = end
    return b"".join([*segments, text[prev_end:]]).decode(errors="replace")


def drop_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_PASSAGE_BYTES, radius: int = CUT_RADIUS
) -> DataFrame:
    """Remove from ``text`` every passage that occurs earlier in the corpus or in the same text.

    Adds ``n_repeated_bytes``, the length of the document's repeated passages including first
    occurrences, and ``n_removed_chars``. All rows are kept, and null text becomes an empty string.
    Rows with the same id and text are treated as one document, not as duplicates of each other.
    """
    duplicate_span = F.when(F.col("is_later"), F.struct("start", "end"))
    findings = (
        repeated_passages(docs, min_bytes, radius)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(duplicate_span)).alias("later"),
            F.sum(F.col("end") - F.col("start")).alias("repeated"),
        )
    )

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, span_lists.to_pylist())
        cleaned = (
            _remove_spans(text.as_py(), spans) if spans else None
            for text, spans in pairs
        )
        return pa.array(cleaned, pa.string(), size=len(texts))

    def build_output_columns(text: Column) -> dict[str, Column]:
        affected_text = F.when(F.array_size("later") > 0, text.cast("binary"))
        cleaned_text = F.coalesce(remove_spans_udf(affected_text, "later"), text)
        return {
            "text": cleaned_text,
            "n_repeated_bytes": F.zeroifnull("repeated"),
            "n_removed_chars": (F.length(text) - F.length(cleaned_text)).cast("long"),
        }

    return apply_findings(
        docs, materialize(findings, "repeated-passages"), build_output_columns
    )
