"""Detect benchmark contamination in a training corpus using a positional inverted index.

The index is partitioned by document, as in a search engine: each segment holds the postings for a
few megabytes of text. This keeps posting lists short even for the most frequent words, and no task
processes more than one segment at a time. Each window of benchmark words is routed to the segments
containing its rarest term, where its posting lists are shifted by their offsets in the window and
intersected, rarest term first.

The corpus is indexed once, and any number of benchmarks can be searched without reading it again.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.batches import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    slices,
    split_words,
    slice_text_batches,
)
from metricloom.llm.corpus import document_key, filter_by_keys, materialize, text_bytes
from metricloom.llm.expressions import slice_array
from metricloom.operators.frames import broadcast_if_small

WINDOW_WORDS = 10
SLOP = 2
SEGMENT_BYTES = 16 << 20
WINDOWS_PER_BLOCK = 200_000

SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
# Words are never empty, so the empty term can mark the position before each document.
BOUNDARY_TERM = b""
SENTINEL_POSITION = 1 << 31
MATCHES_SCHEMA = "array<struct<start: int, end: int, exact: boolean, item_id: string>>"


def terms_of(texts: pa.Array) -> pa.Array:
    """Tokenize texts into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""
    data, offsets = to_bytes_and_offsets(texts)
    return split_words(to_binary_array(data.tobytes().lower(), offsets), SEPARATORS)


def _build_posting_lists(batch: pa.RecordBatch, segment_id: int) -> pa.RecordBatch:
    words = terms_of(batch["text"])
    encoded = words.flatten().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64) + 1
    term_ids = np.insert(term_ids, words.offsets.to_numpy()[:-1], 0)
    counts = np.bincount(term_ids)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(np.int32)
    doc_metadata = pa.StructArray.from_arrays(
        [batch["key"], words.value_lengths()], ["key", "n_words"]
    )
    return pa.record_batch(
        {
            "segment": np.full(len(counts), segment_id),
            "term": pa.concat_arrays([pa.array([BOUNDARY_TERM]), encoded.dictionary]),
            "count": counts,
            "positions": to_list_array(positions, sizes_to_offsets(counts)),
            "documents": to_list_array(
                doc_metadata, np.append(0, np.full(len(counts), len(batch)))
            ),
        }
    )


def build_inverted_index(
    docs: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build and materialize an index of all words as (segment, term, count, positions, documents).

    Positions are relative to the segment. The boundary term's row lists the segment's documents.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, batch in enumerate(
            slice_text_batches(batches, segment_bytes), first_segment_id
        ):
            yield _build_posting_lists(batch, segment_id)

    texts = docs.select(document_key(), text_bytes().alias("text"))
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"""segment long, term binary, count long, positions array<int>,
        documents array<struct<key: {key_type}, n_words: int>>"""
    return materialize(texts.mapInArrow(index_partition, schema), "postings")


def _build_item_windows(items: DataFrame, window_size: int) -> DataFrame:
    """Return each item's distinct windows as (window, item_id, terms). Short items yield one."""
    words = F.col("words")
    tokenize = F.arrow_udf(terms_of, "array<binary>")
    length = F.least(F.size(words), F.lit(window_size))
    starts = F.sequence(F.lit(0), F.size(words) - length)
    terms = F.explode(
        F.transform(starts, lambda start: slice_array(words, start, length))
    )
    windows = (
        items.select(
            F.col("item_id").cast("string"), tokenize(text_bytes()).alias("words")
        )
        .select("item_id", terms.alias("terms"))
        .filter(F.size("terms") > 0)
        .distinct()
    )
    return materialize(
        windows.withColumn("window", F.monotonically_increasing_id()), "windows"
    )


class _IndexSegment:
    """One segment's posting lists for the query terms."""

    def __init__(self, postings: pa.Table):
        self.terms, self.lists = [
            postings[name].combine_chunks() for name in ("term", "positions")
        ]
        self.counts = self.lists.value_lengths().to_numpy()
        self.boundaries = self.lists[
            self.terms.index(BOUNDARY_TERM).as_py()
        ].values.to_numpy()
        term_ids = np.repeat(np.arange(len(self.terms)), self.counts)
        self._postings = np.append(
            term_ids << 32 | self.lists.flatten().to_numpy(), 1 << 62
        )

    def following(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the corresponding position."""
        next_postings = self._postings[
            np.searchsorted(self._postings, (term_ids << 32) + positions)
        ]
        return np.minimum(next_postings - (term_ids << 32), SENTINEL_POSITION)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.boundaries, positions, side="right") - 1

    def occurrences(self, phrases: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield stacked (phrase index, start, end) arrays for equal-length phrases of term IDs."""
        length = phrases.shape[1]
        offsets_by_freq = np.argsort(self.counts[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), offsets_by_freq[:, 0]]
        for chunk in slices(self.counts[rarest_terms], 1 << 18):
            anchors = self.lists.take(rarest_terms[chunk])
            phrase_idx = chunk.start + anchors.value_parent_indices().to_numpy()
            start = anchors.flatten().to_numpy() - offsets_by_freq[phrase_idx, 0]
            # Inserted words may precede the anchor, so also try earlier start positions.
            phrase_idx = phrase_idx.repeat(slop + 1)
            start = (start[:, None] - np.arange(slop + 1)).ravel()
            for rank in range(1, length):
                offset = offsets_by_freq[phrase_idx, rank]
                expected = start + offset
                within_slop = (
                    self.following(phrases[phrase_idx, offset], expected)
                    <= expected + slop
                )
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]
            end = start
            for offset in range(length):
                end = self.following(phrases[phrase_idx, offset], end) + 1
            is_match = self.following(phrases[phrase_idx, 0], start) == start
            is_match &= end <= start + length + slop
            is_match &= self.document_at(start) == self.document_at(end - 1)
            yield np.stack([phrase_idx, start, end])[:, is_match]


def _search_postings(windows: pa.Table, postings: pa.Table, slop: int) -> pa.Table:
    """Return (segment, document, matches), merging each item's overlapping windows."""
    segment = _IndexSegment(postings)
    terms = windows["terms"].combine_chunks()
    lengths = terms.value_lengths().to_numpy()
    hits = [np.empty((3, 0), np.int64)]
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        term_ids = pc.index_in(terms.take(rows).flatten(), segment.terms).fill_null(-1)
        phrases = term_ids.to_numpy().astype(np.int64).reshape(-1, length)
        has_all_terms = phrases.min(axis=1) >= 0
        for phrase_idx, start, end in segment.occurrences(phrases[has_all_terms], slop):
            hits.append(np.stack([rows[has_all_terms][phrase_idx], start, end]))
    window_idx, start, end = np.concatenate(hits, axis=1)

    item_ids = (
        windows["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    is_exact = end - start == lengths[window_idx]
    group_key = (
        item_ids.indices.to_numpy()[window_idx].astype(np.int64) << 1 | is_exact
    ) << 32
    # Merge intervals: sort starts and ends separately, then split where a start exceeds the prior end.
    start, end = np.sort(group_key | start), np.sort(group_key | end)
    is_span_start = start > np.append(-1, end)[:-1]
    start, end = start[is_span_start], end[np.roll(is_span_start, -1)]
    sort_idx = np.argsort(start.astype(np.int32))
    group_key, start, end = start[sort_idx] >> 32, *[
        x[sort_idx].astype(np.int32) for x in (start, end)
    ]

    doc_idx = segment.document_at(start)
    doc_start = segment.boundaries[doc_idx] + 1
    fields = {
        "start": start - doc_start,
        "end": end - doc_start,
        "exact": group_key % 2 == 1,
    }
    matches = pa.record_batch(
        fields | {"item_id": item_ids.dictionary.take(group_key >> 1)}
    )
    documents, counts = np.unique(doc_idx, return_counts=True)
    return pa.table(
        {
            "segment": np.full(len(documents), postings["segment"][0].as_py()),
            "document": documents.astype(np.int32),
            "matches": to_list_array(
                matches.to_struct_array(), sizes_to_offsets(counts)
            ),
        }
    )


def find_matches(
    index: DataFrame,
    items: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = SLOP,
    windows_per_block: int = WINDOWS_PER_BLOCK,
) -> DataFrame:
    """Search for items (``item_id``, ``text``) and return (key, n_words, matches) per indexed row.

    Each match is (start, end, exact, item_id) in word positions. An exact match has ``window_size``
    consecutive words of the item. A proximity match has the same words in order, with one to
    ``slop`` other words between them. Items with no words never match. Large benchmarks are
    searched in blocks of windows, which does not affect the result.
    """
    windows = _build_item_windows(items, window_size)
    num_blocks = max(1, ceil(windows.count() / windows_per_block))
    windows = windows.withColumn(
        "block", F.pmod(F.xxhash64("item_id"), F.lit(num_blocks))
    )
    term_hash = F.xxhash64("term").alias("term_hash")
    terms_with_boundary = F.explode(
        F.array_append("terms", F.lit(BOUNDARY_TERM))
    ).alias("term")
    query_terms = (
        windows.select("block", terms_with_boundary)
        .select("block", term_hash)
        .distinct()
    )
    query_terms = materialize(query_terms, "searched-terms")
    query_terms = broadcast_if_small(query_terms, query_terms.count())
    postings = index.select("*", term_hash).join(query_terms, "term_hash")

    term_counts = materialize(
        postings.select("segment", "term", "count").distinct(), "term-counts"
    )
    term_totals = materialize(
        term_counts.groupBy("term").agg(F.sum("count").alias("total")), "term-totals"
    )
    rarest_terms = (
        windows.select("window", F.explode("terms").alias("term"))
        .join(term_totals, "term", "left")
        .groupBy("window")
        .agg(F.min_by("term", F.zeroifnull("total")).alias("term"))
    )
    routed_windows = windows.join(rarest_terms, "window").join(term_counts, "term")

    group_cols = ["segment", "block"]
    doc_matches = (
        materialize(
            routed_windows.select(*group_cols, "item_id", "terms"), "routed-windows"
        )
        .groupBy(*group_cols)
        .cogroup(postings.select(*group_cols, "term", "positions").groupBy(*group_cols))
        .applyInArrow(
            lambda windows, postings: _search_postings(windows, postings, slop),
            f"segment long, document int, matches {MATCHES_SCHEMA}",
        )
        .groupBy("segment", "document")
        .agg(F.sort_array(F.flatten(F.collect_list("matches"))).alias("matches"))
    )
    documents = index.select(
        "segment", F.posexplode("documents").alias("document", "about")
    )
    return documents.join(doc_matches, ["segment", "document"], "left").select(
        "about.key",
        F.col("about.n_words").cast("long").alias("n_words"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. Matches must be sorted by start."""

    def add_match(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc.reach, match.end)
        word_count = acc.words + max_end - F.greatest(acc.reach, match.start)
        return F.struct(word_count.alias("words"), max_end.alias("reach"))

    initial = F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach"))
    return F.aggregate(matches, initial, add_match).words


def measure_contamination(
    docs: DataFrame, items: DataFrame, window_size: int = WINDOW_WORDS, slop: int = SLOP
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, item_ids, near_item_ids, matches) for every row.

    ``n_hit`` counts the words covered by exact matches, and ``item_ids`` lists the matching items,
    sorted as strings. ``near_item_ids`` lists items with only proximity matches. An item with a
    null ID counts toward ``n_hit`` but appears in neither list. A null text has no words.
    """
    matches = F.col("matches")
    exact_matches = F.filter(matches, lambda match: match.exact)

    def get_item_ids(match_array: Column) -> Column:
        return F.sort_array(F.array_distinct(F.array_compact(match_array.item_id)))

    return find_matches(build_inverted_index(docs), items, window_size, slop).select(
        "key.doc_id",
        "n_words",
        _count_covered_words(exact_matches).cast("long").alias("n_hit"),
        get_item_ids(exact_matches).alias("item_ids"),
        F.array_except(get_item_ids(matches), get_item_ids(exact_matches)).alias(
            "near_item_ids"
        ),
        matches,
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows containing an exact match of any benchmark window, preserving all columns."""
    doc_matches = find_matches(build_inverted_index(docs), items, window_size, slop=0)
    contaminated_keys = materialize(
        doc_matches.filter(F.size("matches") > 0).select("key"), "contaminated"
    )
    return filter_by_keys(docs, contaminated_keys, "left_anti")
