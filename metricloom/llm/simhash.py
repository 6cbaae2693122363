"""Near-duplicate document detection using 64-bit SimHash fingerprints.

Similar fingerprints are found with covering locality-sensitive hashing (Pagh, "Locality-sensitive
Hashing without False Negatives", 2016): each hash table is keyed on the bits of one mask, and the
masks guarantee that any two fingerprints within the Hamming radius collide in at least one table.

Exact duplicates share a fingerprint and are searched once. Oversized buckets are split recursively
on the bits outside their mask, so no bucket is dropped or grows too large for a task. Each bucket
emits only enough edges to connect its near duplicates, rather than all pairs.
"""

from collections.abc import Iterable, Iterator
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.batches import slices
from metricloom.llm.components import find_connected_components
from metricloom.llm.corpus import document_key, filter_by_keys, materialize, text_bytes
from metricloom.operators.frames import broadcast_if_small, union_by_name

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
MAX_BUCKET_SIZE = 1 << 13
BLOCK_SIZE = 1 << 16


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    words, remaining = [], text.lower()
    while remaining:
        block = remaining.split(maxsplit=BLOCK_SIZE)
        remaining = block.pop() if len(block) > BLOCK_SIZE else b""
        words = words[len(words) - shingle_words + 1 :] + block
        shingles = zip(*[words[k:] for k in range(min(shingle_words, len(words)))])
        hash_iter = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
        )
        hashes = np.fromiter(hash_iter, ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of ``text`` as a long.

    A bit is 1 if it is set in the XXH64 hash of more than half the shingles. Words are split on
    ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words hashes to zero.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash_udf(text_bytes())


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Extend ``base_mask`` so that any ``radius`` free bits are all excluded by at least one mask.

    Each free bit is assigned a non-zero binary vector of length radius + 1. The mask for a vector
    contains the bits whose assigned vector has an odd dot product with it. Any ``radius`` vectors
    are orthogonal to some non-zero vector. Assigning odd-weight vectors first keeps each mask at
    about half of the free bits, even when few remain. Masks are signed to match Spark's longs.
    """
    vectors = range(1, 2 << radius)
    vector_cycle = cycle(
        sorted(vectors, key=lambda v: (v.bit_count() % 2 == 0, v.bit_count()))
    )
    bits = [1 << position for position in range(63)] + [-1 << 63]
    assignments = list(zip([bit for bit in bits if not base_mask & bit], vector_cycle))
    return [
        base_mask
        | sum(
            bit for bit, assigned in assignments if (assigned & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def _union_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each node pair in place. Paths are fully compressed before and after."""
    while (is_disjoint := root[left] != root[right]).any():
        left = root[left[is_disjoint]]
        right = root[right[is_disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root[:] = grandparent


def _find_spanning_edges(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Return at most one edge per fingerprint, connecting each bucket's pairs within ``radius``."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    nodes, node_idx = np.unique(members, return_inverse=True)
    bits = members.view(np.uint64)
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    root = np.arange(len(nodes))
    left = np.arange(len(members))
    for step in range(1, sizes.max()):
        left = left[left + step < bucket_end[left]]
        matches = left[np.bitwise_count(bits[left] ^ bits[left + step]) <= radius]
        _union_sets(root, node_idx[matches], node_idx[matches + step])
    has_parent = nodes != nodes[root]
    return pa.record_batch(
        {"fingerprint": nodes[has_parent], "other": nodes[root[has_parent]]}
    )


def _refine_masks(members: DataFrame, masks: Iterable[int], radius: int) -> DataFrame:
    """Return (fingerprint, mask) rows with each mask replaced by all of its refined masks."""
    pairs = [
        (mask, refined)
        for mask in masks
        for refined in build_covering_masks(radius, mask)
    ]
    mask_lookup = members.sparkSession.createDataFrame(
        pa.table(list(zip(*pairs)), ["mask", "finer"])
    )
    joined = members.join(broadcast_if_small(mask_lookup, len(pairs)), "mask")
    return materialize(
        joined.select("fingerprint", F.col("finer").alias("mask")).distinct(), "members"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges that connect near duplicates among distinct fingerprints.

    The connected components are the same as if every pair within ``radius`` had an edge.
    ``max_bucket`` only controls when a bucket is split, and does not affect the components.
    """
    spark = fingerprints.sparkSession
    bucket_cols = ["mask", "masked"]
    # Repartition first: size-based partitioning would not account for exploding each row by mask.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    masks = F.explode(F.lit(build_covering_masks(radius)).cast("array<long>")).alias(
        "mask"
    )
    members = fingerprints.repartition(n_partitions, "fingerprint").select(
        "fingerprint", masks
    )
    levels = []
    while members is not None:
        bucketed = members.withColumn(
            "masked", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        # A bucket with more than 2 ** radius members varies in more than ``radius`` bits, so every
        # refined mask gains at least one bit.
        sizes = bucketed.groupBy(*bucket_cols).count()
        oversized = materialize(
            sizes.filter(F.col("count") > max(max_bucket, 1 << radius)), "buckets"
        )
        oversized_per_mask = dict(oversized.groupBy("mask").count().collect())
        members = None
        if oversized_per_mask:
            oversized = broadcast_if_small(oversized, sum(oversized_per_mask.values()))
            members = _refine_masks(
                bucketed.join(oversized, bucket_cols, "left_semi"),
                oversized_per_mask,
                radius,
            )
            bucketed = bucketed.join(oversized, bucket_cols, "left_anti")
        levels.append(
            bucketed.groupBy(*bucket_cols).agg(
                F.collect_list("fingerprint").alias("members")
            )
        )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch["members"].value_lengths().to_numpy(), BLOCK_SIZE):
                yield _find_spanning_edges(batch["members"][rows], radius)

    candidate_buckets = (
        union_by_name(levels).filter(F.size("members") > 1).select("members")
    )
    return candidate_buckets.mapInArrow(generate_edges, "fingerprint long, other long")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints = docs.select(
        document_key(), fingerprint(shingle_words).alias("fingerprint")
    )
    return materialize(fingerprints, "fingerprints")


def _group_fingerprints(
    fingerprints: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return (fingerprint, root) per distinct fingerprint and (root, key) per canonical document."""
    canonical_doc = F.min(
        F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    ).alias("first")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(canonical_doc), "distinct-fingerprints"
    )
    components = find_connected_components(
        find_near_duplicate_edges(distinct.select("fingerprint"), max_distance)
    )
    membership = distinct.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    )
    membership = membership.withColumn("root", F.coalesce("root", "fingerprint"))
    canonical_keys = membership.groupBy("root").agg(F.min("first").key.alias("key"))
    return membership.select("fingerprint", "root"), materialize(
        canonical_keys, "firsts"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, and is null only if all of its
    ids are null. Null and blank texts have a fingerprint of zero, so they form one group.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    membership, canonical_keys = _group_fingerprints(fingerprints, max_distance)
    component_ids = membership.join(canonical_keys, "root").select(
        "fingerprint", canonical_keys.key.doc_id.alias("component_id")
    )
    labelled = fingerprints.join(
        materialize(component_ids, "component-ids"), "fingerprint"
    )
    return labelled.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns.

    The row with the smallest id is kept, with nulls last and ties broken by text digest. Among rows
    with the same id and text, an arbitrary one is kept.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    canonical_docs = filter_by_keys(
        docs, _group_fingerprints(fingerprints, max_distance)[1], "left_semi"
    )
    has_duplicate_keys = (
        not fingerprints.groupBy("key").count().filter(F.col("count") > 1).isEmpty()
    )
    return (
        canonical_docs.dropDuplicates(["doc_id", "text"])
        if has_duplicate_keys
        else canonical_docs
    )
