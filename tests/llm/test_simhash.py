"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from metricloom.llm import simhash
from metricloom.llm.components import find_connected_components
from tests.llm.texts import EDGE_CASE_ROWS, to_multiset, documents, generate_text
from tests.support import make_df


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_groups(fingerprints: set[int]) -> dict[int, frozenset[int]]:
    groups = {fp: frozenset([fp]) for fp in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if ((left ^ right) % 2**64).bit_count() <= 4 and left not in groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


@pytest.fixture(scope="module")
def corpus():
    base_words = generate_text(1, 600).split(" ")
    near_duplicate_rows = [
        (k, " ".join([*base_words[: 9 * k], "edit", *base_words[9 * k :]]))
        for k in range(10, 50)
    ]
    unrelated_rows = [(k, generate_text(k, 80)) for k in range(100, 130)]
    rows = [
        *near_duplicate_rows,
        *unrelated_rows,
        *EDGE_CASE_ROWS,
        (7, generate_text(100, 80).upper()),
        (8, generate_text(8, 66_000)),
    ]
    rows += [(None, generate_text(101, 80))]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_groups(set(fingerprints))
    id_fingerprint_pairs = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    group_ids = [
        min(
            (
                doc_id
                for doc_id, other_fp in id_fingerprint_pairs
                if other_fp in groups[fp]
            ),
            default=None,
        )
        for fp in fingerprints
    ]
    return rows, fingerprints, group_ids


def test_groups_match_all_pairs_reference(spark, corpus):
    rows, fingerprints, group_ids = corpus
    assert len(set(fingerprints[:40])) > 5 > len(set(group_ids[:40]))
    expected = [
        (doc_id, fp, group_id)
        for (doc_id, _), fp, group_id in zip(rows, fingerprints, group_ids)
    ]
    assert to_multiset(
        simhash.find_near_duplicate_groups(documents(spark, rows))
    ) == to_multiset(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, corpus):
    rows, _, group_ids = corpus
    docs_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {row for row, group_id in zip(rows, group_ids) if row[0] == group_id}
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


def test_every_four_bit_difference_is_excluded_by_some_mask():
    bit_positions = np.array(list(combinations(range(64), 4)), np.uint64)
    differences = (np.uint64(1) << bit_positions).sum(axis=1).view(np.int64)
    masks = simhash.build_covering_masks(4)
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert {(mask % 2**64).bit_count() for mask in masks} <= {32, 33, 34}


def test_oversized_buckets_preserve_connectivity(spark):
    rng = random.Random(3)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = [rng.sample(range(64), rng.randint(1, 6)) for _ in range(500)]
    fingerprints = {
        to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    }
    fingerprints_df = make_df(spark, "fingerprint long", [(fp,) for fp in fingerprints])
    roots_df = find_connected_components(
        simhash.find_near_duplicate_edges(fingerprints_df, 4, max_bucket=16)
    )
    expected_roots = {
        fp: min(group) for fp, group in reference_groups(fingerprints).items()
    }
    assert dict(roots_df.collect()) == {
        fp: root for fp, root in expected_roots.items() if fp != root
    }


def test_connected_components_map_shuffled_chains_to_minimum_node(spark):
    nodes = random.Random(4).sample(range(-30, 30), 60)
    chains = [nodes[:40], nodes[40:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [(99, 99)]
    expected = {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }
    assert (
        dict(
            find_connected_components(make_df(spark, "a long, b long", edges)).collect()
        )
        == expected
    )
