"""Tests for content-defined chunking and passage deduplication."""

import random
from itertools import pairwise

import numpy as np
import pytest

from metricloom.llm import passages
from tests.llm.texts import EDGE_CASE_ROWS, to_multiset, documents, generate_text


def get_chunk_bounds(*texts: bytes) -> list[int]:
    offsets = np.cumsum([0, *map(len, texts)])
    return passages.find_chunk_boundaries(
        np.frombuffer(b"".join(texts), np.uint8), offsets, 16
    ).tolist()


@pytest.mark.parametrize("size", [0, 1, 15, 17, 32, 33, 49, 3000])
def test_chunk_boundaries_are_local_minima_of_rolling_hash(size):
    text = generate_text(1, 600).encode()[:size]
    hashes = []
    rolling_hash = 0
    for byte in text:
        rolling_hash = (2 * rolling_hash + int(passages.GEAR[byte])) % 2**16
        hashes.append(rolling_hash)
    neighbor_hashes = {
        k: hashes[k - 16 : k] + hashes[k + 1 : k + 17] for k in range(32, size - 16)
    }
    cut_points = [
        0,
        *[k for k, neighbors in neighbor_hashes.items() if hashes[k] < min(neighbors)],
        size,
    ]
    starts = [start for span in pairwise(cut_points) for start in range(*span, 64)]
    assert get_chunk_bounds(text) == [*starts, size]


def test_short_period_text_is_split_at_max_chunk_size():
    assert get_chunk_bounds(b"la " * 50) == [0, 64, 128, 150]


def test_insertion_or_adjacent_document_preserves_distant_boundaries():
    text = generate_text(2, 300).encode()
    shifted_bounds = {bound - 7 for bound in get_chunk_bounds(b"Ahem!! " + text)}
    assert {bound for bound in get_chunk_bounds(text) if bound > 99} == {
        bound for bound in shifted_bounds if bound > 99
    }
    assert get_chunk_bounds(b"before", text)[1:] == [
        bound + 6 for bound in get_chunk_bounds(text)
    ]


def test_removes_later_occurrences_and_preserves_clean_texts(spark):
    shared_passages = {k: generate_text(1000 + k, 51, line_words=99) for k in range(60)}
    cjk_text = "".join(map(chr, random.Random(1).choices(range(0x4E00, 0x9000), k=400)))
    long_text = generate_text(5000, 100_000)
    original_rows = [
        (
            k,
            f"{generate_text(k, 30 + k)} {shared_passages[k]} {generate_text(2000 + k, 30)}",
        )
        for k in shared_passages
    ]
    original_rows += [(60, cjk_text), (61, long_text)]
    duplicate_cases = {
        100
        + k: (
            generate_text(100 + k, 40),
            shared_passages[k],
            generate_text(200 + k, 40),
        )
        for k in shared_passages
    }
    duplicate_cases[None] = (
        generate_text(300, 40),
        shared_passages[0],
        generate_text(301, 40),
    )
    duplicate_cases[160] = (generate_text(302, 40), cjk_text, generate_text(303, 40))
    duplicate_cases[161] = (generate_text(304, 40), long_text, generate_text(305, 40))
    duplicate_cases[162] = (
        generate_text(306, 80),
        generate_text(306, 80),
        generate_text(307, 40),
    )
    clean_rows = [(k, generate_text(k, 200)) for k in range(400, 440)] + [
        row for row in EDGE_CASE_ROWS if row[0]
    ]
    clean_rows += [clean_rows[0]]
    rows = [
        *original_rows,
        *clean_rows,
        *[(doc_id, " ".join(parts)) for doc_id, parts in duplicate_cases.items()],
    ]

    result = passages.drop_repeated_passages(documents(spark, rows)).collect()
    assert len(result) == len(rows)
    rows_without_repeats = [
        (row.doc_id, row.text) for row in result if not row.n_repeated_bytes
    ]
    assert to_multiset(rows_without_repeats) == to_multiset(
        (doc_id, text or "") for doc_id, text in clean_rows
    )
    rows_by_id = {row.doc_id: row for row in result}
    assert all(rows_by_id[k].text == text for k, text in original_rows)
    for doc_id, (prefix, passage, suffix) in duplicate_cases.items():
        row = rows_by_id[doc_id]
        assert (
            row.text.startswith(prefix)
            and row.text.endswith(suffix)
            and "�" not in row.text
        )
        assert len(passage) - 170 < row.n_removed_chars <= len(passage) + 2
        assert len(row.text) + row.n_removed_chars == len(
            f"{prefix} {passage} {suffix}"
        )
        if passage != cjk_text:
            assert set(row.text.split()) <= set(f"{prefix} {passage} {suffix}".split())
