"""Tests for the inverted index search against a brute-force sliding-window search."""

import random
import re

from metricloom.llm import decontamination
from tests.llm.texts import EDGE_CASE_ROWS, to_multiset, documents, generate_text
from tests.support import make_df

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower().decode()
    )


def reference_matches(
    text: str | None, items: list[tuple], window_size: int, slop: int
) -> set[tuple]:
    """Return (item_id, exact, position) for every word covered by a match."""
    words, hits = split_words(text), set()
    for item_id, item_text in items:
        terms, item_key = split_words(item_text), (
            None if item_id is None else str(item_id)
        )
        for window in {
            tuple(terms[k : k + window_size])
            for k in range(max(len(terms) - window_size + 1, 1))
        }:
            for start in [
                k for k, word in enumerate(words) if window and word == window[0]
            ]:
                lookahead = enumerate(
                    words[start : start + len(window) + slop], start + 1
                )
                ends = [
                    next((k for k, word in lookahead if word == term), None)
                    for term in window
                ]
                if None not in ends:
                    is_exact = ends[-1] - start == len(window)
                    hits |= {
                        (item_key, is_exact, position)
                        for position in range(start, ends[-1])
                    }
    return hits


def test_matches_equal_brute_force_across_segments_and_blocks(spark):
    rng = random.Random(1)

    def generate_random_text(n_words: int) -> str:
        return "".join(
            rng.choice("aabBcé7") + rng.choice([" ", "_", ", "]) for _ in range(n_words)
        )

    rows = [
        (k, generate_random_text(rng.randint(0, 60))) for k in range(80)
    ] + EDGE_CASE_ROWS
    items = [(k, generate_random_text(rng.randint(1, 9))) for k in range(20)]
    items += [
        (3, generate_random_text(6)),
        items[0],
        (None, "same ROW"),
        (30, None),
        (31, "?!"),
        (32, "zzz a"),
    ]
    index = decontamination.build_inverted_index(
        documents(spark, rows), segment_bytes=600
    )
    actual = decontamination.find_matches(
        index, make_df(spark, ITEMS_SCHEMA, items), 4, 2, 15
    ).collect()

    def expand_matches(matches: list) -> frozenset:
        return frozenset(
            (m.item_id, m.exact, k) for m in matches for k in range(m.start, m.end)
        )

    expected = [
        (k, len(split_words(t)), frozenset(reference_matches(t, items, 4, 2)))
        for k, t in rows
    ]
    assert to_multiset(
        (row.key.doc_id, row.n_words, expand_matches(row.matches)) for row in actual
    ) == to_multiset(expected)


def test_measure_contamination_reports_exact_and_near_matches(spark):
    question = "one two three four five six seven eight nine ten eleven"
    items_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(9, question), (10, "Eleven, twelve!"), (11, "unseen words")],
    )
    rows = [
        (1, f"So: {question.upper()}-twelve."),
        (2, question.replace("five", "five and then")),
        (3, "one two three four five"),
        (4, "six seven eight nine ten eleven"),
        (5, generate_text(5, 100_000) + " " + question.removeprefix("one")),
        (6, None),
    ]
    docs_df = documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    assert to_multiset(
        decontamination.measure_contamination(docs_df, items_df).drop("matches")
    ) == to_multiset(
        [
            (1, 13, 12, ["10", "9"], []),
            (2, 13, 0, [], ["9"]),
            (3, 5, 0, [], []),
            (4, 6, 0, [], []),
            (5, 100_010, 10, ["9"], []),
            (6, 0, 0, [], []),
        ]
    )
