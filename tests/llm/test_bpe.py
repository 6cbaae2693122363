"""Tests for the distinct-word encoder and join-based decoder against the tokenizer library."""

import random

import pytest
from pyspark.sql import functions as F

from metricloom.llm import bpe
from metricloom.llm.corpus import build_top_frequency_filter
from metricloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from metricloom.llm.vocabularies import load_tokenizer, tokenizer_path
from tests.llm.texts import EDGE_CASE_ROWS, to_multiset, documents, generate_text
from tests.support import make_df

TOKENIZER_FILE = tokenizer_path(BYTE_TOKENIZER)
FRAGMENTS = [*"aZé漢7٣.,'!< \t\n\x1c\x85\xa0᠎ 　😀\U00031350", "'s", "<|endoftext|>"]


def test_round_trip_matches_tokenizer_with_broadcast_and_shuffle_joins(spark):
    rng = random.Random(1)
    tokenizer = load_tokenizer(TOKENIZER_FILE)
    rows = [(k, "".join(rng.choices(FRAGMENTS, k=30))) for k in range(400)]
    rows += [
        *EDGE_CASE_ROWS,
        (500, generate_text(1, 200_000)),
        (501, "x" * 50_000),
        (502, " " * 50_000),
    ]
    rows += [(503, "".join(f"a{chr(code)}. {chr(code)} " for code in range(0x3100)))]
    # A small broadcast budget forces most distinct words through the shuffle join.
    tokens_df = bpe.encode(
        documents(spark, rows), TOKENIZER_FILE, broadcast_bytes=20_000
    )
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in rows
    ]
    assert to_multiset(bpe.decode(tokens_df, TOKENIZER_FILE)) == to_multiset(expected)


def test_decode_matches_tokenizer_for_arbitrary_ids(spark):
    rng = random.Random(2)
    tokenizer = load_tokenizer(TOKENIZER_FILE)
    id_lists = [rng.choices(range(300), k=12) for _ in range(200)] + [
        list(range(50_300)),
        [],
    ]
    rows = [(ids, "replaced") for ids in [*id_lists, None, [None, 64]]]
    decoded_df = bpe.decode(
        make_df(spark, "ids array<int>, text string", rows), TOKENIZER_FILE
    )
    expected = [
        (ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in id_lists
    ]
    assert to_multiset(decoded_df) == to_multiset(
        [*expected, (None, ""), ([None, 64], "a")]
    )


def test_word_table_has_one_row_per_distinct_word(spark):
    words_df = bpe.build_word_table(
        documents(spark, [(1, "to be, or not to be"), (2, " be")]), TOKENIZER_FILE
    )
    expected = [("to", 1), (" be", 3), (",", 1), (" or", 1), (" not", 1), (" to", 1)]
    assert to_multiset(words_df.select("word", "count")) == to_multiset(expected)


@pytest.mark.parametrize(
    ("budget", "chosen"), [(4, []), (14, [100]), (15, [100, 10, 10])]
)
def test_top_frequency_filter_respects_broadcast_budget(spark, budget, chosen):
    counts_df = make_df(spark, "n long", [(100,), (10,), (10,), (1,)])
    condition = build_top_frequency_filter(counts_df, F.col("n"), F.lit(5), budget)
    assert [n for (n,) in counts_df.filter(condition).collect()] == chosen


def test_encode_rejects_normalizing_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        bpe.encode(documents(spark, []), tokenizer_path(WORD_TOKENIZER))
