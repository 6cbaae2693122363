"""Tests for the predefined queries on sample and empty tables, and for the corpus pipeline."""

import hashlib
import html
import re
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from metricloom.llm import queries
from metricloom.llm.corpus import materialize
from metricloom.llm.vocabularies import load_tokenizer, tokenizer_path
from tests.llm.test_decontamination import split_words
from tests.llm.test_pii import reference_spans
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    read_sample_rows,
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))


def reference_token_ids(tokenizer_name: str, rows: list[tuple]) -> list[list[int]]:
    tokenizer = load_tokenizer(tokenizer_path(tokenizer_name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for _, text in rows]


def test_bpe_round_trip(spark, sample_dir, texts):
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for (doc_id, text), ids in zip(
            texts, reference_token_ids(queries.BYTE_TOKENIZER, texts)
        )
    ]
    assert to_multiset(queries.bpe_round_trip(spark, sample_dir)) == to_multiset(
        expected
    )


def test_stored_tokens(spark, sample_dir, texts):
    id_lists = [[*ids, 2] for ids in reference_token_ids(queries.WORD_TOKENIZER, texts)]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, _), ids, start in zip(
            texts, id_lists, accumulate(map(len, id_lists), initial=0)
        )
    ]
    assert to_multiset(queries.stored_tokens(spark, sample_dir)) == to_multiset(
        expected
    )


def test_benchmark_overlap(spark, sample_dir, texts):
    item_ids_by_ngram, expected = {}, []
    for item_id, text in read_sample_rows(sample_dir, "benchmark", "item_id", "text"):
        terms = split_words(text)
        for k in range(max(len(terms) - 9, 1)):
            item_ids_by_ngram.setdefault(tuple(terms[k : k + 10]), set()).add(
                str(item_id)
            )
    for doc_id, text in texts:
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for ngram_size in {len(ngram) for ngram in item_ids_by_ngram}:
            for k in range(len(words) - ngram_size + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[k : k + ngram_size])):
                    matched_positions.update(range(k, k + ngram_size))
                    matched_item_ids |= item_ids
        digest = sha256(",".join(sorted(matched_item_ids)))
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_item_ids),
                digest,
                bool(matched_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert to_multiset(
        queries.benchmark_overlap(spark, sample_dir).drop("n_near_items")
    ) == to_multiset(expected)


def test_personal_data(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts:
        spans = reference_spans(text)
        counts = [
            [span[0] for span in spans].count(kind)
            for kind in ("email", "ip", "card", "phone")
        ]
        expected.append(
            (doc_id, *counts, sha256(",".join("%s:%d:%d" % span for span in spans)))
        )
    assert to_multiset(
        queries.personal_data(spark, sample_dir).drop("spans")
    ) == to_multiset(expected)


def test_page_articles(spark, sample_dir):
    expected = []
    for page_id, url, page_html in read_sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(queries.page_articles(spark, sample_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.quality_scores,
        queries.passages_deduplicated,
        queries.stored_tokens,
        queries.personal_data,
        queries.page_articles,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path, query):
    for name in ("documents", "pages", "benchmark"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_each_pipeline_stage_removes_expected_content(spark, tmp_path):
    benchmark_text = generate_text(500, 12)
    boilerplate = generate_text(501, 9)
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    clean_texts = {k: generate_text(k, 120) for k in range(60)} | {
        None: generate_text(60, 120)
    }
    rows = [
        (k, f"{text}\n{boilerplate}" if k in range(8) else text)
        for k, text in clean_texts.items()
    ]
    # Synthetic cases: low quality, whitespace near-duplicate, exact duplicate and contamination.
    rows += [
        (100, clean_texts[20].replace(" ", "### ")),
        (101, clean_texts[21].replace(", ", ",  ", 1)),
    ]
    rows += [
        rows[22],
        (102, f"{generate_text(102, 90)} {benchmark_text}"),
        *EDGE_CASE_ROWS[:4],
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", F.lit(None).cast("long"))
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(to_multiset(docs_df.select("doc_id")))
    extra_ids_by_stage = [[22, 101, 102], [22, 101, 102], [102], []]
    assert ids_by_stage == [
        to_multiset(zip([*clean_texts, *extra_ids])) for extra_ids in extra_ids_by_stage
    ]

    expected_docs = list((clean_texts | {0: rows[0][1]}).items())
    assert to_multiset(docs_df.select("doc_id", "text", "n_chars")) == to_multiset(
        (k, t, len(t)) for k, t in expected_docs
    )
    expected_tokens = [
        (doc_id, token_ids, len(token_ids), sha256(text))
        for (doc_id, text), token_ids in zip(
            expected_docs, reference_token_ids(queries.BYTE_TOKENIZER, expected_docs)
        )
    ]
    assert to_multiset(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    ) == to_multiset(expected_tokens)
