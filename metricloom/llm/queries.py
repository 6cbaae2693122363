"""Predefined queries that take ``(spark, data_dir)`` and run one operator on a full table."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.llm import bpe, pii
from metricloom.llm.corpus import read_corpus_table
from metricloom.llm.decontamination import measure_contamination
from metricloom.llm.line_templates import drop_recurring_lines
from metricloom.llm.main_text import with_main_text
from metricloom.llm.passages import drop_repeated_passages
from metricloom.llm.quality_classifier import with_quality_scores
from metricloom.llm.quality_rules import evaluate_document_quality
from metricloom.llm.simhash import find_near_duplicate_groups
from metricloom.llm.token_files import read_token_files, write_token_files
from metricloom.llm.vocabularies import tokenizer_path
from metricloom.session import new_work_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER)
    tokens = bpe.encode(_read_document_texts(spark, data_dir), tokenizer_file)
    return bpe.decode(tokens, tokenizer_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_document_texts(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on weak labels."""
    return with_quality_scores(_read_document_texts(spark, data_dir)).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, perplexity and whether it passes the quality rules."""
    return evaluate_document_quality(read_corpus_table(spark, data_dir, "documents"))


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return drop_recurring_lines(_read_document_texts(spark, data_dir))


def passages_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document."""
    return drop_repeated_passages(_read_document_texts(spark, data_dir))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's location and checksum."""

    @F.arrow_udf("long")
    def crc32_udf(id_lists: pa.Array) -> pa.Array:
        checksums = [
            zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in id_lists
        ]
        return pa.array(checksums, pa.int64())

    path = new_work_dir(spark, "token-files")
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    write_token_files(
        _read_document_texts(spark, data_dir), path, tokenizer_file, END_OF_DOCUMENT_ID
    )
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", crc32_udf("ids"))
        .drop("ids")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    contamination = measure_contamination(
        _read_document_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the high-confidence kinds."""
    high_confidence_kinds = [
        recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    return pii.with_pii_spans(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ],
        F.sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
