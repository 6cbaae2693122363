"""Preprocessing pipeline that converts raw documents into training tokens.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. The output is materialized as
Parquet in shared storage, so losing an executor never triggers recomputation of earlier stages.
All stages except the last preserve their input columns, regardless of column names. Every stage
returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.llm import bpe
from metricloom.llm.corpus import read_corpus_table, materialize
from metricloom.llm.decontamination import drop_contaminated
from metricloom.llm.line_templates import drop_recurring_lines
from metricloom.llm.quality_rules import drop_low_quality
from metricloom.llm.queries import BYTE_TOKENIZER
from metricloom.llm.simhash import drop_near_duplicates
from metricloom.llm.vocabularies import tokenizer_path
from metricloom.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those outside their language's perplexity range.

    Rows with a null language form a separate group. Duplicate rows are all kept or all dropped.
    """
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate recurring lines, recompute ``n_chars``, and drop documents left blank.

    A recurring line is kept in its first document. Otherwise an article with many near-duplicates
    would be removed entirely before the next stage could keep one copy. Duplicate rows produce
    identical output.
    """
    text_df = docs.select("doc_id", "text", F.struct("*").alias("given"))
    cleaned_df = drop_recurring_lines(text_df, keep_first=True).filter(
        F.col("text").rlike(r"\S")
    )
    row = F.col("given").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("long"))
    return cleaned_df.select(row.alias("row")).select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash group, also removing exact duplicates.

    Null and blank texts form a single group.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return (doc_id, ids, n_tokens, decoded_sha256).

    Null text produces no token IDs. The digest is computed from the decoded tokens, so consumers
    can verify them against the source text.
    """
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER)
    # Packing would start a third Python worker per core, which retains memory after this stage.
    tokens_df = bpe.encode(docs, tokenizer_file, pack_texts=False)
    return bpe.decode(tokens_df, tokenizer_file).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--data", required=True, help="the folder with documents and benchmark"
    )
    parser.add_argument("--out", required=True, help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
