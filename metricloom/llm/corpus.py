"""Helpers for reading a corpus, building document keys and materializing intermediate tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.operators.frames import broadcast_if_small
from metricloom.session import new_work_dir
from metricloom.sources.warehouse import table_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table))


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating nulls as empty."""
    return text_or_empty(column).cast("binary")


def document_key() -> Column:
    """Build the ``key`` column used to join findings back to their documents.

    Ids may be null or duplicated, so the key also includes a hash of the text. Rows that match on
    both are treated as the same document. The key is a struct, which makes joins on it null-safe.
    """
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("digest")).alias(
        "key"
    )


def materialize(df: DataFrame, name: str, batch_bytes: int | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared work directory and read it back.

    The table survives executor loss and, unlike a checkpoint, is compact and supports column
    pruning. It also drops partitioning information, which lets adaptive query execution split a
    skewed key when an aggregate is joined back to its source rows. Upstream shuffle files are
    cleaned up immediately.

    ``batch_bytes`` limits the Arrow batches sent to every Python step in the plan to that size,
    plus at most one row. Spark's default batches reach 64 MB, and each step holds several off-heap
    copies, in both the JVM and its Python worker.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    conf_overrides = {SHUFFLE_CLEANUP_CONF: "true"}
    if batch_bytes is not None:
        conf_overrides[ARROW_BATCH_BYTES_CONF] = str(batch_bytes)
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    try:
        for key, value in conf_overrides.items():
            spark.conf.set(key, value)
        df.write.parquet(path, compression="zstd")
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def filter_by_keys(
    docs: DataFrame, keys: DataFrame, how: str, join_key: Column | None = None
) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) documents whose key is in a materialized table.

    No text is shuffled as long as ``keys`` is small enough to broadcast.
    """
    keys = keys.select("key")
    keyed_docs = docs.select(
        F.struct("*").alias("row"), document_key() if join_key is None else join_key
    )
    return keyed_docs.join(broadcast_if_small(keys, keys.count()), "key", how).select(
        "row.*"
    )


def apply_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add or replace columns using each document's text and its matching ``findings`` row, if any.

    Findings grow with the corpus and contain arrays, so they are never broadcast.
    """
    keyed_docs = docs.select(F.struct("*").alias("row"), document_key())
    row = F.col("row")
    for name, value in build_columns(text_or_empty("row.text")).items():
        row = row.withField(name, value)
    joined = keyed_docs.join(findings.hint("merge"), "key", "left")
    return joined.select(row.alias("row")).select("row.*")


def build_top_frequency_filter(
    df: DataFrame, frequency: Column, cost: Column, budget: int
) -> Column:
    """Build a filter that selects the most frequent rows whose total cost fits in ``budget``."""
    # Four log-scale buckets per doubling gives at most 253 buckets for any count that fits a long.
    bucket = F.floor(F.log2(frequency) * 4)
    bucket_costs = df.groupBy(bucket.alias("tier")).agg(F.sum(cost)).collect()
    for bucket_id, bucket_cost in sorted(bucket_costs, reverse=True):
        budget -= bucket_cost
        if budget < 0:
            return bucket > bucket_id
    return F.lit(True)
