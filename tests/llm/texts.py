"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wen yor".split()
FUNCTION_WORDS = "the of and to in is a".split()

# Names that collide with the operators' internal or output columns.
CLASHING_COLUMNS = (
    """key row count counts word words ids part whole line lines line_no dropped
    fingerprint root start end later repeated spans kept language votes term matches first given
    tokens at n_lines n_words n_tokens quality_score""".split()
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (903, "Alone"),
    (None, "This row has no id, but it has some words."),
    (None, "Nor does this other one."),
    (904, "The very same row, given twice over."),
    (904, "The very same row, given twice over."),
    (905, "One id with a first text."),
    (905, "One id with a second text!"),
    (-906, "ÉCOLE İstanbul straße 漢字かな 😀 no break\x00\x1f é don't\r\n\n  x  "),
]


def generate_text(seed: int, n_words: int, line_words: int = 40) -> str:
    """Generate synthetic sentences deterministically from the seed."""
    rng = random.Random(seed)
    parts = []
    for k in range(1, n_words + 1):
        pseudoword = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(FUNCTION_WORDS) if rng.random() < 0.25 else pseudoword
        word = word.capitalize() if k % line_words == 1 else word
        parts.append(
            word + (".\n" if k % line_words == 0 else ", " if k % 9 == 0 else " ")
        )
    return "".join(parts).strip()


def documents(spark: SparkSession, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang]) rows and add all CLASHING_COLUMNS."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, (*row, "en"))) for row in rows], schema
    )
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, F.lit("extra"))
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*[table[name].to_pylist() for name in columns]))


def to_multiset(rows: DataFrame | Iterable[Sequence[Any]]) -> Counter:
    """Count row occurrences for order-independent comparison, converting lists to tuples."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )
