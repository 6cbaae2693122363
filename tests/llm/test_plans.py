"""Tests for the physical plan properties that corpus operators need to scale on a cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from metricloom.llm import bpe, queries
from metricloom.llm.simhash import find_near_duplicate_groups
from metricloom.llm.vocabularies import tokenizer_path
from tests.llm.texts import EDGE_CASE_ROWS, to_multiset, documents
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    get_final_plan,
    make_df,
    session_settings,
)

PYTHON_OPERATOR_PATTERN = "Python|Pandas|Arrow|ExistingRDD"
CROSS_JOIN_PATTERN = "Cartesian|NestedLoop"


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def test_line_dedup_has_no_python_operators_or_cross_joins(
    spark, sample_dir, stored_plans
):
    final_plan = get_final_plan(queries.lines_deduplicated(spark, sample_dir))
    assert stored_plans and not re.search(
        f"{PYTHON_OPERATOR_PATTERN}|{CROSS_JOIN_PATTERN}",
        "".join([*stored_plans, final_plan]),
    )


def test_pii_detection_runs_each_regex_once_in_jvm_without_exchange(spark, sample_dir):
    plan = get_final_plan(queries.personal_data(spark, sample_dir))
    assert not re.search(f"{PYTHON_OPERATOR_PATTERN}|Exchange", plan)
    assert plan.count("regexp_extract_all(") == 9


def test_decode_broadcasts_vocabulary_once_without_shuffle(spark):
    tokens_df = make_df(spark, "ids array<int>", [([64, 65],)])
    plan = get_final_plan(bpe.decode(tokens_df, tokenizer_path(queries.BYTE_TOKENIZER)))
    assert "ShuffleQueryStage" not in plan and plan.count("FileScan") == 1


def test_tokenize_stage_uses_two_python_operators_and_matches_encode(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    tokens_df = corpus_pipeline.tokenize(spark, docs_df, "")
    assert (
        re.findall(r"\w*(?:EvalPython|MapIn)\w*", get_final_plan(tokens_df))
        == ["MapInArrow"] * 2
    )
    expected_df = bpe.encode(docs_df, tokenizer_path(queries.BYTE_TOKENIZER))
    assert to_multiset(tokens_df.select("doc_id", "ids")) == to_multiset(expected_df)


def test_large_duplicate_group_triggers_skew_join(spark, stored_plans):
    text = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500).cast("string")
    docs_df = spark.range(0, 90_000, 1, 8).select(
        F.xxhash64("id").alias("doc_id"), text.alias("text")
    )
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        assert "skew=true" in get_final_plan(find_near_duplicate_groups(docs_df))
    assert not re.search(CROSS_JOIN_PATTERN, "".join(stored_plans))
