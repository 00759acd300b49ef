"""Test that filtering stages select rows at scan time and match the join-based result."""

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from homesift.llm.recipe import table
from homesift.llm.simhash import drop_near_duplicates
from homesift.operators.skew import BROADCAST_BYTES, saved
from homesift.sources.tables import write_table
from tests.helpers import (
    assert_same_rows,
    collect_sorted_column,
    collect_rows,
    override_spark_conf,
)
from tests.llm.corpus import make_documents_df


@pytest.mark.parametrize("name", ["quality", "near_dedup", "mixing"])
def test_stage_avoids_text_shuffle_and_matches_join_result(
    spark, data_root, tmp_path, name
):
    folder = f"{data_root}/sf0.001"
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = table(spark, folder, "documents")
    null_dfs = [
        docs.limit(9).withColumn(column, lit(None)) for column in ("doc_id", "text")
    ]
    docs = docs.union(docs.filter("doc_id < 30")).union(null_dfs[0]).union(null_dfs[1])
    docs = docs.selectExpr(
        "doc_id", "text", "if(text IS NULL, NULL, lang) AS lang", "1 AS _bit"
    )
    docs = write_table(docs.repartition(3), f"{tmp_path}/docs")

    filtered_df = stage(spark, docs, folder)
    assert (
        "hashpartitioning"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    rows = collect_rows(filtered_df)
    assert 0 < len(rows) < docs.count()
    assert_same_rows(rows, collect_rows(stage(spark, saved(docs), folder)))


@pytest.mark.parametrize("case", ["exploded", "clashing", "a few files at a time"])
def test_near_dedup_keeps_one_row_per_group_for_any_file_layout(spark, tmp_path, case):
    docs = make_documents_df(
        spark, [(1, "a b c"), (1, "a b c"), (2, "a b c"), (3, "x y z"), (4, None)]
    )
    if case == "clashing":
        docs = docs.withColumn("_metadata", lit("mine"))
    docs = write_table(docs, f"{tmp_path}/docs")
    if case == "exploded":
        docs = docs.withColumn("twice", expr("explode(array(1, 2))"))
    with override_spark_conf(spark, {BROADCAST_BYTES: "5000"}):
        assert collect_sorted_column(drop_near_duplicates(docs), "doc_id") == [1, 3, 4]
