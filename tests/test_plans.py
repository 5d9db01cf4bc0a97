"""Physical plans have the shape the jobs rely on for scale."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import rows
from tributary.operators import words
from tributary.plans import cell_jobs, sentiment_jobs, text_jobs
from tributary.sources.tables import TEXT_LINES


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_words_plan(spark, small_dir):
    p = plan(text_jobs.top_words(spark, small_dir))
    assert "TakeOrderedAndProject" in p
    assert "PythonEval" not in p and "ArrowEval" not in p and "BatchEvalPython" not in p
    assert "BroadcastHashJoin" in p and "LeftAnti" in p
    assert "ReadSchema: struct<line_id:bigint,line:string>" in p


def test_per_file_top_is_cut_before_the_shuffle(spark, small_dir):
    p = plan(text_jobs.top_words_per_file(spark, small_dir))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_column_scan_pushes_filters(spark, small_dir):
    p = plan(cell_jobs.scan_cell_columns(spark, small_dir))
    assert "EqualTo(table_name,powers)" in p and "In(family" in p


def test_review_scores_need_no_shuffle(spark, small_dir):
    p = plan(sentiment_jobs.document_sentiment(spark, small_dir))
    assert "Exchange" not in p and "PythonEval" not in p


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab c.D-", max_size=12), min_size=1, max_size=30), st.integers(1, 7))
def test_counts_do_not_depend_on_partitioning(spark, texts, parts):
    ts = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame([(i, "/f", i, t, ts) for i, t in enumerate(texts)], TEXT_LINES)
    one = words.word_counts(words.token_rows(words.distinct_lines(df)), "token")
    many = words.word_counts(words.token_rows(words.distinct_lines(df.repartition(parts))), "token")
    assert rows(one.collect()) == rows(many.collect())


def test_shuffle_fallbacks_give_the_same_answers(spark, small_dir, monkeypatch):
    from tributary import session
    from tributary.plans import graph_jobs

    small = {
        "top": rows(text_jobs.top_words(spark, small_dir).collect()),
        "cells": rows(cell_jobs.put_cells(spark, small_dir).collect()),
        "hops": rows(graph_jobs.shortest_paths(spark, small_dir).collect()),
        "weighted": rows(graph_jobs.weighted_shortest_paths(spark, small_dir).collect()),
    }
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan(text_jobs.top_words(spark, small_dir))
        assert rows(text_jobs.top_words(spark, small_dir).collect()) == small["top"]
        assert rows(cell_jobs.put_cells(spark, small_dir).collect()) == small["cells"]
        assert rows(graph_jobs.shortest_paths(spark, small_dir).collect()) == small["hops"]
        assert rows(graph_jobs.weighted_shortest_paths(spark, small_dir).collect()) == small["weighted"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
