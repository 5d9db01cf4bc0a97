"""Jobs that write text or tables produce the documented line layouts."""

from __future__ import annotations

import re
import tempfile

import pytest

from tributary.plans import graph_jobs, ml_jobs, sentiment_jobs, text_jobs


def fresh(name: str) -> str:
    return f"{tempfile.mkdtemp(prefix='run-out-', dir='/tmp')}/{name}"


def test_component_and_distance_lines(spark, small_dir):
    out = fresh("components")
    graph_jobs.connected_components_job(spark, small_dir, out)
    lines = [r["value"] for r in spark.read.text(out).collect()]
    labels = {r["vertex_id"]: r["component"] for r in graph_jobs.connected_components(spark, small_dir).collect()}
    assert sorted(lines) == sorted(f"{v}\t{c}" for v, c in labels.items())
    out = fresh("distances")
    graph_jobs.shortest_paths_job(spark, small_dir, out, source=1)
    parsed = [tuple(int(x) for x in r["value"].split("\t")) for r in spark.read.text(out).collect()]
    assert len(parsed) == len(labels) and all(d >= 0 for _, d in parsed)


def test_prediction_lines(spark, small_dir):
    out = fresh("predictions")
    ml_jobs.random_forest_job_run(spark, small_dir, out)
    lines = [r["value"] for r in spark.read.text(out).collect()]
    assert lines and all(re.fullmatch(r"\((0\.0|1\.0),\[[^\]]*\]\)", line) for line in lines)


def test_cluster_lines(spark, small_dir):
    out = fresh("clusters")
    ml_jobs.kmeans_named_points_job_run(spark, small_dir, out)
    lines = [r["value"] for r in spark.read.text(out).collect()]
    assert 1 <= len(lines) <= 4 and all(re.fullmatch(r"\(\d,\[.*, \]\)", line) for line in lines)


def test_cluster_table_is_sorted_and_whole(spark, small_dir):
    out = fresh("members")
    ml_jobs.cluster_table_job(spark, small_dir, out)
    members = {r["cluster"]: r["members"] for r in ml_jobs.cluster_members(spark, small_dir).collect()}
    found = {}
    for r in spark.read.parquet(out).orderBy("cluster", "title").collect():
        found.setdefault(r["cluster"], []).append(r["title"])
    assert found == members


def test_spanning_forest_leaves_refused_edges_beside_it(spark, small_dir):
    out, bad = fresh("forest"), fresh("forest_bad")
    graph_jobs.spanning_forest_job(spark, small_dir, out, bad)
    edges = spark.read.parquet(f"{small_dir}/weighted_edges.parquet")
    assert spark.read.parquet(bad).count() == edges.where("weight is null or isnan(weight) or weight < 0").count() > 0
    assert spark.read.parquet(out).where("weight is null or isnan(weight) or weight < 0").isEmpty()


def test_tables_and_report(spark, small_dir):
    out = fresh("counts")
    text_jobs.file_word_count_job(spark, small_dir, out)
    assert spark.read.parquet(out).count() == text_jobs.file_word_count(spark, small_dir).count()
    out = fresh("scores")
    sentiment_jobs.document_sentiment_job(spark, small_dir, out)
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{small_dir}/reviews.parquet").count()
    report = text_jobs.top_words_job(spark, small_dir)
    assert report.startswith("top-words = [ (") and report.endswith(") ]")


def test_existing_output_is_never_replaced(spark, small_dir):
    out = fresh("counts")
    text_jobs.file_word_count_job(spark, small_dir, out)
    with pytest.raises(Exception):
        text_jobs.file_word_count_job(spark, small_dir, out)


def test_prediction_tables_and_quarantines(spark, small_dir):
    out = fresh("nb")
    ml_jobs.naive_bayes_job_run(spark, small_dir, out)
    assert spark.read.parquet(out).count() == ml_jobs.parse_feature_points(spark, small_dir).count()
    out = fresh("svm")
    ml_jobs.linear_svm_job_run(spark, small_dir, out)
    assert set(spark.read.parquet(out).columns) == {"line_id", "prediction", "margin"}
    out, bad = fresh("forest"), fresh("forest_bad")
    ml_jobs.random_forest_job_run(spark, small_dir, out, score_base=small_dir, quarantine_output=bad)
    bad_ids = {r["line_id"] for r in spark.read.parquet(bad).collect()}
    assert bad_ids and spark.read.text(out).count() == ml_jobs.parse_feature_points(spark, small_dir).count()
    out, bad = fresh("paths"), fresh("paths_bad")
    graph_jobs.weighted_shortest_paths_job(spark, small_dir, out, bad)
    reasons = {r["reason"] for r in spark.read.parquet(bad).collect()}
    assert reasons <= {"null_weight", "nan_weight", "negative_weight"}
    out = fresh("quarantine")
    ml_jobs.write_quarantine(spark, small_dir, out)
    assert {r["source"] for r in spark.read.parquet(out).collect()} <= {"named_point_lines", "labeled_point_lines", "libsvm_lines"}
