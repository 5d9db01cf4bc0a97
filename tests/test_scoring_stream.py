"""Points scored as they stream in get what the saved model gives to all of them at once."""

from __future__ import annotations

import os

from tests.test_streaming import fresh_paths
from tributary.plans import ml_jobs
from tributary.streaming import scoring_streams


def _add_file(spark, lines, folder, number):
    part = f"{folder}/part{number}"
    lines.coalesce(1).write.parquet(part)
    name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    os.link(f"{part}/{name}", f"{folder}/labeled_point_lines_{number}.parquet")


def test_scores_do_not_depend_on_batches_or_restarts(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/labeled_point_lines.parquet")
    # An invalid line made up for the test.
    bad = spark.createDataFrame([(-3, "score", "1,2,x")], "line_id long, dataset string, line string")
    lines = lines.select(bad.columns).unionByName(bad)
    folder, model = str(tmp_path), str(tmp_path / "model")
    ml_jobs.fit_forest(spark, small_dir).save(model)
    paths = fresh_paths()
    for i in range(3):
        _add_file(spark, lines.where(f"line_id % 3 = {i}"), folder, i)
        if i != 1:
            got = scoring_streams.score_stream(spark, folder, model, paths, max_files_per_trigger=1)
    want = ml_jobs.random_forest_job(spark, small_dir).select("line_id", "prediction")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert [r["line_id"] for r in spark.read.parquet(paths.sub("rejected")).collect()] == [-3]


def test_train_and_score(spark, small_dir):
    got = scoring_streams.train_and_score_stream(spark, small_dir)
    want = ml_jobs.random_forest_job(spark, small_dir).select("line_id", "prediction")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
