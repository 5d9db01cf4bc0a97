"""Quality and shape laws of the fitted-model jobs on the smallest data set."""

from __future__ import annotations

import math

import numpy as np

import pytest
from pyspark.sql import functions as F
from tributary.functions.text import decimal_value, is_decimal
from tributary.plans import ml_jobs
from tributary.sources import points
from tributary.sources.tables import read_table
from tests.exact_svm import predict, smo


def labelled_scores(spark, base):
    """Valid scoring rows whose ignored last field is a usable 0/1 label."""
    parsed = points.valid(points.feature_points(read_table(spark, base, "labeled_point_lines")))
    return (
        parsed.where(is_decimal(F.col("last_field")))
        .withColumn("label", decimal_value(F.col("last_field")))
        .where(F.col("label").isin(0.0, 1.0))
        .select("line_id", "label")
    )


def majority_accuracy(spark, base, truth):
    train = ml_jobs.parse_labeled_points(spark, base)
    ones = train.where("label = 1.0").count()
    majority = 1.0 if ones * 2 > train.count() else 0.0
    return truth.where(F.col("label") == majority).count() / max(truth.count(), 1)


def accuracy(pred, truth):
    joined = pred.join(truth, "line_id")
    return joined.where(F.col("prediction") == F.col("label")).count() / max(joined.count(), 1)


def test_forest_beats_majority(spark, small_dir):
    truth = labelled_scores(spark, small_dir)
    pred = ml_jobs.random_forest_job(spark, small_dir)
    assert pred.count() == ml_jobs.parse_feature_points(spark, small_dir).count()
    assert accuracy(pred, truth) >= majority_accuracy(spark, small_dir, truth)


def test_holdout_error_law(spark, small_dir):
    row = ml_jobs.forest_holdout_error(spark, small_dir).first()
    split = ml_jobs.train_test_split_by_key(spark, small_dir).where("side = 'test'")
    test = ml_jobs.parse_labeled_points(spark, small_dir).join(split, "line_id")
    n = test.count()
    ones = test.where("label = 1.0").count()
    assert row["n"] == n
    assert row["error"] <= min(ones, n - ones) / n + 0.05


def test_describe_forest_laws(spark, small_dir):
    trees = ml_jobs.describe_forest(spark, small_dir).collect()
    assert [t["tree"] for t in trees] == [0, 1, 2]
    for t in trees:
        assert 0 <= t["depth"] <= 5 and t["n_nodes"] % 2 == 1 and t["n_nodes"] <= 2 ** (t["depth"] + 1) - 1


def test_svm_laws(spark, small_dir):
    truth = labelled_scores(spark, small_dir)
    lin = ml_jobs.linear_svm_job(spark, small_dir).collect()
    assert all((r["prediction"] == 1.0) == (r["margin"] > 0) for r in lin)
    kern = ml_jobs.kernel_svm_job(spark, small_dir)
    assert accuracy(kern, truth) >= majority_accuracy(spark, small_dir, truth)


def test_kmeans_laws(spark, small_dir):
    rows = ml_jobs.kmeans_named_points_job(spark, small_dir).collect()
    feats = {r["line_id"]: r["features"] for r in ml_jobs.parse_named_points(spark, small_dir).collect()}
    assert len(rows) == len(feats)
    centres = {r["cluster"]: r["centre"] for r in rows}
    assert len(centres) <= 4
    for r in rows:
        d = {c: sum((a - b) ** 2 for a, b in zip(feats[r["line_id"]], cen)) for c, cen in centres.items()}
        assert d[r["cluster"]] <= min(d.values()) * (1 + 1e-9) + 1e-9
    for c, centre in centres.items():
        pts = np.array([feats[r["line_id"]] for r in rows if r["cluster"] == c])
        assert np.allclose(pts.mean(0), centre, rtol=1e-4, atol=1e-9)
    members = ml_jobs.cluster_members(spark, small_dir).collect()
    assert sum(m["n_members"] for m in members) == len(feats)
    for m in members:
        assert m["members"] == sorted(m["members"]) and m["listing"].endswith(", ]")


def test_k_sweep_laws(spark, small_dir):
    pts = [r["features"] for r in ml_jobs.parse_named_points(spark, small_dir).collect()]
    mean = [sum(col) / len(pts) for col in zip(*pts)]
    single = sum(sum((a - b) ** 2 for a, b in zip(p, mean)) for p in pts)
    sweep = ml_jobs.kmeans_k_sweep(spark, small_dir).collect()
    assert [r["k"] for r in sweep] == list(range(2, 9))
    for r in sweep:
        assert r["n_points"] == len(pts) and 0 <= r["cost"] <= single * (1 + 1e-9)


def test_gaussian_mixture_laws(spark, small_dir):
    rows = ml_jobs.gaussian_mixture_job(spark, small_dir).collect()
    assert rows and all(0 <= r["component"] <= 2 for r in rows)
    assert all(1 / 3 - 1e-9 <= r["probability"] <= 1 + 1e-9 and not math.isnan(r["probability"]) for r in rows)


@pytest.mark.parametrize("gammas", [range(-11, -9)])
def test_grid_laws(spark, small_dir, gammas):
    truth = labelled_scores(spark, small_dir)
    grid = ml_jobs.svm_grid_search(spark, small_dir, c_exponents=range(-1, 2), gamma_exponents=gammas).collect()
    assert len(grid) == 6
    assert all(0 <= r["n_correct"] <= r["n_test"] == truth.count() for r in grid)
    best = max(r["n_correct"] for r in grid) / truth.count()
    assert best >= majority_accuracy(spark, small_dir, truth)


def test_kernel_svm_matches_exact_solver(spark, data_root):
    base = f"{data_root}/sf0.01"
    train = ml_jobs.parse_labeled_points(spark, base).orderBy("line_id").collect()
    score = ml_jobs.parse_feature_points(spark, base).orderBy("line_id").collect()
    x = np.array([r["features"] for r in train])
    y = np.array([r["label"] for r in train])
    z = np.array([r["features"] for r in score])
    coef, b = smo(x, y, 1.0, 2.0**-10, tol=1e-4)
    exact = predict(x, coef, b, z, 2.0**-10)
    ours = {r["line_id"]: r["prediction"] for r in ml_jobs.kernel_svm_job(spark, base).collect()}
    agree = float(np.mean([ours[r["line_id"]] == p for r, p in zip(score, exact)]))
    assert agree >= 0.95


def test_all_classifiers_are_compared_on_the_same_rows(spark, small_dir):
    found = {r["model"]: r for r in ml_jobs.classifier_comparison(spark, small_dir).collect()}
    assert set(found) == {"forest", "naive_bayes", "linear_svm", "kernel_svm", "majority"}
    sides = ml_jobs.train_test_split_by_key(spark, small_dir).join(ml_jobs.parse_labeled_points(spark, small_dir), "line_id").collect()
    train, test = ([r for r in sides if r["side"] == side] for side in ("train", "test"))
    assert {r["n"] for r in found.values()} == {len(test)}
    assert all(r["error"] == (r["false_positives"] + r["false_negatives"]) / len(test) for r in found.values())
    ones, most = sum(r["label"] for r in test), sum(r["label"] for r in train) * 2 > len(train)
    assert (found["majority"]["false_positives"], found["majority"]["false_negatives"]) == ((len(test) - ones, 0) if most else (0, ones))
    y, x = np.array([r["label"] for r in train]), np.array([r["features"] for r in train])
    scores = []
    for c in (0.0, 1.0):
        total = x[y == c].sum(0)
        log_share = np.log((total + 1) / (total.sum() + x.shape[1]))
        scores.append(np.array([r["features"] for r in test]) @ log_share + math.log(((y == c).sum() + 1) / (len(y) + 2)))
    predicted, truth = scores[1] > scores[0], np.array([r["label"] for r in test]) == 1.0
    assert (found["naive_bayes"]["false_positives"], found["naive_bayes"]["false_negatives"]) == ((predicted & ~truth).sum(), (~predicted & truth).sum())
