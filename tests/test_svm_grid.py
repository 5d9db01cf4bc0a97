"""The jointly fitted grid of kernel SVMs against an exact solver."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tributary.plans import ml_jobs

CELLS = [(2.0**-5, 2.0**-12), (1.0, 2.0**-10), (2.0**3, 2.0**-8), (2.0**9, 1.0)]


def test_comparing_classifiers_caches_only_the_rows(spark, tmp_path, monkeypatch):
    cached = []
    frame = type(spark.range(1))
    cache = frame.cache
    monkeypatch.setattr(frame, "cache", lambda df: (cached.append(set(df.columns)), cache(df))[1])
    rng = np.random.default_rng(6)
    lines = [(i, "train", ",".join(map(str, [*x.tolist(), int(x[0] > 5)]))) for i, x in enumerate(rng.integers(0, 10, (200, 8)))]
    spark.createDataFrame(lines, "line_id long, dataset string, line string").write.parquet(str(tmp_path / "labeled_point_lines.parquet"))
    found = {r.model: r for r in ml_jobs.classifier_comparison(spark, str(tmp_path)).collect()}
    assert len(found) == 5 and len({r.n for r in found.values()}) == 1
    assert cached and all(columns <= {"line_id", "label", "features", "vec", "side"} for columns in cached)
