"""Page rank, spanning forests, change logs and jobs on text files against plain computations on small rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tributary.operators import cells, graph, words
from tributary.plans import graph_jobs, ml_jobs
from tributary.streaming import sinks, word_streams


def test_page_rank_solves_its_equations(spark):
    rng = random.Random(5)
    n = 25
    edges = {(rng.randrange(n - 5), rng.randrange(n)) for _ in range(60)} | {(0, 0)}
    step = np.zeros((n, n))
    for a, b in edges:
        step[b, a] = 1 / sum(x == a for x, _ in edges)
    step[:, step.sum(0) == 0] = 1 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    vertices = spark.createDataFrame([(i,) for i in range(n)], "id long")
    got = graph.page_rank(vertices, spark.createDataFrame([*edges, *edges], "src long, dst long"))
    found = {r["vertex_id"]: r["rank"] for r in got.collect()}
    assert [found[i] for i in range(n)] == pytest.approx(want.tolist(), rel=1e-3)


def test_page_rank_writes_its_values_once_in_many_rounds(spark, monkeypatch):
    tables, written = [], graph.written
    monkeypatch.setattr(graph, "written", lambda df: (tables.append(df.columns), written(df))[1])
    ring = spark.createDataFrame([(i, (i + 1) % 6) for i in range(6)] + [(7, 0)], "src long, dst long")
    got = graph.page_rank(spark.createDataFrame([(i,) for i in range(8)], "id long"), ring).collect()
    assert sum(r["rank"] for r in got) == pytest.approx(1.0) and len(got) == 8
    assert len(tables) <= 12


def test_page_rank_of_an_empty_graph(spark):
    assert graph.page_rank(spark.createDataFrame([], "id long"), spark.createDataFrame([], "src long, dst long")).isEmpty()


def test_spanning_forest_is_that_of_kruskal(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(30), rng.randrange(40), float(rng.randrange(4))) for _ in range(60)] + [(50, 50, 0.0), (60, 61, 2.0), (61, 60, 1.0)]
    part = {v: v for a, b, _ in rows for v in (a, b)}

    def root(v):
        while part[v] != v:
            v = part[v]
        return v

    want = set()
    for w, a, b in sorted((w, min(a, b), max(a, b)) for a, b, w in rows):
        if root(a) != root(b):
            part[root(a)] = root(b)
            want.add((a, b, w))
    got = graph.spanning_forest(spark.createDataFrame(rows, "src long, dst long, weight double"))
    assert {tuple(r) for r in got.collect()} == want


@pytest.mark.parametrize("rows_per_range", [1_000_000, 2])
def test_change_log_does_not_depend_on_ranges(spark, rows_per_range):
    puts = [(1, 5, 10, "a"), (2, 4, 20, "late"), (3, 5, 30, ""), (3, 5, 30, ""), (4, 7, 40, "b"), (5, 6, 50, "late"), (6, 7, 60, "b")]
    rows = [("t", "r", "f", None, i, version, at, value) for i, version, at, value in puts]
    frame = spark.createDataFrame(rows, "table_name string, row_key string, family string, qualifier string, put_id long, version long, at long, value string")
    log = cells.change_log(frame.selectExpr("* except (at)", "timestamp_seconds(at) AS put_ts"), rows_per_range)
    assert sorted((r["put_id"], r["old_value"], r["new_value"]) for r in log.collect()) == [(1, None, "a"), (3, "a", ""), (4, "", "b"), (6, "b", "b")]


def test_keywords_with_equal_weights_go_by_word(spark):
    # "x" stands in 2 of 4 files, twice in file 1; "y" and "a" only there, once: 2 ln 2 = ln 4.
    seen = [("1", "x"), ("1", "x"), ("1", "y"), ("1", "a"), ("2", "x"), *((str(i), "all") for i in range(1, 5))]
    got = words.file_keywords(spark.createDataFrame(seen, "file_path string, word string"), 2).where("file_path = '1'")
    assert sorted((r["rank"], r["word"]) for r in got.collect()) == [(1, "a"), (2, "x")]


def test_components_of_a_text_file(spark, tmp_path):
    (tmp_path / "in.txt").write_text("1 2\t 3\n\n  5   4 \n6\n7 7\n")
    graph_jobs.text_file_components_job(spark, str(tmp_path / "in.txt"), str(tmp_path / "out"))
    assert sorted(r[0] for r in spark.read.text(str(tmp_path / "out")).collect()) == ["1\t1", "2\t1", "3\t1", "4\t4", "5\t4", "6\t6", "7\t7"]


def test_forest_from_text_files(spark, tmp_path):
    row = lambda x, last: ",".join([str(x)] * 8 + [last])
    (tmp_path / "train.txt").write_text("\n".join([row(i, str(int(i > 20))) for i in range(40)] + ["not,a,point"]))
    (tmp_path / "score.txt").write_text("\n".join([row(1, "?"), row(39, ""), "1,2"]))
    out, refused = str(tmp_path / "out"), str(tmp_path / "refused")
    ml_jobs.text_files_forest_job(spark, str(tmp_path / "train.txt"), str(tmp_path / "score.txt"), out, refused)
    ones = lambda x: ",".join([f"{x}.0"] * 8)
    assert sorted(r[0] for r in spark.read.text(out).collect()) == [f"(0.0,[{ones(1)}])", f"(1.0,[{ones(39)}])"]
    assert spark.read.parquet(refused).count() == 2


def test_text_files_that_arrive_later_are_counted_once(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    paths = sinks.stream_paths(spark, "text", str(tmp_path))
    (folder / "a.txt").write_text("red Red blue\nred")
    word_streams.stream_text_file_counts(spark, str(folder), paths)
    (folder / "b.txt").write_text("red\nred green")
    got = word_streams.stream_text_file_counts(spark, str(folder), paths)
    assert {tuple(r) for r in got.collect()} == {("red", 4), ("Red", 1), ("blue", 1), ("green", 1)}
