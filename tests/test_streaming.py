"""Streams give the batch answer however the input is split into files, and across restarts."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
import tempfile
import time

import pytest

from tests.conftest import rows
from tributary.plans import text_jobs
from tributary.sources.tables import STOP_WORDS, TEXT_LINES
from tributary.streaming import word_streams
from tributary.streaming.sinks import StreamPaths

TS = dt.datetime(2026, 1, 1)


@pytest.fixture()
def folder(spark):
    """An input folder holding stop words and three text_lines files; copies arrive in later files."""
    path = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    spark.createDataFrame([("the",), ("a",)], STOP_WORDS).coalesce(1).write.parquet(f"{path}/stop_words.parquet")
    batches = [
        [(1, "/f", 1, "The cat saw a cat", TS), (2, "/f", 2, None, TS), (3, "/g", 1, "", TS)],
        [(4, "/f", 3, "cat dog", TS), (1, "/f", 1, "The cat saw a cat", TS)],
        [(5, "/g", 2, "Dog DOG bird", TS), (4, "/f", 3, "cat dog", TS), (6, "/g", 3, "...", TS)],
    ]
    for i, batch in enumerate(batches):
        df = spark.createDataFrame(batch, TEXT_LINES).coalesce(1)
        tmp = f"{path}/_tmp{i}"
        df.write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(f"{tmp}/{part}", f"{path}/text_lines_{i}.parquet")
    return path


def fresh_paths():
    root = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    return StreamPaths(checkpoint=f"{root}/ckpt", output=f"{root}/out")


def batch_view(spark, folder):
    """The same files read as one batch table."""
    base = tempfile.mkdtemp(prefix="run-batch-", dir="/tmp")
    spark.read.parquet(*[f"{folder}/text_lines_{i}.parquet" for i in range(3)]).write.parquet(f"{base}/text_lines.parquet")
    spark.read.parquet(f"{folder}/stop_words.parquet").write.parquet(f"{base}/stop_words.parquet")
    return base


def test_stream_counts_equal_batch(spark, folder):
    paths = fresh_paths()
    got = word_streams.stream_word_counts(spark, folder, paths=paths)
    want = text_jobs.file_word_count(spark, batch_view(spark, folder))
    assert rows(got.collect()) == rows(want.collect())
    assert dict((r["word"], r["count"]) for r in got.collect())["cat"] == 3


def test_stream_restart_does_not_double_count(spark, folder):
    paths = fresh_paths()
    word_streams.stream_word_counts(spark, folder, normalized=True, paths=paths)
    again = word_streams.stream_word_counts(spark, folder, normalized=True, paths=paths)
    want = text_jobs.normalized_word_count(spark, batch_view(spark, folder))
    assert rows(again.collect()) == rows(want.collect())


def test_stream_top_words_and_running_counts(spark, folder):
    base = batch_view(spark, folder)
    top_paths = fresh_paths()
    top = word_streams.stream_top_words(spark, folder, n=2, paths=top_paths)
    assert [(r["rank"], r["word"], r["count"]) for r in top.orderBy("rank").collect()] == [(1, "cat", 3), (2, "dog", 3)]
    assert word_streams.latest_report(spark, top_paths).first()["report"] == "top-words = [ (cat , 3) , (dog , 3) ]"
    running = word_streams.stream_running_word_counts(spark, folder, paths=fresh_paths())
    assert rows(running.collect()) == rows(text_jobs.running_word_counts(spark, base).collect())


def test_ingest_keeps_each_line_once(spark, folder):
    got = word_streams.ingest_lines(spark, folder, paths=fresh_paths())
    assert sorted(r["line_id"] for r in got.collect()) == [1, 2, 3, 4, 5, 6]


def test_sampled_counts_match_draws(spark, folder):
    base = batch_view(spark, folder)
    draws = word_streams.sampled_sentence_stream(spark, base, n=500, rows_per_batch=200, paths=fresh_paths())
    assert sorted(r["draw"] for r in draws.collect()) == list(range(500))
    counts = {r["word"]: r["count"] for r in word_streams.sampled_word_count(spark, base, n=500, rows_per_batch=200, paths=fresh_paths()).collect()}
    from collections import Counter

    from tributary.functions.text import tokens

    expected = Counter()
    for r in draws.select(tokens("line").alias("t")).collect():
        expected.update(r["t"])
    assert counts == dict(expected)


def test_periodic_top_words_reports_while_running(spark, folder):
    paths = fresh_paths()
    query = word_streams.start_top_words(spark, folder, paths, n=2, interval="1 second", max_files_per_trigger=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert word_streams.latest_report(spark, paths).first()["report"] == "top-words = [ (cat , 3) , (dog , 3) ]"
    reports = spark.read.parquet(paths.sub("reports")).select("batch_id").distinct().count()
    assert reports >= 2


def test_restart_picks_up_only_new_files(spark, folder):
    paths = fresh_paths()
    first = sorted(r["line_id"] for r in word_streams.ingest_lines(spark, folder, paths=paths).collect())
    assert first == [1, 2, 3, 4, 5, 6]
    late = [(7, "/h", 1, "late cat", TS - dt.timedelta(days=2)), (5, "/g", 2, "Dog DOG bird", TS)]
    tmp = f"{folder}/_tmp_late"
    spark.createDataFrame(late, TEXT_LINES).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(f"{tmp}/{part}", f"{folder}/text_lines_9.parquet")
    again = sorted(r["line_id"] for r in word_streams.ingest_lines(spark, folder, paths=paths).collect())
    assert again == [1, 2, 3, 4, 5, 6, 7]


def test_cell_upserts_restart_without_double_application(spark, small_dir):
    from tributary.plans import cell_jobs
    from tributary.sources.cell_store import CellStore
    from tributary.streaming import cell_streams

    store = CellStore(spark)
    paths = fresh_paths()
    cell_streams.stream_cell_upserts(spark, small_dir, store=store, paths=paths)
    got = cell_streams.stream_cell_upserts(spark, small_dir, store=store, paths=paths)
    assert rows(got.collect()) == rows(cell_jobs.put_cells(spark, small_dir).collect())
    refused = store.rejected().groupBy("put_id").count().where("count > 1").count()
    assert refused == 0 and store.rejected().count() == cell_jobs.rejected_cell_puts(spark, small_dir).count()


def test_streams_read_every_part_file_in_any_order(spark):
    base = tempfile.mkdtemp(prefix="run-parts-", dir="/tmp")
    spark.createDataFrame([("the",)], STOP_WORDS).write.parquet(f"{base}/stop_words.parquet")
    for lines in ([(5, "x y"), (6, "the x")], [(1, "x"), (3, "y x")], [(2, "z x x")]):
        df = spark.createDataFrame([(i, "/f", i, line, TS) for i, line in lines], TEXT_LINES)
        df.coalesce(1).write.mode("append").parquet(f"{base}/text_lines.parquet")
    counted = word_streams.stream_word_counts(spark, base, paths=fresh_paths())
    assert rows(counted.collect()) == rows(text_jobs.file_word_count(spark, base).collect())
    running = word_streams.stream_running_word_counts(spark, base, paths=fresh_paths(), max_files_per_trigger=1)
    assert rows(running.collect()) == rows(text_jobs.running_word_counts(spark, base).collect())
    assert word_streams.ingest_lines(spark, base, paths=fresh_paths()).count() == 5


def add_lines(spark, folder, name, lines):
    tmp = f"{folder}/_tmp_{name}"
    spark.createDataFrame([(i, "/h", i, line, TS) for i, line in lines], TEXT_LINES).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(f"{tmp}/{part}", f"{folder}/text_lines_{name}.parquet")


def test_late_lines_correct_running_counts_after_a_restart(spark, folder):
    add_lines(spark, folder, "7", [(250, "cat owl cat"), (-3, "owl")])
    paths = fresh_paths()
    word_streams.stream_running_word_counts(spark, folder, paths=paths, max_files_per_trigger=1, lines_per_range=2)
    add_lines(spark, folder, "8", [(0, "cat"), (100, "owl cat"), (250, "cat owl cat")])
    found = word_streams.stream_running_word_counts(spark, folder, paths=paths, lines_per_range=2).collect()
    lines = [(1, "The cat saw a cat"), (4, "cat dog"), (5, "Dog DOG bird"), (250, "cat owl cat"), (-3, "owl"), (0, "cat"), (100, "owl cat")]
    seen, want = {}, []
    for line_id, line in sorted(lines):
        for pos, word in enumerate(line.split()):
            seen[word] = seen.get(word, 0) + 1
            want.append((line_id, pos, word, seen[word]))
    assert sorted(map(tuple, found)) == want


def test_report_log_has_no_gap_or_repeat_after_a_restart(spark, folder):
    paths = fresh_paths()
    first = word_streams.stream_top_words_reports(spark, folder, n=2, paths=paths, max_files_per_trigger=1).orderBy("report_no").collect()
    assert [(r.report_no, r.n_lines) for r in first] == [(1, 3), (2, 4), (3, 6)]
    assert first[0].report == "top-words = [ (cat , 2) , (saw , 1) ]"
    add_lines(spark, folder, "8", [(1, "The cat saw a cat")])
    add_lines(spark, folder, "9", [(9, "owl owl owl owl")])
    again = word_streams.stream_top_words_reports(spark, folder, n=2, paths=paths, max_files_per_trigger=1).orderBy("report_no").collect()
    assert again[:3] == first
    # A trigger that brings only known lines repeats the last counts.
    assert [tuple(r)[:2] for r in again[3:]] == [(4, 6), (5, 7)]
    assert again[3].report == first[2].report and again[4].report == "top-words = [ (owl , 4) , (cat , 3) ]"


def test_counts_are_empty_before_the_first_batch(spark):
    assert word_streams.current_counts(spark, fresh_paths()).collect() == []


def test_sampled_sentences_keep_to_their_rate(spark, folder):
    started = time.monotonic()
    found = word_streams.sampled_sentence_stream(spark, batch_view(spark, folder), n=30, rows_per_batch=10, paths=fresh_paths(), interval="3 seconds")
    assert found.count() == 30
    # Three batches start at least two intervals apart, less what is left of the interval that the first one falls into.
    assert time.monotonic() - started >= 3


def test_sentence_pool_reads_the_table_once(spark, folder):
    with word_streams.sentence_pool(spark, batch_view(spark, folder)) as (n_lines, pool):
        assert (n_lines, [tuple(r) for r in pool.orderBy("idx").collect()]) == (3, [(0, 1, "The cat saw a cat"), (1, 4, "cat dog"), (2, 5, "Dog DOG bird")])
        plan = pool._jdf.queryExecution().optimizedPlan().toString()
        assert "InMemoryRelation [" in plan and not re.search(r"\bRelation \[", plan)


@pytest.mark.parametrize("rows_per_batch", [20, word_streams.MAX_BROADCAST_ROWS + 1])
def test_sampled_sentences_of_copies_and_missing_values(spark, rows_per_batch):
    base = tempfile.mkdtemp(prefix="run-odd-", dir="/tmp")
    lines = [(7, "owl"), (7, "owl"), (None, "no id"), (2, None), (3, "..."), (-4, "cat"), (9, "")]
    spark.createDataFrame([(i, "/f", 1, line, TS) for i, line in lines], TEXT_LINES).write.parquet(f"{base}/text_lines.parquet")
    found = word_streams.sampled_sentence_stream(spark, base, n=40, rows_per_batch=rows_per_batch, paths=fresh_paths())
    pool = [(None, "no id"), (-4, "cat"), (7, "owl")]
    want = [(i, *pool[int(hashlib.md5(f"7:{i}".encode()).hexdigest()[:8], 16) % 3]) for i in range(40)]
    assert sorted(map(tuple, found.collect())) == want


def test_sampled_words_of_lines_without_words(spark):
    base = tempfile.mkdtemp(prefix="run-odd-", dir="/tmp")
    spark.createDataFrame([(1, "/f", 1, "...", TS), (2, "/f", 2, None, TS)], TEXT_LINES).write.parquet(f"{base}/text_lines.parquet")
    assert word_streams.sampled_word_count(spark, base, n=40, paths=fresh_paths()).collect() == []
    assert word_streams.sampled_top_words(spark, base, n=40, paths=fresh_paths()).collect() == []


def test_leaders_merge_with_the_first_changed_words_only(spark):
    prior = spark.createDataFrame([(1, "a", 9), (2, "b", 7), (3, "c", 5)], "rank int, word string, count long")
    changed = spark.createDataFrame([("c", 8), ("b", 8), ("d", 8), ("e", 10), ("f", 1)], "word string, count long")
    leaders = word_streams.merged_leaders(changed, prior, 3)
    assert [tuple(r) for r in leaders.orderBy("rank").collect()] == [(1, "e", 10), (2, "a", 9), (3, "b", 8)]
    assert word_streams.merged_leaders(changed.limit(0), prior, 3).count() == 3
    assert leaders._jdf.queryExecution().executedPlan().toString().count("TakeOrderedAndProject") == 2
