from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from tributary.operators import ranking, words
from tributary.sources.tables import STOP_WORDS, TEXT_LINES

TS = dt.datetime(2026, 1, 1)


def lines_df(spark, texts):
    data = [(i + 1, "/f/a.txt", i + 1, t, TS) for i, t in enumerate(texts)]
    return spark.createDataFrame(data, TEXT_LINES)


def tokens_of(spark, text, keep_empty=False):
    got = words.token_rows(lines_df(spark, [text]), keep_empty=keep_empty).orderBy("pos").collect()
    return [r["token"] for r in got]


@pytest.mark.parametrize(
    "line,default,keep",
    [
        ("a b.", ["a", "b"], ["a", "b"]),
        (" a", ["a"], ["", "a"]),
        ("", [], [""]),
        ("...", [], []),
        ("Don't stop", ["Don", "t", "stop"], ["Don", "t", "stop"]),
        ("x-y 4u", ["x-y", "u"], ["x-y", "u"]),
        ("Été_2", ["Été"], ["Été"]),
        ("y|z", ["y|z"], ["y|z"]),
        (None, [], []),
        ("\t\ttabs\tand  spaces ", ["tabs", "and", "spaces"], ["", "tabs", "and", "spaces"]),
    ],
)
def test_tokens(spark, line, default, keep):
    assert tokens_of(spark, line) == default
    assert tokens_of(spark, line, keep_empty=True) == keep


def test_stop_words_are_normalised(spark):
    # made-up dirty list: capitalised repeat, trailing blank, lone space
    stops = spark.createDataFrame([("the",), ("The",), ("and ",), (" ",), ("of",)], STOP_WORDS)
    got = words.normalized_words(lines_df(spark, ["The cat AND the Hat of Öl"]), stops).orderBy("pos").collect()
    assert [(r["pos"], r["word"]) for r in got] == [(1, "cat"), (4, "hat"), (6, "öl")]


def test_running_counts_example(spark):
    got = words.running_word_counts(lines_df(spark, ["b a b", "c a b"]), n_buckets=1).orderBy("line_id", "pos").collect()
    assert [(r["word"], r["count"]) for r in got] == [("b", 1), ("a", 1), ("b", 2), ("c", 1), ("a", 2), ("b", 3)]


def test_running_counts_do_not_depend_on_buckets(spark):
    texts = [("hot " * (i % 7 + 1)) + f"w{i % 5} cold" for i in range(300)]
    df = lines_df(spark, texts)
    one = {(r["line_id"], r["pos"]): r["count"] for r in words.running_word_counts(df, n_buckets=1).collect()}
    many = {(r["line_id"], r["pos"]): r["count"] for r in words.running_word_counts(df, n_buckets=9).collect()}
    assert one == many
    hot = sorted(c for (lid, pos), c in many.items() if texts[lid - 1].split()[pos] == "hot")
    assert hot == list(range(1, len(hot) + 1))


def test_running_counts_shuffle_lines_and_not_their_words(spark):
    found = words.running_word_counts(lines_df(spark, ["a b a", "b a"]), n_buckets=2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # The words are shuffled once, as numbers of occurrences per word and range.
    assert plan.count("Exchange hashpartitioning(word") == 1


@pytest.mark.parametrize("n_buckets", [None, 2, ranking.MAX_CASE_BOUNDS + 20])
def test_running_counts_of_copies_and_missing_values(spark, n_buckets):
    lines = [(None, "x y"), (3, "x, x"), (3, "x, x"), (5, None), (7, ""), (9, "y x")] + [(i, "z") for i in range(20, 320)]
    found = words.running_word_counts(spark.createDataFrame(lines, "line_id long, line string"), n_buckets=n_buckets)
    assert found.columns == ["line_id", "pos", "word", "count"]
    want = {(None, 0, "x", 1), (None, 1, "y", 1), (3, 0, "x", 2), (3, 1, "x", 3), (9, 0, "y", 2), (9, 1, "x", 4)}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == 306 and set(got) == want | {(i, 0, "z", i - 19) for i in range(20, 320)}


def test_running_counts_of_no_lines(spark):
    assert words.running_word_counts(spark.createDataFrame([], TEXT_LINES)).collect() == []


def test_top_n_ties_and_report(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 2), ("c", 2), ("d", 1)], "word string, count long")
    top = ranking.top_n(counts, 3).collect()
    assert [(r["rank"], r["word"], r["count"]) for r in top] == [(1, "b", 3), (2, "a", 2), (3, "c", 2)]
    report = ranking.report_line(ranking.top_n(counts, 2)).first()
    assert report["report"] == "top-words = [ (b , 3) , (a , 2) ]" and report["n_words"] == 2


def test_empty_report(spark):
    empty = spark.createDataFrame([], "word string, count long")
    report = ranking.report_line(ranking.top_n(empty, 10)).first()
    assert report["report"] == "top-words = [ ]" and report["n_words"] == 0


def test_top_n_per_group_keeps_n_per_group(spark):
    data = [("f1", f"w{i}", i) for i in range(30)] + [("f2", "x", 5), ("f2", "y", 5)]
    got = ranking.top_n_per_group(spark.createDataFrame(data, "file_path string, word string, count long"), "file_path", 10)
    by = Counter(r["file_path"] for r in got.collect())
    assert by == {"f1": 10, "f2": 2}
    assert [r["word"] for r in got.where("file_path = 'f2'").orderBy("rank").collect()] == ["x", "y"]


def test_copies_count_once(spark):
    data = [(1, "/f", 1, "dup dup", TS), (1, "/f", 1, "dup dup", TS), (2, "/f", 2, None, TS)]
    df = spark.createDataFrame(data, TEXT_LINES)
    counts = words.word_counts(words.token_rows(words.distinct_lines(df)), "token").collect()
    assert [(r["word"], r["count"]) for r in counts] == [("dup", 2)]


def test_approx_top_words_within_bound(spark):
    import random

    rnd = random.Random(5)
    vocab = [f"w{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) for i in range(3000)]
    toks = rnd.choices(vocab, weights, k=60000)
    df = spark.createDataFrame([(t,) for t in toks], "word string").repartition(4)
    exact = Counter(toks)
    total = len(toks)
    got = words.approx_top_words(df, 10, capacity=2000).collect()
    assert len(got) == 10
    tenth = sorted(exact.values(), reverse=True)[9]
    listed = {r["word"] for r in got}
    for r in got:
        assert abs(r["count"] - exact[r["word"]]) <= 0.001 * total
        assert exact[r["word"]] >= tenth - 0.002 * total
    for w, c in exact.items():
        if c > tenth + 0.002 * total:
            assert w in listed


def test_approx_distinct_words_close(spark):
    df = spark.createDataFrame([(f"w{i % 5000}",) for i in range(20000)], "word string")
    got = words.approx_distinct_words(df).first()
    assert abs(got["n_words"] - 5000) <= 0.02 * 5000 and got["n_tokens"] == 20000


def test_ordinal_over_ranges_matches_sorted_positions(spark):
    ids = list(range(0, 3000, 7)) + [10**12, 5, -3]
    df = spark.createDataFrame([(i,) for i in ids], "line_id long")
    bounds = ranking.quantile_bounds(df, "line_id", 6)
    got = {r["line_id"]: r["idx"] for r in ranking.ordinal(df, "line_id", bounds, out="idx").collect()}
    assert got == {v: k for k, v in enumerate(sorted(ids))}


def test_word_file_frequency_counts_repeats_within_a_line_once(spark):
    rows = [("a", "Dog cat dog, DOG"), ("a", "dog"), ("b", "cat the the"), ("b", None), ("b", "")]
    lines = spark.createDataFrame(rows, "file_path string, line string")  # whole lines, each given once, so no ids are needed
    stops = spark.createDataFrame([(" The",)], "word string")
    found = {tuple(r) for r in words.word_file_frequency(lines, stops).collect()}
    assert found == {("dog", 1, 2, 4), ("cat", 2, 2, 2)}
