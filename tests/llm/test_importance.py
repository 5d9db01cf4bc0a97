"""Importance sampling against a plain-Python version, and its distributed selection on its own."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tributary.llm import importance


def plain_sample(docs, target, percent, least_words, seed, buckets, most_words):
    def features(text):
        small = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
        runs = [" ".join(words[i : i + n]) for n in range(1, most_words + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    source = Counter(b for _, text in docs for b in features(text)[1])
    wanted = Counter(b for text in target for b in features(text)[1])
    s, t = source.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((n + 1) * (t + buckets)))) for b, n in source.items()}
    out, large = [], []
    for doc_id, text in docs:
        n_words, found = features(text)
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        row = [doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        out.append(row)
        if n_words >= least_words:
            large.append(row)
    large.sort(key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(large[: percent * len(large) // 100], 1):
        row[4] = rank
    return out


# Made up for the tests: a few words, odd characters and marks.
WORDS = ["the", "The", "model", "Straße", "日本", "x1", "don't", "--", "Ünder", "a_b", "2024"]


@pytest.mark.parametrize(("most_words", "percent"), [(1, 10), (2, 35), (3, 100)])
def test_sample_equals_plain_version(spark, documents, most_words, percent):
    rng = random.Random(most_words)
    rows = [(i, rng.choice([" ", "\n", "  "]).join(rng.choices(WORDS, k=rng.randrange(40)))) for i in range(300)]
    rows += [(900, None), (901, ""), (None, "the model " * 9), (7, rows[7][1]), (7, rows[7][1]), (902, "model " * 5000)]
    target = ["The model of the models", None, "x1 日本 " * 4]
    settings = {"percent": percent, "least_words": 5, "seed": 11, "buckets": 97, "most_words": most_words}
    found = importance.importance_sample(documents(rows), spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int"), **settings)
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(map(tuple, plain_sample(rows, target, **settings)), key=key)


def test_sample_of_nothing(documents):
    assert importance.importance_sample(documents([]), documents([])).count() == 0
    assert importance.importance_sample(documents([(1, "a b")]), documents([])).collect() == [(1, 2, -1386, noise(1) - 1386, None)]


def noise(doc_id):
    h = int(hashlib.sha256(f"0:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


@pytest.mark.parametrize("distinct", [1, 7, 100_000])
def test_selection_finds_every_place(spark, monkeypatch, distinct):
    monkeypatch.setattr(importance, "_FEW", 20)
    rng = random.Random(distinct)
    values = [rng.randrange(distinct) - 5 for _ in range(3000)]
    table = spark.createDataFrame([(v,) for v in values], "value long").repartition(7).persist()
    ordered = sorted(values, reverse=True)
    for n in (1, 2, 299, 1500, 3000):
        assert importance.nth_largest(table, "value", n) == (ordered[n - 1], ordered.index(ordered[n - 1]))


def test_winners_are_ranked_over_many_ranges(spark):
    scored = spark.range(0, 5000, 1, 9).select(F.col("id").alias("doc_id"), (F.col("id") * 7919 % 613).alias("score"))
    found = importance.ranked_winners(scored, 1234)
    ordered = sorted(scored.collect(), key=lambda r: (-r.score, r.doc_id))
    assert {r.doc_id: r["rank"] for r in found.collect()} == {r.doc_id: i if i <= 1234 else None for i, r in enumerate(ordered, 1)}
