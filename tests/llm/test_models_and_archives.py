"""Held-out accuracy of the learned models, and an exact round trip through WARC archives."""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
from pyspark.sql import functions as F

from tributary.llm import warc
from tributary.llm.language import LanguageChain, fit_chain, learn_languages, predict_languages
from tributary.llm.quality import good_documents, held_out, learn_quality, quality_scores


def test_quality_of_held_out_documents(spark, data_root, documents):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = learn_quality(docs, labels)
    rows = quality_scores(docs, model).where(held_out(F.col("doc_id"))).join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    odd = documents([(1, None), (2, ""), (2, ""), (None, "a text without id"), (3, "x" * 100_000)])
    assert all(0 <= r.score <= 1 for r in quality_scores(odd, model).collect()) and quality_scores(odd, model).count() == 5
    assert good_documents(odd, model, accept=0).collect() == odd.collect()
    assert learn_quality(docs, labels.limit(0)).score(np.zeros((1, 12)))[0] == 0.5


def test_languages_of_held_out_documents(spark, data_root, documents):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = learn_languages(docs)
    found = predict_languages(docs, model).where(held_out(F.col("doc_id"))).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found if r.lang]) > 0.95
    odd = predict_languages(documents([(1, None), (2, ""), (3, "123 ..."), (4, "x" * 10_000)]), model).collect()
    assert [r.lang_pred == "und" for r in sorted(odd)] == [True, True, True, False]


def test_words_of_switched_text_get_their_own_language():
    rng = np.random.default_rng(1)
    text = lambda letters: " ".join("".join(rng.choice(list(letters), 5)) for _ in range(400))
    model = fit_chain([text("abcd"), text("wxyz")], ["one", "two"], steps=40)
    assert model.moves[0, 0] > model.moves[0, 1]


def test_text_without_spaces_counts_from_begin_to_end(documents):
    # Made-up texts of one word each; what is between their first and last letters decides.
    rng = np.random.default_rng(2)
    text = lambda letters, n: "".join(rng.choice(list(letters), n))
    one, two = "天地人山川", "あいうえお"
    model = fit_chain([text(one, 2000), text(two, 2000)], ["one", "two"], steps=40)
    rows = [(1, text(two, 12) + text(one, 300) + text(two, 12)), (2, text(one, 12) + text(two, 300) + text(one, 12))]
    found = {r.doc_id: r.lang_pred for r in predict_languages(documents(rows), model).collect()}
    assert found == {1: "one", 2: "two"}


def test_posteriors_equal_the_sum_over_all_paths():
    rng = np.random.default_rng(0)
    model = LanguageChain(["a", "b"], np.zeros((1, 2)), rng.normal(size=(2, 2)))
    local = rng.normal(size=(1, 4, 2))
    total = np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2, 2):
        weight = np.exp(sum(local[0, t, s] for t, s in enumerate(path)) + sum(model.moves[a, b] for a, b in zip(path, path[1:], strict=False)))
        for t, s in enumerate(path):
            total[t, s] += weight
    assert np.allclose(model.posteriors(local)[0], total / total.sum(1, keepdims=True))


def test_archives_round_trip(spark, new_folder, monkeypatch):
    # Made-up pages: equal ones, empty ones, one that looks like a record and one of several chunks.
    html = ["<p>a</p>", "<p>a</p>", None, "", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "é\n" * 700_000, "<p>a</p>"]
    rows = [(10 - i, "http://x.org/a b" if i else None, h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archived_pages(pages, new_folder).collect()}
    assert len(found) == len(rows)
    for page_id, _, text in rows:
        first = min(i for i, _, h in rows if (h or "") == (text or ""))
        data = (text or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (found[page_id].record_type, found[page_id].refers_to) == (("response", None) if first == page_id else ("revisit", first))
    chunks = warc.read_archives(spark, new_folder).where("record_id = '5'").orderBy("bytes_so_far").collect()
    assert len(chunks) > 1 and [c.last for c in chunks] == [False] * (len(chunks) - 1) + [True]
    stored: dict[int, bytes] = {}
    for chunk in warc.read_archives(spark, new_folder).where("record_type = 'response'").orderBy("record_id", "chunk_no").collect():
        stored[int(chunk.record_id)] = stored.get(int(chunk.record_id), b"") + chunk.payload
    assert {i: (h or "").encode() for i, _, h in rows if found[i].record_type == "response"} == stored
    assert warc.archived_pages(pages.limit(0), new_folder + "-empty").count() == 0
