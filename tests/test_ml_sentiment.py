from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tributary.operators import sentiment
from tributary.sources import points
from tributary.sources.tables import LABELED_POINT_LINES, LIBSVM_LINES, NAMED_POINT_LINES, REVIEWS, SENTIMENT_TERMS


def test_named_point_parsing(spark):
    lines = [
        (1, '"Alunda Prou 141 GT",27.4,4,102.6,81,4.05,2.154,18.9,1,1,4,2'),
        (2, 'Plain title, 1,2,3,4,5,6,7,8,9,10,11'),
        (3, '"Bad, title",1,2,3,4,5,6,7,8,9,10,11'),
        (4, '"Short",1,2,3'),
        (5, '"NA row",NA,2,3,4,5,6,7,8,9,10,11'),
        (6, '"Dots",12..5,2,3,4,5,6,7,8,9,10,11'),
        (7, '"Été",  1 ,2,3,4,5,6,7,8,9,10,-1e2'),
    ]
    parsed = points.named_points(spark.createDataFrame(lines, NAMED_POINT_LINES))
    good = {r["line_id"]: (r["title"], r["features"]) for r in points.valid(parsed).collect()}
    assert set(good) == {1, 2, 7}
    assert good[1][0] == "Alunda Prou 141 GT" and good[1][1][0] == 27.4
    assert good[2][0] == "Plain title" and good[2][1][0] == 1.0
    assert good[7] == ("Été", [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, -100.0])
    bad = {r["line_id"] for r in points.quarantine(parsed).collect()}
    assert bad == {3, 4, 5, 6}


def test_labeled_and_feature_parsing(spark):
    lines = [
        (1, "train", "1,2,3,4,5,6,7,8,1"),
        (2, "train", "1,2,3,4,5,6,7,8,1.0"),
        (3, "train", "1,2,3,4,5,6,7,8,2"),
        (4, "train", "1,2,3,4,5,6,7,8,yes"),
        (5, "train", "1,2,3,4,5,6,7,8"),
        (6, "train", ""),
        (7, "score", "1,2,3,4,5,6,7,8,garbage"),
        (8, "score", "1,2,3,4,5,6,7,8"),
        (9, "score", "1,,3,4,5,6,7,8,0"),
    ]
    df = spark.createDataFrame(lines, LABELED_POINT_LINES)
    assert sorted(r["line_id"] for r in points.valid(points.labeled_points(df)).collect()) == [1, 2]
    assert sorted(r["line_id"] for r in points.valid(points.feature_points(df)).collect()) == [7]


def test_libsvm_parsing(spark):
    lines = [(1, "2 6:2.28 7:2.75 22:4.06"), (2, "1.0 3:1 2:1"), (3, "0 0:1"), (4, "1 3=1"), (5, "  1   4:1.5  "), (6, "0")]
    parsed = points.valid(points.libsvm_points(spark.createDataFrame(lines, LIBSVM_LINES)))
    got = {r["line_id"]: (r["label"], r["indices"], r["values"]) for r in parsed.collect()}
    assert got == {1: (2.0, [5, 6, 21], [2.28, 2.75, 4.06]), 5: (1.0, [3], [1.5]), 6: (0.0, [], [])}


def threshold_rows(n, seed):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        f = [rnd.uniform(0, 100) for _ in range(8)]
        out.append((i, float(f[2] > 50), f))
    return out


def test_document_sentiment_formula_and_empty_text(spark):
    # made-up review text: four sentences whose lexicon sums give classes 3, 0, 2 and 3
    lex = spark.createDataFrame([("fine", 1), ("awful", -1)], SENTIMENT_TERMS)
    text = "Fine day. Awful awful! Nothing here?\nFINE"
    reviews = spark.createDataFrame([(1, 7, None, text), (2, 7, None, "   "), (3, 8, None, None)], REVIEWS)
    got = {r["review_id"]: (r["n_sentences"], r["score"]) for r in sentiment.document_sentiment(reviews.select("review_id", "text"), lex).collect()}
    sents = [("Fine day.", 3), ("Awful awful!", 0), ("Nothing here?", 2), ("FINE", 3)]
    want = sum(c * len(s) for s, c in sents) / sum(len(s) for s, _ in sents)
    assert got[1][0] == 4 and got[1][1] == pytest.approx(want)
    assert got[2] == (0, None) and got[3] == (0, None)
    scored = sentiment.score_sentences(reviews.select("review_id", "text"), lex).where("review_id = 1").orderBy("pos").collect()
    assert [(r["sentence"], r["sentiment"]) for r in scored] == sents


def test_weighted_mean_of_recorded_classes(spark):
    pairs = [(3, 11), (3, 60), (4, 53), (3, 65), (3, 48), (1, 26), (1, 135)]
    assert sum(c * n for c, n in pairs) / sum(n for _, n in pairs) == pytest.approx(925 / 398)


def test_text_file_readers_round_trip(spark):
    import tempfile

    from tributary.sources import text_files

    folder = tempfile.mkdtemp(prefix="run-text-", dir="/tmp")
    with open(f"{folder}/graph.txt", "w") as fh:
        fh.write("0 1 2\n1 0\n  2 0  \n3\n")
    adj = {r["vertex_id"]: r["neighbors"] for r in text_files.read_adjacency_text(spark, f"{folder}/graph.txt").collect()}
    assert adj == {0: [1, 2], 1: [0], 2: [0], 3: []}
    with open(f"{folder}/points.svm", "w") as fh:
        fh.write("1 1:0.5 3:2\n0 2:1\n")
    pts = text_files.read_libsvm(spark, f"{folder}/points.svm", width=4).orderBy("label").collect()
    assert [(r["label"], list(r["features"].toArray())) for r in pts] == [(0.0, [0.0, 1.0, 0.0, 0.0]), (1.0, [0.5, 0.0, 2.0, 0.0])]
    lines = text_files.read_lines(spark, f"{folder}/graph.txt").collect()
    assert [r["line"] for r in sorted(lines, key=lambda r: r["line_id"])] == ["0 1 2", "1 0", "  2 0  ", "3"]
    text_files.write_lines(spark.createDataFrame([(1, 7)], "id long, c long"), F.concat_ws("\t", "id", "c"), f"{folder}/out")
    assert spark.read.text(f"{folder}/out").first()["value"] == "1\t7"


def test_titles_keep_quotes_on_request(spark):
    df = spark.createDataFrame([(1, '"Quoted",1,2,3,4,5,6,7,8,9,10,11')], NAMED_POINT_LINES)
    assert points.valid(points.named_points(df, keep_quotes=True)).first()["title"] == '"Quoted"'
    assert points.valid(points.named_points(df)).first()["title"] == "Quoted"


def test_large_lexicon_gives_the_same_scores(spark, small_dir, monkeypatch):
    from tests.conftest import rows
    from tributary import session

    reviews = spark.read.parquet(f"{small_dir}/reviews.parquet").select("review_id", "text")
    lex = spark.read.parquet(f"{small_dir}/sentiment_terms.parquet")
    sents = rows(sentiment.score_sentences(reviews, lex).collect())
    docs = rows(sentiment.document_sentiment(reviews, lex).collect())
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(sentiment, "MAX_INLINE_TERMS", 0)
    assert rows(sentiment.score_sentences(reviews, lex).collect()) == sents
    assert rows(sentiment.document_sentiment(reviews, lex).collect()) == docs


def test_repeated_terms_and_reviews(spark):
    # made-up reviews: a repeated row keeps its own score, a repeated term counts twice
    lex = spark.createDataFrame([("fine", 1), ("fine", 1), ("awful", -1)], SENTIMENT_TERMS)
    reviews = spark.createDataFrame([(1, "Fine."), (1, "Fine."), (1, "Awful."), (2, "")], "review_id long, text string")
    found = sorted((r["review_id"], r["n_sentences"], r["score"]) for r in sentiment.document_sentiment(reviews, lex).where("score is not null").collect())
    assert found == [(1, 1, 1.0), (1, 1, 4.0), (1, 1, 4.0)]


def test_lexicons_of_any_size_give_the_same_scores(spark, monkeypatch):
    # Made up for the test: repeated terms, capitals, reviews without sentences, a review given twice.
    texts = ["Good, GOOD thing. Bad! Bad bad bad.", "", None, " \n ", "e.g. fine's good", "good bad", "nothing here?"]
    reviews = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "review_id long, text string")
    lexicon = spark.createDataFrame([("good", 1), ("good", 1), ("bad", -1), ("fine", 2), ("thing", 0), (None, 1), ("here", None)], "term string, polarity int")
    jobs = (sentiment.score_sentences, sentiment.document_sentiment)
    inline = [sorted(job(reviews, lexicon).collect()) for job in jobs]
    assert [tuple(r)[1:] for r in inline[0] if r.review_id == 0][::2] == [(0, "Good, GOOD thing.", 4), (1, "Bad!", 1), (2, "Bad bad bad.", 0)]
    assert [tuple(r) for r in inline[1]][2:5] == [(1, 0, None), (2, 0, None), (3, 0, None)]
    monkeypatch.setattr(sentiment, "MAX_INLINE_TERMS", 2)
    assert [sorted(job(reviews, lexicon).collect()) for job in jobs] == inline


def test_sparse_indices_up_to_the_largest(spark):
    lines = [(1, "1 3:1 1234567890:2"), (2, "0 2147483648:1.5"), (3, "0 2147483649:1"), (4, "2 0000000000007:1"), (5, "1 0:1")]
    parsed = points.libsvm_points(spark.createDataFrame(lines, LIBSVM_LINES)).orderBy("line_id").collect()
    assert [r["indices"] for r in parsed] == [[2, 1234567889], [2147483647], None, [6], None]
    assert [r["reason"] for r in parsed] == [None, None, "bad_index", None, "bad_index"]
