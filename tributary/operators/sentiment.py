"""Lexicon sentiment of review sentences and documents.

A lexicon of up to ``MAX_INLINE_TERMS`` rows becomes part of the expression
that scores a sentence, so reviews are scored where they lie, without a
shuffle.  Tokens are joined to a larger one and summed up per sentence.

The per-sentence class is ``clamp(2 + sum of polarities, 0, 4)`` over tokens
(lower-cased) that are lexicon terms.  It is a transparent stand-in for a
trained sentiment model, which would not be reproducible on a cluster.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.text import sentences, tokens
from tributary.operators.ranking import top_n_per_group
from tributary.operators.words import drop_stop_words
from tributary.session import bounded_rows, written


MAX_INLINE_TERMS = 10_000


def split_sentences(reviews: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``review_id, pos, sentence`` and the columns ``keep`` for every sentence of every review."""
    return reviews.select("review_id", *keep, F.posexplode(sentences("text")).alias("pos", "sentence")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def _clamped(total: Column) -> Column:
    return F.least(F.lit(4), F.greatest(F.lit(0), F.lit(2) + total)).cast("int")


def _classifier(lexicon: DataFrame) -> Callable[[Column], Column] | None:
    """The expression that gives a sentence its class, or None if the lexicon is too large for one.

    It counts the tokens among the terms of each polarity, which are looked up in a hash set.
    """
    rows = lexicon.where("term is not null and polarity is not null").limit(MAX_INLINE_TERMS + 1).collect()
    if len(rows) > MAX_INLINE_TERMS:
        return None
    total: dict[str, int] = {}
    for row in rows:
        total[row["term"]] = total.get(row["term"], 0) + row["polarity"]
    terms: dict[int, list[str]] = {}
    for term, polarity in sorted(total.items()):
        terms.setdefault(polarity, []).append(term)

    def of(sentence: Column) -> Column:
        words = F.transform(tokens(sentence), F.lower)
        hits = F.transform(words, lambda w: sum((F.when(w.isin(t), p).otherwise(0) for p, t in terms.items() if p), F.lit(0)))
        return _clamped(F.aggregate(hits, F.lit(0), lambda a, b: a + b))

    return of


def _joined_classes(reviews: DataFrame, lexicon: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``_row, review_id, pos, sentence, sentiment`` and ``keep``: a row per sentence, or one without ``pos`` if a review has none.

    ``_row`` tells rows apart that repeat a ``review_id``.
    """
    review = ["_row", "review_id", *keep]
    numbered = reviews.select(F.monotonically_increasing_id().alias("_row"), "review_id", *keep, "text")
    parts = numbered.select(*review, F.posexplode_outer(sentences("text")).alias("pos", "sentence"))
    words = parts.select("*", F.explode_outer(tokens("sentence")).alias("token")).withColumn("term", F.lower("token"))
    terms = lexicon.select("term", "polarity")
    scored = words.join(F.broadcast(terms) if bounded_rows(terms) else terms, "term", "left")
    sentiment = _clamped(F.coalesce(F.sum("polarity"), F.lit(0)))
    return scored.groupBy(*review, "pos", "sentence").agg(sentiment.alias("sentiment"))


def score_sentences(reviews: DataFrame, lexicon: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``review_id, pos, sentence, sentiment`` and the columns ``keep`` for every sentence; a term that the lexicon repeats counts each time."""
    classify = _classifier(lexicon)
    if classify is not None:
        return split_sentences(reviews, keep).withColumn("sentiment", classify(F.col("sentence")))
    scored = _joined_classes(reviews, lexicon, keep).where("pos is not null")
    return scored.select("review_id", *keep, "pos", "sentence", "sentiment")


def _sentence_words() -> Column:
    return F.array_distinct(F.transform(tokens("sentence"), F.lower))


def _unknown_words(found: DataFrame, lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """The rows of ``found`` whose ``word`` is neither a lexicon term nor a stop word."""
    terms = lexicon.select(F.col("term").alias("word")).distinct()
    known = F.broadcast(terms) if bounded_rows(terms) else terms
    return drop_stop_words(found, stop_words).join(known, "word", "left_anti")


def lexicon_candidates(reviews: DataFrame, lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``word, n_sentences, mean_sentiment`` of every word that is neither a lexicon term nor a stop word.

    A sentence counts once for each of its words, lower-cased.
    """
    words = F.explode(_sentence_words())
    unknown = _unknown_words(score_sentences(reviews, lexicon).select(words.alias("word"), "sentiment"), lexicon, stop_words)
    return unknown.groupBy("word").agg(F.count(F.lit(1)).alias("n_sentences"), F.avg("sentiment").alias("mean_sentiment"))


def document_sentiment(reviews: DataFrame, lexicon: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``review_id, n_sentences, score``: the mean sentence class weighted by sentence length.

    Null when a review has no sentences.
    """
    classify = _classifier(lexicon)
    if classify is not None:
        parts = F.transform(sentences("text"), lambda s: F.struct(F.length(s).cast("long").alias("n"), classify(s).alias("class")))
        total = lambda term: F.aggregate("parts", F.lit(0).cast("long"), lambda a, part: a + term(part))
        score = F.try_divide(total(lambda p: p["n"] * p["class"]).cast("double"), total(lambda p: p["n"]).cast("double"))
        scored = reviews.select("review_id", *keep, parts.alias("parts"))
        return scored.select("review_id", *keep, F.size("parts").alias("n_sentences"), score.alias("score"))
    length = F.length("sentence")
    scored = _joined_classes(reviews, lexicon, keep).groupBy("_row", "review_id", *keep).agg(
        F.count("pos").cast("int").alias("n_sentences"),
        (F.sum(F.col("sentiment") * length).cast("double") / F.sum(length).cast("double")).alias("score"),
    )
    return scored.drop("_row").select("review_id", *keep, "n_sentences", "score")


def product_sentiment(scores: DataFrame) -> DataFrame:
    """``product_id, n_reviews, n_scored, mean_score`` from per-review scores."""
    return scores.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("score").alias("n_scored"),
        F.avg("score").alias("mean_score"),
    )


def product_complaints(reviews: DataFrame, lexicon: DataFrame, stop_words: DataFrame, n: int = 10) -> DataFrame:
    """``product_id, rank, word, n_negative, n_sentences, excess``: the ``n`` words most typical of each product's negative sentences.

    Sentences of class 0 and 1 are negative.  ``excess`` is the number of
    negative sentences with the word less the number to expect if the word did
    not matter; within a product it is compared as a whole number, and ties go
    to the smaller word.  Lexicon terms and stop words are left out, since they
    say that a sentence is negative but not why.  A row without a word in each
    sentence counts the product's sentences in the same pass.
    """
    words = F.explode(F.concat(F.array(F.lit(None).cast("string")), _sentence_words()))
    scored = score_sentences(reviews, lexicon, keep=("product_id",))
    seen = scored.select("product_id", words.alias("word"), (F.col("sentiment") <= 1).cast("long").alias("negative"))
    counts = written(
        seen.groupBy("product_id", "word").agg(F.count(F.lit(1)).alias("n_sentences"), F.sum("negative").alias("n_negative"))
    )
    totals = counts.where("word is null").select("product_id", F.col("n_sentences").alias("all"), F.col("n_negative").alias("all_negative"))
    found = _unknown_words(counts.where("word is not null"), lexicon, stop_words).join(totals, "product_id")
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    gain = exact("n_negative") * exact("all") - exact("n_sentences") * exact("all_negative")
    leaders = top_n_per_group(found.withColumn("gain", gain).where("gain > 0"), "product_id", n, value="gain")
    excess = F.col("gain").cast("double") / F.col("all")
    return leaders.select("product_id", "rank", "word", "n_negative", "n_sentences", excess.alias("excess"))
