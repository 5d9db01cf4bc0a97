"""Sentiment jobs over an input folder holding ``reviews``, ``sentiment_terms`` and ``stop_words``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import sentiment
from tributary.sources.tables import read_table


def _reviews(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "reviews")


def _lexicon(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sentiment_terms")


def split_sentences(spark: SparkSession, base: str) -> DataFrame:
    """Every sentence of every review with its position."""
    return sentiment.split_sentences(_reviews(spark, base).select("review_id", "text"))


def score_sentences(spark: SparkSession, base: str) -> DataFrame:
    """Every review sentence with its lexicon class 0..4."""
    return sentiment.score_sentences(_reviews(spark, base).select("review_id", "text"), _lexicon(spark, base))


def document_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Each review's length-weighted mean sentence class."""
    return sentiment.document_sentiment(_reviews(spark, base).select("review_id", "text"), _lexicon(spark, base))


def document_sentiment_job(spark: SparkSession, base: str, output: str) -> None:
    """Write review scores as a Parquet table at ``output``."""
    document_sentiment(spark, base).write.parquet(output)


def product_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Mean review score per product."""
    scores = sentiment.document_sentiment(
        _reviews(spark, base).select("review_id", "product_id", "text"), _lexicon(spark, base), keep=("product_id",)
    )
    return sentiment.product_sentiment(scores)


def lexicon_candidates(spark: SparkSession, base: str) -> DataFrame:
    """How the sentences lean that hold a word the lexicon lacks, to find new terms for it."""
    return sentiment.lexicon_candidates(_reviews(spark, base).select("review_id", "text"), _lexicon(spark, base), read_table(spark, base, "stop_words"))


def product_complaints(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` words most typical of each product's negative review sentences: what its buyers complain about."""
    reviews = _reviews(spark, base).select("review_id", "product_id", "text")
    return sentiment.product_complaints(reviews, _lexicon(spark, base), read_table(spark, base, "stop_words"), n)


# Plain SQL stating the same results, over tables named reviews and sentiment_terms.
_DELIMS = r"[\x09-\x0D\x20-\x2C\x2E-\x40\x5B-\x60\x7B\x7D\x7E]+"
_SENTENCE = r"[^.!?\s][^.!?\n]*[.!?]*"

_SENTENCES_CTE = f"""
sent AS (SELECT review_id, product_id, regexp_extract_all(coalesce(text, ''), '{_SENTENCE}') AS s FROM reviews),
rows AS (SELECT review_id, product_id, CAST(generate_subscripts(s, 1) - 1 AS INTEGER) AS pos, unnest(s) AS sentence FROM sent),
toks AS (SELECT review_id, pos, lower(unnest(list_filter(regexp_split_to_array(sentence, '{_DELIMS}'), lambda x: x <> ''))) AS term
         FROM rows),
hits AS (SELECT review_id, pos, sum(polarity) AS p FROM toks JOIN sentiment_terms USING (term) GROUP BY review_id, pos),
scored AS (SELECT r.review_id, r.product_id, r.pos, r.sentence,
                  CAST(least(4, greatest(0, 2 + coalesce(h.p, 0))) AS INTEGER) AS sentiment
           FROM rows r LEFT JOIN hits h USING (review_id, pos)),
docs AS (SELECT rv.review_id, rv.product_id, CAST(count(s.pos) AS INTEGER) AS n_sentences,
                sum(s.sentiment * length(s.sentence))::DOUBLE / sum(length(s.sentence)) AS score
         FROM reviews rv LEFT JOIN scored s USING (review_id) GROUP BY rv.review_id, rv.product_id)
"""

SPLIT_SENTENCES_SQL = f"WITH {_SENTENCES_CTE} SELECT review_id, pos, sentence FROM rows"

SCORE_SENTENCES_SQL = f"WITH {_SENTENCES_CTE} SELECT review_id, pos, sentence, sentiment FROM scored"

DOCUMENT_SENTIMENT_SQL = f"WITH {_SENTENCES_CTE} SELECT review_id, n_sentences, score FROM docs"

PRODUCT_SENTIMENT_SQL = f"""WITH {_SENTENCES_CTE}
SELECT product_id, count(*) AS n_reviews, count(score) AS n_scored, avg(score) AS mean_score FROM docs GROUP BY product_id"""

LEXICON_CANDIDATES_SQL = f"""WITH {_SENTENCES_CTE},
seen AS (SELECT sentiment, unnest(list_distinct(list_transform(list_filter(regexp_split_to_array(sentence, '{_DELIMS}'), lambda x: x <> ''),
                                                              lambda x: lower(x)))) AS word FROM scored)
SELECT word, count(*) AS n_sentences, avg(sentiment) AS mean_sentiment FROM seen
WHERE word NOT IN (SELECT term FROM sentiment_terms WHERE term IS NOT NULL)
  AND word NOT IN (SELECT lower(trim(word)) FROM stop_words WHERE word IS NOT NULL)
GROUP BY word"""

PRODUCT_COMPLAINTS_SQL = f"""WITH {_SENTENCES_CTE},
totals AS (SELECT product_id, count(*) AS n, count(*) FILTER (WHERE sentiment <= 1) AS b FROM scored GROUP BY product_id),
seen AS (SELECT product_id, sentiment, unnest(list_distinct(list_transform(
             list_filter(regexp_split_to_array(sentence, '{_DELIMS}'), lambda x: x <> ''), lambda x: lower(x)))) AS word FROM scored),
counts AS (SELECT product_id, word, count(*) AS s, count(*) FILTER (WHERE sentiment <= 1) AS k FROM seen
           WHERE word NOT IN (SELECT term FROM sentiment_terms WHERE term IS NOT NULL)
             AND word NOT IN (SELECT lower(trim(word)) FROM stop_words WHERE word IS NOT NULL)
           GROUP BY product_id, word),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY k * n - s * b DESC, word) AS rank
           FROM counts JOIN totals USING (product_id) WHERE k * n > s * b)
SELECT product_id, CAST(rank AS INTEGER) AS rank, word, k AS n_negative, s AS n_sentences, (k * n - s * b)::DOUBLE / n AS excess
FROM ranked WHERE rank <= 10"""
