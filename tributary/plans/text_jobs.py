"""Batch text jobs over an input folder holding ``text_lines`` and ``stop_words``.

Each ``*(spark, base, ...)`` function returns a DataFrame; the ``*_job``
functions also write their result where the caller asks.  The ``*_SQL``
constants state the same results in plain SQL over tables of the same names
and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import ranking, words
from tributary.sources.tables import read_table


def _lines(spark: SparkSession, base: str, columns: tuple[str, ...] = ("line_id", "line")) -> DataFrame:
    return words.distinct_lines(read_table(spark, base, "text_lines"), columns)


def _stops(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stop_words")


def _normalized(spark: SparkSession, base: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return words.normalized_words(_lines(spark, base, ("line_id", "line", *extra)), _stops(spark, base), extra=extra)


def tokenize_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every token of every distinct line with its 0-based position."""
    return words.token_rows(_lines(spark, base))


def tokenize_lines_keep_empty(spark: SparkSession, base: str) -> DataFrame:
    """Tokens as the classic splitter gives them, leading empty piece kept."""
    return words.token_rows(_lines(spark, base), keep_empty=True)


def normalize_words(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased tokens without stop words, each at its original position."""
    return _normalized(spark, base)


def file_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Case-sensitive occurrences of every token."""
    return words.word_counts(tokenize_lines(spark, base), "token")


def normalized_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every normalised word."""
    return words.word_counts(_normalized(spark, base))


def top_words(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent normalised words, ranked."""
    return ranking.top_n(normalized_word_count(spark, base), n)


def top_n_report(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The top-n leaders rendered as one ``top-words = [ ... ]`` line."""
    return ranking.report_line(top_words(spark, base, n))


def running_word_counts(spark: SparkSession, base: str, n_buckets: int | None = None) -> DataFrame:
    """The running count of each word at every occurrence."""
    raw = read_table(spark, base, "text_lines")
    return words.running_word_counts(raw, n_buckets=n_buckets)


def top_words_per_file(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` leading normalised words of every source file."""
    normalized = _normalized(spark, base, extra=("file_path",))
    counts = normalized.groupBy("file_path", "word").agg(F.count(F.lit(1)).alias("count"))
    return ranking.top_n_per_group(counts, "file_path", n)


def word_file_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Files, lines and occurrences of every normalised word."""
    return words.word_file_frequency(_lines(spark, base, ("line_id", "line", "file_path")), _stops(spark, base))


def file_keywords(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` words that are frequent in a source file and rare in the others, for every file."""
    return words.file_keywords(_normalized(spark, base, extra=("file_path",)), n)


def trending_words(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` words whose share of all words rose most from one week to the next, for every week."""
    return words.trending_words(_normalized(spark, base, extra=("written_ts",)), n)


def frequent_phrases(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The ``n`` two-word phrases that occur most often beyond what chance explains."""
    return words.frequent_phrases(_lines(spark, base), _stops(spark, base), n)


def approx_distinct_words(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct normalised words, exact number of occurrences."""
    return words.approx_distinct_words(_normalized(spark, base))


def approx_top_words(spark: SparkSession, base: str, n: int = 10, capacity: int = 4000) -> DataFrame:
    """Estimated leaders with at most ``capacity`` counters per task."""
    return words.approx_top_words(_normalized(spark, base), n, capacity)


def file_word_count_job(spark: SparkSession, base: str, output: str) -> None:
    """Write the case-sensitive counts as a Parquet table at ``output``."""
    file_word_count(spark, base).write.parquet(output)


def normalized_word_count_job(spark: SparkSession, base: str, output: str) -> None:
    """Write the normalised counts as a Parquet table at ``output``."""
    normalized_word_count(spark, base).write.parquet(output)


def top_words_job(spark: SparkSession, base: str, n: int = 10) -> str:
    """Run the flagship job and return its one-line report."""
    return top_n_report(spark, base, n).first()["report"]


# Plain SQL stating the same results, over tables named text_lines and stop_words.
_DELIMS = r"[\x09-\x0D\x20-\x2C\x2E-\x40\x5B-\x60\x7B\x7D\x7E]+"

_TOKENS_CTE = f"""
lines AS (SELECT line_id, any_value(line) AS line, any_value(file_path) AS file_path
          FROM text_lines GROUP BY line_id),
toks AS (SELECT line_id, file_path,
                list_filter(regexp_split_to_array(line, '{_DELIMS}'), lambda x: x <> '') AS t
         FROM lines WHERE line IS NOT NULL),
tokens AS (SELECT line_id, file_path, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
           FROM toks),
stops AS (SELECT DISTINCT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) AS w FROM stop_words),
normalized AS (SELECT line_id, file_path, pos, lower(token) AS word FROM tokens
               WHERE lower(token) NOT IN (SELECT w FROM stops WHERE w <> ''))
"""

TOKEN_ROWS_SQL = f"WITH {_TOKENS_CTE} SELECT line_id, pos, token FROM tokens"

KEEP_EMPTY_TOKEN_ROWS_SQL = f"""
WITH lines AS (SELECT line_id, any_value(line) AS line FROM text_lines GROUP BY line_id),
pieces AS (SELECT line_id, line, regexp_split_to_array(line, '{_DELIMS}') AS p FROM lines WHERE line IS NOT NULL),
kept AS (SELECT line_id,
                list_filter(p, lambda x, i: x <> '' OR (i = 1 AND NOT regexp_full_match(line, '{_DELIMS}'))) AS t
         FROM pieces)
SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token FROM kept
"""

NORMALIZED_WORDS_SQL = f"WITH {_TOKENS_CTE} SELECT line_id, pos, word FROM normalized"

WORD_COUNTS_SQL = f"WITH {_TOKENS_CTE} SELECT token AS word, count(*) AS count FROM tokens GROUP BY token"

NORMALIZED_WORD_COUNTS_SQL = f"WITH {_TOKENS_CTE} SELECT word, count(*) AS count FROM normalized GROUP BY word"

TOP_WORDS_SQL = f"""
WITH {_TOKENS_CTE},
counts AS (SELECT word, count(*) AS count FROM normalized GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 10
"""

TOP_N_REPORT_SQL = f"""
WITH {_TOKENS_CTE},
counts AS (SELECT word, count(*) AS count FROM normalized GROUP BY word),
leaders AS (SELECT row_number() OVER (ORDER BY count DESC, word) AS rank, word, count
            FROM counts ORDER BY count DESC, word LIMIT 10)
SELECT CASE WHEN count(*) = 0 THEN 'top-words = [ ]'
            ELSE 'top-words = [ ' || string_agg('(' || word || ' , ' || count || ')', ' , ' ORDER BY rank) || ' ]'
       END AS report,
       CAST(count(*) AS INTEGER) AS n_words
FROM leaders
"""

RUNNING_WORD_COUNTS_SQL = f"""
WITH {_TOKENS_CTE}
SELECT line_id, pos, token AS word,
       row_number() OVER (PARTITION BY token ORDER BY line_id, pos) AS count
FROM tokens
"""

TOP_WORDS_PER_FILE_SQL = f"""
WITH {_TOKENS_CTE},
counts AS (SELECT file_path, word, count(*) AS count FROM normalized GROUP BY file_path, word),
ranked AS (SELECT file_path, CAST(row_number() OVER (PARTITION BY file_path ORDER BY count DESC, word) AS INTEGER) AS rank,
                  word, count FROM counts)
SELECT file_path, rank, word, count FROM ranked WHERE rank <= 10
"""

WORD_FILE_FREQUENCY_SQL = f"""
WITH {_TOKENS_CTE}
SELECT word, count(DISTINCT file_path) AS n_files, count(DISTINCT line_id) AS n_lines, count(*) AS count
FROM normalized GROUP BY word
"""

FILE_KEYWORDS_SQL = f"""
WITH {_TOKENS_CTE},
counts AS (SELECT file_path, word, count(*) AS count FROM normalized GROUP BY file_path, word),
spread AS (SELECT word, count(*) AS n_files FROM counts GROUP BY word),
weighed AS (SELECT file_path, word, count, n_files, count * ln((SELECT count(DISTINCT file_path) FROM counts) / n_files) AS weight
            FROM counts JOIN spread USING (word)),
ranked AS (SELECT file_path, CAST(row_number() OVER (PARTITION BY file_path ORDER BY round(weight, 7) DESC, word) AS INTEGER) AS rank,
                  word, count, n_files, weight FROM weighed WHERE weight > 0)
SELECT * FROM ranked WHERE rank <= 10
"""

TRENDING_WORDS_SQL = f"""
WITH {_TOKENS_CTE},
weeks AS (SELECT line_id, CAST(date_trunc('week', any_value(written_ts)) AS DATE) AS week FROM text_lines GROUP BY line_id),
counts AS (SELECT week, word, count(*) AS c FROM normalized JOIN weeks USING (line_id) GROUP BY week, word),
totals AS (SELECT week, sum(c) AS t FROM counts GROUP BY week),
rises AS (SELECT n.week, n.word, n.c, coalesce(p.c, 0) AS pc, t.t, pt.t AS ptt
          FROM counts n JOIN totals t ON t.week = n.week JOIN totals pt ON pt.week = n.week - 7
          LEFT JOIN counts p ON p.word = n.word AND p.week = n.week - 7),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY week ORDER BY c * ptt - pc * t DESC, word) AS INTEGER) AS rank
           FROM rises WHERE c * ptt > pc * t)
SELECT week AS week_start, rank, word, c AS count, pc AS previous_count, c / t - pc / ptt AS rise FROM ranked WHERE rank <= 10
"""

FREQUENT_PHRASES_SQL = f"""WITH {_TOKENS_CTE},
pairs AS (SELECT a.word AS first_word, b.word AS second_word, count(*) AS c
          FROM normalized a JOIN normalized b ON a.line_id = b.line_id AND b.pos = a.pos + 1 GROUP BY ALL),
sums AS (SELECT *, sum(c) OVER (PARTITION BY first_word) AS f, sum(c) OVER (PARTITION BY second_word) AS s, sum(c) OVER () AS n FROM pairs)
SELECT CAST(row_number() OVER (ORDER BY c * n - f * s DESC, first_word, second_word) AS INTEGER) AS rank,
       first_word, second_word, c AS count, c - f::DOUBLE * s / n AS excess
FROM sums WHERE c * n > f * s ORDER BY rank LIMIT 100"""
