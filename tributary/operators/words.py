"""Word jobs over a table of text lines: tokens, normalisation, counts, leaders.

Input frames carry at least ``line_id`` and ``line``.  Re-delivered copies of a
line share its ``line_id`` and are counted once.  Counting uses Spark's hash
aggregate with a map-side partial step, so a word that holds a large share of
all tokens is pre-summed in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.text import normalized_stop_word, tokens, tokens_keep_empty
from tributary.operators.ranking import by_range, quantile_bounds, running_count, top_n, top_n_per_group
from tributary.session import bounded_rows, written


def distinct_lines(lines: DataFrame, columns: tuple[str, ...] = ("line_id", "line"), ranged: bool = False) -> DataFrame:
    """One row per ``line_id`` (copies are identical, so any one is kept).

    Projects to ``columns`` first, so the dedup shuffle carries nothing else.
    Lines that are ``ranged`` by ``line_id`` have their copies in the same
    partition; they keep their ``_range`` and are not shuffled again.
    """
    place = ["_range"] if ranged else []
    return lines.select(*columns, *place).dropDuplicates(["line_id", *place])


def token_rows(lines: DataFrame, keep_empty: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """``line_id, pos, token`` for every token of every line (null lines give none)."""
    split = tokens_keep_empty("line") if keep_empty else tokens("line")
    return lines.select("line_id", *extra, F.posexplode(split).alias("pos", "token")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words as compared: lower-cased, trimmed, blanks dropped."""
    return (
        stop_words.select(normalized_stop_word("word").alias("word"))
        .where(F.col("word").isNotNull() & (F.col("word") != ""))
        .distinct()
    )


def drop_stop_words(words: DataFrame, stop_words: DataFrame, column: str = "word") -> DataFrame:
    """Rows of ``words`` whose ``column`` is not a stop word.

    The list is broadcast when it is proven small (the usual case: a few
    dozen words) and otherwise anti-joined with a shuffle.
    """
    stops = stop_word_set(stop_words).withColumnRenamed("word", "_stop")
    side = F.broadcast(stops) if bounded_rows(stops) else stops
    return words.join(side, words[column] == side["_stop"], "left_anti")


def normalized_words(lines: DataFrame, stop_words: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``line_id, pos, word``: tokens lower-cased, stop words dropped, positions kept."""
    toks = token_rows(lines, extra=extra).select("line_id", *extra, "pos", F.lower("token").alias("word"))
    return drop_stop_words(toks, stop_words)


def word_counts(words: DataFrame, column: str = "word") -> DataFrame:
    """``word, count``: occurrences of each distinct value of ``column``."""
    return words.groupBy(F.col(column).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def running_word_counts(lines: DataFrame, n_buckets: int | None = None, rows_per_bucket: int = 25_000) -> DataFrame:
    """``line_id, pos, word, count`` with the running count of each word at each occurrence.

    Occurrences are ordered by ``line_id`` then ``pos``; copies of a line count
    once.  Lines are cut into ``n_buckets`` line-id ranges (by default one per
    ``rows_per_bucket`` lines).  One task splits and numbers the lines of a
    range, so lines are shuffled but their many words are not, and a very
    frequent word is numbered by many tasks in parallel.
    """
    if n_buckets is None:
        n_buckets = max(1, -(-lines.count() // rows_per_bucket))
    bounds = quantile_bounds(lines.select("line_id"), "line_id", n_buckets)
    ranged = distinct_lines(by_range(lines.select("line_id", "line"), "line_id", bounds), ranged=True)
    occ = token_rows(ranged, extra=("_range",)).withColumnRenamed("token", "word")
    return running_count(occ, "word", ["line_id", "pos"], bounds).select("line_id", "pos", "word", "count")


def top_words(lines: DataFrame, stop_words: DataFrame, n: int = 10) -> DataFrame:
    """``rank, word, count``: the ``n`` most frequent normalised words."""
    return top_n(word_counts(normalized_words(lines, stop_words)), n)


def word_file_frequency(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``word, n_files, n_lines, count`` for each normalised word; ``lines`` has each line once.

    The words of a line are sorted, so that the first of equal ones stands for
    the line.  Nothing is then kept per word and line, only per word and file.
    """
    words = F.sort_array(F.transform(tokens("line"), F.lower))
    before = F.concat(F.array(F.lit(None).cast("string")), words)
    pairs = lines.select("file_path", F.inline(F.arrays_zip(words, before))).toDF("file_path", "word", "before").where("word is not null")
    per_file = drop_stop_words(pairs, stop_words).groupBy("word", "file_path").agg(
        F.count_if(~F.col("word").eqNullSafe(F.col("before"))).alias("n_lines"), F.count(F.lit(1)).alias("count")
    )
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("count").alias("count"),
    )


def file_keywords(words: DataFrame, n: int = 10) -> DataFrame:
    """``file_path, rank, word, count, n_files, weight``: the ``n`` words that set each file apart.

    ``weight = count * ln(files / n_files)``; words of every file weigh nothing
    and are left out.  Weights that differ by rounding only are ties, which go
    to the smaller word.  Words of a file with the same two counts weigh the
    same, so only the first ``n`` of them can lead; the rest is dropped before
    a file's words are brought together.
    """
    counts = written(words.groupBy("file_path", "word").agg(F.count(F.lit(1)).alias("count")))
    n_total = counts.select("file_path").groupBy("file_path").count().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files")).where(F.col("n_files") < n_total)
    alike = ["file_path", "count", "n_files"]
    first = top_n_per_group(counts.join(spread, "word").withColumn("same", F.lit(0)), alike, n, value="same").drop("rank", "same")
    weighed = first.withColumn("weight", F.col("count") * F.log(F.lit(float(n_total)) / F.col("n_files")))
    heaviest = Window.partitionBy("file_path").orderBy(F.col("weight").desc())
    lighter = F.col("weight") < F.lag("weight").over(heaviest) * (1 - 1e-9)
    stepped = weighed.withColumn("step", F.when(lighter, 1).otherwise(0))
    tied = stepped.withColumn("step", -F.sum("step").over(heaviest))
    ranked = top_n_per_group(tied, "file_path", n, value="step")
    return ranked.select("file_path", "rank", "word", "count", "n_files", "weight")


def trending_words(words: DataFrame, n: int = 10) -> DataFrame:
    """``week_start, rank, word, count, previous_count, rise``: the ``n`` words whose share rose most in each week.

    ``words`` has ``word`` and ``written_ts``; weeks begin on Monday, 00:00 UTC.
    A week is reported if it and the week before it have words.  Within a week
    rises are compared as whole numbers, over their common denominator.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("written_ts") / 86400).cast("int"))
    dated = words.where("written_ts is not null").withColumn("week_start", F.date_sub(F.next_day(day, "Mon"), 7))
    counts = written(dated.groupBy("week_start", "word").agg(F.count(F.lit(1)).alias("count")))
    totals = counts.groupBy("week_start").agg(F.sum("count").alias("total"))
    later = lambda df, name: df.select(F.date_add("week_start", 7).alias("week_start"), *df.columns[1:-1], F.col(df.columns[-1]).alias(name))
    both = (
        counts.join(totals, "week_start")
        .join(later(totals, "previous_total"), "week_start")
        .join(later(counts, "previous_count"), ["week_start", "word"], "left")
        .withColumn("previous_count", F.coalesce("previous_count", F.lit(0).cast("long")))
    )
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    gain = exact("count") * exact("previous_total") - exact("previous_count") * exact("total")
    leaders = top_n_per_group(both.withColumn("gain", gain).where("gain > 0"), "week_start", n, value="gain")
    rise = F.col("count") / F.col("total") - F.col("previous_count") / F.col("previous_total")
    return leaders.select("week_start", "rank", "word", "count", "previous_count", rise.alias("rise"))


def frequent_phrases(lines: DataFrame, stop_words: DataFrame, n: int = 100) -> DataFrame:
    """``rank, first_word, second_word, count, excess``: the ``n`` two-word phrases seen most often beyond chance.

    A phrase is two neighbouring words of one line, lower-cased, neither of
    them a stop word.  ``excess`` is its count less the count to expect if
    first and second words met at random; excesses are compared as whole
    numbers, over their common denominator, and ties go to the smaller phrase.
    """
    words = F.transform(tokens("line"), F.lower)
    pairs = lines.select(F.inline(F.arrays_zip(words, F.slice(words, F.lit(2), F.size(words))))).toDF("first_word", "second_word")
    kept = drop_stop_words(drop_stop_words(pairs.where("second_word is not null"), stop_words, "first_word"), stop_words, "second_word")
    counts = written(kept.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count")))
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    both = counts
    for word in ("first_word", "second_word"):
        both = both.join(counts.groupBy(word).agg(F.sum("count").alias(f"{word}_count")), word)
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    gain = exact("count") * F.lit(total).cast("decimal(19,0)") - exact("first_word_count") * exact("second_word_count")
    phrase = F.struct("first_word", "second_word")
    leaders = top_n(both.withColumn("gain", gain).where("gain > 0").withColumn("phrase", phrase), n, value="gain", key="phrase")
    excess = F.col("count") - F.col("first_word_count").cast("double") * F.col("second_word_count") / F.lit(float(total))
    return leaders.select("rank", "first_word", "second_word", "count", excess.alias("excess"))


def approx_distinct_words(words: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """``n_words`` (HyperLogLog++ estimate of distinct words) and exact ``n_tokens``."""
    return words.agg(
        F.approx_count_distinct("word", rsd=relative_sd).cast("double").alias("n_words"),
        F.count(F.lit(1)).alias("n_tokens"),
    )


def approx_top_words(words: DataFrame, n: int = 10, capacity: int = 4000) -> DataFrame:
    """``rank, word, count`` estimated with Spark's frequent-items sketch.

    Every task keeps a sketch of at most ``capacity`` words, and the sketches
    are merged, so memory is bounded however many words there are.
    """
    leaders = words.agg(F.expr(f"approx_top_k(word, {int(n)}, {int(capacity)})").alias("top"))
    return top_n(leaders.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").cast("double")), n)
