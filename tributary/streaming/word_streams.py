"""Streaming forms of the word jobs.

Lines arrive as a Parquet file stream (``text_lines*.parquet`` files dropped
into the input folder).  Re-delivered line ids are dropped by streaming
de-duplication, whose state lives in the checkpoint, so a copy arriving in a
later batch or after a restart adds nothing.  Counts are streaming
aggregations whose totals live in the checkpointed state and are read from
there; leaders and reports land in an idempotent partition per micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.hashing import md5_prefix_int
from tributary.functions.text import tokens
from tributary.operators import ranking, words
from tributary.plans.text_jobs import TOP_N_REPORT_SQL
from tributary.session import MAX_BROADCAST_ROWS, cached
from tributary.sources.tables import TEXT_LINES, read_stream_table, read_table
from tributary.sources.text_files import stream_lines
from tributary.streaming.sinks import (
    StreamPaths,
    latest_per_key,
    read_batches,
    run_until,
    run_until_done,
    state_totals,
    stream_paths,
    use_disk_state,
    write_batch,
)

# Time between the micro-batches of sampled sentences, which sets their rate.
BATCH_INTERVAL = "1 second"
LINE_COLUMNS = ("line_id", "file_path", "line_no", "line", "written_ts")


def _fresh_lines(spark: SparkSession, base: str, max_files_per_trigger: int | None) -> DataFrame:
    stream = read_stream_table(spark, base, "text_lines", max_files_per_trigger)
    return stream.dropDuplicates(["line_id"])


def ingest_lines(spark: SparkSession, base: str, paths: StreamPaths | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct line once to a clean lines table; returns that table.

    Null and empty lines are kept; no watermark, so late lines are never
    dropped.  The file sink and the de-duplication state are both
    checkpointed, so a restart neither loses nor repeats lines.
    """
    paths = paths or stream_paths(spark, "ingest_lines")
    use_disk_state(spark)
    query = (
        _fresh_lines(spark, base, max_files_per_trigger)
        .select(*LINE_COLUMNS)
        .writeStream.format("parquet")
        .option("path", paths.sub("lines"))
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_until_done(query)
    return spark.read.schema(TEXT_LINES).parquet(paths.sub("lines"))


def _counts_stream(
    spark: SparkSession, base: str, normalized: bool, max_files_per_trigger: int | None, count_lines: bool = False
) -> DataFrame:
    """``word, count`` so far; with ``count_lines`` the null word has the number of distinct lines."""
    lines = _fresh_lines(spark, base, max_files_per_trigger).select("line_id", "line")
    found = F.coalesce(tokens("line"), F.array().cast("array<string>"))
    toks = lines.select(F.explode(F.array_append(found, F.lit(None).cast("string")) if count_lines else found).alias("word"))
    if normalized:
        toks = words.drop_stop_words(toks.select(F.lower("word").alias("word")), read_table(spark, base, "stop_words"))
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _totals_query(counts: DataFrame, paths: StreamPaths):
    """Keeps grouped counts in the checkpointed state, where :func:`state_totals` reads them."""
    return counts.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint).format("noop")


def _reports_query(counts: DataFrame, paths: StreamPaths, report):
    """Calls ``report(changed counts, batch_id)`` for every micro-batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        report(changed, batch_id)
        changed.unpersist()

    return counts.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint).foreachBatch(sink)


def stream_word_counts(
    spark: SparkSession, base: str, normalized: bool = False, paths: StreamPaths | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Cumulative word counts over the line stream (case-sensitive, or normalised).

    Returns the current counts once every available file has been read.
    """
    paths = paths or stream_paths(spark, "word_counts")
    use_disk_state(spark)
    query = _totals_query(_counts_stream(spark, base, normalized, max_files_per_trigger), paths).trigger(availableNow=True).start()
    run_until_done(query)
    return current_counts(spark, paths)


def stream_text_file_counts(spark: SparkSession, folder: str, paths: StreamPaths | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Case-sensitive word counts over the text files of ``folder``, each read once.

    Files that arrive later are counted by the next call with the same
    ``paths``, which goes on from the checkpoint.
    """
    paths = paths or stream_paths(spark, "text_file_counts")
    use_disk_state(spark)
    words_seen = stream_lines(spark, folder, max_files_per_trigger).select(F.explode(tokens("line")).alias("word"))
    counts = words_seen.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    run_until_done(_totals_query(counts, paths).trigger(availableNow=True).start())
    return current_counts(spark, paths)


def current_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current ``word, count`` of a stream of word counts."""
    return state_totals(spark, paths, "word string, count long")


def merged_leaders(changed: DataFrame, prior: DataFrame, n: int) -> DataFrame:
    """The ``n`` leading words, from the last leaders and the counts that changed since.

    Exact because counts only grow: a word that did not change cannot enter
    the leaders, so the new top n lies within old leaders plus changed words.
    Of the latter only the first ``n`` can lead, so no others are shuffled.
    """
    first = ranking.top_n(changed.select("word", "count"), n).drop("rank")
    return ranking.top_n(latest_per_key(first.unionByName(prior.select("word", "count")), "word", "count"), n)


def _leaders_sink(spark: SparkSession, paths: StreamPaths, n: int):
    """foreachBatch step: merge last batch's leaders with this batch's changed counts."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        prior = read_batches(spark, f"{paths.sub('leaders')}/batch_id={batch_id - 1}", "rank int, word string, count long")
        leaders = merged_leaders(batch, prior, n).cache()
        write_batch(leaders, batch_id, paths.sub("leaders"))
        write_batch(ranking.report_line(leaders), batch_id, paths.sub("reports"))
        leaders.unpersist()

    return merge


def start_top_words(
    spark: SparkSession,
    base: str,
    paths: StreamPaths,
    n: int = 10,
    interval: str = "1 second",
    max_files_per_trigger: int | None = None,
):
    """Start reporting the top-n normalised words every ``interval``; returns the running query.

    Each trigger writes the leaders and the one-line ``top-words = [ ... ]``
    report under ``paths``; read them with :func:`latest_leaders` and
    :func:`latest_report`.  Stop the query to end the stream; starting again
    with the same ``paths`` resumes from the checkpoint.
    """
    use_disk_state(spark)
    counts = _counts_stream(spark, base, True, max_files_per_trigger)
    writer = _reports_query(counts, paths, _leaders_sink(spark, paths, n))
    return writer.trigger(processingTime=interval).start()


def stream_top_words(
    spark: SparkSession, base: str, n: int = 10, paths: StreamPaths | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Top-n normalised words after streaming every available file; one report per trigger.

    The finite form of :func:`start_top_words`: it reads what is available
    (``availableNow``), writing leaders and a report at every micro-batch,
    and returns the final leaders.
    """
    paths = paths or stream_paths(spark, "top_words")
    use_disk_state(spark)
    counts = _counts_stream(spark, base, True, max_files_per_trigger)
    query = _reports_query(counts, paths, _leaders_sink(spark, paths, n)).trigger(availableNow=True).start()
    run_until_done(query)
    return latest_leaders(spark, paths)


def stream_top_words_reports(
    spark: SparkSession, base: str, n: int = 10, paths: StreamPaths | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``report_no, n_lines, report``: the log of all reports of the leading words, one for each trigger that brings rows.

    Reports are numbered 1, 2, 3, ...; ``n_lines`` counts the distinct lines
    received until then.  Calling again with the same ``paths`` goes on from the
    checkpoint.  A trigger finds the number of the last report in that report's
    own partition, and one that is replayed after a failure replaces what it
    wrote, so no report is repeated or skipped.
    """
    paths = paths or stream_paths(spark, "top_words_reports")
    use_disk_state(spark)
    schema, merge = "report_no long, n_lines long, report string", _leaders_sink(spark, paths, n)

    def report(changed: DataFrame, batch_id: int) -> None:
        merge(changed.where("word is not null"), batch_id)
        before = read_batches(spark, f"{paths.sub('log')}/batch_id={batch_id - 1}", schema).first()
        lines = changed.where("word is null").first()
        if before is None and lines is None:
            return
        line = read_batches(spark, f"{paths.sub('reports')}/batch_id={batch_id}", "report string, n_words int").first()["report"]
        entry = (before["report_no"] + 1 if before else 1, lines["count"] if lines else before["n_lines"], line)
        write_batch(spark.createDataFrame([entry], schema), batch_id, paths.sub("log"))

    counts = _counts_stream(spark, base, True, max_files_per_trigger, count_lines=True)
    run_until_done(_reports_query(counts, paths, report).trigger(availableNow=True).start())
    return read_batches(spark, paths.sub("log"), schema).select("report_no", "n_lines", "report")


def start_word_counts(
    spark: SparkSession, base: str, paths: StreamPaths, normalized: bool = False, interval: str = "10 seconds", max_files_per_trigger: int | None = None
):
    """Start keeping cumulative word counts as files arrive; returns the running query.

    Read the current counts at any time with :func:`current_counts`.
    """
    use_disk_state(spark)
    counts = _counts_stream(spark, base, normalized, max_files_per_trigger)
    return _totals_query(counts, paths).trigger(processingTime=interval).start()


def latest_leaders(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Leaders written by the last trigger."""
    leaders = read_batches(spark, paths.sub("leaders"), "rank int, word string, count long")
    last = leaders.agg(F.max("batch_id").alias("b"))
    return leaders.join(last, leaders["batch_id"] == last["b"]).select("rank", "word", "count")


def latest_report(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The report line written by the last trigger."""
    reports = read_batches(spark, paths.sub("reports"), "report string, n_words int")
    last = reports.agg(F.max("batch_id").alias("b"))
    return reports.join(last, reports["batch_id"] == last["b"]).select("report", "n_words")


def stream_running_word_counts(
    spark: SparkSession,
    base: str,
    paths: StreamPaths | None = None,
    max_files_per_trigger: int | None = None,
    lines_per_range: int = 100_000,
) -> DataFrame:
    """Every word occurrence with the word's running count, however the input is batched.

    One stream appends the occurrences of new lines to a table; a second one
    reads that table and keeps each word's total per range of
    ``lines_per_range`` line ids in its checkpointed state.  An occurrence's
    count is the word's total over all earlier ranges plus its place in its own
    range, so a line that arrives late corrects all counts after it, and a
    frequent word is numbered by as many tasks as it has ranges.
    """
    paths = paths or stream_paths(spark, "running_counts")
    use_disk_state(spark)
    table, schema = paths.sub("occurrences"), "line_id long, pos int, word string"
    found = words.token_rows(_fresh_lines(spark, base, max_files_per_trigger).select("line_id", "line")).withColumnRenamed("token", "word")
    appended = found.writeStream.format("parquet").option("path", table).option("checkpointLocation", paths.checkpoint)
    run_until_done(appended.trigger(availableNow=True).start())

    lines = F.expr(f"line_id div {lines_per_range}").alias("lines")
    totals = StreamPaths(f"{paths.checkpoint}-totals", paths.output)
    per_range = spark.readStream.schema(schema).parquet(table).groupBy("word", lines).agg(F.count(F.lit(1)).alias("n"))
    run_until_done(_totals_query(per_range, totals).trigger(availableNow=True).start())

    earlier = Window.partitionBy("word").orderBy("lines").rowsBetween(Window.unboundedPreceding, -1)
    before = state_totals(spark, totals, "word string, lines long, n long").select(
        "word", "lines", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    place = F.row_number().over(Window.partitionBy("word", "lines").orderBy("line_id", "pos"))
    numbered = spark.read.schema(schema).parquet(table).withColumn("lines", lines).withColumn("place", place)
    return numbered.join(before, ["word", "lines"]).select("line_id", "pos", "word", (F.col("before") + F.col("place")).alias("count"))


# Sampled sentences -------------------------------------------------------------


@contextmanager
def sentence_pool(
    spark: SparkSession, base: str, n_buckets: int | None = None, rows_per_bucket: int = 1_000_000
) -> Iterator[tuple[int, DataFrame]]:
    """The number of distinct lines with at least one token, and these as ``idx, line_id, line``, numbered 0.. by line id.

    The table is read once; its distinct lines are kept on the executors within
    the ``with`` block.  Numbering is distributed: line-id ranges (by default
    one per ``rows_per_bucket`` lines) are counted and prefix-summed, so no task
    numbers more than one range.  Only ids are sorted, and a selection by
    ``idx`` applies to them before the lines are joined.
    """
    raw = read_table(spark, base, "text_lines")
    with cached(words.distinct_lines(raw).where(F.size(tokens("line")) > 0)) as lines:
        n_lines = lines.count()
        ids = lines.select("line_id")
        bounds = ranking.quantile_bounds(ids, "line_id", n_buckets or max(1, -(-n_lines // rows_per_bucket)))
        numbered = ranking.ordinal(ids, "line_id", bounds, out="idx").withColumnRenamed("line_id", "_id")
        yield n_lines, lines.join(numbered, F.equal_null("line_id", "_id")).select("idx", "line_id", "line")


def _draws(spark: SparkSession, base: str, seed: int, n: int, rows_per_batch: int) -> DataFrame | None:
    """A stream of ``draw, line_id, line`` in micro-batches of ``rows_per_batch`` draws; None if the pool is empty.

    Which lines the ``n`` draws pick depends on the seed alone, so the pool is
    cut to those before the stream starts and each batch joins no other line.
    The draws of a batch are few and go to the lines, which stay where they are.
    """
    with sentence_pool(spark, base) as (m, pool):
        if m == 0:
            return None
        pick = lambda draw: (md5_prefix_int(seed, draw) % F.lit(m)).alias("idx")
        picked = pool.join(spark.range(n).select(pick(F.col("id"))).distinct(), "idx", "left_semi").cache()
        picked.count()
    rate = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
    draws = rate.where(F.col("value") < n).select(F.col("value").alias("draw"), pick(F.col("value")))
    side = F.broadcast(draws) if rows_per_batch <= MAX_BROADCAST_ROWS else draws
    return side.join(picked, "idx").select("draw", "line_id", "line")


def _run_draws(query, n: int, rows_per_batch: int) -> None:
    seen: dict[int, int] = {}

    def done() -> bool:
        for p in query.recentProgress:
            seen[p["batchId"]] = int(p["numInputRows"])
        return sum(seen.values()) >= n

    run_until(query, done)


def sampled_sentence_stream(
    spark: SparkSession,
    base: str,
    seed: int = 7,
    n: int = 1_000_000,
    rows_per_batch: int = 100_000,
    paths: StreamPaths | None = None,
    interval: str = BATCH_INTERVAL,
) -> DataFrame:
    """A stream of ``n`` seeded draws from the line pool, at most ``rows_per_batch`` in each ``interval``; returns all draws.

    Draw i picks pool entry md5('<seed>:<i>')[:8] mod m, so the draws do not
    depend on how they are batched.
    """
    paths = paths or stream_paths(spark, "sampled_sentences")
    draws = _draws(spark, base, seed, n, rows_per_batch)
    if draws is None:
        return spark.createDataFrame([], "draw long, line_id long, line string")
    query = (
        draws.writeStream.format("parquet")
        .option("path", paths.sub("draws"))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(processingTime=interval)
        .start()
    )
    _run_draws(query, n, rows_per_batch)
    return spark.read.schema("draw long, line_id long, line string").parquet(paths.sub("draws"))


def _sampled_counts(spark: SparkSession, base: str, seed: int, n: int, rows_per_batch: int):
    draws = _draws(spark, base, seed, n, rows_per_batch)
    if draws is None:
        return None
    return draws.select(F.explode(tokens("line")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def sampled_word_count(
    spark: SparkSession, base: str, seed: int = 7, n: int = 1_000_000, rows_per_batch: int = 100_000, paths: StreamPaths | None = None
) -> DataFrame:
    """Case-sensitive word counts over ``n`` seeded sampled sentences, kept in streaming state."""
    paths = paths or stream_paths(spark, "sampled_counts")
    use_disk_state(spark)
    counts = _sampled_counts(spark, base, seed, n, rows_per_batch)
    if counts is None:
        return spark.createDataFrame([], "word string, count long")
    query = _totals_query(counts, paths).trigger(processingTime=BATCH_INTERVAL).start()
    _run_draws(query, n, rows_per_batch)
    return current_counts(spark, paths)


def sampled_top_words(
    spark: SparkSession,
    base: str,
    seed: int = 7,
    n: int = 1_000_000,
    top: int = 10,
    rows_per_batch: int = 100_000,
    paths: StreamPaths | None = None,
) -> DataFrame:
    """Leading words of the sampled sentence stream, reported at every trigger."""
    paths = paths or stream_paths(spark, "sampled_top")
    use_disk_state(spark)
    counts = _sampled_counts(spark, base, seed, n, rows_per_batch)
    if counts is None:
        return spark.createDataFrame([], "rank int, word string, count long")
    query = _reports_query(counts, paths, _leaders_sink(spark, paths, top)).trigger(processingTime=BATCH_INTERVAL).start()
    _run_draws(query, n, rows_per_batch)
    return latest_leaders(spark, paths)


def stream_normalized_word_counts(spark: SparkSession, base: str, paths: StreamPaths | None = None) -> DataFrame:
    """Cumulative normalised word counts over the line stream."""
    return stream_word_counts(spark, base, normalized=True, paths=paths)


# Plain SQL stating the same results for the sampled streams, over a table named text_lines.
_DELIMS = r"[\x09-\x0D\x20-\x2C\x2E-\x40\x5B-\x60\x7B\x7D\x7E]+"

_SAMPLED_CTE = f"""
lines AS (SELECT line_id, any_value(line) AS line FROM text_lines GROUP BY line_id),
pool AS (SELECT row_number() OVER (ORDER BY line_id) - 1 AS idx, line_id, line FROM lines
         WHERE len(list_filter(regexp_split_to_array(line, '{_DELIMS}'), lambda x: x <> '')) > 0),
m AS (SELECT count(*) AS m FROM pool),
draws AS (SELECT range AS draw, ('0x' || substr(md5('7:' || range), 1, 8))::BIGINT % (SELECT m FROM m) AS idx
          FROM range(1000000)),
picked AS (SELECT idx, count(*) AS k FROM draws GROUP BY idx),
counts AS (SELECT t AS word, sum(k) AS count
           FROM (SELECT k, unnest(list_filter(regexp_split_to_array(line, '{_DELIMS}'), lambda x: x <> '')) AS t
                 FROM picked JOIN pool USING (idx))
           GROUP BY t)
"""

SAMPLED_SENTENCES_SQL = f"WITH {_SAMPLED_CTE} SELECT draw, line_id, line FROM draws JOIN pool USING (idx)"

SAMPLED_WORD_COUNT_SQL = f"WITH {_SAMPLED_CTE} SELECT word, CAST(count AS BIGINT) AS count FROM counts"

SAMPLED_TOP_WORDS_SQL = f"""WITH {_SAMPLED_CTE}
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, CAST(count AS BIGINT) AS count
FROM counts ORDER BY count DESC, word LIMIT 10"""

INGESTED_LINES_SQL = "SELECT DISTINCT line_id, file_path, line_no, line, written_ts FROM text_lines"

# The log of reports when the whole table arrives in one trigger.
ONE_REPORT_SQL = f"""
SELECT CAST(1 AS BIGINT) AS report_no, (SELECT count(DISTINCT line_id) FROM text_lines) AS n_lines, report FROM ({TOP_N_REPORT_SQL}) t"""
