"""Draws documents that resemble a target collection, by importance weights of hashed word runs."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.token_ids import text_slices
from tributary.session import written

_SLICE_BYTES = 4 << 20
_FEW = 10_000
# What each byte becomes before words are taken: capitals their small letters, all else but digits, small letters and
# bytes beyond ASCII a space.
_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_BYTES[65:91] += 32


def bucketed_features(texts: pa.Array, buckets: int, most_words: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, bucket) of every feature of ``texts`` (no nulls), and the number of words of each text.

    Features are the runs of 1 to ``most_words`` consecutive words, joined by
    one space; a feature's bucket is its CRC-32 modulo ``buckets``.
    """
    raw = _BYTES[np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)]
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(raw))
    split = pc.ascii_split_whitespace(plain)
    coded = split.flatten().dictionary_encode()
    row, code = pc.list_parent_indices(split).to_numpy(), coded.indices.to_numpy().astype(np.int64)
    names = coded.dictionary.to_pylist()
    filled = np.array([bool(w) for w in names], bool)[code]
    row, code = row[filled].astype(np.int64), code[filled]
    words = names
    rows, found = [], []
    runs, run_row = code, row
    for size in range(1, most_words + 1):
        if size > 1:
            inside = run_row[: len(code) - size + 1] == row[size - 1 :]
            pairs, runs = np.unique(runs[: len(inside)] * (len(words) + 1) + code[size - 1 :], return_inverse=True)
            names = [f"{names[p // (len(words) + 1)]} {words[p % (len(words) + 1)]}" for p in pairs.tolist()]
        else:
            inside = np.ones(len(code), bool)
        hashes = np.array([zlib.crc32(name.encode()) % buckets for name in names], np.int64)
        rows.append(run_row[: len(inside)][inside])
        found.append(hashes[runs[inside]])
    return np.concatenate(rows), np.concatenate(found), np.bincount(row, minlength=len(texts))


def bucket_counts(docs: DataFrame, buckets: int, most_words: int = 1) -> np.ndarray:
    """How many features of all texts of ``docs`` fall into each bucket.

    Every task adds up its own texts, so at most ``buckets`` rows per task are
    shuffled and ``buckets`` rows reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in text_slices(batch.column("text"), _SLICE_BYTES):
                total += np.bincount(bucketed_features(texts, buckets, most_words)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    counted = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in counted.collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the source, one added to every bucket."""
    s, t, n = int(source.sum()), int(target.sum()), len(source)
    return np.array(
        [math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n)))) for a, b in zip(source.tolist(), target.tolist(), strict=True)],
        np.int64,
    )


def feature_weights(docs: DataFrame, gains: np.ndarray, most_words: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the sum of the gains of the features of each text, looked up in one array."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text"), _SLICE_BYTES):
                row, bucket, words = bucketed_features(texts, len(gains), most_words)
                order = np.argsort(row, kind="stable") if most_words > 1 else slice(None)
                total = np.append(0, np.cumsum(gains[bucket[order]]))
                count = np.bincount(row, minlength=len(texts))
                ends = np.cumsum(count)
                columns = [words, count, total[ends] - total[ends - count]]
                ids = batch.column("doc_id").slice(first, len(texts))
                yield pa.record_batch([ids, *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def gumbel_noise(seed: int, doc_id: Column) -> Column:
    """Thousandths of a Gumbel variate that depends on the seed and the id alone.

    The documents with the highest sums of log weight and such noise are a
    sample without replacement, drawn in proportion to the weights.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    unit = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(unit))).cast("long")


def nth_largest(rows: DataFrame, column: str, n: int) -> tuple[int, int]:
    """(the ``n``-th largest value of a whole-number ``column`` without nulls, how many values are larger); 1 <= n <= rows.

    In every round each task sends the median of its values that are still in
    question, and how many there are.  The median of these medians, weighted by
    the numbers, has at least a quarter of the values on either side, so
    counting what lies above it settles that share of them.  A few values that
    remain are sorted.  Every round reads the one column with both bounds
    pushed down to the scan; no value is moved between tasks.
    """

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.concatenate([np.zeros(0, np.int64), *(b.column(0).to_numpy() for b in batches)])
        if len(values):
            middle = np.partition(values, len(values) // 2)[len(values) // 2]
            yield pa.record_batch([pa.array([middle]), pa.array([len(values)])], ["value", "n"])

    values = rows.select(F.col(column).cast("long").alias("value"))
    above, left = 0, values
    while True:
        found = sorted(left.mapInArrow(medians, "value long, n long").collect())
        size = sum(n for _, n in found)
        if size <= _FEW:
            kept = sorted((r.value for r in left.collect()), reverse=True)
            value = kept[n - above - 1]
            return value, above + kept.index(value)
        pivot = found[int(np.searchsorted(np.cumsum([n for _, n in found]), size / 2))].value
        larger, equal = left.agg(F.count_if(F.col("value") > pivot), F.count_if(F.col("value") == pivot)).first()
        if n <= above + larger:
            left = left.where(F.col("value") > pivot)
        elif n <= above + larger + equal:
            return pivot, above + larger
        else:
            above, left = above + larger + equal, left.where(F.col("value") < pivot)


def ranked_winners(scored: DataFrame, n: int) -> DataFrame:
    """``scored`` (``doc_id, score`` and more) with ``rank``: 1 to ``n`` for the highest scores, null for all other rows.

    Ties go to the smaller ``doc_id``, a null id last; of rows equal in both,
    any may win.  The cutoff is searched first, then only the winners are
    sorted, by range, and numbered by the sizes of the ranges before theirs.
    """
    if n <= 0:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    least, above = nth_largest(scored, "score", n)
    at_cutoff = scored.where(F.col("score") == least)
    # Rows without an id come after all others with the same score.
    order = F.coalesce(-F.col("doc_id"), F.lit(-(2**63)))
    last_id = nth_largest(at_cutoff.select(order.alias("id")), "id", n - above)[0]
    wins = (F.col("score") > least) | ((F.col("score") == least) & (order >= last_id))
    place = F.monotonically_increasing_id()  # the number of the range in its upper bits, the place there in the lower 33
    ordered = written(scored.where(wins).orderBy(F.desc("score"), F.desc(order)).withColumn("rank", place))
    part = F.shiftright("rank", 33)
    sizes = dict(ordered.groupBy(part.alias("part")).count().collect())
    before, total = {}, 0
    for key in sorted(sizes):
        before[key], total = total, total + sizes[key]
    starts = scored.sparkSession.createDataFrame(list(before.items()), "_part long, _before long")
    rank = F.col("_before") + F.col("rank").bitwiseAND(2**33 - 1) + 1
    numbered = ordered.join(F.broadcast(starts), part == F.col("_part"))
    winners = numbered.select(*scored.columns, F.when(rank <= n, rank).alias("rank"))
    return winners.unionByName(scored.where(~wins).withColumn("rank", F.lit(None).cast("long")))


def importance_sample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 0, buckets: int = 10_000, most_words: int = 1
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for each row of ``docs`` (``doc_id, text``).

    ``weight`` tells in thousandths how much likelier the text's features are
    in ``target`` (``text``) than in ``docs``; ``score`` adds Gumbel noise to
    it.  Of the documents with at least ``least_words`` words, ``percent``
    percent with the highest scores are drawn and ranked from 1; ties go to the
    smaller id.  Others have a null rank.  Null texts have no features and
    weight 0.  Repeated rows are scored and drawn one by one, an empty table
    gives none, and other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, most_words), bucket_counts(target, buckets, most_words))
    weights = feature_weights(docs, gains, most_words)
    scored = written(weights.withColumn("score", F.col("weight") + gumbel_noise(seed, F.col("doc_id"))))
    large = scored.where(F.col("n_words") >= least_words)
    ranked = ranked_winners(large, percent * large.count() // 100)
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop("n_words")
