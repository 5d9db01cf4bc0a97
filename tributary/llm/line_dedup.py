"""Fuzzy de-duplication of lines by MinHash over character shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.decontamination import broadcast_if_small
from tributary.llm.token_ids import text_slices
from tributary.operators.graph import connected_components
from tributary.session import written

SHINGLE_CHARS = 12
BANDS, ROWS = 8, 3
LEAST_AGREEING = 9
SMALL_BUCKET = 16
BLOCK = 256
SLICE_BYTES = 1 << 18  # of text at a time, so that its hashes stay in the processor's cache

_FACTOR = 0x9E3779B97F4A7C15  # odd, so multiplying by it permutes the 64-bit numbers
_SALTS = np.random.default_rng(1).integers(0, 1 << 32, BANDS * ROWS, np.uint32)
_FACTORS = np.random.default_rng(2).integers(0, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)


def lines_of(docs: DataFrame, least_chars: int) -> DataFrame:
    """``doc_id, line_no, line``: the lines long enough to compare, from 0, in lower case without outer spaces."""
    parts = docs.select("doc_id", F.posexplode(F.split(F.lower("text"), "\n")).alias("line_no", "line"))
    return parts.withColumn("line", F.trim("line")).where(F.length("line") >= least_chars)


def shingle_hashes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hashes of the runs of ``SHINGLE_CHARS`` characters at all places of each line, number of runs of each line).

    A shorter line is one run; ``lines`` has no nulls.
    """
    padded = pc.utf8_rpad(lines, SHINGLE_CHARS, padding="\U0010ffff")
    length = pc.utf8_length(padded).to_numpy(zero_copy_only=False).astype(np.int64)
    rolled, width = np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64), 1
    single, factor = rolled, _FACTOR
    # Runs of 2, 4, 8 ... characters come from two of half their length each; the rest is added character by character.
    while 2 * width <= SHINGLE_CHARS:
        rolled, width, factor = rolled[:-width] * np.uint64(factor) + rolled[width:], 2 * width, factor * factor % 2**64
    for at in range(width, SHINGLE_CHARS):
        rolled = rolled[:-1] * np.uint64(_FACTOR) + single[at:]
    inside = np.ones(len(rolled), bool)
    breaks = np.cumsum(length)[:-1, None] - np.arange(1, SHINGLE_CHARS)
    inside[breaks.ravel()] = False
    rolled = rolled[inside]
    rolled = (rolled ^ (rolled >> np.uint64(32))) * np.uint64(_FACTOR)
    return rolled ^ (rolled >> np.uint64(29)), length - (SHINGLE_CHARS - 1)


def distinct_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """``key, line, first, copies``: each different line once, and where it stands first."""
    lines = lines_of(docs, least_chars).groupBy(F.xxhash64("line").alias("key"), "line")
    return lines.agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count(F.lit(1)).alias("copies"))


def signatures(lines: DataFrame) -> DataFrame:
    """``key, bands`` of each of ``lines`` (``key, line``), from the shingles at all of its characters.

    A band holds 16 bits of each of its ``ROWS`` minhashes below its own number.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("line"), SLICE_BYTES):
                hashes, count = shingle_hashes(texts)
                hashes, starts = (hashes >> np.uint64(32)).astype(np.uint32), np.cumsum(count) - count
                bands = np.tile(np.arange(BANDS, dtype=np.int64), (len(texts), 1))
                for j in range(BANDS * ROWS):
                    least = np.minimum.reduceat((hashes ^ _SALTS[j]) * _FACTORS[j], starts)
                    bands[:, j // ROWS] = bands[:, j // ROWS] << 16 | (least & np.uint32(0xFFFF))
                lists = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * BANDS, bands.ravel())
                yield pa.record_batch([batch.column("key").slice(first, len(texts)), lists], ["key", "bands"])

    return lines.select("key", "line").mapInArrow(sign, "key long, bands array<long>")


def _agreeing(a: Column, b: Column) -> Column:
    """Whether enough minhashes of two signatures agree for their lines to be compared."""
    return F.size(F.filter(a, lambda x, i: x == F.get(b, i))) >= LEAST_AGREEING


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0]


def alike(a: pa.Array, b: pa.Array, percent: int) -> np.ndarray:
    """Whether the shingle sets of each line of ``a`` and that of ``b`` beside it have a Jaccard similarity of ``percent`` or more."""
    bits = len(a).bit_length()
    marked = []
    for side, lines in enumerate((a, b)):
        hashes, count = shingle_hashes(lines)
        row = np.repeat(np.arange(len(lines), dtype=np.uint64), count)
        marked.append(row << np.uint64(64 - bits) | hashes >> np.uint64(bits + 1) << np.uint64(1) | np.uint64(side))
    # Sorted by pair and hash, a shingle of both lines stands in two places that differ in the last bit.
    found = _distinct(np.concatenate(marked))
    row, shingle = (found >> np.uint64(64 - bits)).astype(np.int64), found >> np.uint64(1)
    sizes, either = np.bincount(row, minlength=len(a)), np.bincount(row[np.diff(shingle, prepend=~shingle[:1]) != 0], minlength=len(a))
    return (sizes - either) * 100 >= either * percent


def first_connected(lines: pa.Array, percent: int) -> np.ndarray:
    """For each of ``lines``, the place of the first one that it is connected with by similarity; all pairs count."""
    hashes, count = shingle_hashes(lines)
    bits = np.uint64(len(lines).bit_length())
    row = np.repeat(np.arange(len(lines), dtype=np.uint64), count)
    found = _distinct(row << (np.uint64(64) - bits) | hashes >> bits)
    size = np.bincount((found >> (np.uint64(64) - bits)).astype(np.int64), minlength=len(lines))
    ends = np.cumsum(size)
    codes = np.unique(found << bits, return_inverse=True)[1]
    label, marked = np.full(len(lines), -1), np.zeros(len(codes), bool)
    for start in range(len(lines)):
        if label[start] >= 0:
            continue
        label[start], waiting = start, [start]
        while waiting and (label < 0).any():
            i = waiting.pop()
            own = codes[ends[i] - size[i] : ends[i]]
            marked[own] = True
            shared = np.diff(np.cumsum(marked[codes], dtype=np.int64)[ends - 1], prepend=0)
            marked[own] = False
            met = np.flatnonzero((label < 0) & (shared * 100 >= (size + size[i] - shared) * percent))
            label[met] = start
            waiting += met.tolist()
    return label


def _pair_links(pairs: DataFrame, percent: int) -> DataFrame:
    """``src, dst`` of the ``pairs`` (``src, dst, src_line, dst_line``) whose lines are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("src_line"), SLICE_BYTES):
                part = batch.slice(first, len(texts))
                yield part.select(["src", "dst"]).filter(pa.array(alike(texts, part.column("dst_line"), percent)))

    return pairs.select("src", "dst", "src_line", "dst_line").mapInArrow(compare, "src long, dst long")


def _crowd_links(crowds: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``src, dst``: links that connect all similar lines (``key, line``) within each bucket of ``crowds`` (``bucket, key``).

    Every line of a bucket is compared with every other, in a large bucket by
    pairs of blocks of about ``BLOCK`` lines.  From each comparison only one
    link a line comes back, to the smallest key it is connected with.
    """
    sizes = crowds.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own, others = F.pmod("key", F.col("blocks")).cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = crowds.join(sizes, "bucket").select("bucket", "key", "blocks", own.alias("own"), F.explode(others).alias("other"))
    dealt = dealt.where("blocks < 3 and other = 0 or blocks > 2 and own != other")
    block = lambda pick: F.when(F.col("blocks") > 2, pick("own", "other")).otherwise(0)
    units = dealt.select("key", "bucket", block(F.least).alias("low"), block(F.greatest).alias("high"))
    members = units.join(texts, "key").groupBy("bucket", "low", "high").agg(F.sort_array(F.collect_list(F.struct("key", "line"))).alias("members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for unit in batch.column("members"):
                keys, lines = unit.values.flatten()
                first = first_connected(lines, percent)
                linked = np.flatnonzero(first != np.arange(len(first)))
                yield pa.record_batch([keys.take(pa.array(linked)), keys.take(pa.array(first[linked]))], ["src", "dst"])

    return members.select("members").mapInArrow(compare, "src long, dst long").distinct()


def _similar_lines(lines: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """``src, dst``: links between keys of ``lines`` that connect all that are similar enough and share a band."""
    keyed = signed.select("key", F.explode("bands").alias("bucket"))
    shared = written(keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    met = written(keyed.join(shared, "bucket"))
    crowds, few = met.where(F.col("n") > SMALL_BUCKET).select("bucket", "key"), met.where(F.col("n") <= SMALL_BUCKET).select("bucket", "key")
    pairs = few.withColumnRenamed("key", "src").join(few.withColumnRenamed("key", "dst"), "bucket").where("src > dst")
    pairs = written(pairs.select("src", "dst").distinct())

    # Seven bits of each minhash are enough to count how many agree.
    short = F.flatten(F.transform("bands", lambda x: F.array(*(F.shiftright(x, 16 * j).bitwiseAND(127).cast("tinyint") for j in range(ROWS)))))
    signature = lambda end: signed.select(F.col("key").alias(end), short.alias(f"{end}_mins"))
    signed_pairs = pairs.join(signature("src"), "src").join(signature("dst"), "dst")
    close = written(signed_pairs.where(_agreeing(F.col("src_mins"), F.col("dst_mins"))).select("src", "dst"))

    wanted = written(close.select(F.explode(F.array("src", "dst")).alias("key")).unionByName(crowds.select("key")).distinct())
    found = lines.select("key", "line").join(broadcast_if_small(wanted), "key").dropDuplicates(["key"])
    # Sets are many times as large as their lines, so they are made only where lines meet.
    texts = written(found)
    text = lambda end: texts.select(F.col("key").alias(end), F.col("line").alias(f"{end}_line"))
    links = _pair_links(close.join(text("src"), "src").join(text("dst"), "dst"), percent)
    return links.unionByName(_crowd_links(crowds, texts, percent))


def line_groups(docs: DataFrame, percent: int = 80, least_chars: int = 20) -> DataFrame:
    """For each line of ``docs`` (``doc_id, text``) of at least ``least_chars`` characters, the one that stays of its group.

    Returns ``doc_id, line_no, keep_doc_id, keep_line_no, group_size, kept``;
    lines are numbered from 0.  Lines are equal when they are the same in lower
    case without outer spaces; different lines are linked when the sets of their
    runs of 12 characters, from every character on, have a Jaccard similarity of ``percent`` or more, and a
    group is what is connected.  Its first line by document and number stays.
    Shorter lines are never compared and have no row, nor have null texts and
    rows without ``doc_id``; an empty table gives an empty result; other columns
    are ignored.

    Equal lines are summed up in every task before anything else, so a line
    that every document repeats costs no more than a rare one.  Signatures fall
    into 8 bands of 3 minhashes, which find a similarity of 0.8 with
    probability 0.997.  All lines of a bucket are compared with each other, so
    the work for a line with n edited copies grows with n squared.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    lines = written(lines_of(docs, least_chars).select("doc_id", "line_no", F.xxhash64("line").alias("key")))
    firsts = written(distinct_lines(docs, least_chars))
    links = written(_similar_lines(firsts, written(signatures(firsts)), percent))
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    joined = connected_components(ends, links).select(F.col("vertex_id").alias("key"), "component")
    grouped = firsts.select("key", "first", "copies").join(joined, "key", "left").withColumn("component", F.coalesce("component", "key"))
    groups = grouped.groupBy("component").agg(F.min("first").alias("keep"), F.sum("copies").alias("group_size"))
    classes = written(grouped.select("key", "component").distinct().join(groups, "component").select("key", "keep", "group_size"))
    return lines.join(classes, "key").select(
        "doc_id",
        "line_no",
        F.col("keep.doc_id").alias("keep_doc_id"),
        F.col("keep.line_no").alias("keep_line_no"),
        "group_size",
        (F.struct("doc_id", "line_no") == F.col("keep")).alias("kept"),
    )


def without_repeated_lines(docs: DataFrame, percent: int = 80, least_chars: int = 20) -> DataFrame:
    """``docs`` without the lines that ``line_groups`` drops; a document of which nothing is left goes too.

    Documents that lose no line stay as they are, null and empty texts included.
    """
    groups = line_groups(docs, percent, least_chars).where("not kept")
    dropped = written(groups.groupBy(F.col("doc_id").alias("changed_id")).agg(F.collect_set("line_no").alias("dropped_lines")))
    lines = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(dropped["dropped_lines"], i))
    unchanged = dropped["changed_id"].isNull()
    text = F.when(unchanged, F.col("text")).otherwise(F.array_join(lines, "\n"))
    joined = docs.join(dropped, docs["doc_id"] == dropped["changed_id"], "left")
    columns = [text.alias(c) if c == "text" else docs[c] for c in docs.columns]
    return joined.select(*columns, unchanged.alias("unchanged_text")).where(F.col("unchanged_text") | (F.trim("text") != "")).drop("unchanged_text")
