"""Exact de-duplication with an extendible-hash index of distinct texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import written

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalized(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def hash_directory(keys: DataFrame, bucket_rows: int) -> tuple[DataFrame, int]:
    """The directory of an extendible-hash index over distinct long ``key`` values.

    Returns a table ``slot, bucket`` and the number of leading key bits that
    name a slot.  A bucket is a range of keys with a common prefix; an overfull
    one is split by one more bit, which doubles the directory, until each holds
    at most ``bucket_rows`` keys.  Keys that the last bit cannot part share a
    bucket all the same, as a chain.
    """
    depth = max(1, (keys.count() // bucket_rows).bit_length() + 3)
    slots = keys.groupBy(F.shiftrightunsigned("key", 64 - depth).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    slots = slots.withColumn("bits", F.lit(None).cast("int"))
    for bits in range(1, depth + 1):
        held = F.sum("n").over(Window.partitionBy(F.shiftright("slot", depth - bits)))
        slots = slots.withColumn("held", held)
        slots = slots.withColumn("bits", F.coalesce("bits", F.when((F.col("held") <= bucket_rows) | F.lit(bits == depth), bits)))
    return slots.select("slot", F.expr(f"slot - slot % shiftleft(1L, {depth} - bits)").alias("bucket")), depth


def exact_duplicates(docs: DataFrame, bucket_rows: int = 1_000_000) -> DataFrame:
    """For each row of ``docs`` (``doc_id, text``), the row that stays of those with an equal text.

    Texts are equal when they are identical after every run of ASCII white
    space has become one space; a null text counts as empty.  Of equal texts
    the smallest ``doc_id`` stays.  Returns ``doc_id, keep_id, group_size,
    kept, text_sha256, n_bytes`` with one row per input row; other columns are
    ignored, and an empty table gives an empty result.  Rows that repeat a
    ``doc_id`` with the same text all count and all carry ``kept``.

    The index holds one entry per distinct text, in files of one bucket of the
    hash directory each.  Building it groups by the 64-bit key and the text
    itself, so colliding keys are told apart by their bytes; copies are summed
    in every task before anything is shuffled, so a group of copies of any size
    costs each task one entry.  Rows find their entry by key and SHA-256.
    """
    text = normalized(F.col("text"))
    rows = written(
        docs.select("doc_id", text.alias("t")).select(
            "doc_id", F.xxhash64("t").alias("key"), F.sha2("t", 256).alias("text_sha256"), F.octet_length("t").cast("long").alias("n_bytes")
        )
    )
    directory, depth = hash_directory(rows.select("key").distinct(), bucket_rows)
    entries = (
        docs.select("doc_id", text.alias("t"))
        .groupBy(F.xxhash64("t").alias("key"), "t")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.sha2("t", 256).alias("text_sha256"), "keep_id", "group_size")
        .withColumn("slot", F.shiftrightunsigned("key", 64 - depth))
    )
    index = written(entries.join(directory, "slot").drop("slot"), "bucket")
    return rows.join(index.drop("bucket"), ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.equal_null("doc_id", "keep_id").alias("kept"), "text_sha256", "n_bytes"
    )
