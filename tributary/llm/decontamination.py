"""Test items inside documents: containment search by MinHash over items of similar size."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import bounded_rows, written


def _hashed_words(text: Column) -> Column:
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")
    return F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once a row, also where ``body`` uses it within a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def with_shingles(texts: DataFrame, size: int = 5) -> DataFrame:
    """``texts`` with ``shingle``: a row for each shingle of ``size`` words, or for the whole text if it has fewer.

    Texts without words and nulls have no row; a shingle that a text repeats is repeated.
    """

    def shingles(words: Column) -> Column:
        rolled = F.transform(words, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, size))))
        return F.slice(rolled, 1, F.greatest(F.size(words) - (size - 1), F.lit(1)))

    others = [c for c in texts.columns if c != "text"]
    return texts.select(*others, F.explode(bound(_hashed_words(F.col("text")), shingles)).alias("shingle"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` to be broadcast in a join if it has few rows; the join shuffles both sides otherwise."""
    return F.broadcast(df) if bounded_rows(df) else df


def item_sets(items: DataFrame) -> DataFrame:
    """``item_id, shingle, n``: the distinct shingles of each item (``item_id, text``), with their number."""
    sets = with_shingles(items.where("item_id is not null").select("item_id", "text")).distinct()
    return sets.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("item_id")))


def lookup_keys(sets: DataFrame, percent: int) -> DataFrame:
    """``item_id, shingle``: the shingles by which each item of :func:`item_sets` is looked up.

    Items of one size all have one key more than a document may lack, so every
    document that holds ``percent`` percent of an item holds one of its keys.
    An item's keys are those of its shingles that the fewest items have, then
    those of the smallest hashes: a sentence that many items share is no key,
    unless an item consists of little else.
    """
    holders = sets.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy("holders", "shingle"))
    may_lack = F.floor(F.col("n") * (100 - percent) / 100)
    return sets.join(holders, "shingle").withColumn("rank", rank).where(F.col("rank") <= may_lack + 1).select("item_id", "shingle")


def contained_items(docs: DataFrame, items: DataFrame, percent: int = 75, short_items: bool = False) -> DataFrame:
    """Items (``item_id, text``) of whose shingles a document (``doc_id, text``) holds at least ``percent`` percent.

    Returns ``doc_id, item_id, shared, item_shingles, containment`` for each
    such pair, once however often rows repeat.  Shingles have five words, in
    lower case and parted by ASCII white space; a shorter text is one shingle.
    Null and empty texts match nothing, nor do rows without an id; other
    columns are ignored; an empty table on either side gives an empty result.

    An item of fewer than five words matches a document that consists of it;
    with ``short_items`` also any document that has these words side by side,
    as clean ones may, too.

    Items are looked up by a part of their shingles that depends on their size
    (see :func:`lookup_keys`), which misses nothing.  A document may be as long
    as it likes, since only the item is sketched.  Candidates are then compared
    on all shingles of the item.
    """
    sizes = [5]
    if short_items:
        n_words = F.size(_hashed_words(F.col("text"))).alias("n")
        sizes += [r["n"] for r in items.select(n_words).where("n between 1 and 4").distinct().collect()]

    def of_all_sizes(texts: DataFrame) -> DataFrame:
        return reduce(DataFrame.unionByName, (with_shingles(texts, size) for size in sizes))

    sets = written(item_sets(items))
    sketches = written(lookup_keys(sets, percent))

    known = docs.where("doc_id is not null").select("doc_id", "text")
    keys = sketches.select("shingle").distinct()
    met = of_all_sizes(known).join(broadcast_if_small(keys), "shingle").distinct()
    candidates = written(met.join(sketches, "shingle").select("doc_id", "item_id").distinct())

    # Only documents with a candidate are read again, and of them only shingles of items.
    named = candidates.select("doc_id").distinct()
    again = of_all_sizes(known.join(broadcast_if_small(named), "doc_id", "left_semi"))
    held = again.join(broadcast_if_small(sets.select("shingle").distinct()), "shingle").distinct()
    pairs = candidates.join(sets, "item_id").join(held, ["doc_id", "shingle"])
    shared = pairs.groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("shared"), F.first("n").alias("item_shingles"))
    return shared.where(F.col("shared") * 100 >= F.col("item_shingles") * percent).select(
        "doc_id", "item_id", "shared", "item_shingles", (F.col("shared") / F.col("item_shingles")).alias("containment")
    )
