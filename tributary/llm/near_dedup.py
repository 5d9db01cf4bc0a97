"""Near-duplicate documents by MinHash with tensored banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.decontamination import broadcast_if_small
from tributary.llm.shingles import minhashes, shingle_sets
from tributary.llm.token_ids import text_slices
from tributary.operators.graph import connected_components
from tributary.session import written

SINGLES, PAIRS = 6, 10  # sizes of the two collections of partial keys
HASHES = SINGLES + 2 * PAIRS
LEAST_AGREEING = 8
BLOCK = 512


def signatures(docs: DataFrame, hashes: int = HASHES) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, mins``: size, 128-bit fingerprint and minhashes of each shingle set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                sets = shingle_sets(texts)
                mins = minhashes(sets, hashes).view(np.int64)
                # Order-free sums over the set; odd factors and shifts keep the two apart.
                a = [int(np.bitwise_xor.reduce(s * np.uint64(0xA0761D6478BD642F))) if len(s) else 0 for s in sets]
                b = [int(np.add.reduce((s ^ s >> np.uint64(33)) * np.uint64(0xE7037ED1A0B428DB))) if len(s) else 0 for s in sets]
                yield pa.record_batch(
                    [
                        batch.column("doc_id").slice(first, len(texts)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array(a, np.uint64).view(np.int64)),
                        pa.array(np.array(b, np.uint64).view(np.int64)),
                        pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * hashes, mins.ravel()),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "mins"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, set_a long, set_b long, mins array<long>"
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def partial_keys(mins: Column) -> Column:
    """The ``PAIRS`` partial keys of the second collection, each of two minhashes."""
    at = lambda i: F.get(mins, F.lit(SINGLES + i))
    return F.array(*(F.xxhash64(F.lit(j), at(2 * j), at(2 * j + 1)) for j in range(PAIRS)))


def table_keys(singles: Column, partial: Column) -> Column:
    """Keys of the hash tables that combine each of ``partial`` with each minhash of the first collection."""
    return F.flatten(F.transform(partial, lambda key: F.array(*(F.xxhash64(F.lit(i), F.get(singles, F.lit(i)), key) for i in range(SINGLES)))))


def _shared(keyed: DataFrame) -> DataFrame:
    """``key, low, high``: the keys that several documents have, with the smallest and largest ``doc_id``."""
    return written(keyed.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high"))


def candidate_families(sets: DataFrame) -> DataFrame:
    """``doc_id, family``: the documents that may have near copies, with those they must be compared with.

    Documents that share a table key share its partial key too, so only partial
    keys that several documents have are combined to table keys; most documents
    have none.  In each hash table a bucket's documents are joined to its
    smallest and largest ``doc_id`` (two links a document, however full the
    bucket is), links whose minhashes hardly agree are dropped, and what stays
    connected is a family.
    """
    halves = sets.select("doc_id", F.explode(partial_keys(F.col("mins"))).alias("key"))
    met = halves.join(_shared(halves).select("key"), "key").groupBy("doc_id").agg(F.collect_set("key").alias("partial"))
    live = written(sets.select("doc_id", F.slice("mins", 1, SINGLES).alias("singles")).join(met, "doc_id"))
    keyed = live.select("doc_id", F.explode(table_keys(F.col("singles"), F.col("partial"))).alias("key"))
    met = keyed.join(_shared(keyed), "key").select("doc_id", F.explode(F.array("low", "high")).alias("other")).where("doc_id != other")
    links = written(met.select(F.greatest("doc_id", "other").alias("src"), F.least("doc_id", "other").alias("dst")).distinct())
    # Seven bits of each minhash are enough to count how many agree.
    short = F.transform("mins", lambda x: x.bitwiseAND(F.lit(127)).cast("tinyint"))
    mins = lambda end: sets.select(F.col("doc_id").alias(end), short.alias(f"{end}_mins"))
    agreeing = F.size(F.filter(F.arrays_zip("src_mins", "dst_mins"), lambda x: x["src_mins"] == x["dst_mins"]))
    close = written(links.join(mins("src"), "src").join(mins("dst"), "dst").where(agreeing >= LEAST_AGREEING).select("src", "dst"))
    members = close.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return connected_components(members, close).select(F.col("vertex_id").alias("doc_id"), F.col("component").alias("family"))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of ``sets``."""
    n = len(sets)
    codes, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    row, shared = np.repeat(np.arange(n), [len(s) for s in sets]), count > 1
    column = np.cumsum(shared) - 1
    keep = shared[codes]
    row, column = row[keep], column[codes[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out, width = np.zeros((n, n), np.float32), max(64, (4 << 20) // n)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        some = np.zeros((n, width if b < len(column) else int(column[b - 1]) - start + 1), np.float32)
        some[row[a:b], column[a:b] - start] = 1
        out += some @ some.T
    return out.astype(np.int64)


def _groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that is connected with it."""
    label = np.arange(len(linked))
    while True:
        best = np.where(linked, label[None, :], len(linked)).min(1)
        best = np.minimum(label, best)
        best = np.minimum(best, best[best])
        if (best == label).all():
            return label
        label = best


def verified_links(docs: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """``doc_id, root, blocks``: links that connect all documents of a family whose full sets are similar enough.

    A family is compared within one task, a large one by pairs of blocks of
    about ``BLOCK`` documents.  From each comparison only one link a document
    comes back, to the smallest ``doc_id`` it is connected with.
    """
    sizes = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0))))
    units = (
        families.join(sizes, "family")
        .select("doc_id", "family", "blocks", own.alias("own"), other.alias("other"))
        .where("blocks < 3 and other = 0 or blocks > 2 and own != other")
        .select("doc_id", "blocks", F.xxhash64("family", F.when(F.col("blocks") > 2, F.least("own", "other")), F.when(F.col("blocks") > 2, F.greatest("own", "other"))).alias("unit"))
    )
    kind = docs.schema["doc_id"].dataType.simpleString()

    def compare(unit: pa.Table) -> pa.RecordBatch | None:
        ids = unit.column("doc_id").combine_chunks().to_numpy(zero_copy_only=False)
        order = np.argsort(ids, kind="stable")
        sets = [s for _, texts in text_slices(unit.column("text").combine_chunks()) for s in shingle_sets(texts)]
        sets = [sets[i] for i in order]
        size = np.array([len(s) for s in sets])
        both = _overlaps(sets)
        label = _groups(100 * both >= percent * (size[:, None] + size[None, :] - both))
        moved = np.flatnonzero(label != np.arange(len(label)))
        blocks = pa.array(np.full(len(moved), unit.column("blocks")[0].as_py()), pa.int32())
        return pa.record_batch([pa.array(ids[order][moved]), pa.array(ids[order][label[moved]]), blocks], ["doc_id", "root", "blocks"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None  # the unit that the next batch may continue
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            unit = table.column("unit").to_numpy()
            ends = np.flatnonzero(unit[1:] != unit[:-1]) + 1
            for a, b in zip([0, *ends[:-1]], ends, strict=False):
                yield compare(table.slice(a, b - a))
            held = table.slice(ends[-1] if len(ends) else 0)
        if held is not None and len(held):
            yield compare(held)

    # Most documents are in no family, and their texts need not move.
    texts = docs.select("doc_id", "text").join(broadcast_if_small(written(units)), "doc_id").select("unit", "blocks", "doc_id", "text")
    return texts.repartition("unit").sortWithinPartitions("unit").mapInArrow(verify, f"doc_id {kind}, root {kind}, blocks int")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """For each row of ``docs`` (``doc_id, text``), the group of near copies it belongs to.

    A text's set holds its distinct shingles of five words (A-Z lower-cased,
    parted by ASCII white space; a shorter text is one shingle, a text without
    words or a null has none and is linked with nothing).  Documents are linked
    when ``100 * intersection >= percent * union``.  Returns ``doc_id,
    n_shingles, component_id, kept``: the smallest ``doc_id`` reachable over
    links, and whether it is the row's own.  A row without ``doc_id`` stands
    alone and is kept; other columns are ignored; an empty table gives an empty
    result.

    Equal sets are joined first, so the rest works on one document of each.
    Candidates come from 60 hash tables whose keys combine one of 6 with one of
    10 partial keys: 26 minhashes do the work of 180.  A pair of similarity
    0.75 shares a table with probability 0.9994.
    """
    signed = written(signatures(docs))
    known = signed.where("n_shingles > 0 and doc_id is not null")
    equal = written(known.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first_id")))
    sets = known.join(equal.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    families = written(candidate_families(sets))
    links = written(verified_links(docs, families, percent))
    whole, parted = links.where("blocks < 3").select("doc_id", "root"), links.where("blocks > 2")
    if not parted.isEmpty():
        edges = parted.select(F.col("doc_id").alias("src"), F.col("root").alias("dst")).distinct()
        ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        joined = connected_components(ends, edges)
        whole = whole.unionByName(joined.select(F.col("vertex_id").alias("doc_id"), F.col("component").alias("root")))
    roots = equal.join(written(whole.withColumnRenamed("doc_id", "first_id")), "first_id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("root", "first_id").alias("component")
    )
    found = signed.drop("mins").join(written(roots), ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.equal_null("doc_id", component).alias("kept"))
