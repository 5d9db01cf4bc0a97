"""Compressed token-id files: Re-Pair grammars that decode from any position."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.token_ids import encode_texts, gather, text_slices

BLOCK_SCHEMA = (
    "shard long, block long, ids long, first_rule long, doc_ids array<{}>, doc_lengths array<long>, rules binary, expansion_lengths binary, symbols binary"
)


def compress(ids: np.ndarray, first_rule: int, rounds: int = 6, most_rules: int = 1 << 16, least: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """A Re-Pair grammar of ``ids`` (all below ``first_rule``): (rules as (left, right) rows, remaining symbols).

    Each round replaces the most frequent pairs of neighbours by new symbols,
    ``first_rule`` and up.  Within a round a symbol is only ever the left or
    only ever the right part of a pair, so no two replacements overlap.  All
    symbols stay below 65,536, so a pair fits into 32 bits.
    """
    most_rules = min(most_rules, (1 << 16) - first_rule)
    symbols, rules = ids.astype(np.uint32), np.zeros((0, 2), np.uint32)
    for _ in range(rounds):
        room = most_rules - len(rules)
        if len(symbols) < 2 or not room:
            break
        pairs = symbols[:-1] << np.uint32(16) | symbols[1:]
        ordered = np.sort(pairs)
        edge = np.flatnonzero(np.diff(ordered, prepend=ordered[0] ^ np.uint32(1), append=ordered[-1] ^ np.uint32(1)))
        found, count = ordered[edge[:-1]], np.diff(edge)
        found, count = found[count >= least], count[count >= least]
        best = found[np.argsort(count, kind="stable")[::-1][: 4 * -(-most_rules // rounds)]]
        side = np.zeros(first_rule + len(rules), np.int8)  # 1: left part, 2: right part
        chosen = []
        for pair in best.tolist():
            left, right = pair >> 16, pair & 0xFFFF
            if left != right and side[left] != 2 and side[right] != 1 and len(chosen) < room:
                side[left], side[right] = 1, 2
                chosen.append(pair)
        if not chosen:
            break
        chosen = np.sort(np.array(chosen, np.uint32))
        at = np.flatnonzero((side[symbols[:-1]] == 1) & (side[symbols[1:]] == 2))
        rule = np.minimum(np.searchsorted(chosen, pairs[at]), len(chosen) - 1)
        hit = chosen[rule] == pairs[at]
        at, rule = at[hit], rule[hit]
        symbols[at] = first_rule + len(rules) + rule
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        new = np.stack([chosen >> np.uint32(16), chosen & np.uint32(0xFFFF)], 1)
        rules = np.concatenate([rules, new])
    return rules, symbols


def expansion_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Number of ids each rule stands for; rules refer to earlier ones only."""
    length = np.ones(first_rule + len(rules), np.int64)
    for i, (left, right) in enumerate(rules.tolist(), first_rule):
        length[i] = length[left] + length[right]
    return length[first_rule:]


def decompress(rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, first_rule: int, start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``end``; only the symbols that cover them are expanded."""
    plain = np.minimum(symbols, first_rule)
    size = np.where(symbols < first_rule, 1, np.append(lengths, 1)[np.where(plain < first_rule, 0, symbols.astype(np.int64) - first_rule)])
    ends = np.cumsum(size)
    end = (int(ends[-1]) if len(ends) else 0) if end is None else end
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left") + 1
    part = symbols[a:b].astype(np.int64)
    skip = int(ends[a - 1]) if a else 0
    # Expansion of every rule, each written after those it refers to.
    flat, begin = np.zeros(int(lengths.sum()), np.uint32), np.cumsum(lengths) - lengths
    for i, (left, right) in enumerate(rules.tolist()):
        at = begin[i]
        for x in (left, right):
            n = 1 if x < first_rule else lengths[x - first_rule]
            flat[at : at + n] = x if x < first_rule else flat[begin[x - first_rule] : begin[x - first_rule] + n]
            at += n
    is_rule = part >= first_rule
    flat = np.append(flat, part[~is_rule].astype(np.uint32))
    starts = np.empty(len(part), np.int64)
    starts[is_rule] = begin[part[is_rule] - first_rule]
    starts[~is_rule] = len(flat) - np.count_nonzero(~is_rule) + np.arange(np.count_nonzero(~is_rule))
    return gather(flat, starts, size[a:b])[start - skip : end - skip]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, first_rule: int = 50257, block_bytes: int = 16 << 20) -> None:
    """Write the token ids of all ``docs`` (``doc_id, text``) in ascending ``doc_id`` order to the new folder ``path``.

    A document is the ids of its whole text (null: empty) and ``end_id``.  The
    files are Parquet, a row for each block of about ``block_bytes`` of text:
    ``doc_ids`` and ``doc_lengths`` in order, the grammar's ``rules`` (pairs of
    little-endian 32-bit symbols) with their ``expansion_lengths``, and the
    remaining ``symbols``, 16 bits wide.  ``first_rule`` is the vocabulary's
    size; shards and blocks rise with ``doc_id``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, texts in text_slices(batch.column("text"), block_bytes):
                ids, count = encode_texts(texts, tokenizer_path)
                ids = np.insert(ids, np.cumsum(count), end_id)
                rules, symbols = compress(ids, first_rule)
                lengths = expansion_lengths(rules, first_rule)
                one = batch.column("doc_id").slice(first, len(texts))
                row = {
                    "shard": pa.array([shard], pa.int64()),
                    "block": pa.array([block], pa.int64()),
                    "ids": pa.array([len(ids)], pa.int64()),
                    "first_rule": pa.array([first_rule], pa.int64()),
                    "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(one)], pa.int32()), one),
                    "doc_lengths": pa.array([count + 1]),
                    "rules": pa.array([rules.astype("<u4").tobytes()], pa.binary()),
                    "expansion_lengths": pa.array([lengths.astype("<u4").tobytes()], pa.binary()),
                    "symbols": pa.array([symbols.astype("<u2").tobytes()], pa.binary()),
                }
                yield pa.record_batch(list(row.values()), list(row))
                block += 1

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCK_SCHEMA.format(kind)).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files, decoded from their grammars.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` covers
    its ids as little-endian 32-bit integers.
    """
    files = spark.read.parquet(path)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    order = Window.orderBy("shard", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("shard", "block", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("offset"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                cell = dict(zip(batch.schema.names, (column[i] for column in batch.columns), strict=True)).__getitem__
                first_rule = cell("first_rule").as_py()
                rules = np.frombuffer(cell("rules").as_buffer(), "<u4").reshape(-1, 2)
                lengths = np.frombuffer(cell("expansion_lengths").as_buffer(), "<u4").astype(np.int64)
                ids = decompress(rules, lengths, np.frombuffer(cell("symbols").as_buffer(), "<u2"), first_rule)
                count = cell("doc_lengths").values.to_numpy()
                ends = np.cumsum(count)
                view = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(view[4 * a : 4 * b]) for a, b in zip((ends - count).tolist(), ends.tolist(), strict=True)]
                columns = [cell("doc_ids").values, pa.array(cell("offset").as_py() + ends - count), pa.array(count), pa.array(crc, pa.int64())]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.join(offsets, ["shard", "block"]).mapInArrow(decode, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def stored_tokens(docs: DataFrame, path: str, tokenizer_path: str) -> DataFrame:
    """Write ``docs`` as token files in the new folder ``path`` and read them back (see the two functions).

    Repeated rows each give a row and an empty table none; other columns are ignored.
    """
    write_token_files(docs, path, tokenizer_path)
    return read_token_files(docs.sparkSession, path)
