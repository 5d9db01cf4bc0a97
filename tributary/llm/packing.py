"""Packing documents into token sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.token_ids import encode_texts, text_slices
from tributary.session import written


def pack_lengths(counts: dict[int, int], capacity: int, groups: int = 128, small: int | None = None) -> np.ndarray:
    """Places for items given how many there are of each length: a bin packing by linear grouping.

    Items longer than ``small`` (an eighth of the capacity by default) are
    sorted and cut into ``groups`` groups of equal cardinality, and every length
    is rounded up to its group's largest.  With so few sizes, the fullest
    configuration around the largest size left is found exactly and used as
    often as the stock allows.  The actual lengths then take the places of the
    rounded ones, and small items go best-fit into the gaps that remain.

    Returns rows ``length, first, n, bin, offset``: the ``n`` items of that
    length from rank ``first`` on lie in ``n`` bins from ``bin`` on, at
    ``offset``.  Work and result are bounded by the capacity, not by the number
    of items.
    """
    small = capacity // 8 if small is None else small
    places: list[tuple[int, int, int, int, int]] = []
    used_rank = dict.fromkeys(counts, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> (first bin, number of bins)
    bins = 0

    def place(length: int, n: int, first_bin: int, offset: int) -> None:
        places.append((length, used_rank[length], n, first_bin, offset))
        used_rank[length] += n

    # Groups of equal cardinality, largest first; each keeps its actual lengths as [length, count] runs.
    total = sum(n for length, n in counts.items() if length > small)
    share, stock, room = max(1, -(-total // groups)), [], 0
    for length in sorted((x for x in counts if x > small), reverse=True):
        left = counts[length]
        while left:
            if not room:
                stock.append([])
                room = share
            n = min(left, room)
            stock[-1].append([length, n])
            left, room = left - n, room - n
    size = [runs[0][0] for runs in stock]
    have = [sum(n for _, n in runs) for runs in stock]

    for top in range(len(stock)):
        while have[top]:
            config = _fullest(top, size, have, capacity)
            times = min(have[g] // k for g, k in config.items())
            slots = [g for g, k in config.items() for _ in range(k)]
            for g, k in config.items():
                have[g] -= k * times
            taken = [_take(stock[g], times) for g in slots]
            while times:
                n = min(runs[-1][1] for runs in taken)
                offset = 0
                for runs in taken:
                    place(runs[-1][0], n, bins, offset)
                    offset += runs[-1][0]
                    runs[-1][1] -= n
                    if not runs[-1][1]:
                        runs.pop()
                gaps.setdefault(capacity - offset, []).append((bins, n))
                bins, times = bins + n, times - n

    for length in sorted((x for x in counts if x <= small), reverse=True):
        left, gap = counts[length], length
        while left:
            gap = next((g for g in range(length, capacity) if gaps.get(g)), capacity)
            if gap == capacity:
                n = -(-left // (capacity // length))
                gaps.setdefault(capacity, []).append((bins, n))
                bins += n
            first, n = gaps[gap].pop()
            if n > left:
                gaps[gap].append((first + left, n - left))
                n = left
            place(length, n, first, capacity - gap)
            gaps.setdefault(gap - length, []).append((first, n))
            left -= n
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def _fullest(top: int, size: list[int], have: list[int], capacity: int) -> dict[int, int]:
    """The configuration (group -> number of items) with one item of ``top`` that leaves the least room."""
    free = capacity - size[top]
    mask, sums, steps = (1 << free + 1) - 1, 1, []
    for g in range(top, len(size)):
        for k in range(min(have[g] - (g == top), free // size[g])):
            more = (sums | sums << size[g]) & mask
            if more != sums:
                steps.append((g, sums))
                sums = more
            else:
                break
        if sums >> free & 1:
            break
    config, at = {top: 1}, sums.bit_length() - 1
    for g, before in reversed(steps):
        if not before >> at & 1:
            config[g] = config.get(g, 0) + 1
            at -= size[g]
    return config


def _take(runs: list[list[int]], n: int) -> list[list[int]]:
    """The next ``n`` items of a group as runs, removed from it; the first run stands last."""
    out = []
    while n:
        k = min(n, runs[0][1])
        out.append([runs[0][0], k])
        runs[0][1] -= k
        n -= k
        if not runs[0][1]:
            runs.pop(0)
    return out[::-1]


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """``shard, doc_id, piece, start, length, ids_crc32``: the token pieces of at most ``capacity`` ids of each document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        for batch in batches:
            for first, texts in text_slices(batch.column("text"), 4 << 20):
                ids, count = encode_texts(texts, tokenizer_path)
                ends = np.cumsum(count)
                ids = np.insert(ids, ends, end_id).astype("<u4")
                count = count + 1
                begin = np.cumsum(count) - count
                pieces = -(-count // capacity)
                row = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                head = count - (pieces - 1) * capacity
                start = np.where(piece == 0, 0, head[row] + (piece - 1) * capacity)
                length = np.where(piece == 0, head[row], capacity)
                view = memoryview(ids.tobytes())
                at = (begin[row] + start) * 4
                crc = [zlib.crc32(view[a:b]) for a, b in zip(at.tolist(), (at + length * 4).tolist(), strict=True)]
                yield pa.record_batch(
                    [
                        pa.array(np.full(len(row), shard)),
                        batch.column("doc_id").slice(first, len(texts)).take(pa.array(row)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start),
                        pa.array(length),
                        pa.array(crc, pa.int64()),
                    ],
                    ["shard", "doc_id", "piece", "start", "length", "ids_crc32"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"shard long, doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all ``docs`` (``doc_id, text``) into few sequences of at most ``capacity`` tokens.

    A document is the ids of its whole text (null: empty) and ``end_id``; one
    that is longer than a sequence is cut into full pieces, of which the first
    may be shorter.  Returns per piece ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``: the span of the document's ids, their
    checksum as little-endian 32-bit integers, and the place.  Every row gives
    a piece at least, also repeated ones; an empty table gives none; other
    columns are ignored.

    Only the number of pieces of each length (``capacity`` rows at most) goes
    to the driver, which plans places for them; pieces are then numbered within
    their length and take the places of their numbers.  The numbering counts
    per shard of the input first, so a very common length is no single group.
    """
    pieces = written(cut_documents(docs, tokenizer_path, capacity, end_id))
    per_shard = pieces.groupBy("length", "shard").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = pack_lengths(counts, capacity)
    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = per_shard.select("length", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "shard").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("within", within).join(before, ["length", "shard"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = plan[:, 0] * (1 << 40) + plan[:, 1]
        row = plan[np.searchsorted(key, length.to_numpy() * (1 << 40) + rank.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + rank.to_numpy() - row[:, 1], "offset": row[:, 4]})

    placed = ranked.withColumn("place", place("length", F.col("before") + F.col("within")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
