"""Stretches of a text in which the same few words repeat over and over."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tributary.llm.token_ids import text_slices

_SLICE_BYTES = 2 << 20
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _longer_grams(grams: np.ndarray, length: int, target: int) -> np.ndarray:
    """Numbers that are equal for equal stretches of ``target`` words, from such numbers for ``length`` words.

    Two overlapping shorter stretches tell a longer one apart.  Near the end
    every place gets a number of its own.
    """
    while length < target:
        shift = min(length, target - length)
        ahead = grams[shift:]
        pairs = grams[: len(ahead)] * (grams.max(initial=0) + 1) + ahead
        names = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
        grams = np.append(names, len(names) + np.arange(len(grams) - len(ahead)))
        length += shift
    return grams


def _extended(words: np.ndarray, at: int, lag: int) -> int:
    """The first place from ``at`` on whose word is not the one ``lag`` places further."""
    step = 64
    while at + lag < len(words):
        ahead = words[at + lag : at + lag + step]
        differ = words[at : at + len(ahead)] != ahead
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + len(ahead), 2 * step
    return at


def find_runs(words: np.ndarray, text: np.ndarray, least_words: int = 6, least_repeats: int = 4) -> np.ndarray:
    """``start, length, period`` of every run, by start and period, in numbered ``words`` of ascending texts ``text``.

    A run is a stretch of one text with smallest period q and at least
    ``least_words`` and ``least_repeats`` * q words that no neighbouring word
    extends.  In such a run at least some k words stand again q places further
    on.  So the places of equal k-grams are indexed, and neighbouring places of
    one k-gram are the seeds: for a period of at most k, the next place is
    exactly one period away, and no seed starts before its run does.  A seed is
    extended along its lag unless an earlier one of that lag has covered it.
    Longer periods repeat longer stretches, so k grows until no text is long
    enough.
    """
    if least_repeats < 3:
        raise ValueError("runs of fewer than three repeats are not supported")
    words = text.astype(np.int64) * (words.max(initial=0) + 1) + words  # no word stands in two texts
    k = min(max(least_words, least_repeats * q) - q for q in range(1, least_words + 1))
    at, row, grams, length, shortest = np.arange(len(words)), text, words, 1, 0
    runs: list[tuple[int, int, int]] = []
    while len(at):
        grams, length = _longer_grams(grams, length, k), k
        order = np.argsort(grams, kind="stable")
        again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
        place, lag = order[again], order[again + 1] - order[again]
        seeds = np.flatnonzero((lag <= k) & (lag > shortest))
        seeds = seeds[np.argsort(place[seeds])]
        covered: dict[int, int] = {}
        for start, q in zip(at[place[seeds]].tolist(), lag[seeds].tolist(), strict=True):
            if start >= covered.get(q, 0):
                covered[q] = end = _extended(words, start + k, q)
                if end + q - start >= max(least_words, least_repeats * q):
                    runs.append((start, end + q - start, q))
        # A run of a longer period repeats more than 2k of these k-grams; texts without that many are done.
        shortest, repeated = k, np.bincount(row[place], minlength=int(row[-1]) + 1)
        stay = repeated[row] > (least_repeats - 2) * k
        at, row, grams, k = at[stay], row[stay], grams[stay], (least_repeats - 1) * k
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def periodic_runs(docs: DataFrame, least_words: int = 6, least_repeats: int = 4) -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``docs`` (``doc_id, text``).

    Words are parted by ASCII white space and numbered from 0.  ``runs`` holds
    the ``start, length, period`` of each stretch in which the same ``period``
    words repeat at least ``least_repeats`` times over at least ``least_words``
    words, by start and period.  ``collapsed`` is the text without what follows
    the first period of each run, its words joined by single spaces.  A null
    text counts as empty and has no run, repeated rows each give a row, an
    empty table none, and other columns are ignored.  Runs where the texts lie,
    without a shuffle, on some megabytes of text at a time.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text"), _SLICE_BYTES):
                split = pc.ascii_split_whitespace(texts)
                row = pc.list_parent_indices(split).to_numpy()
                coded = split.flatten().dictionary_encode()
                filled = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[coded.indices.to_numpy()]
                code, row = coded.indices.to_numpy()[filled].astype(np.int64), row[filled]
                runs = find_runs(code, row, least_words, least_repeats)
                kept = np.ones(len(code), bool)
                for start, length, period in runs.tolist():
                    kept[start + period : start + length] = False
                begins = np.searchsorted(row, np.arange(len(texts) + 1))
                lists = lambda places, values: pa.ListArray.from_arrays(pa.array(places.astype(np.int32)), values)
                words = coded.dictionary.take(pa.array(code[kept]))
                ends = np.searchsorted(row[kept], np.arange(len(texts) + 1))
                of = row[runs[:, 0]]
                places = [runs[:, 0] - begins[of], runs[:, 1], runs[:, 2]]
                found = pa.StructArray.from_arrays([pa.array(x) for x in places], fields=list(_RUN))
                yield pa.record_batch(
                    [
                        batch.column("doc_id").slice(first, len(texts)),
                        lists(np.searchsorted(of, np.arange(len(texts) + 1)), found),
                        pc.binary_join(lists(ends, words), " "),
                    ],
                    ["doc_id", "runs", "collapsed"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(search, columns)
