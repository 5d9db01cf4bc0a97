"""Word-shingle sets and minhashes of many texts at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplying by it permutes the 64-bit numbers


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(29))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hashes of all words, where each text's words begin and the last ones end).

    A-Z are lower-cased and ASCII white space parts the words; ``texts`` has no nulls.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct), np.uint64, len(distinct))
    filled = np.fromiter(map(bool, distinct), bool, len(distinct))
    code = coded.indices.to_numpy()
    keep = filled[code]
    offsets = words.offsets.to_numpy()
    return hashes[code[keep]], np.append(0, np.cumsum(keep))[offsets - offsets[0]]


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``size`` words.

    A text with fewer words has its whole sequence as its one shingle, a text
    without words none.
    """
    words, ends = word_hashes(texts)
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * _STEP + words[k : k + len(rolled)]
    rolled = _mixed(rolled)
    sets = []
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        if b - a >= size:
            sets.append(np.unique(rolled[a : b - size + 1]))
        else:
            short = np.full(min(1, b - a), b - a, np.uint64)
            for word in words[a:b]:
                short = short * _STEP + word
            sets.append(_mixed(short))
    return sets


def minhashes(sets: list[np.ndarray], n: int) -> np.ndarray:
    """``n`` minhashes of each set, a row per set; those of an empty set are all the largest number."""
    out = np.full((len(sets), n), np.iinfo(np.uint64).max, np.uint64)
    count = np.array([len(s) for s in sets], np.int64)
    rows = np.flatnonzero(count)
    if len(rows):
        flat, starts = np.concatenate(sets), (np.cumsum(count) - count)[rows]
        for j in range(n):
            factor = np.uint64((0x9E3779B97F4A7C15 * (2 * j + 3)) & (2**64 - 1) | 1)
            salt = np.uint64(0xD1B54A32D192ED03 * (j + 1) & (2**64 - 1))
            mixed = (flat ^ salt) * factor
            out[rows, j] = np.minimum.reduceat(mixed ^ (mixed >> np.uint64(31)), starts)
    return out
