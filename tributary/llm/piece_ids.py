"""Sentencepiece ids of whole texts by vectorised merge rounds, and texts from ids."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tributary.llm.token_ids import gather, text_slices

_SPACE = 0x2581  # the character that stands for a space in pieces
_NONE = np.iinfo(np.int64).max
_SLICE_BYTES = 2 << 20
_LONG_WORD = 40


@dataclass
class Pieces:
    """The merges of a vocabulary as sorted tables. A character that is no piece has the id ``size`` + its code point."""

    size: int
    first_ids: np.ndarray  # id of each code point
    byte_ids: np.ndarray
    neighbours: np.ndarray  # keys of all pairs of characters that stand side by side in a piece
    pairs: np.ndarray  # keys of all pairs of symbols that make a piece
    made: np.ndarray  # the piece a pair makes
    rank: np.ndarray  # order in which pieces are made, one for each id, and the largest number at the end
    hasty: np.ndarray  # pieces that can be part of a piece that is made no later than they are
    inner_spaces: bool  # a piece holds a space after another character
    flat: np.ndarray  # UTF-8 of all pieces, one after the other
    starts: np.ndarray
    lengths: np.ndarray
    space_first: np.ndarray
    begin: int
    end: int

    def key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.size + 0x110000) + right


def _found(keys: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place of each key among sorted keys, is it there?)"""
    at = np.minimum(np.searchsorted(among, keys), len(among) - 1)
    return at, among[at] == keys


@lru_cache(maxsize=2)
def load_merges(path: str) -> Pieces:
    """Tables of a BPE model with byte pieces that keeps all white space and puts one space before each text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    probe = " a  ﬁ b "
    if model.normalize(probe) != "▁" + probe.replace(" ", "▁") or model.piece_to_id("<0x00>") == model.unk_id():
        raise ValueError(f"{path} changes texts before it encodes them, or has no byte pieces")
    size = model.get_piece_size()
    kinds = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in range(size)]
    ids = {model.id_to_piece(i): i for i in range(size) if not kinds[i]}
    scores = np.array([model.get_score(i) for i in range(size)])
    rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
    first_ids = size + np.arange(0x110000, dtype=np.int64)
    for piece, i in ids.items():
        if len(piece) == 1:
            first_ids[ord(piece)] = i
    made, hasty = {}, np.zeros(size, bool)
    side_by_side = set()
    for piece, i in ids.items():
        side_by_side.update(zip(piece, piece[1:], strict=False))
        for cut in range(1, len(piece)):
            halves = [int(first_ids[ord(x)]) if len(x) == 1 else ids.get(x) for x in (piece[:cut], piece[cut:])]
            if None not in halves:
                made[halves[0] * (size + 0x110000) + halves[1]] = i
                for half in halves:
                    if half < size and rank[i] <= rank[half]:
                        hasty[half] = True
    pairs = np.array(sorted(made), np.int64)
    surface = {model.unk_id(): " ⁇ ".encode()} | {i: piece.replace("▁", " ").encode() for piece, i in ids.items()}
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
    surface |= {int(i): bytes([b]) for b, i in enumerate(byte_ids)}
    spelled = [surface.get(i, b"") for i in range(size)]
    lengths = np.array([len(x) for x in spelled], np.int64)
    return Pieces(
        size, first_ids, byte_ids,
        np.array(sorted(ord(a) * 0x110000 + ord(b) for a, b in side_by_side), np.int64),
        pairs, np.array([made[k] for k in pairs.tolist()], np.int64), np.append(rank, _NONE), hasty,
        any("▁" in piece.lstrip("▁") for piece in ids),
        np.frombuffer(b"".join(spelled), np.uint8), np.cumsum(lengths) - lengths, lengths,
        np.array([not kind and x.startswith(b" ") for kind, x in zip(kinds, spelled, strict=True)]),
        model.bos_id(), model.eos_id(),
    )


def _made_with_next(symbols: np.ndarray, unit: np.ndarray, at: np.ndarray, pieces: Pieces) -> np.ndarray:
    """The piece that each symbol at ``at`` makes with the one after it, -1 for none."""
    last = at == len(symbols) - 1
    after = np.where(last, at, at + 1)
    place, known = _found(pieces.key(symbols[at], symbols[after]), pieces.pairs)
    return np.where(known & ~last & (unit[at] == unit[after]), pieces.made[place], -1)


def merge_symbols(symbols: np.ndarray, unit: np.ndarray, pieces: Pieces) -> np.ndarray:
    """The symbols after all merges, in place: where a symbol went into the one before it, -1 is left.

    ``unit`` numbers the part of the text each symbol belongs to; only symbols
    of one unit merge.  In each round every unit merges the pair that makes its
    piece of lowest rank, wherever it occurs, from left to right.  Where the new
    piece could at once be part of another, only the first place is merged, as
    the other merge may come before the second place.  Units without a pair
    leave the arrays.
    """
    out = np.full(len(symbols), -1, np.int64)
    at = np.arange(len(symbols))
    made = _made_with_next(symbols, unit, at, pieces)
    while len(symbols):
        rank = pieces.rank[made]  # the last entry, of -1, stands for "no piece"
        first = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
        size = np.diff(first, append=len(unit))
        lowest = np.minimum.reduceat(rank, first)
        going = np.repeat(lowest < _NONE, size)
        hit = going & (rank == np.repeat(lowest, size))
        out[at[~going]] = symbols[~going]

        hits = np.flatnonzero(hit)
        # Of pairs that share a symbol, every second one is merged, from the left.
        run = np.cumsum(np.append(True, np.diff(hits) > 1)[: len(hits)])
        hits = hits[(np.arange(len(hits)) - np.searchsorted(run, run)) % 2 == 0]
        single = np.isin(unit[hits], unit[hits[pieces.hasty[made[hits]]]])
        later = np.append(False, unit[hits[1:]] == unit[hits[:-1]])[: len(hits)]
        hits = hits[~(later & single)]

        symbols[hits] = made[hits]
        going[hits + 1] = False
        moved = np.cumsum(going) - 1
        symbols, unit, at, made = symbols[going], unit[going], at[going], made[going]
        for changed in (moved[hits], np.maximum(moved[hits] - 1, 0)):
            made[changed] = _made_with_next(symbols, unit, changed, pieces)
    return out


def _ids_of_words(words: pa.Array, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all words, number of ids of each)"""
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
    points = np.where(points == 32, _SPACE, points)
    size = pc.utf8_length(words).to_numpy().astype(np.int64)
    word = np.repeat(np.arange(len(size)), size)
    # No merge crosses two characters that never stand side by side in a piece, so long words fall into shorter units.
    cut = np.append(False, word[1:] != word[:-1])[: len(word)]
    long = np.flatnonzero(~cut & (size > _LONG_WORD)[word])
    long = long[long > 0]
    cut[long] |= ~_found(points[long - 1] * 0x110000 + points[long], pieces.neighbours)[1]
    merged = merge_symbols(pieces.first_ids[points], np.cumsum(cut), pieces)
    kept = merged >= 0
    merged, word = merged[kept], word[kept]
    # A character that no piece holds becomes the pieces of its bytes.
    known = np.arange(pieces.size)
    rare, code = np.unique(merged[merged >= pieces.size], return_inverse=True)
    spelled = [chr(c - pieces.size).encode() for c in rare.tolist()]
    length = np.array([len(x) for x in spelled], np.int64)
    pool = np.concatenate([known, pieces.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]])
    starts, lengths = merged.copy(), np.ones(len(merged), np.int64)
    starts[merged >= pieces.size], lengths[merged >= pieces.size] = (pieces.size + np.cumsum(length) - length)[code], length[code]
    return gather(pool, starts, lengths), np.bincount(word, lengths, len(size)).astype(np.int64)


def encode_pieces(texts: pa.Array, model_path: str, begin: bool = True, end: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all texts, number of ids of each text) as the model gives them for the whole texts (no nulls).

    Texts are cut before each run of spaces, which no piece crosses, and each
    distinct word is encoded once.  ``begin`` and ``end`` add the model's marks.
    """
    pieces = load_merges(model_path)
    texts = pc.replace_substring(texts, "▁", " ")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    size = pc.binary_length(texts).to_numpy().astype(np.int64)
    raw = "".join(texts.to_pylist()).encode()
    starts = np.cumsum(size) - size
    cut = np.zeros(len(raw), bool)
    if not pieces.inner_spaces:
        space = np.frombuffer(raw, np.uint8) == 32
        cut = space & ~np.append(False, space[:-1])[: len(space)]
    cut[starts[size > 0]] = True
    first = np.flatnonzero(cut)
    offsets = np.append(first, len(raw)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(raw)).dictionary_encode()
    flat, count = _ids_of_words(words.dictionary, pieces)
    code = words.indices.to_numpy()
    ids = gather(flat, (np.cumsum(count) - count)[code], count[code])
    row = np.searchsorted(starts, first, "right") - 1  # the last of the texts that start there: those before it are empty
    inner = np.bincount(row, count[code], len(texts)).astype(np.int64)

    total = inner + begin + end
    out = np.zeros(total.sum(), np.uint32)
    ends = np.cumsum(total)
    free = np.ones(len(out), bool)
    for wanted, places, mark in ((begin, ends - total, pieces.begin), (end, ends - 1, pieces.end)):
        if wanted:
            out[places], free[places] = mark, False
    out[free] = ids
    return out, total


def _one_by_one(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


def decode_pieces(ids: np.ndarray, count: np.ndarray, model_path: str) -> pa.Array:
    """The texts of ``count`` ids each: marks vanish, and so does the space that encoding put first.

    Byte pieces that are not valid UTF-8 become one U+FFFD each.
    """
    import codecs

    pieces = load_merges(model_path)
    ids = ids.astype(np.int64)
    row = np.repeat(np.arange(len(count)), count)
    starts, lengths = pieces.starts[ids], pieces.lengths[ids].copy()
    spoken = np.flatnonzero(lengths)
    first = spoken[np.append(True, row[spoken][1:] != row[spoken][:-1])[: len(spoken)]]
    first = first[pieces.space_first[ids[first]]]
    starts[first] += 1
    lengths[first] -= 1
    raw = gather(pieces.flat, starts, lengths).tobytes()
    offsets = np.append(0, np.cumsum(np.bincount(row, lengths, len(count)))).astype(np.int32)
    texts = pa.StringArray.from_buffers(len(count), pa.py_buffer(offsets), pa.py_buffer(raw))
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        codecs.register_error("one_by_one", _one_by_one)
        texts = pa.array([raw[a:b].decode(errors="one_by_one") for a, b in zip(offsets, offsets[1:], strict=False)], pa.string())
    return texts


def encode_documents(docs: DataFrame, model_path: str, begin: bool = True, end: bool = True) -> DataFrame:
    """``doc_id, ids`` for each row of ``docs`` (``doc_id, text``): its piece ids as little-endian unsigned 32-bit numbers.

    They are exactly those of the sentencepiece model at ``model_path``, with
    its begin and end marks if wanted.  A null text counts as empty, repeated
    rows each give a row, an empty table none, and other columns are ignored.
    Runs where the texts lie, on some megabytes of text at a time.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text"), _SLICE_BYTES):
                ids, count = encode_pieces(texts, model_path, begin, end)
                offsets = np.append(0, np.cumsum(4 * count)).astype(np.int32)
                column = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
                yield pa.record_batch([batch.column("doc_id").slice(first, len(texts)), column], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def decode_documents(coded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids, text`` for each row of ``coded``, as :func:`encode_documents` returns them; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.fill_null(batch.column("ids"), b"")
            for first in range(0, len(ids), 1000):
                part = ids.slice(first, 1000)
                count = pc.binary_length(part).to_numpy().astype(np.int64) // 4
                texts = decode_pieces(np.frombuffer(b"".join(part.to_pylist()), "<u4"), count, model_path)
                yield pa.record_batch([batch.column("doc_id").slice(first, 1000), part, texts], ["doc_id", "ids", "text"])

    kind = coded.schema["doc_id"].dataType.simpleString()
    return coded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids binary, text string")
