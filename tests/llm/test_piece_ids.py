"""Piece ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tributary.llm.piece_ids import decode_documents, decode_pieces, encode_documents, encode_pieces, load_merges

# Made up for the tests: odd spacing, marks, special strings, scripts and repeats.
ODD = [
    "", " ", "  ", "a", " a  b   ", "\n\n x", "<s> a </s><0x41>", "a▁b ▁ c", "é ñ ü 日本語", "😀 😀😀", "a\x00b", "a\x1c \x85c",
    "x" * 3000, "word " * 3000, " " * 300, "banana" * 50, "ababababab", "tinginging thethethe", "https://example.org/a?b=c&d=" + "Qz7" * 40,
]
PARTS = ["a", "b", "th", "e", "in", "g", " ", "  ", "▁", "é", "日", "ing", "er", "t", "\n", "=", "q"]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=70).map("".join), min_size=1, max_size=6), st.booleans(), st.booleans())
def test_ids_equal_the_library(piece_model, texts, begin, end):
    library = SentencePieceProcessor(model_file=piece_model)
    ids, count = encode_pieces(pa.array(texts), piece_model, begin, end)
    assert [x.tolist() for x in np.split(ids, np.cumsum(count)[:-1])] == library.encode(texts, add_bos=begin, add_eos=end)
    assert decode_pieces(ids, count, piece_model).to_pylist() == library.decode([x.tolist() for x in np.split(ids, np.cumsum(count)[:-1])])


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(st.one_of(st.integers(3, 258), st.integers(259, 31999), st.sampled_from([0, 259, 28705])), max_size=9), min_size=1, max_size=6))
def test_any_pieces_decode_as_in_the_library(piece_model, rows):
    flat = np.array([i for row in rows for i in row], np.int64)
    want = SentencePieceProcessor(model_file=piece_model).decode(rows)
    assert decode_pieces(flat, np.array([len(row) for row in rows]), piece_model).to_pylist() == want


def test_documents_with_odd_rows(documents, piece_model):
    library = SentencePieceProcessor(model_file=piece_model)
    rows = [*enumerate(ODD), (97, None), (None, "no id"), (3, "a")]
    found = decode_documents(encode_documents(documents(rows), piece_model), piece_model).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    want = [(i, library.encode(t or "", add_bos=True, add_eos=True)) for i, t in rows]
    assert sorted([(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found], key=key) == sorted(want, key=key)
    assert sorted(r.text for r in found) == sorted(library.decode(ids) for _, ids in want)
    assert encode_documents(documents([]), piece_model).count() == 0


def test_merges_come_from_pairs_of_pieces(piece_model):
    pieces = load_merges(piece_model)
    assert len(pieces.pairs) == len(pieces.made) > pieces.size and (np.diff(pieces.pairs) > 0).all()
