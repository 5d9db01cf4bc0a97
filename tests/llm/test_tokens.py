"""Token ids, counts, packing and token files against the tokenizer libraries themselves."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tributary.llm.packing import pack_documents, pack_lengths
from tributary.llm.token_counts import count_pieces, load_pieces, token_counts
from tributary.llm.token_files import compress, decompress, expansion_lengths, stored_tokens
from tributary.llm.token_ids import encode_texts, load_tokenizer

# Made up for the tests: odd spacing, marks, special strings and scripts.
ODD = [
    "", " ", "  ", "a", "a b", "a  b", "a   b", "\n\n x", " lead", "trail ", "x\n  y", "x \n y", "\t \t", "it's  'll",
    "<|endoftext|> a <s>b</s>", "a▁b ▁ c", "é ñ ü 日本語", "😀 😀😀", "1 22 333 ...", "a\x1c b \x85 \x85c", "x" * 5000, "word " * 3000,
]
TEXT = st.text(st.sampled_from(list(" \n\t.,'ab1é▁  日")), max_size=40)


def ids_of(texts, path):
    return [e.ids for e in load_tokenizer(path)[0].encode_batch(texts, add_special_tokens=False)]


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_ids_and_counts_equal_the_libraries(byte_tokenizer, piece_model, texts):
    ids, count = encode_texts(pa.array(texts), byte_tokenizer)
    assert np.split(ids, np.cumsum(count)[:-1])[0].tolist() == ids_of(texts, byte_tokenizer)[0]
    assert ids.tolist() == [i for row in ids_of(texts, byte_tokenizer) for i in row]
    assert count_pieces(pa.array(texts), piece_model).tolist() == [len(x) for x in load_pieces(piece_model).encode(texts)]


def test_token_counts_of_odd_rows(documents, piece_model):
    rows = [*enumerate(ODD), (97, None), (None, "no id"), (3, "a")]
    found = token_counts(documents(rows), piece_model, limit=100).collect()
    want = sorted((i is None, i or 0, len((t or "").encode()), len(load_pieces(piece_model).encode(t or ""))) for i, t in rows)
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_bytes, r.n_tokens) for r in found) == want
    assert all(r.over_limit == (r.n_tokens > 100) for r in found)
    assert token_counts(documents([]), piece_model).count() == 0


def test_token_files_round_trip(documents, byte_tokenizer, new_folder):
    rows = [(i * 3 % 23, t) for i, t in enumerate(ODD)] + [(99, None)]
    found = {r.doc_id: r for r in stored_tokens(documents(rows), new_folder, byte_tokenizer).collect()}
    start = 0
    for doc_id, text in sorted(rows):
        ids = [*ids_of([text or ""], byte_tokenizer)[0], 0]
        row = found.pop(doc_id)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not found


@given(st.lists(st.integers(0, 4), max_size=300), st.data())
def test_grammar_decodes_from_any_position(ids, data):
    ids = np.array(ids, np.uint32)
    rules, symbols = compress(ids, 5, least=2)
    a = data.draw(st.integers(0, len(ids)))
    b = data.draw(st.integers(a, len(ids)))
    lengths = expansion_lengths(rules, 5)
    assert decompress(rules, lengths, symbols, 5).tolist() == ids.tolist()
    assert decompress(rules, lengths, symbols, 5, a, b).tolist() == ids[a:b].tolist()


def check_packing(rows, capacity):
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for items in bins.values():
        at = 0
        for offset, length in sorted(items):
            assert offset == at
            at += length
        assert at <= capacity
    return len(bins)


def test_packing_places_every_id_once(documents, byte_tokenizer):
    rows = [*enumerate(ODD), (97, None)]
    found = pack_documents(documents(rows), byte_tokenizer, capacity=64).collect()
    check_packing(found, 64)
    for doc_id, text in rows:
        ids = np.array([*ids_of([text or ""], byte_tokenizer)[0], 0], "<u4")
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in found if r.doc_id == doc_id)
        assert [p[0] for p in pieces] == list(range(len(pieces))) and all(p[2] == 64 for p in pieces[1:])
        assert sum(p[2] for p in pieces) == len(ids)
        assert all(zlib.crc32(ids[a : a + n].tobytes()) == crc for _, a, n, crc in pieces)
    assert pack_documents(documents([]), byte_tokenizer).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_planned_bins_are_full_and_few(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 257, 5000)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
    plan = pack_lengths(counts, 256)
    used = np.zeros(plan[:, 3].max() + plan[:, 2].max() + 1, int)
    for length, _, n, first, offset in plan.tolist():
        assert (used[first : first + n] <= 256 - length).all() and offset + length <= 256
        used[first : first + n] += length
    assert used.max() <= 256 and used.sum() == lengths.sum()
    assert np.count_nonzero(used) <= 1.03 * -(-lengths.sum() // 256)
