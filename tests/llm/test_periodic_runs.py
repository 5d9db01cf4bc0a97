"""Periodic runs against a brute-force search of all periods."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tributary.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words, least_words=6, least_repeats=4):
    found = []
    for q in range(1, len(words) // least_repeats + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            shorter = any(all(words[j] == words[j + p] for j in range(start, start + length - p)) for p in range(1, q))
            if length >= max(least_words, least_repeats * q) and not shorter:
                found.append((start, length, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


TEXT = st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=20), st.integers(1, 8)), max_size=5).map(
    lambda parts: [w for words, n in parts for w in words * n]
)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT, min_size=1, max_size=4), st.sampled_from([1, 6, 9]), st.sampled_from([3, 4, 5]))
def test_runs_equal_brute_force(texts, least_words, least_repeats):
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    found = find_runs(np.array([w for t in texts for w in t], np.int64), row, least_words, least_repeats)
    want, before = [], 0
    for text in texts:
        want += [(start + before, length, q) for start, length, q in plain_runs(text, least_words, least_repeats)]
        before += len(text)
    assert [tuple(r) for r in found.tolist()] == want


def test_documents_with_odd_rows(documents):
    # Made up for the test: loops as a model or a broken page would give them.
    texts = ["", None, " \n ", "no loop here", " go " * 3000, "x\ta b c a b c a b c a b c a\n\x0by", "é é é é é é z " * 4, "a b " * 5 + "b " * 7]
    found = {r.doc_id: r for r in periodic_runs(documents([*enumerate(texts), (4, "go " * 9), (None, "a")])).collect() if r.doc_id != 4}
    for doc_id, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        if doc_id != 4:
            assert [tuple(r) for r in found[doc_id].runs] == runs
            assert found[doc_id].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert found[None].runs == []
    assert periodic_runs(documents([])).count() == 0


def test_long_periods_are_found():
    words = np.random.default_rng(5).integers(0, 10**6, 700)
    assert find_runs(np.tile(words, 5)[:-3], np.zeros(3497, int)).tolist() == [[0, 3497, 700]]
