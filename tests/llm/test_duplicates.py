"""De-duplication and containment against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from tributary.llm.decontamination import contained_items, item_sets, lookup_keys
from tributary.llm.exact_dedup import exact_duplicates
from tributary.llm.line_dedup import alike, first_connected, line_groups, shingle_hashes, without_repeated_lines
from tributary.llm.near_dedup import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


@pytest.fixture(scope="module")
def copies():
    """Texts with copies, edited copies and odd rows; a third of all rows descend from one text."""
    rng, rows = random.Random(5), []
    for group in range(20):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([3, 40, 120]))]
        for _ in range(60 if group == 7 else 4):
            edited = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                edited[rng.randrange(len(edited))] = f"e{rng.randrange(10**6)}"
            rows.append(" ".join(edited))
    rows += [None, "", " \n", None, "One", "ONE", "one  two", "One Two", "x " * 20000]
    return [(i * 7 % 1009, text) for i, text in enumerate(rows)]


def test_exact_duplicates(documents, copies):
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in copies}
    found = exact_duplicates(documents(copies), bucket_rows=10).collect()
    assert len(found) == len(copies)
    for r in found:
        same = [i for i, t in norm.items() if t == norm[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
    assert exact_duplicates(documents([])).count() == 0


def test_near_duplicates(documents, copies):
    sets = {i: shingles(t) for i, t in copies}
    close = lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    want = smallest_reachable(list(sets), close)
    found = near_duplicates(documents([*copies, (None, copies[0][1])])).collect()
    assert len(found) == len(copies) + 1
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)
    assert near_duplicates(documents([])).count() == 0


def test_near_duplicates_in_several_blocks(documents, copies, monkeypatch):
    monkeypatch.setattr("tributary.llm.near_dedup.BLOCK", 8)
    sets = {i: shingles(t) for i, t in copies}
    close = lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    found = near_duplicates(documents(copies)).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(list(sets), close)


def test_line_groups(documents):
    base = "the quick brown fox jumps over the lazy dog and then it runs away from all of the angry farmers near town"
    other = base.replace("town", "city")
    rows = [(1, f"{base}\nshort\n\n{base.upper()} "), (2, f"a line that nobody else has got here\n{other}"), (3, None), (4, ""), (5, base), (None, base)]
    found = {(r.doc_id, r.line_no): (r.keep_doc_id, r.keep_line_no, r.group_size, r.kept) for r in line_groups(documents(rows)).collect()}
    assert found == {
        (1, 0): (1, 0, 4, True),
        (1, 3): (1, 0, 4, False),
        (2, 0): (2, 0, 1, True),
        (2, 1): (1, 0, 4, False),
        (5, 0): (1, 0, 4, False),
    }
    left = without_repeated_lines(documents(rows))
    assert left.columns == documents(rows).columns
    assert {(r.doc_id, r.text) for r in left.collect()} == {
        (1, f"{base}\nshort\n"), (2, "a line that nobody else has got here"), (3, None), (4, ""), (None, base),
    }
    assert line_groups(documents([])).count() == 0


def line_roots(lines):
    """For each line, the first that it is connected with by sets of 12 characters that are 80 percent alike."""
    sets = [{line[i : i + 12] for i in range(max(1, len(line) - 11))} for line in lines]
    return smallest_reachable(range(len(lines)), lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))


LINES_FOR_SETS = ["short", "short", "é𝄞" * 9, "é𝄞" * 40, "abcdefghijklm" * 8, "abcdefghijklm" * 8 + "n", "abcdefghijkl", ""]


def test_many_lines_are_compared_at_a_time_as_sets():
    lines = LINES_FOR_SETS + ["the same words again and again, but for the end " * 3 + end for end in ("", "x", "one more end of some length")]
    sets = [{line[i : i + 12] for i in range(max(1, len(line) - 11))} for line in lines]
    hashes, count = shingle_hashes(pa.array(lines))
    assert count.tolist() == [max(1, len(line) - 11) for line in lines]
    assert len(set(hashes.tolist())) == len(set().union(*sets))
    pairs = [(i, j) for i in range(len(lines)) for j in range(len(lines))]
    found = alike(pa.array([lines[i] for i, _ in pairs]), pa.array([lines[j] for _, j in pairs]), 80)
    assert found.tolist() == [100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) for i, j in pairs]
    assert dict(enumerate(first_connected(pa.array(lines), 80).tolist())) == line_roots(lines)


@pytest.mark.parametrize("block", [256, 16])
def test_line_with_many_edited_copies(documents, monkeypatch, block):
    monkeypatch.setattr("tributary.llm.line_dedup.BLOCK", block)
    rng = random.Random(11)
    words = [f"word{rng.randrange(1000)}" for _ in range(24)]
    lines = []
    for _ in range(120):
        edited = list(words)
        for _ in range(2):
            edited[rng.randrange(24)] = f"new{rng.randrange(10**6)}"
        lines.append(" ".join(edited))
    lines.insert(60, " ".join(words))
    found = line_groups(documents(list(enumerate(lines)))).collect()
    assert {r.doc_id: r.keep_doc_id for r in found} == line_roots(lines)


def test_lines_with_long_words_are_compared_to_their_end(documents):
    # Made-up addresses, table rows and text without spaces that begin alike.
    chinese = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(150))
    lines = [
        "https://www.example.org/gardening/roses-in-winter",
        "https://www.example.org/astronomy/rings-of-saturn",
        "2024-01-01\t17\tapples\tnorthern warehouse",
        "2024-01-01\t93\tcopper wire\tsouthern harbour",
        chinese[:80],
        chinese[:20] + chinese[80:140],
        chinese[:79],
        chinese[1:80],
    ]
    found = line_groups(documents(list(enumerate(lines)))).collect()
    assert {r.doc_id: r.keep_doc_id for r in found} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 4, 7: 4} == line_roots(lines)


def test_contained_items(spark, documents):
    rng = random.Random(3)
    text = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([3, 5, 20, 60, 400])] + [(5, None), (6, ""), (None, "no id here at all")]
    cut = lambda t, share: " ".join(t.split(" ")[: int(len(t.split(" ")) * share)])
    docs = [(i, f"{text(300)} {t} {text(3000)}".upper()) for i, t in items if i is not None and t]
    docs += [(10 + i, f"{text(50)} {cut(t, 0.85)} {text(50)}") for i, t in items if t and i is not None and len(t) > 60]
    docs += [(20 + i, f"{text(50)} {cut(t, 0.5)}") for i, t in items if t and i is not None and len(t) > 60]
    docs += [(30, None), (31, ""), (32, items[0][1]), (None, items[3][1])]
    found = contained_items(documents(docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    want = set()
    for d, t in docs:
        for i, item in items:
            both = len(shingles(t) & shingles(item))
            if d is not None and i is not None and both and 100 * both >= 75 * len(shingles(item)):
                want.add((d, i, both, len(shingles(item))))
    assert {(r.doc_id, r.item_id, r.shared, r.item_shingles) for r in found} == want and len(found) == len(want)
    assert contained_items(documents([]), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_a_sentence_that_all_items_share_is_no_lookup_key(spark, documents):
    # Test questions and documents made up for the test.
    start = "answer the following question with one letter and give no reason"
    own = lambda name, i: " ".join(f"{name}{i}x{j}" for j in range(12))
    items = spark.createDataFrame([(i, f"{start} {own('q', i)}") for i in range(40)], "item_id long, text string")
    shared = item_sets(spark.createDataFrame([(0, start)], "item_id long, text string"))
    keys = lookup_keys(item_sets(items), 75)
    assert keys.join(shared, "shingle").isEmpty()
    assert {r["count"] for r in keys.groupBy("item_id").count().collect()} == {19 // 4 + 1}
    docs = documents([(i, f"{start} {own('d', i)}") for i in range(40)] + [(40, f"so {start} {own('q', 7)}")])
    assert [(r.doc_id, r.item_id, r.containment) for r in contained_items(docs, items).collect()] == [(40, 7, 1.0)]


def test_short_items_are_found_within_long_texts(spark, documents):
    items = [(1, "Blue whale song"), (2, "whale"), (3, "one two three four"), (4, "")]
    docs = documents([(1, "the blue  WHALE song of the year"), (2, "blue song whale"), (3, "whale"), (4, "x one two three four"), (5, "two three four")])
    found = lambda **more: {(r.doc_id, r.item_id) for r in contained_items(docs, spark.createDataFrame(items, "item_id long, text string"), **more).collect()}
    assert found(short_items=True) == {(1, 1), (1, 2), (2, 2), (3, 2), (4, 3)}
    assert found() == {(3, 2)}
