"""Text quality by a generalised additive model with pairwise interactions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.token_ids import text_slices

FEATURES = [
    "log_bytes", "word_length", "capitals", "digits", "marks", "punctuation", "beyond_ascii",
    "repeated_neighbours", "distinct_words", "marked_word_ends", "lone_marks", "line_length",
]
_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "marks": b"!#$%&*+/<=>@\\^_`{|}~",
    "punctuation": b".,;:?'\"()-",
    "beyond_ascii": bytes(range(128, 256)),
}


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the parts of ``values`` that end at ``ends``; the first begins at 0."""
    total = np.append(0, np.cumsum(values, dtype=np.int64))[ends]
    return np.diff(total, prepend=0)


def text_features(texts: pa.Array) -> np.ndarray:
    """The ``FEATURES`` of each text (no nulls), a row per text; shares and means of nothing are 0."""
    size = pc.binary_length(texts).to_numpy().astype(np.int64)
    ends = np.cumsum(size)
    raw = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    code, count = coded.indices.to_numpy().astype(np.int64), pc.list_value_length(words).to_numpy().astype(np.int64)
    word_ends, row = np.cumsum(count), np.repeat(np.arange(len(texts)), count)
    marks = _CLASSES["marks"].decode()
    marked = pc.match_substring_regex(coded.dictionary, r"[!#$%&*+/<=>@\\^_`{|}~]{2,}$").to_numpy(zero_copy_only=False)
    lone = np.array([bool(w) and not w.strip(marks) for w in coded.dictionary.to_pylist()], bool)
    same = np.append(False, (code[1:] == code[:-1]) & (row[1:] == row[:-1]))[: len(code)]
    distinct = np.bincount(np.unique(row * (len(lone) + 1) + code) // (len(lone) + 1), minlength=len(texts))
    per_byte, per_word = np.maximum(size, 1), np.maximum(count, 1)
    found = {name: _sums(np.isin(np.arange(256), list(members))[raw], ends) / per_byte for name, members in _CLASSES.items()}
    found |= {
        "log_bytes": np.log1p(size),
        "word_length": size / per_word,
        "repeated_neighbours": _sums(same, word_ends) / per_word,
        "distinct_words": distinct / per_word,
        "marked_word_ends": _sums(marked[code], word_ends) / per_word,
        "lone_marks": _sums(lone[code], word_ends) / per_word,
        "line_length": np.log1p(size / (1 + _sums(raw == 10, ends))),
    }
    return np.stack([found[name] for name in FEATURES], 1)


@dataclass
class AdditiveModel:
    """Lookup tables: one per feature over its bins, one per chosen pair of features over both bins."""

    intercept: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, x[:, j], "right") for j, cuts in enumerate(self.cuts)], 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        b = self.bins(x)
        total = self.intercept + sum(table[b[:, j]] for j, table in enumerate(self.tables))
        total = total + sum(table[b[:, i], b[:, j]] for (i, j), table in self.pairs.items())
        return 1 / (1 + np.exp(-total))


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, splits: int = 2) -> np.ndarray:
    """Values per bin of a tree with ``splits`` splits on the gradient and curvature sums of ordered bins."""
    edges = [0, len(g)]
    for _ in range(splits):
        best = (0.0, None)
        for a, b in zip(edges, edges[1:], strict=False):
            if b - a > 1:
                gl, hl = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
                gs, hs = g[a:b].sum(), h[a:b].sum()
                gain = gl * _leaf(gl, hl) + (gs - gl) * _leaf(gs - gl, hs - hl) - gs * _leaf(gs, hs)
                k = int(gain.argmax())
                best = max(best, (float(gain[k]), a + k + 1), key=lambda x: x[0])
        if best[1] is None:
            break
        edges = sorted([*edges, best[1]])
    return np.concatenate([np.full(b - a, _leaf(g[a:b].sum(), h[a:b].sum())) for a, b in zip(edges, edges[1:], strict=False)])


def _cross(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts both features once, on two-dimensional sums."""
    gc, hc = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    quarters = lambda c: (c, c[:, -1:] - c, c[-1:, :] - c, c[-1, -1] - c[:, -1:] - c[-1:, :] + c)
    parts = [(a, b, _leaf(a, b)) for a, b in zip(quarters(gc), quarters(hc), strict=True)]
    gain = sum(a * value for a, _, value in parts)
    i, j = np.unravel_index(int(gain.argmax()), gain.shape)
    out = np.empty_like(g)
    low_row, low_column = np.arange(g.shape[0])[:, None] <= i, np.arange(g.shape[1])[None, :] <= j
    for (_, _, value), inside in zip(parts, (low_row & low_column, low_row & ~low_column, ~low_row & low_column, ~low_row & ~low_column), strict=True):
        out[inside] = value[i, j]
    return float(gain[i, j]), out


def fit_additive_model(x: np.ndarray, y: np.ndarray, rounds: int = 200, rate: float = 0.2, bins: int = 32, most_pairs: int = 8) -> AdditiveModel:
    """Boost shallow trees feature by feature in turn, then on the pairs that explain most of what is left."""
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(y) else np.zeros(0) for column in x.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), cuts, [np.zeros(len(c) + 1) for c in cuts], {})
    if not len(y):
        return model
    b, total = model.bins(x), np.full(len(y), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            g, h = (np.bincount(b[:, j], s, len(table)) for s in slopes())
            step = rate * _tree(g, h)
            table += step
            total += step[b[:, j]]

    def grid(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        return _cross(*(np.bincount(b[:, i] * shape[1] + b[:, j], s, shape[0] * shape[1]).reshape(shape) for s in slopes()))

    chosen = sorted(combinations(range(x.shape[1]), 2), key=lambda pair: -grid(*pair)[0])[:most_pairs]
    model.pairs = {(i, j): np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in chosen}
    for _ in range(rounds // 4):
        for (i, j), table in model.pairs.items():
            step = rate * grid(i, j)[1]
            table += step
            total += step[b[:, i], b[:, j]]
    return model


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def learn_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> AdditiveModel:
    """Fit the model to ``labels`` (``doc_id, quality``) of documents that are not held out.

    At most ``most_rows`` labelled documents are used, picked by a hash of their
    id; rows without a label or an id are not.  Without any the model gives 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    picked = known.select("doc_id", "quality").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    rows = _with_features(docs.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "quality"), "quality").toPandas()
    rows = rows.sort_values(["doc_id"], kind="stable")
    x = np.stack(rows["features"].to_list()) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit_additive_model(x, rows["quality"].to_numpy(float))


def _with_features(docs: DataFrame, *kept: str) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text"), 2 << 20):
                x = text_features(texts)
                flat = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())
                columns = [batch.column(c).slice(first, len(texts)) for c in ("doc_id", *kept)]
                yield pa.record_batch([*columns, flat], ["doc_id", *kept, "features"])

    schema = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in ("doc_id", *kept))
    return docs.mapInArrow(measure, f"{schema}, features array<double>")


def quality_scores(docs: DataFrame, model: AdditiveModel, accept: float = 0.7) -> DataFrame:
    """``doc_id, score, predicted`` for each row of ``docs`` (``doc_id, text``), from the whole text.

    The score lies between 0 and 1 (higher: better); ``predicted`` is 1 if it is
    ``accept`` or more, else 0.  A null text counts as empty, and an empty one
    is scored like any other; repeated rows each get a score; an empty table
    gives an empty result; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text"), 2 << 20):
                ids = batch.column("doc_id").slice(first, len(texts))
                yield pa.record_batch([ids, pa.array(model.score(text_features(texts)))], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= accept).cast("int"))


def good_documents(docs: DataFrame, model: AdditiveModel, accept: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text has a score of ``accept`` or more, with all their columns."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text"), 2 << 20):
                yield batch.slice(first, len(texts)).filter(pa.array(model.score(text_features(texts)) >= accept))

    return docs.mapInArrow(choose, docs.schema)
