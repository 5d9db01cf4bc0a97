"""Languages of the words of code-switched text by a linear-chain conditional random field."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.quality import held_out
from tributary.llm.token_ids import text_slices

WIDTH = 32  # most bytes of a word, with its marks of begin and end; longer ones are cut
GRAMS = 4
CHAIN = 64  # words in a chain
BUCKETS = 1 << 17


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in lower case, and how many each text has.

    A word too long for ``WIDTH``, as a sentence is in scripts without spaces,
    is cut between characters into several words.
    """
    lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words, count = lists.flatten(), pc.list_value_length(lists).to_numpy().astype(np.int64)
    too_long = pc.binary_length(words).to_numpy() > WIDTH - 2
    if too_long.any():
        whole = re.compile(rb"(?s).{1,%d}(?![\x80-\xBF])" % (WIDTH - 2))
        cut = [whole.findall(w.encode()) for w in words.filter(pa.array(too_long)).to_pylist()]
        parts = np.ones(len(words), np.int64)
        parts[too_long] = [len(c) for c in cut]
        at = np.repeat(np.arange(len(words)), parts)
        at[too_long[at]] = len(words) + np.arange(parts[too_long].sum())
        count = np.bincount(np.repeat(np.arange(len(count)), count), parts, len(count)).astype(np.int64)
        words = pa.concat_arrays([words, pa.array([x.decode() for c in cut for x in c], words.type)]).take(pa.array(at))
    return words.dictionary_encode(), count


def word_features(words: pa.Array) -> np.ndarray:
    """Hashed features of each word, a row per word: its affixes and n-grams of 1 to 4 bytes, and the word itself.

    Words come from ``split_words`` and stand between marks, so an n-gram with
    a mark is an affix.  0: none.
    """
    rows = [b"\x01" + w + b"\x02" for w in words.cast(pa.binary()).to_pylist()]
    raw = np.array(rows, f"S{WIDTH}").view(np.uint8).reshape(len(rows), WIDTH).astype(np.uint32)
    out, rolled = [], np.zeros_like(raw)
    for n in range(GRAMS):
        rolled = rolled[:, : WIDTH - n] * np.uint32(0x01000193) + raw[:, n:]
        gram = (rolled ^ rolled >> np.uint32(15)) * np.uint32(0x2C1B3C6D + 2 * n) >> np.uint32(15)
        out.append(np.where(raw[:, n:] > 0, gram % np.uint32(BUCKETS - 1) + 1, 0))
    whole = np.zeros(len(rows), np.uint32)
    for column in raw.T:
        whole = whole * np.uint32(0x85EBCA6B) + column
    out.append(((whole ^ whole >> np.uint32(13)) % np.uint32(BUCKETS - 1) + 1)[:, None])
    return np.concatenate(out, 1)


@dataclass
class LanguageChain:
    """Weights of features and transitions for each language, in the order of ``languages``."""

    languages: list[str]
    weights: np.ndarray  # BUCKETS x languages
    moves: np.ndarray  # languages x languages, log scale

    def emissions(self, features: np.ndarray) -> np.ndarray:
        out = np.zeros((len(features), len(self.languages)), np.float32)
        for column in features.T:
            out += self.weights[column]
        return out

    def posteriors(self, emissions: np.ndarray) -> np.ndarray:
        """Probability of each language for each word of many chains (chains x words x languages), by forward-backward."""
        local = np.exp(emissions - emissions.max(2, keepdims=True))
        moves = np.exp(self.moves - self.moves.max())
        forward, back = np.empty_like(local), np.ones_like(local)
        for t in range(local.shape[1]):
            forward[:, t] = local[:, t] * (forward[:, t - 1] @ moves if t else 1)
            forward[:, t] /= forward[:, t].sum(1, keepdims=True)
        for t in range(local.shape[1] - 2, -1, -1):
            back[:, t] = (back[:, t + 1] * local[:, t + 1]) @ moves.T
            back[:, t] /= back[:, t].sum(1, keepdims=True)
        both = forward * back
        return both / both.sum(2, keepdims=True)


def fit_chain(texts: list[str], langs: list[str], steps: int = 80, chains: int = 200, rate: float = 0.1, seed: int = 7) -> LanguageChain:
    """Maximise the likelihood of word labels in code-switched chains made of runs of the given texts."""
    languages = sorted(set(langs))
    coded, count = split_words(pa.array(texts, pa.string()))
    model = LanguageChain(languages, np.zeros((BUCKETS, len(languages)), np.float32), np.zeros((len(languages),) * 2, np.float32))
    if not len(coded):
        return model
    label = np.repeat([languages.index(x) for x in langs], count)
    code, rng, scale = coded.indices.to_numpy(), np.random.default_rng(seed), np.full_like(model.weights, 1e-2)
    for _ in range(steps):
        # Runs of text that go on at another place with a chance of 1 in 16 words.
        jump = rng.random((chains, CHAIN)) < 1 / 16
        jump[:, 0] = True
        start = np.where(jump, rng.integers(0, len(code), jump.shape), 0)
        place = np.arange(CHAIN)[None, :].repeat(chains, 0)
        last = np.maximum.accumulate(np.where(jump, place, 0), 1)
        at = (np.take_along_axis(start, last, 1) + place - last) % len(code)
        truth, seen = np.eye(len(languages), dtype=np.float32)[label[at]], word_features(coded.dictionary.take(pa.array(code[at].ravel())))
        local = model.emissions(seen).reshape(chains, CHAIN, -1)
        wrong = (truth - model.posteriors(local)).reshape(-1, len(languages)) / chains
        step = np.stack([np.bincount(seen.ravel(), np.repeat(w, seen.shape[1]), BUCKETS) for w in wrong.T], 1).astype(np.float32)
        step[0] = 0
        scale += step * step
        model.weights += rate * step / np.sqrt(scale)
        count = np.einsum("ctl,ctm->lm", truth[:, :-1], truth[:, 1:]) + 1
        model.moves = 0.9 * model.moves + 0.1 * np.log(count / count.sum(1, keepdims=True)).astype(np.float32)
    return model


def learn_languages(docs: DataFrame, most_docs: int = 4000, most_words: int = 256) -> LanguageChain:
    """Fit the chain to documents with a ``lang`` that are not held out.

    At most ``most_docs`` documents are used, picked by a hash of their id, and
    of each ``most_words`` words in a row from a place that the hash picks.
    """
    known = docs.where("lang is not null and text is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    picked = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_docs)
    words = known.join(F.broadcast(picked), "doc_id").select("doc_id", "lang", F.regexp_extract_all("text", F.lit(rf"[^\x20\x09-\x0D]{{1,{WIDTH - 2}}}"), F.lit(0)).alias("words"))
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.size("words") - most_words, F.lit(0)) + 1).cast("int") + 1
    rows = words.select("doc_id", "lang", F.array_join(F.slice("words", start, most_words), " ").alias("text")).toPandas()
    rows = rows.sort_values(["doc_id"], kind="stable")
    return fit_chain(rows["text"].to_list(), rows["lang"].to_list())


def _shares(texts: pa.Array, model: LanguageChain) -> np.ndarray:
    """Mean probability of each language over the words with a letter of each text."""
    coded, count = split_words(texts)
    code, lettered = coded.indices.to_numpy(), pc.match_substring_regex(coded.dictionary, r"\p{L}").to_numpy(zero_copy_only=False)
    local = model.emissions(word_features(coded.dictionary))
    local[~lettered] = 0
    # A text is cut into chains of CHAIN words; the last one is filled up with words that say nothing.
    chains = -(-count // CHAIN)
    row = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(code)) + np.repeat((np.cumsum(chains) - chains) * CHAIN - (np.cumsum(count) - count), count)
    padded = np.zeros((int(chains.sum()) * CHAIN, len(model.languages)), np.float32)
    padded[place] = local[code]
    found = model.posteriors(padded.reshape(-1, CHAIN, len(model.languages))).reshape(padded.shape)[place]
    weight = lettered[code].astype(np.float64)
    total = np.stack([np.bincount(row, weight * p, len(texts)) for p in found.T], 1)
    return total / np.maximum(np.bincount(row, weight, len(texts)), 1)[:, None]


def predict_languages(docs: DataFrame, model: LanguageChain) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs`` (``doc_id, text``), from the whole text.

    Every word gets its languages' probabilities in its context; the text has
    the language with the highest mean, which is the score.  A null text and one
    without a letter are ``und`` with score 0, as is every text if the model has
    learned no language.  Other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"])
        for batch in batches:
            for first, texts in text_slices(batch.column("text"), 4 << 20):
                share = np.append(_shares(texts, model), np.full((len(texts), 1), 1e-9), 1) if model.languages else np.zeros((len(texts), 1))
                best = share.argmax(1)
                score = np.where(best < len(model.languages), np.minimum(share.max(1), 1), 0)
                ids = batch.column("doc_id").slice(first, len(texts))
                yield pa.record_batch([ids, pa.array(names[best].tolist(), pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
