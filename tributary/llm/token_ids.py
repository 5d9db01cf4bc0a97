"""Exact token ids of whole texts, encoding each distinct word of a batch once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Every character that the tokenizer's split pattern counts as white space.
_SPACE = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# A space inside or at the end of a longer run of white space: there a cut before each space would change the ids.
_RUNS = f"{_SPACE} {_SPACE}|{_SPACE} $|^ $"
_WORDS_PER_CALL = 400
_TEXTS_PER_CALL = 16
_RUNS_AT_ONCE = 1 << 15


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The byte-level BPE tokenizer of a ``tokenizers`` file, with a flag per id: does its text start with a space?"""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    vocabulary = tokenizer.get_vocab()
    starts = np.zeros(max(vocabulary.values()) + 1, bool)
    starts[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
    return tokenizer, starts


def text_slices(texts: pa.Array, most_bytes: int = 16 << 20) -> Iterator[tuple[int, pa.Array]]:
    """(first row, slice) pieces of ``texts`` of about ``most_bytes`` each (one text at least), nulls as empty texts."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``flat[starts[i] : starts[i] + lengths[i]]``, one after the other."""
    out, at = np.empty(int(lengths.sum()), flat.dtype), 0
    # The places to copy from take more room than the runs themselves, so they are made for some runs at a time.
    for i in range(0, len(starts), _RUNS_AT_ONCE):
        begin, count = starts[i : i + _RUNS_AT_ONCE], lengths[i : i + _RUNS_AT_ONCE]
        ends = np.cumsum(count)
        out[at : at + ends[-1]] = flat[np.arange(ends[-1]) + np.repeat(begin - (ends - count), count)]
        at += int(ends[-1])
    return out


def _encoded(tokenizer, texts: list[str]) -> list[np.ndarray]:
    """The ids of each text; the tokenizer's own results are many times as large, so few of them are held at once."""
    batches = (texts[i : i + _TEXTS_PER_CALL] for i in range(0, len(texts), _TEXTS_PER_CALL))
    return [np.array(e.ids, np.uint32) for batch in batches for e in tokenizer.encode_batch_fast(batch, add_special_tokens=False)]


def _ids_of_words(tokenizer, space_first: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of " " + word for each word (none holds a space), and where each word's ids begin.

    Words are encoded many at a time; the only ids whose text starts with a
    space are the first ones of the words, which tells the words apart.
    """
    texts = [" " + " ".join(words[i : i + _WORDS_PER_CALL]) for i in range(0, len(words), _WORDS_PER_CALL)]
    found = _encoded(tokenizer, texts)
    flat = np.concatenate(found) if found else np.zeros(0, np.uint32)
    return flat, np.flatnonzero(space_first[flat])


def encode_texts(texts: pa.Array, tokenizer_path: str) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all texts, number of ids of each text), exactly as the tokenizer gives them for the whole texts.

    The tokenizer never joins a space to what stands before it, so a text's
    ids are those of its first word followed by those of " " + each further
    word, and a repeated word needs to be encoded only once.  Texts with longer
    runs of white space are encoded whole.  ``texts`` has no nulls.
    """
    tokenizer, space_first = load_tokenizer(tokenizer_path)
    whole = pc.match_substring_regex(texts, _RUNS).to_numpy(zero_copy_only=False)
    words = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
    offsets = words.offsets.to_numpy()
    offsets = offsets - offsets[0]
    coded = words.flatten().dictionary_encode()
    code = coded.indices.to_numpy().astype(np.int64)
    flat, begin = _ids_of_words(tokenizer, space_first, coded.dictionary.to_pylist())
    count = np.diff(begin, append=len(flat))

    # First words have no space before them, and texts encoded whole stand in the same place.
    heads = pc.list_element(words, 0)
    heads = pc.if_else(pa.array(whole), texts, heads).to_pylist()
    head_ids = _encoded(tokenizer, heads)
    head_count = np.array([len(x) for x in head_ids], np.int64)
    head_begin = len(flat) + np.cumsum(head_count) - head_count
    first = offsets[:-1]
    starts, lengths = begin[code], count[code]
    starts[first], lengths[first] = head_begin, head_count
    ids = gather(np.concatenate([flat, *head_ids]), starts, lengths)
    return ids, np.add.reduceat(lengths, first) if len(first) else np.zeros(0, np.int64)
