"""Token counts of whole texts from counts per distinct pre-token."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.token_ids import text_slices

# A text with these is counted whole: runs of spaces can be one piece, and U+2581 stands for a space in the vocabulary.
_WHOLE = "  |^ | $|▁"


@lru_cache(maxsize=2)
def load_pieces(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def count_pieces(texts: pa.Array, model_path: str) -> np.ndarray:
    """Number of pieces of each text (no nulls), as the model gives them for the whole text.

    No piece of the vocabulary joins a space to what stands before it, so a
    text's count is the sum over its pre-tokens (its parts between spaces).
    Each distinct pre-token is counted once; the counts are then looked up for
    the pre-tokens of every text and summed, and ids are never kept.
    """
    model = load_pieces(model_path)
    whole = pc.match_substring_regex(texts, _WHOLE)
    parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    coded = parts.flatten().dictionary_encode()
    counts = np.array([len(x) for x in model.encode(coded.dictionary.to_pylist(), num_threads=1)], np.int64)
    each = counts[coded.indices.to_numpy()]
    totals = np.add.reduceat(each, parts.offsets.to_numpy()[:-1] - parts.offsets[0].as_py()) if len(texts) else each
    rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
    totals[rows] = [len(x) for x in model.encode(texts.take(pa.array(rows)).to_pylist(), num_threads=1)]
    return totals


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs`` (``doc_id, text``).

    Tokens are those of the sentencepiece model at ``model_path`` for the whole
    text, without begin or end marks.  A null text counts as empty (0 tokens);
    repeated rows each give a row, an empty table none, and other columns are
    ignored.  Runs where the texts lie, without a shuffle, and works on some
    megabytes of text at a time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                ids = batch.column("doc_id").slice(first, len(texts))
                size = pc.cast(pc.binary_length(texts), pa.int64())
                yield pa.record_batch([ids, size, pa.array(count_pieces(texts, model_path))], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
