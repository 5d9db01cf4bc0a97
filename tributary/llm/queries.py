"""The corpus operators applied to the tables of an input folder, with production parameters."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import (
    decontamination,
    exact_dedup,
    importance,
    language,
    line_dedup,
    near_dedup,
    packing,
    piece_ids,
    quality,
    token_counts,
    token_files,
    warc,
)
from tributary.session import checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _new_folder(spark: SparkSession, name: str) -> str:
    """A folder that does not exist yet, on the storage all executors share."""
    return f"{checkpoint_dir(spark)}/{name}/{uuid.uuid4().hex}"


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every token piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back, with its payload's length and digest."""
    return warc.archived_pages(_table(spark, folder, "pages"), _new_folder(spark, "archives"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of sentencepiece tokens of every document."""
    return token_counts.token_counts(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document written to compressed files and read back."""
    return token_files.stored_tokens(
        _table(spark, folder, "documents"), _new_folder(spark, "token-files"), _tokenizer("byte_bpe_50k.json")
    )


def label_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model learned from those that are not held out."""
    docs = _table(spark, folder, "documents")
    found = language.predict_languages(docs, language.learn_languages(docs))
    return found.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def find_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), short_items=True)


def group_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every line of the documents, the equal or similar line that stays."""
    return line_dedup.line_groups(_table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model learned from the labels of those that are not held out."""
    docs = _table(spark, folder, "documents")
    scored = quality.quality_scores(docs, quality.learn_quality(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group of near copies it belongs to."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def sample_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are distributed as in the benchmark items."""
    docs, target = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    return importance.importance_sample(docs, target, percent=10, least_words=20, seed=2024, buckets=10_000)


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the sentencepiece ids of every document and of the text that they decode to."""
    model = _tokenizer("piece_bpe_32k.model")
    decoded = piece_ids.decode_documents(piece_ids.encode_documents(_table(spark, folder, "documents"), model), model)
    return decoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
