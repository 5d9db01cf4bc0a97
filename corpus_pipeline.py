"""From raw documents to packed training sequences, in stages that each write their result.

Every stage takes the session, the documents that the stage before it kept, and
the folder of the input tables.  All but the last return documents with the
columns they got.  Rows with null texts or ids pass through unless a stage says
otherwise, and an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tributary.llm.decontamination import broadcast_if_small, contained_items
from tributary.llm.line_dedup import without_repeated_lines
from tributary.llm.near_dedup import near_duplicates
from tributary.llm.packing import pack_documents
from tributary.llm.quality import good_documents, learn_quality
from tributary.session import written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the ``labels`` table, accepts."""
    return good_documents(docs, learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand in an earlier place; those of which nothing is left go."""
    return without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    dropped = written(near_duplicates(docs).where("not kept").select("doc_id"))
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(*docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table."""
    found = contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    dropped = written(found.select("doc_id").distinct())
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all token pieces in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("test items", drop_test_items),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
