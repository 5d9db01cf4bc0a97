"""Explicit schemas of the input tables and readers that apply them.

Reading with a declared schema skips inference, fixes the types every job
relies on, and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEXT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("written_ts", T.TimestampType()),
    ]
)

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

TABLE_FAMILIES = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("declared_ts", T.TimestampType()),
    ]
)

CELL_PUTS = T.StructType(
    [
        T.StructField("put_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("put_ts", T.TimestampType()),
    ]
)

ADJACENCY = T.StructType(
    [
        T.StructField("vertex_id", T.LongType()),
        T.StructField("neighbors", T.ArrayType(T.LongType())),
    ]
)

WEIGHTED_EDGES = T.StructType(
    [
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

NAMED_POINT_LINES = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())])

LABELED_POINT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

LIBSVM_LINES = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())])

REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("posted_ts", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)

SENTIMENT_TERMS = T.StructType([T.StructField("term", T.StringType()), T.StructField("polarity", T.IntegerType())])

SCHEMAS: dict[str, T.StructType] = {
    "text_lines": TEXT_LINES,
    "stop_words": STOP_WORDS,
    "table_families": TABLE_FAMILIES,
    "cell_puts": CELL_PUTS,
    "adjacency": ADJACENCY,
    "weighted_edges": WEIGHTED_EDGES,
    "named_point_lines": NAMED_POINT_LINES,
    "labeled_point_lines": LABELED_POINT_LINES,
    "libsvm_lines": LIBSVM_LINES,
    "reviews": REVIEWS,
    "sentiment_terms": SENTIMENT_TERMS,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside the input folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of folder ``base`` as a file stream with its declared schema.

    The table may be one Parquet file or a folder of part files; further ones
    named ``<name>_<number>.parquet`` are picked up as later micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base.rstrip('/')}/{{{name},{name}_[0-9]*}}.parquet")
