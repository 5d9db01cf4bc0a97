"""Readers and writers for plain-text inputs and outputs.

The jobs work on tables; these helpers turn text files into the same
tables (one row per line, with a ``line_id``) and write results as one text
line per row.  Line ids are unique within one read only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.points import LIBSVM_WIDTH


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_id, file_path, line`` for every line of the text files at ``path``."""
    raw = spark.read.text(path)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("file_path"),
        F.col("value").alias("line"),
    )


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Text files arriving in ``folder`` as a stream of ``file_path, line`` rows."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).select(F.input_file_name().alias("file_path"), F.col("value").alias("line"))


def read_adjacency_text(spark: SparkSession, path: str) -> DataFrame:
    """``vertex_id, neighbors`` from lines 'id n1 n2 ...' (white-space separated)."""
    parts = F.split(F.regexp_replace("value", r"^\s+|\s+$", ""), r"\s+", -1)
    rows = spark.read.text(path).select(parts.alias("p")).where(F.get(F.col("p"), 0) != "")
    return rows.select(
        F.col("p")[0].cast("long").alias("vertex_id"),
        F.transform(F.slice("p", 2, 1 << 30), lambda x: x.cast("long")).alias("neighbors"),
    )


def read_libsvm(spark: SparkSession, path: str, width: int = LIBSVM_WIDTH) -> DataFrame:
    """``label, features`` (sparse vectors of ``width``) with Spark's LibSVM reader."""
    return spark.read.format("libsvm").option("numFeatures", width).load(path)


def write_lines(df: DataFrame, line, output: str) -> None:
    """Write one text line per row of ``df`` (``line`` is a column expression) to folder ``output``."""
    df.select(line.alias("value")).write.text(output)
