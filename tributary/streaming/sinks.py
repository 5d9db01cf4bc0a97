"""Idempotent micro-batch sinks and run helpers for streaming jobs.

Every sink writes one Parquet partition per micro-batch (``batch_id=N``) with
dynamic partition overwrite, so replaying a batch after a restart replaces
what it wrote before instead of adding to it.  Streams keep their offsets and
state in a checkpoint folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.session import checkpoint_dir

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamPaths:
    """Checkpoint and output folders of one streaming job."""

    checkpoint: str
    output: str

    def sub(self, name: str) -> str:
        return f"{self.output}/{name}"


def stream_paths(spark: SparkSession, job: str, root: str | None = None) -> StreamPaths:
    """Fresh folders for ``job`` under ``root`` (default: the session's checkpoint folder)."""
    base = (root or checkpoint_dir(spark)).rstrip("/")
    run = f"{base}/streams/{job}-{uuid.uuid4().hex[:12]}"
    return StreamPaths(checkpoint=f"{run}/checkpoint", output=f"{run}/output")


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB so unbounded keys spill to local disk, not the heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write ``df`` as partition ``batch_id`` of the Parquet table at ``path``, replacing a replay."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All partitions written by :func:`write_batch` (empty frame when none exist yet)."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], f"{schema}, batch_id long")
        raise


def state_totals(spark: SparkSession, paths: StreamPaths, schema: str) -> DataFrame:
    """Keys and totals of a stream's ``groupBy``, named by ``schema``, as of its last finished batch (none before the first one).

    They are read from the checkpointed state itself, so reading costs the same
    after any number of batches.
    """
    none = spark.createDataFrame([], schema)
    try:
        state = spark.read.format("statestore").load(paths.checkpoint)
    except Exception as err:
        if "STDS" in str(err) or "does not exist" in str(err):
            return none
        raise
    # The state calls a total after its function, not by its alias.
    return state.select("key.*", "value.*").toDF(*none.columns)


def latest_per_key(changelog: DataFrame, key: str, value: str) -> DataFrame:
    """Reduce a changelog of growing totals to the current total per key (``max``, never ``sum``)."""
    return changelog.groupBy(key).agg(F.max(value).alias(value))


def run_until_done(query: StreamingQuery) -> None:
    """Block until a finite stream (``availableNow``) ends; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_until(query: StreamingQuery, done, poll_s: float = 0.2) -> None:
    """Poll an endless stream until ``done()`` holds, then stop it."""
    try:
        while not done():
            if query.exception() is not None:
                raise RuntimeError(str(query.exception()))
            if not query.isActive:
                raise RuntimeError(f"stream {query.name} stopped early")
            time.sleep(poll_s)
    finally:
        if query.isActive:
            query.stop()
