"""Session helpers shared by the jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Sides of a join that are broadcast only when they are known to hold at most
# this many rows; anything larger takes the shuffle path.
MAX_BROADCAST_ROWS = 200_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tributary") -> SparkSession:
    """A session tuned for the jobs: AQE on, UTC clock, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    Iterative jobs cut their lineage with reliable checkpoints, which must live
    on storage every executor can reach.  The folder comes from the session
    (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).  A
    local-mode session without one (a single machine) uses a folder inside its
    warehouse; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir (or call setCheckpointDir) "
        "to a folder on shared storage before running iterative or streaming jobs"
    )


def bounded_rows(df: DataFrame, limit: int | None = None) -> bool:
    """True when ``df`` holds at most ``limit`` rows (default ``MAX_BROADCAST_ROWS``; counts at most limit+1 rows)."""
    limit = MAX_BROADCAST_ROWS if limit is None else limit
    return df.limit(limit + 1).count() <= limit


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` kept in memory or on executor disks within the ``with`` block, for fits that read it many times."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def written(df: DataFrame, *partition_by: str) -> DataFrame:
    """``df`` as a Parquet table in the shared checkpoint folder, in one subfolder for each value of ``partition_by``.

    This cuts the lineage and lets later steps read only the columns they
    need; Spark also knows the table's size, which it plans joins by.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)
