"""Streaming upserts of the put log into a cell store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import cells as cell_ops
from tributary.sources.cell_store import CellStore
from tributary.sources.tables import read_stream_table, read_table
from tributary.streaming.sinks import StreamPaths, run_until_done, stream_paths


def stream_cell_upserts(
    spark: SparkSession,
    base: str,
    store: CellStore | None = None,
    paths: StreamPaths | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge each micro-batch of puts into ``store``; returns the current cells afterwards.

    Tables are created from ``table_families`` (read once).  Every batch is
    merged with :meth:`CellStore.put`, which is idempotent, so a batch
    replayed after a restart changes nothing; refused puts are quarantined in
    the store.
    """
    paths = paths or stream_paths(spark, "cell_upserts")
    store = store or CellStore(spark)
    store.create_declared(read_table(spark, base, "table_families"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.put(batch)

    query = (
        read_stream_table(spark, base, "cell_puts", max_files_per_trigger)
        .writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    run_until_done(query)
    return current_store_cells(store)


def current_store_cells(store: CellStore) -> DataFrame:
    """``table_name, row_key, family, qualifier, value, version`` over every table of ``store``."""
    out = None
    for name in store.tables():
        part = store.cells(name).select(*cell_ops.CELL_KEY, "value", "version")
        out = part if out is None else out.unionByName(part)
    if out is None:
        return store.spark.createDataFrame(
            [], "table_name string, row_key string, family string, qualifier string, value string, version long"
        )
    return out.select(*cell_ops.CELL_KEY, F.col("value"), F.col("version"))
