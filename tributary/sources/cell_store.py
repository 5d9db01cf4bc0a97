"""A wide-column store kept as Spark catalog tables.

Each declared wide-column table becomes one Parquet table partitioned by
column family and by a hash bucket of the row key, so a scan of some families
reads only their folders, a qualifier filter reaches the Parquet scan, and a
batch of puts rewrites only the buckets it touches.  Families and the number
of buckets live in the table properties.  Names are exact: Spark's catalog ignores case and allows few
characters, so it gets them in an encoded form.  Puts are merged by cell with the same rule the batch operators
use (highest version, then later put time, then greater put id), so applying
a batch twice changes nothing.  Refused puts go to a quarantine table with
their reason.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import cells as cell_ops
from tributary.session import checkpoint_dir

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
TABLE_PREFIX = "cells_"
CELL_COLUMNS = "row_key STRING, qualifier STRING, value STRING, version BIGINT, put_ts TIMESTAMP, put_id BIGINT, family STRING, bucket INT"


def _ident(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"unsupported database name {name!r}")
    return name


def _encoded(name: str) -> str:
    """``name`` in lower-case letters, digits and underscores; other characters become ``_<hex>_``."""
    return re.sub("[^a-z0-9]", lambda m: f"_{ord(m[0]):x}_", name)


def _decoded(name: str) -> str:
    return re.sub("_([0-9a-f]+)_", lambda m: chr(int(m[1], 16)), name)


class CellStore:
    """Wide-column tables in one Spark database.

    ``location`` should be shared storage; by default the database is made
    under the session's checkpoint folder.
    """

    def __init__(self, spark: SparkSession, database: str | None = None, location: str | None = None):
        self.spark = spark
        self.database = _ident(database or f"cells_{uuid.uuid4().hex[:12]}")
        if location is None:
            location = f"{checkpoint_dir(spark).rstrip('/')}/{self.database}.db"
        self.location = location
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{location}'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.database}.rejected_puts "
            "(put_id BIGINT, table_name STRING, family STRING, reason STRING) USING parquet"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.database}.rejected_lines (table_name STRING, line_id BIGINT, reason STRING) USING parquet"
        )

    def _table(self, name: str) -> str:
        return f"{self.database}.{TABLE_PREFIX}{_encoded(name)}"

    def _read(self, qualified: str) -> DataFrame:
        """A table of the store, with its file listing refreshed.

        Writes may come from another session (a stream's micro-batches run
        in a cloned one), so cached listings are dropped before reading.
        """
        self.spark.catalog.refreshTable(qualified)
        return self.spark.table(qualified)

    def tables(self) -> list[str]:
        """Names of the wide-column tables in the store."""
        rows = self.spark.sql(f"SHOW TABLES IN {self.database}").collect()
        return sorted(_decoded(r["tableName"].removeprefix(TABLE_PREFIX)) for r in rows if r["tableName"].startswith(TABLE_PREFIX))

    def families(self, name: str) -> list[str]:
        """Declared families of table ``name``."""
        return sorted(map(_decoded, self._property(name, "families").split(",")))

    def _property(self, name: str, key: str) -> str:
        return self.spark.sql(f"SHOW TBLPROPERTIES {self._table(name)} ('{key}')").first()["value"]

    def create_table(self, name: str, families: list[str], buckets: int = 16) -> None:
        """Create table ``name`` with ``families``; an existing table is left as it is.

        A put rewrites whole buckets of a family, so choose as many ``buckets``
        as keep one at a few hundred megabytes.
        """
        fams = ",".join(sorted({_encoded(f) for f in families}))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table(name)} ({CELL_COLUMNS}) USING parquet "
            "OPTIONS ('partitionOverwriteMode' = 'dynamic') "
            f"PARTITIONED BY (family, bucket) TBLPROPERTIES ('families' = '{fams}', 'buckets' = '{int(buckets)}')"
        )

    def create_declared(self, declarations: DataFrame) -> list[str]:
        """Create every table declared in a ``table_name, family`` frame (a small, fixed list)."""
        made = []
        for row in cell_ops.declared_tables(declarations).collect():
            self.create_table(row["table_name"], list(row["families"]))
            made.append(row["table_name"])
        return made

    def declarations(self) -> DataFrame:
        """``table_name, family`` for every table of the store."""
        rows = [(t, f) for t in self.tables() for f in self.families(t)]
        return self.spark.createDataFrame(rows, "table_name string, family string")

    def put(self, puts: DataFrame) -> None:
        """Merge a batch of puts; refused puts are quarantined with their reason.

        The buckets that the batch touches are recomputed from their current
        cells plus the batch, checkpointed to cut the read of the target, and
        written back with dynamic partition overwrite; all others stay as they are.
        """
        declared = self.declarations()
        classified = cell_ops.classify_puts(puts, declared.withColumn("declared_ts", F.current_timestamp()))
        refused = classified.where(F.col("reason").isNotNull()).select("put_id", "table_name", "family", "reason")
        known = self._read(f"{self.database}.rejected_puts").select("put_id")
        new_refused = refused.dropDuplicates(["put_id"]).join(known, "put_id", "left_anti")
        new_refused.checkpoint().write.insertInto(f"{self.database}.rejected_puts")
        valid = classified.where(F.col("reason").isNull()).drop("reason")
        for name in self.tables():
            bucket = F.pmod(F.xxhash64("row_key"), F.lit(int(self._property(name, "buckets")))).cast("int").alias("bucket")
            incoming = valid.where(F.col("table_name") == name).select("*", bucket)
            touched = incoming.select("family", "bucket").distinct()
            existing = self._read(self._table(name)).join(F.broadcast(touched), ["family", "bucket"], "left_semi").drop("bucket")
            merged = cell_ops.current_cells(
                existing.withColumn("table_name", F.lit(name)).unionByName(incoming.select(existing.columns + ["table_name"]))
            )
            out = merged.select("row_key", "qualifier", "value", "version", "put_ts", "put_id", "family", bucket)
            # One file per bucket; Spark splits a bucket that is too large for a task.
            out.hint("rebalance", F.col("family"), F.col("bucket")).checkpoint().write.insertInto(self._table(name), overwrite=True)

    def cells(self, name: str) -> DataFrame:
        """Current cells of table ``name``."""
        return self._read(self._table(name)).drop("bucket").withColumn("table_name", F.lit(name))

    def scan(self, name: str) -> DataFrame:
        """Current cells of ``name`` in row-key, family, qualifier order."""
        return cell_ops.scan(self.cells(name), name)

    def scan_columns(self, name: str, columns: list[tuple[str, str]]) -> DataFrame:
        """Only the requested family:qualifier cells of ``name``, in row-key order."""
        missing = sorted({f for f, _ in columns} - set(self.families(name)))
        if missing:
            raise ValueError(f"table {name!r} has no families {missing}")
        return (
            self.cells(name)
            .where(cell_ops.column_filter(columns))
            .select("row_key", "family", "qualifier", "value", "version")
            .orderBy("row_key", "family", "qualifier")
        )

    def rejected(self) -> DataFrame:
        """Quarantined puts with their reasons."""
        return self._read(f"{self.database}.rejected_puts")

    def reject_lines(self, name: str, lines: DataFrame) -> None:
        """Quarantine text ``lines`` (``line_id, reason``) that could not be imported into table ``name``, each once."""
        known = self.rejected_lines().where(F.col("table_name") == name).select("line_id")
        new = lines.join(known, "line_id", "left_anti").select(F.lit(name).alias("table_name"), "line_id", "reason")
        new.checkpoint().write.insertInto(f"{self.database}.rejected_lines")

    def rejected_lines(self) -> DataFrame:
        """``table_name, line_id, reason`` of the lines that imports left out."""
        return self._read(f"{self.database}.rejected_lines")

    def drop_table(self, name: str) -> None:
        """Disable and drop table ``name`` with all its cells."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._table(name)}")
