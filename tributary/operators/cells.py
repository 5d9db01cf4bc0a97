"""Wide-column cells as an ordinary Spark table.

A cell is ``(table_name, row_key, family, qualifier)``.  Puts are validated
against declared families, and each cell's current value is the valid put
with the highest ``version``, equal versions going to the later ``put_ts`` and
then the greater ``put_id``.  The winner is found with a ``max`` over a struct,
which Spark pre-aggregates in every task, so a hot row or cell never piles up
in one task.  Row keys compare bytewise (Spark's binary string order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.ranking import quantile_bounds, range_bucket
from tributary.session import bounded_rows

CELL_KEY = ["table_name", "row_key", "family", "qualifier"]


def _small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` when it is proven small; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if bounded_rows(df) else df


def declared_families(families: DataFrame) -> DataFrame:
    """Distinct ``(table_name, family)`` declarations."""
    return families.select("table_name", "family").distinct()


def declared_tables(families: DataFrame) -> DataFrame:
    """``table_name, families, created_ts``: one row per declared table.

    Families are distinct and sorted; the table is created at its earliest
    declaration.
    """
    return families.groupBy("table_name").agg(
        F.array_sort(F.collect_set("family")).alias("families"),
        F.min("declared_ts").alias("created_ts"),
    )


def classify_puts(puts: DataFrame, families: DataFrame) -> DataFrame:
    """Puts with a ``reason`` column: null when valid, else why the store refuses them.

    Reasons, first applying: ``undeclared_table``, ``undeclared_family``,
    ``null_value``.  Empty values are valid.
    """
    fams = declared_families(families)
    tables = _small(fams.select(F.col("table_name").alias("_t"), F.lit(True).alias("_has_table")).distinct())
    pairs = _small(fams.select(F.col("table_name").alias("_pt"), F.col("family").alias("_pf"), F.lit(True).alias("_ok")))
    marked = (
        puts.join(tables, puts["table_name"] == F.col("_t"), "left")
        .join(pairs, (puts["table_name"] == F.col("_pt")) & (puts["family"] == F.col("_pf")), "left")
    )
    reason = (
        F.when(F.col("_has_table").isNull(), F.lit("undeclared_table"))
        .when(F.col("_ok").isNull(), F.lit("undeclared_family"))
        .when(F.col("value").isNull(), F.lit("null_value"))
    )
    return marked.select(*puts.columns, reason.alias("reason"))


def valid_puts(puts: DataFrame, families: DataFrame) -> DataFrame:
    """Puts to a declared (table, family) with a non-null value."""
    fams = _small(declared_families(families))
    return puts.where(F.col("value").isNotNull()).join(fams, ["table_name", "family"], "left_semi")


def rejected_puts(puts: DataFrame, families: DataFrame) -> DataFrame:
    """``put_id, reason`` for every distinct refused put."""
    refused = classify_puts(puts, families).where(F.col("reason").isNotNull())
    return refused.groupBy("put_id").agg(F.min("reason").alias("reason"))


def current_cells(valid: DataFrame) -> DataFrame:
    """``table_name, row_key, family, qualifier, value, version, put_ts, put_id`` of each cell's winning put.

    Applying the same puts twice, in any order or split, gives the same rows:
    the winner is a maximum, and repeated puts are identical.
    """
    best = F.max(F.struct("version", "put_ts", "put_id", "value")).alias("w")
    return valid.groupBy(*CELL_KEY).agg(best).select(
        *CELL_KEY, "w.value", "w.version", "w.put_ts", "w.put_id"
    )


def change_log(valid: DataFrame, rows_per_range: int = 1_000_000) -> DataFrame:
    """Every put that became its cell's current value, with the value it replaced (null for the first).

    Puts are taken in order of ``put_ts``, then ``put_id``; one that loses
    against an earlier put changes nothing and is left out.  Time is cut into
    ranges of about ``rows_per_range`` puts, and each range starts from the
    winner of those before it, so many tasks share a cell with a long history.
    """
    puts = valid.dropDuplicates(["put_id"]).withColumn("at", F.coalesce(F.unix_micros("put_ts"), F.lit(-(2**62))))
    times = valid.select(F.unix_micros("put_ts").alias("at"))
    bounds = quantile_bounds(times, "at", max(1, -(-times.count() // rows_per_range)))
    put = F.struct("version", "put_ts", "put_id", "value")
    ranged = puts.select(*CELL_KEY, put.alias("put"), "at", range_bucket(F.col("at"), bounds).alias("range"))
    key = [*CELL_KEY, "range"]
    earlier = Window.partitionBy(*CELL_KEY).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    winners = ranged.groupBy(*key).agg(F.max("put").alias("best"))
    carried = winners.select(*(F.col(c).alias(f"_{c}") for c in key), F.max("best").over(earlier).alias("carried"))
    joined = ranged.join(carried, [F.equal_null(F.col(c), F.col(f"_{c}")) for c in key])
    within = Window.partitionBy(*key).orderBy("at", "put.put_id").rowsBetween(Window.unboundedPreceding, -1)
    told = joined.withColumn("before", F.greatest(F.max("put").over(within), F.col("carried")))
    return told.where(F.col("before").isNull() | (F.col("put") > F.col("before"))).select(
        "put.put_id", *CELL_KEY, "put.put_ts", F.col("before.value").alias("old_value"), F.col("put.value").alias("new_value")
    )


def cell_version_counts(valid: DataFrame) -> DataFrame:
    """Per cell: distinct valid puts, distinct versions, last put time and winning version.

    Three pre-aggregated steps (per put, per version, per cell) instead of two
    distinct counts, so each shuffle carries partial results.
    """
    per_put = valid.groupBy(*CELL_KEY, "version", "put_id").agg(F.max("put_ts").alias("put_ts"))
    per_version = per_put.groupBy(*CELL_KEY, "version").agg(
        F.count(F.lit(1)).alias("n"), F.max("put_ts").alias("last_ts")
    )
    return per_version.groupBy(*CELL_KEY).agg(
        F.sum("n").alias("n_puts"),
        F.count(F.lit(1)).alias("n_versions"),
        F.max("last_ts").alias("last_put_ts"),
        F.max("version").alias("current_version"),
    )


def wide_row_sizes(cells: DataFrame) -> DataFrame:
    """``table_name, row_key, n_cells, value_bytes`` over current cells."""
    return cells.groupBy("table_name", "row_key").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.sum(F.octet_length("value")).cast("long").alias("value_bytes"),
    )


def require_table(families: DataFrame, table: str) -> None:
    """Raise ``ValueError`` unless ``table`` is declared."""
    if families.where(F.col("table_name") == table).limit(1).count() == 0:
        raise ValueError(f"table {table!r} is not declared")


def require_families(families: DataFrame, table: str, wanted: Sequence[str]) -> None:
    """Raise ``ValueError`` unless every family in ``wanted`` is declared for ``table``.

    The requested names are anti-joined against the declarations, so only the
    missing ones (at most ``len(wanted)``) come back to the driver.
    """
    asked = families.sparkSession.createDataFrame([(f,) for f in sorted(set(wanted))], "family string")
    declared = families.where(F.col("table_name") == table).select("family")
    missing = sorted(r["family"] for r in asked.join(declared, "family", "left_anti").collect())
    if missing:
        raise ValueError(f"table {table!r} has no families {missing}")


def scan(cells: DataFrame, table: str) -> DataFrame:
    """Current cells of ``table`` in row-key, family, qualifier order."""
    return (
        cells.where(F.col("table_name") == table)
        .select("row_key", "family", "qualifier", "value", "version")
        .orderBy("row_key", "family", "qualifier")
    )


def column_filter(columns: Sequence[tuple[str, str]]) -> F.Column:
    """Predicate keeping only the requested (family, qualifier) pairs.

    The ``IN`` lists on family and on qualifier reach the Parquet scan; the
    exact pair test follows.
    """
    fams = sorted({f for f, _ in columns})
    quals = sorted({q for _, q in columns})
    pair = F.lit(False)
    for f, q in columns:
        pair = pair | ((F.col("family") == f) & (F.col("qualifier") == q))
    return F.col("family").isin(fams) & F.col("qualifier").isin(quals) & pair


def to_rows(cells: DataFrame) -> DataFrame:
    """``row_key, cells``: each row's current cells as family -> qualifier -> value."""
    per_family = cells.groupBy("row_key", "family").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("q")
    )
    return per_family.groupBy("row_key").agg(F.map_from_entries(F.collect_list(F.struct("family", "q"))).alias("cells"))


def chosen_columns(cells: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per row key with a value in a requested column, one output column per request.

    Output columns are named by qualifier (``family_qualifier`` when two
    requests share a qualifier); rows come in bytewise row-key order.
    """
    quals = [q for _, q in columns]
    names = [q if quals.count(q) == 1 else f"{f}_{q}" for f, q in columns]
    picks = [
        F.max(F.when((F.col("family") == f) & (F.col("qualifier") == q), F.col("value"))).alias(name)
        for (f, q), name in zip(columns, names)
    ]
    return cells.where(column_filter(columns)).groupBy("row_key").agg(*picks).orderBy("row_key")
