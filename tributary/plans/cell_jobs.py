"""Wide-column jobs over an input folder holding ``table_families`` and ``cell_puts``.

The query functions compute from the put log directly; ``cell_table_job_run``
and ``drop_cell_table`` drive a :class:`~tributary.sources.cell_store.CellStore`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import cells as cell_ops
from tributary.sources import points
from tributary.sources.cell_store import CellStore
from tributary.sources.tables import read_table

CHOSEN_COLUMNS = [("profile", "name"), ("profile", "city"), ("stats", "level")]
SCANNED_COLUMNS = [("profile", "name"), ("stats", "level")]


def _families(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "table_families")


def _valid(spark: SparkSession, base: str, where=None) -> DataFrame:
    puts = read_table(spark, base, "cell_puts")
    if where is not None:
        puts = puts.where(where)
    return cell_ops.valid_puts(puts, _families(spark, base))


def create_cell_tables(spark: SparkSession, base: str) -> DataFrame:
    """Each declared table with its sorted families and creation time."""
    return cell_ops.declared_tables(_families(spark, base))


def put_cells(spark: SparkSession, base: str) -> DataFrame:
    """The current value and version of every cell with a valid put."""
    cur = cell_ops.current_cells(_valid(spark, base))
    return cur.select(*cell_ops.CELL_KEY, "value", "version")


def rejected_cell_puts(spark: SparkSession, base: str) -> DataFrame:
    """Every refused put with its reason."""
    return cell_ops.rejected_puts(read_table(spark, base, "cell_puts"), _families(spark, base))


def cell_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Every put that changed its cell, with the value before and after."""
    return cell_ops.change_log(_valid(spark, base))


def cell_version_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid puts, versions, last change and winning version of every cell."""
    return cell_ops.cell_version_counts(_valid(spark, base))


def wide_row_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Current cells and value bytes of every row."""
    return cell_ops.wide_row_sizes(cell_ops.current_cells(_valid(spark, base)))


def scan_cells(spark: SparkSession, base: str, table: str = "powers") -> DataFrame:
    """Every current cell of ``table`` in key order; an undeclared table is an error."""
    cell_ops.require_table(_families(spark, base), table)
    cur = cell_ops.current_cells(_valid(spark, base, F.col("table_name") == table))
    return cell_ops.scan(cur, table)


def scan_cell_columns(
    spark: SparkSession, base: str, table: str = "powers", columns: Sequence[tuple[str, str]] = tuple(SCANNED_COLUMNS)
) -> DataFrame:
    """Only the requested family:qualifier cells of ``table``, in row-key order.

    The table, family and qualifier filters run before the merge and reach
    the Parquet scan, so unrequested cells are never aggregated.
    """
    cell_ops.require_families(_families(spark, base), table, [f for f, _ in columns])
    where = (F.col("table_name") == table) & cell_ops.column_filter(columns)
    return cell_ops.scan(cell_ops.current_cells(_valid(spark, base, where)), table)


def scan_cells_as_of(
    spark: SparkSession, base: str, table: str = "powers", as_of: str = "2026-04-01 00:00:00+00:00"
) -> DataFrame:
    """Every cell of ``table`` as it stood at time ``as_of``, in key order.

    ``as_of`` is a timestamp string; give it a zone offset to make it
    independent of the session time zone.  Only puts logged at or before it
    count (the filter reaches the Parquet scan); among them the usual rule
    picks each cell's value.
    """
    cell_ops.require_table(_families(spark, base), table)
    where = (F.col("table_name") == table) & (F.col("put_ts") <= F.lit(as_of).cast("timestamp"))
    return cell_ops.scan(cell_ops.current_cells(_valid(spark, base, where)), table)


def cells_to_rows(spark: SparkSession, base: str, table: str = "powers") -> DataFrame:
    """Each row key of ``table`` with its current cells nested by family and qualifier."""
    cur = cell_ops.current_cells(_valid(spark, base, F.col("table_name") == table))
    return cell_ops.to_rows(cur)


def cell_table_job(
    spark: SparkSession, base: str, table: str = "powers", columns: Sequence[tuple[str, str]] = tuple(CHOSEN_COLUMNS)
) -> DataFrame:
    """One row per row key of ``table`` with its values in the chosen columns, in row-key order."""
    cell_ops.require_families(_families(spark, base), table, [f for f, _ in columns])
    where = (F.col("table_name") == table) & cell_ops.column_filter(columns)
    return cell_ops.chosen_columns(cell_ops.current_cells(_valid(spark, base, where)), columns)


def cell_table_job_run(
    spark: SparkSession,
    base: str,
    store: CellStore,
    table: str = "powers",
    columns: Sequence[tuple[str, str]] = tuple(CHOSEN_COLUMNS),
) -> list[str]:
    """Create the declared tables in ``store``, apply every put, scan the chosen columns.

    Returns (and prints) one line per row key: ``row_key name=... city=...``.
    """
    store.create_declared(_families(spark, base).where(F.col("table_name") == table))
    store.put(read_table(spark, base, "cell_puts").where(F.col("table_name") == table))
    rows = cell_ops.chosen_columns(store.cells(table).where(cell_ops.column_filter(columns)), columns)
    names = [c for c in rows.columns if c != "row_key"]
    rendered = rows.select(
        F.concat_ws(" ", "row_key", *[F.concat(F.lit(f"{n}="), F.coalesce(F.col(n), F.lit(""))) for n in names]).alias("l")
    )
    lines = [r["l"] for r in rendered.toLocalIterator()]
    for line in lines:
        print(line)
    return lines


def import_named_points(spark: SparkSession, base: str, store: CellStore | None = None, table: str = "points") -> DataFrame:
    """Import the named-point CSV lines into the wide-column ``table`` of ``store`` (default: a new one) and scan it.

    A line's title is its row key and its numbers are the values of
    ``features:f1`` to ``f11``, with the line id as version: of lines with the
    same title the last one stays, in whatever order they are imported.  Invalid
    lines go to the store's quarantine.
    """
    store = store or CellStore(spark)
    store.create_table(table, ["features"])
    parsed = points.named_points(read_table(spark, base, "named_point_lines"), with_text=True)
    store.reject_lines(table, points.quarantine(parsed))
    n = points.N_NAMED_FEATURES
    fields = points.valid(parsed).select("line_id", "title", F.posexplode("numbers").alias("i", "value"))
    store.put(
        fields.select(
            (F.col("line_id") * n + F.col("i")).alias("put_id"),
            F.lit(table).alias("table_name"),
            F.col("title").alias("row_key"),
            F.lit("features").alias("family"),
            F.concat(F.lit("f"), F.col("i") + 1).alias("qualifier"),
            "value",
            F.col("line_id").alias("version"),
            F.current_timestamp().alias("put_ts"),
        )
    )
    return store.scan(table)


def drop_cell_table(spark: SparkSession, base: str, table: str = "powers") -> DataFrame:
    """Build a store from the put log, then disable and drop ``table``.

    Returns one row per table that existed before the drop: ``table_name``,
    ``n_cells`` it held and ``dropped`` (whether it is gone afterwards).
    """
    store = CellStore(spark)
    store.create_declared(_families(spark, base))
    store.put(read_table(spark, base, "cell_puts"))
    before = [(t, store.cells(t).count()) for t in store.tables()]
    store.drop_table(table)
    after = set(store.tables())
    return spark.createDataFrame(
        [(t, n, t not in after) for t, n in before], "table_name string, n_cells long, dropped boolean"
    )


# Plain SQL stating the same results, over tables named table_families and cell_puts.
_VALID_CTE = """
declared AS (SELECT DISTINCT table_name, family FROM table_families),
valid AS (SELECT p.* FROM cell_puts p JOIN declared d USING (table_name, family) WHERE p.value IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                                        ORDER BY version DESC, put_ts DESC, put_id DESC) AS rn FROM valid),
current AS (SELECT table_name, row_key, family, qualifier, value, version FROM ranked WHERE rn = 1)
"""

CREATE_CELL_TABLES_SQL = """
SELECT table_name, list_sort(list_distinct(list(family))) AS families, min(declared_ts) AS created_ts
FROM table_families GROUP BY table_name
"""

PUT_CELLS_SQL = f"WITH {_VALID_CTE} SELECT * FROM current"

SCAN_CELLS_SQL = f"""WITH {_VALID_CTE}
SELECT row_key, family, qualifier, value, version FROM current WHERE table_name = 'powers'"""

SCAN_CELL_COLUMNS_SQL = f"""WITH {_VALID_CTE}
SELECT row_key, family, qualifier, value, version FROM current
WHERE table_name = 'powers' AND ((family = 'profile' AND qualifier = 'name') OR (family = 'stats' AND qualifier = 'level'))"""

CELL_TABLE_JOB_SQL = f"""WITH {_VALID_CTE}
SELECT row_key,
       max(CASE WHEN family = 'profile' AND qualifier = 'name' THEN value END) AS name,
       max(CASE WHEN family = 'profile' AND qualifier = 'city' THEN value END) AS city,
       max(CASE WHEN family = 'stats' AND qualifier = 'level' THEN value END) AS level
FROM current
WHERE table_name = 'powers' AND ((family = 'profile' AND qualifier IN ('name', 'city')) OR (family = 'stats' AND qualifier = 'level'))
GROUP BY row_key"""

REJECTED_CELL_PUTS_SQL = """
WITH tabs AS (SELECT DISTINCT table_name FROM table_families),
declared AS (SELECT DISTINCT table_name, family FROM table_families)
SELECT DISTINCT p.put_id,
       CASE WHEN t.table_name IS NULL THEN 'undeclared_table'
            WHEN d.family IS NULL THEN 'undeclared_family'
            ELSE 'null_value' END AS reason
FROM cell_puts p
LEFT JOIN tabs t ON p.table_name = t.table_name
LEFT JOIN declared d ON p.table_name = d.table_name AND p.family = d.family
WHERE t.table_name IS NULL OR d.family IS NULL OR p.value IS NULL
"""

CELL_VERSION_COUNTS_SQL = f"""WITH {_VALID_CTE}
SELECT table_name, row_key, family, qualifier, count(DISTINCT put_id) AS n_puts,
       count(DISTINCT version) AS n_versions, max(put_ts) AS last_put_ts, max(version) AS current_version
FROM valid GROUP BY table_name, row_key, family, qualifier"""

WIDE_ROW_SIZES_SQL = f"""WITH {_VALID_CTE}
SELECT table_name, row_key, count(*) AS n_cells, sum(octet_length(encode(value))) AS value_bytes
FROM current GROUP BY table_name, row_key"""

CELLS_TO_ROWS_SQL = f"""WITH {_VALID_CTE},
fams AS (SELECT row_key, family, map_from_entries(list(struct_pack(k := qualifier, v := value))) AS q
         FROM current WHERE table_name = 'powers' GROUP BY row_key, family)
SELECT row_key, map_from_entries(list(struct_pack(k := family, v := q))) AS cells FROM fams GROUP BY row_key"""

SCAN_CELLS_AS_OF_SQL = """
WITH declared AS (SELECT DISTINCT table_name, family FROM table_families),
valid AS (SELECT p.* FROM cell_puts p JOIN declared d USING (table_name, family)
          WHERE p.value IS NOT NULL AND p.put_ts <= TIMESTAMPTZ '2026-04-01 00:00:00+00'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                                        ORDER BY version DESC, put_ts DESC, put_id DESC) AS rn FROM valid)
SELECT row_key, family, qualifier, value, version FROM ranked WHERE rn = 1 AND table_name = 'powers'"""

CELL_CHANGE_LOG_SQL = f"""WITH {_VALID_CTE},
puts AS (SELECT DISTINCT * FROM valid),
changes AS (SELECT * FROM puts p WHERE NOT EXISTS (
    SELECT 1 FROM puts e WHERE e.table_name = p.table_name AND e.row_key = p.row_key AND e.family = p.family AND e.qualifier = p.qualifier
    AND (e.put_ts < p.put_ts OR e.put_ts = p.put_ts AND e.put_id < p.put_id) AND e.version > p.version))
SELECT put_id, table_name, row_key, family, qualifier, put_ts,
       lag(value) OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY put_ts, put_id) AS old_value, value AS new_value
FROM changes"""

IMPORT_NAMED_POINTS_SQL = r"""
WITH split AS (SELECT line_id, string_split(line, ',') AS p FROM named_point_lines),
valid AS (SELECT line_id, CASE WHEN length(p[1]) >= 2 AND starts_with(p[1], '"') AND ends_with(p[1], '"') THEN p[1][2:length(p[1]) - 1] ELSE p[1] END AS title, p
          FROM split WHERE len(p) = 12
          AND len(list_filter(p[2:12], lambda x: NOT regexp_full_match(x, '[ \t]*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?[ \t]*'))) = 0),
last AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY title ORDER BY line_id DESC) = 1)
SELECT title AS row_key, 'features' AS family, 'f' || i AS qualifier, trim(p[i + 1], ' ' || chr(9)) AS value, line_id AS version
FROM last, range(1, 12) r(i)"""
