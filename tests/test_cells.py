from __future__ import annotations

import datetime as dt

import pytest

from tributary.operators import cells
from tributary.plans import cell_jobs
from tributary.sources.cell_store import CellStore
from tributary.sources.tables import CELL_PUTS, TABLE_FAMILIES

T0 = dt.datetime(2026, 1, 1)


def families(spark):
    return spark.createDataFrame(
        [("t", "profile", T0), ("t", "account", T0), ("t", "profile", T0 + dt.timedelta(days=1))], TABLE_FAMILIES
    )


def puts(spark, rows):
    data = [(i + 1, tbl, key, fam, q, v, ver, T0 + dt.timedelta(seconds=i)) for i, (tbl, key, fam, q, v, ver) in enumerate(rows)]
    return spark.createDataFrame(data, CELL_PUTS)


CASE = [
    ("t", "row2", "profile", "name", "old", 1),
    ("t", "row2", "profile", "name", "new", 2),
    ("t", "row10", "profile", "name", "ten", 1),
    ("t", "row3", "account", "tier", "gold", 1),
]


def test_scan_order_and_columns(spark):
    cur = cells.current_cells(cells.valid_puts(puts(spark, CASE), families(spark)))
    assert [r["value"] for r in cells.scan(cur, "t").collect()] == ["ten", "new", "gold"]
    only = cur.where(cells.column_filter([("profile", "name")]))
    assert sorted(r["row_key"] for r in only.collect()) == ["row10", "row2"]


def test_equal_versions_go_to_later_put(spark):
    rows = [("t", "k", "profile", "q", "first", 5), ("t", "k", "profile", "q", "second", 5), ("t", "k", "profile", "q", "older", 4)]
    cur = cells.current_cells(cells.valid_puts(puts(spark, rows), families(spark))).collect()
    assert [(r["value"], r["version"]) for r in cur] == [("second", 5)]


def test_rejections(spark):
    rows = [
        ("x", "k", "profile", "q", "v", 1),
        ("t", "k", "Profile", "q", "v", 1),
        ("t", "k", "profile", "q", None, 1),
        ("t", "k", "profile", "q", "", 1),
    ]
    got = {r["put_id"]: r["reason"] for r in cells.rejected_puts(puts(spark, rows), families(spark)).collect()}
    assert got == {1: "undeclared_table", 2: "undeclared_family", 3: "null_value"}


def test_version_counts_ignore_copies(spark):
    base = puts(spark, [("t", "k", "profile", "q", "a", 1), ("t", "k", "profile", "q", "b", 2)])
    doubled = base.unionByName(base.where("put_id = 1"))
    got = cells.cell_version_counts(cells.valid_puts(doubled, families(spark))).first()
    assert (got["n_puts"], got["n_versions"], got["current_version"]) == (2, 2, 2)


def test_undeclared_table_scan_is_an_error(spark):
    with pytest.raises(ValueError):
        cells.require_table(families(spark), "nope")
    with pytest.raises(ValueError):
        cells.require_families(families(spark), "t", ["misc"])


def test_store_round_trip_is_idempotent(spark):
    store = CellStore(spark)
    store.create_declared(families(spark))
    store.create_declared(families(spark))
    batch = puts(spark, CASE + [("t", "row9", "misc", "q", "v", 1)])
    store.put(batch)
    first = sorted(tuple(r) for r in store.scan("t").collect())
    store.put(batch)
    assert sorted(tuple(r) for r in store.scan("t").collect()) == first
    assert [r["value"] for r in store.scan("t").collect()] == ["ten", "new", "gold"]
    assert [r["reason"] for r in store.rejected().collect()] == ["undeclared_family"]
    with pytest.raises(ValueError):
        store.scan_columns("t", [("misc", "q")])
    store.drop_table("t")
    assert store.tables() == []


def test_cell_table_job_prints_the_scan_in_key_order(spark, small_dir, capsys):
    lines = cell_jobs.cell_table_job_run(spark, small_dir, CellStore(spark))
    rows = cell_jobs.cell_table_job(spark, small_dir).collect()
    assert [line.split(" ")[0] for line in lines] == [r["row_key"] for r in rows]
    assert [line.split(" ")[0] for line in lines] == sorted(line.split(" ")[0] for line in lines)
    first = rows[0]
    assert lines[0] == f"{first['row_key']} name={first['name'] or ''} city={first['city'] or ''} level={first['level'] or ''}"
    assert capsys.readouterr().out.splitlines() == lines


def test_cell_store_keeps_names_exactly(spark):
    store = CellStore(spark)
    names = ["Powers", "powers", "größe-1", "_50_owers"]
    for i, name in enumerate(names):
        store.create_table(name, ["Info", "info-2"])
        row = (i, name, "r", "Info", "q", name, 1, T0)
        store.put(spark.createDataFrame([row], CELL_PUTS))
    store.put(spark.createDataFrame([(9, "Powers", "r", "info-2", "q", "more", 1, T0)], CELL_PUTS))
    assert store.tables() == sorted(names) and store.families("Powers") == ["Info", "info-2"]
    assert {name: [r["value"] for r in store.scan(name).collect()] for name in names} == {
        name: [name, "more"] if name == "Powers" else [name] for name in names
    }
    assert store.rejected().count() == 0


def test_a_put_rewrites_only_the_buckets_it_touches(spark):
    store = CellStore(spark)
    store.create_table("t", ["profile", "account"], buckets=8)
    batch = [("t", f"row{i}", f, "q", "old", 1) for i in range(60) for f in ("profile", "account")]
    store.put(puts(spark, batch))
    files = lambda: set(store.cells("t").select("_metadata.file_path").distinct().toPandas()["file_path"])
    before = files()
    assert len(before) == 16
    store.put(puts(spark, [("t", "row7", "profile", "q", "new", 2)]))
    assert len(before & files()) == 15 and len(files()) == 16
    values = {(r["row_key"], r["family"]): r["value"] for r in store.scan("t").collect()}
    assert len(values) == 120 and [k for k, v in values.items() if v == "new"] == [("row7", "profile")]


def test_import_is_the_same_again_and_keeps_the_last_line_of_a_title(spark, tmp_path):
    numbers = ",".join(f" {i}.50\t" for i in range(10))
    rows = [(3, f'"Å",{numbers},7'), (9, f"Å,{numbers},9e0"), (4, f"å,{numbers},8"), (5, "Å,1,2"), (6, None)]
    spark.createDataFrame(rows, "line_id long, line string").write.parquet(f"{tmp_path}/named_point_lines.parquet")
    store = CellStore(spark)
    first = cell_jobs.import_named_points(spark, str(tmp_path), store).collect()
    assert cell_jobs.import_named_points(spark, str(tmp_path), store).collect() == first
    assert [(r["row_key"], r["qualifier"], r["value"], r["version"]) for r in first[:4]] == [
        ("Å", "f1", "0.50", 9), ("Å", "f10", "9.50", 9), ("Å", "f11", "9e0", 9), ("Å", "f2", "1.50", 9),
    ]
    assert len(first) == 22 and sorted(r["line_id"] for r in store.rejected_lines().collect()) == [5, 6]
