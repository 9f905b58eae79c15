"""Repaired tables and verified backups. The rows built here are made up for the tests."""

import datetime as dt
import os

import pytest

from marketlake import schemas
from marketlake.operators import quality, repair
from marketlake.plans import storage_jobs
from marketlake.sources import backups
from marketlake.sources.tables import Warehouse
from marketlake.sources.versioned import read_current
from tests.oracle import assert_same, duck, rows_of_spark, rows_of_sql

T0 = dt.datetime(2024, 3, 5, 8, tzinfo=dt.timezone.utc)
BROKEN = {("prices", "duplicate_key"), ("latest_prices", "orphan_item"), ("data_gaps", "bad_range"), ("data_gaps", "bad_status")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repaired_tables_break_no_rule_and_lose_no_row(spark, data_dir, folder, tmp_path):
    root, target = f"{data_dir}/{folder}", str(tmp_path)
    first = rows_of_spark(storage_jobs.constraint_repair(spark, root, target))
    assert_same(first, rows_of_sql(duck(root), repair.CONSTRAINT_REPAIR_SQL))
    wh = Warehouse(spark, root)
    tables = {name: read_current(spark, f"{target}/{name}", schemas.TABLES[name]) for name in ("prices", "latest_prices", "data_gaps")}
    found = quality.check_constraints(tables["prices"], wh.item_catalog, tables["latest_prices"], tables["data_gaps"], wh.ingest_log)
    assert not BROKEN & {(row.table_name, row.rule) for row in found.collect()}
    again = storage_jobs.constraint_repair(spark, root, target).collect()
    assert [(r.quarantined_rows, r.remaining_rows) for r in again] == [(0, row[3]) for row in first]
    for name, rows in tables.items():
        moved = read_current(spark, f"{target}/quarantine/{name}").select(*rows.columns)
        assert backups.compare_rows(getattr(wh, name), rows.unionByName(moved))[2] == 0


def test_the_earliest_of_repeated_bars_stays_whole(spark):
    at = [T0 + dt.timedelta(minutes=m) for m in range(4)]
    rows = [(at[0], 1, None, 5, 1, None, at[2]), (at[0], 1, 7, 6, 1, 1, at[3]), (at[0], 1, None, 5, 1, None, at[2]),
            (None, 1, 1, 1, 1, 1, None), (None, 1, 2, 2, 2, 2, at[1]), (at[1], None, 3, None, None, None, None)]
    repaired = repair.repair_prices(spark.createDataFrame(rows, schemas.PRICES))
    kept = spark.createDataFrame([rows[0], rows[4], rows[5]], schemas.PRICES)
    moved = spark.createDataFrame([rows[1], rows[2], rows[3]], schemas.PRICES)
    assert backups.compare_rows(repaired.kept, kept)[2] == 0
    assert backups.compare_rows(repaired.quarantined.drop("rule"), moved)[2] == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_backup_restores_every_row(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    report = storage_jobs.verified_backup(spark, root)
    assert_same(rows_of_spark(report.drop("bytes")), rows_of_sql(duck(root), backups.SOUND_BACKUP_SQL))
    assert report.filter("bytes > 0").count() == 6


def test_copies_nulls_and_types_count_as_differences(spark):
    left = spark.createDataFrame([(1, None)] * 3 + [(2, "a"), (3, "b")], "x int, y string")
    assert backups.compare_rows(left, spark.createDataFrame([(1, None), (2, "a"), (3, "B")], "x int, y string"))[2] == 4
    assert backups.compare_rows(left, left) == (5, 5, 0)
    assert backups.compare_rows(left, left.withColumn("x", left.x.cast("bigint")))[2] == 10


def test_damage_is_found_and_old_backups_expire(spark, tmp_path, monkeypatch):
    tables = {"quotes": spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "x int, y string"),
              "empty": spark.createDataFrame([], "z double")}
    store = backups.Backups(spark, str(tmp_path / "store"))

    def run(day):
        rows = backups.verified_backup(store, tables, T0 + dt.timedelta(days=day), str(tmp_path / f"restored-{day}")).collect()
        return [tuple(row)[:4] for row in rows]

    sound = [("quotes", 3, 3, 0), ("empty", 0, 0, 0)]
    assert run(0) == sound and run(10) == sound
    oldest = store.manifest().orderBy("made_at").first().backup
    assert not os.path.exists(tmp_path / "restored-0")
    restore = store.restore

    def damaged(target, backup=None):
        restored = restore(target, backup)
        return restored | {"quotes": restored["quotes"].filter("x = 1")}

    monkeypatch.setattr(store, "restore", damaged)
    # A backup that is not sound makes no older one expire.
    assert run(31) == [("quotes", 3, 2, 1), ("empty", 0, 0, 0)]
    assert os.path.exists(tmp_path / "store" / oldest)
    monkeypatch.setattr(store, "restore", restore)
    assert run(32) == sound
    assert not os.path.exists(tmp_path / "store" / oldest)
    assert store.manifest().select("backup").distinct().count() == 3 and store.latest().startswith("backup-20240406")
