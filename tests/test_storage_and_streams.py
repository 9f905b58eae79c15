import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.plans import storage_jobs, stream_jobs
from marketlake.session import scratch_path
from marketlake.sources import bar_store
from marketlake.sources.bar_store import BarStore
from marketlake.sources.tables import Warehouse, stream_path, table_path
from marketlake.streaming import ingest, rollup
from tests.oracle import assert_same, duck, rows_of_spark, rows_of_sql


def test_live_ingest_restart_adds_nothing(spark, sf_dir):
    wh = Warehouse(spark, sf_dir)
    store = BarStore(spark, scratch_path(spark, "prices-test"))
    store.append(wh.prices)
    inbox = stream_path(spark, table_path(sf_dir, "payloads"))
    checkpoint = scratch_path(spark, "ckpt-test")
    ingest.stream_prices(spark, inbox, store.root, checkpoint, available_now=True).awaitTermination()
    first = store.read().count()
    ingest.stream_prices(spark, inbox, store.root, checkpoint, available_now=True).awaitTermination()
    assert store.read().count() == first
    # A fresh checkpoint replays the whole inbox; the store still gains nothing.
    ingest.stream_prices(spark, inbox, store.root, scratch_path(spark, "ckpt-test"),
                         available_now=True).awaitTermination()
    assert store.read().count() == first
    assert first > wh.prices.count()


def test_store_range_read_prunes_days(spark, sf_dir):
    wh = Warehouse(spark, sf_dir)
    store = bar_store.write_prices(spark, wh.prices, scratch_path(spark, "prices-prune"))
    end = dt.datetime(2026, 12, 31, 12, tzinfo=dt.timezone.utc)
    rows = bar_store.read_prices_range(store, end - dt.timedelta(hours=6), end)
    files = rows.inputFiles()
    assert files and all("/day=2026-12-31/" in f for f in files)
    assert bar_store.read_prices_range(store, end, end - dt.timedelta(hours=1)).count() == 0


def test_compaction_keeps_rows_and_reports_savings(spark, sf_dir):
    wh = Warehouse(spark, sf_dir)
    store = BarStore(spark, scratch_path(spark, "prices-compact"))
    # Two appends give each old day two batches, which compaction merges into one.
    store.append(wh.prices.filter(F.col("item_id") % 2 == 0))
    store.append(wh.prices.filter(F.col("item_id") % 2 == 1))
    now = wh.as_of()
    rewritten = store.compact(now)
    assert rewritten
    assert sorted(rows_of_spark(store.read().select(*schemas.PRICE_COLUMNS))) == sorted(rows_of_spark(wh.prices))
    report = {r.day: r for r in bar_store.storage_report(store).collect()}
    assert all(report[d].saved_pct is not None and report[d].files >= 1 for d in rewritten)
    assert sum(r.rows for r in report.values()) == wh.prices.count()


def test_retention_drops_whole_old_days(spark, sf_dir):
    wh = Warehouse(spark, sf_dir)
    store = bar_store.write_prices(spark, wh.prices, scratch_path(spark, "prices-retention"))
    now = dt.datetime(2027, 1, 31, 6, tzinfo=dt.timezone.utc)
    with pytest.warns(UserWarning):
        kept = bar_store.apply_retention(store, wh.ingest_log, now, months=1)
    cutoff = dt.datetime(2026, 12, 31, 6)
    days = {r[0] for r in kept.select(F.to_date("timestamp")).distinct().collect()}
    assert days and min(days) == cutoff.date()
    assert kept.count() == wh.prices.filter(F.to_date("timestamp") >= F.lit(cutoff.date())).count()


def test_stream_slot_stats_within_batch_bounds(spark, sf_dir):
    from marketlake.operators.bars import first_arrival
    from marketlake.functions.time import floor_to

    got = {r.interval_time: r for r in stream_jobs.stream_slot_stats(spark, sf_dir).collect()}
    bars = first_arrival(Warehouse(spark, sf_dir).prices)
    exact = {r.interval_time: r for r in bars.groupBy(floor_to("timestamp", "5 minutes").alias("interval_time")).agg(
        F.count("*").alias("bars"), F.countDistinct("item_id").alias("unique_items"),
        F.sum(F.coalesce("high_price_volume", F.lit(0)) + F.coalesce("low_price_volume", F.lit(0))).alias("combined"),
    ).collect()}
    assert got and set(got) == set(exact)
    for bucket, row in got.items():
        assert row.bars <= exact[bucket].bars and row.unique_items <= exact[bucket].unique_items
        assert row.combined_volume <= exact[bucket].combined


def test_dashboard_publishes_every_panel_together(spark, sf_dir):
    from marketlake.plans import dashboard
    from marketlake.sources.versioned import committed_versions

    target = scratch_path(spark, "dashboard-test")
    published = dashboard.dashboard_refresh(spark, sf_dir, dashboard_root=target)
    wh = Warehouse(spark, sf_dir)
    expected = {name: df.count() for name, df in dashboard.panels(wh, wh.as_of()).items()}
    got = {r.panel: r["count"] for r in published.groupBy("panel").count().collect()}
    assert {k: v for k, v in expected.items() if v} == got
    assert published.select("refreshed_for").distinct().count() == 1
    dashboard.dashboard_refresh(spark, sf_dir, dashboard_root=target)
    assert committed_versions(spark, target) == [1, 2]


def test_snapshot_stream_restart_and_replay_change_nothing(spark, sf_dir, tmp_path):
    snapshot, checkpoint = str(tmp_path / "latest"), str(tmp_path / "checkpoint")
    parts = lambda: len(list((tmp_path / "latest" / "parts").iterdir()))
    first = sorted(rows_of_spark(stream_jobs.latest_snapshot_refresh(spark, sf_dir, snapshot, checkpoint)))
    written = parts()
    assert sorted(rows_of_spark(stream_jobs.latest_snapshot_refresh(spark, sf_dir, snapshot, checkpoint))) == first
    assert parts() == written
    assert sorted(rows_of_spark(stream_jobs.latest_snapshot_refresh(spark, sf_dir, snapshot))) == first


def _bars(spark, *rows):
    """Made-up bars: (day of January 2024, item id)."""
    at = lambda day: dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(at(day), item, 5, 4, 1, 1, at(day)) for day, item in rows], schemas.PRICES)


def test_bars_appended_during_a_compaction_stay(spark, tmp_path, monkeypatch):
    store = BarStore(spark, str(tmp_path / "store"))
    store.append(_bars(spark, (1, 1), (2, 1)))
    store.append(_bars(spark, (1, 2)))
    write = BarStore._write_batch

    def write_while_bars_arrive(self, rows, newest_first=False, unique=False):
        if newest_first:
            BarStore(spark, self.root).append(_bars(spark, (1, 3), (9, 3)))
        return write(self, rows, newest_first, unique)

    monkeypatch.setattr(BarStore, "_write_batch", write_while_bars_arrive)
    assert len(store.compact(dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc))) == 2
    assert sorted(r.item_id for r in store.read().collect()) == [1, 1, 2, 3, 3]
    monkeypatch.undo()
    store.compact(dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc))
    assert store.compact(dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)) == []


def test_writes_go_on_after_an_interrupted_commit_and_conflicts_are_found(spark, tmp_path, monkeypatch):
    from marketlake.sources import versioned

    monkeypatch.setattr(versioned, "PATIENCE", 0.5)
    root = str(tmp_path / "table")
    versioned.write_version(spark.range(1), root)
    (tmp_path / "table" / "claimed=000000000002").touch()
    (tmp_path / "table" / "v=000000000003").mkdir()
    versioned.write_version(spark.range(5), root, after=1)
    assert versioned.committed_versions(spark, root) == [1, 4]
    with pytest.raises(versioned.VersionConflict):
        versioned.write_version(spark.range(7), root, after=1)
    assert versioned.read_current(spark, root).count() == 5


def test_collected_times_do_not_depend_on_the_local_time_zone(spark, monkeypatch):
    import time

    from marketlake.functions.time import collect_times

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        [newest] = collect_times(_bars(spark, (3, 1)), F.max("timestamp"))
    finally:
        monkeypatch.undo()
        time.tzset()
    assert newest == dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)


def test_bars_without_a_timestamp_are_kept(spark, tmp_path):
    store = BarStore(spark, str(tmp_path / "store"))
    lost = _bars(spark, (1, 7)).withColumn("timestamp", F.lit(None).cast("timestamp"))
    store.append(_bars(spark, (1, 1), (2, 1)).unionByName(lost))
    store.append(lost)
    now = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    ids = lambda rows: sorted(r.item_id for r in rows.collect())
    assert ids(store.read()) == [1, 1, 7, 7] and ids(store.read(dt.datetime(2024, 1, 1), now)) == [1, 1]
    assert ids(bar_store.compact_prices(store, now)) == [1, 1, 7, 7]
    assert [(r.day and r.day.day, r.rows) for r in bar_store.storage_report(store).collect()] == [(2, 1), (1, 1), (None, 2)]
    assert len(bar_store.storage_maintenance(store, now, months=1).collect()) == 2
    assert ids(store.read()) == [7, 7]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_maintenance_matches_expected_sql_and_frees_the_disk(spark, data_dir, folder, tmp_path):
    root, store_root = f"{data_dir}/{folder}", str(tmp_path / "store")
    report = storage_jobs.storage_maintenance(spark, root, store_root=store_root)
    assert_same(rows_of_spark(report.drop("bytes_freed")), rows_of_sql(duck(root), bar_store.STORAGE_MAINTENANCE_SQL))
    assert BarStore(spark, store_root).leftovers() == []


def test_maintenance_deletes_dropped_and_replaced_files_once_no_reader_needs_them(spark, tmp_path):
    store = BarStore(spark, str(tmp_path / "store"))
    for item in (1, 2):
        store.append(_bars(spark, *[(day, item) for day in (1, 2, 20, 30)]))
    now = dt.datetime(2024, 2, 2, tzinfo=dt.timezone.utc)
    files = lambda: len(list((tmp_path / "store" / "data").rglob("*.parquet")))
    before = files()
    with store.reading() as rows:
        report = bar_store.storage_maintenance(store, now, months=1)
        assert sorted((r.day.day, r.action, r.rows_before, r.rows_after) for r in report.collect()) == [
            (1, "dropped", 2, 0), (2, "compacted", 2, 2), (20, "compacted", 2, 2), (30, "kept", 2, 2)]
        assert {r.bytes_freed <= 0 for r in report.collect()} == {True}
        assert rows.count() == 8 and files() > before and len(store.leftovers()) == 6
    assert len(store.sweep()) == 6 and store.leftovers() == [] and files() < before
    assert store.read().count() == 6
    again = bar_store.storage_maintenance(store, now, months=1)
    assert sorted((r.day.day, r.action, r.bytes_freed) for r in again.collect()) == [
        (2, "compacted", 0), (20, "compacted", 0), (30, "kept", 0)]


def test_files_of_another_process_are_listed_and_not_deleted(spark, tmp_path, monkeypatch):
    from marketlake.sources import own_files

    store = BarStore(spark, str(tmp_path / "store"))
    store.append(_bars(spark, (1, 1)))
    monkeypatch.setattr(own_files, "_written", set())
    [r] = bar_store.storage_maintenance(store, dt.datetime(2025, 1, 1)).collect()
    assert (r.action, r.rows_after, r.bytes_freed) == ("dropped", 0, 0) and len(store.leftovers()) == 1


def test_a_writer_keeps_its_newest_versions_only(spark, tmp_path, monkeypatch):
    from marketlake.sources import versioned

    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 2)
    root = str(tmp_path / "table")
    for n in range(1, 5):
        versioned.write_version(spark.range(n), root)
    assert versioned.committed_versions(spark, root) == [3, 4] and versioned.read_current(spark, root).count() == 4


def test_keyed_table_keeps_the_newest_row_of_each_key_when_folded(spark, tmp_path, monkeypatch):
    from marketlake.sources import keyed_table

    monkeypatch.setattr(keyed_table, "FOLD_AFTER", 3)
    schema = spark.createDataFrame([], "id int, v string").schema
    table, expected = keyed_table.KeyedTable(spark, str(tmp_path / "t"), schema, ["id"]), {}
    assert table.read().count() == 0 and table.note() is None
    for n, rows in enumerate([{1: "a", 2: "b"}, {2: None}, {3: "c"}, {1: "z"}, {}, {4: "d"}, {4: "e"}]):
        table.write(spark.createDataFrame(list(rows.items()), schema), f"note {n}")
        expected |= rows
        assert dict(map(tuple, table.read().collect())) == expected and table.note() == f"note {n}"
    assert len(list((tmp_path / "t" / "parts").iterdir())) < 7


def test_rollup_follows_late_bars_and_reads_touched_days_only(spark, tmp_path):
    store, table = BarStore(spark, str(tmp_path / "store")), rollup.rollup_table(spark, str(tmp_path / "rollup"))

    def same_as_afresh():
        return sorted(map(tuple, table.read().collect())) == sorted(map(tuple, rollup.hourly_rollup(store.read()).collect()))

    store.append(_bars(spark, (1, 1), (1, 1), (2, 1), (2, 2), (9, 1)))
    assert rollup.refresh_rollup(store, table) == 3 and same_as_afresh()
    store.append(_bars(spark, (2, 3)), unique=True)
    assert rollup.refresh_rollup(store, table) == 1 and same_as_afresh()
    newest = max((tmp_path / "rollup" / "parts").iterdir(), key=lambda part: part.stat().st_mtime)
    assert [r.item_id for r in spark.read.parquet(str(newest)).collect()] == [3]
    # Bars that a compaction takes in before the rollup has seen them are not lost.
    store.append(_bars(spark, (1, 7)), unique=True)
    store.compact(dt.datetime(2024, 1, 10))
    assert rollup.refresh_rollup(store, table) == 2 and same_as_afresh()
    assert rollup.refresh_rollup(store, table) == 0
