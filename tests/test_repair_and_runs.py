import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import gaps
from marketlake.plans import stream_jobs
from marketlake.sources.bar_store import BarStore
from marketlake.sources.tables import Warehouse
from marketlake.streaming import ingest_runs
from tests.oracle import assert_same, duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_cycle_matches_expected_sql_and_repeats_cleanly(spark, data_dir, folder, tmp_path):
    root, store, ledger = f"{data_dir}/{folder}", str(tmp_path / "store"), str(tmp_path / "ledger")
    expected = rows_of_sql(duck(root), gaps.GAP_REPAIR_CYCLE_SQL)
    # The reporting time of the folder: later runs have newer bars in the store.
    now = Warehouse(spark, root).as_of()
    for _ in range(2):
        assert_same(rows_of_spark(stream_jobs.gap_repair_cycle(spark, root, now=now, store_root=store, ledger_root=ledger)), expected)
    ids = spark.read.parquet(f"{ledger}/v=000000000004").select("gap_id")
    assert ids.count() == ids.distinct().count()


def _payload(arrival, day, item, price=5, feed="realtime_collector-s00"):
    """A made-up bar payload landed in January 2024 for the slot at midnight of that day."""
    at = dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)
    body = f'{{"data": {{"{item}": {{"avgHighPrice": {price}}}}}}}' if item else "{"
    return (arrival, feed, "5m", at, at + dt.timedelta(minutes=1), body)


def test_a_run_that_dies_between_bars_and_history_is_counted_once(spark, tmp_path, monkeypatch):
    payloads = spark.createDataFrame(
        [_payload(1, 1, 10), _payload(2, 1, None), _payload(3, 1, 10, 7), _payload(4, 2, 11)], schemas.PAYLOADS)
    store, history = BarStore(spark, str(tmp_path / "store")), str(tmp_path / "history")
    publish = ingest_runs._publish

    def die(*_):
        raise InterruptedError

    monkeypatch.setattr(ingest_runs, "_publish", die)
    with pytest.raises(InterruptedError):
        ingest_runs.daily_ingest_runs(store, payloads, history)
    monkeypatch.setattr(ingest_runs, "_publish", publish)
    assert store.read().count() == 1
    for _ in range(2):
        rows = ingest_runs.daily_ingest_runs(store, payloads, history).orderBy("run_date").drop("newest_bar").collect()
        assert [(r.run_date.day, *r[1:]) for r in rows] == [(1, 3, 1, 2, 1, 1, 1), (2, 1, 0, 1, 1, 0, 2)]
        assert store.read().count() == 2
    store.compact(dt.datetime(2024, 3, 1))
    assert ingest_runs.daily_ingest_runs(store, payloads, history).count() == 2 and store.runs().count() == 2


def test_coverage_of_gaps_of_any_length(spark):
    at = lambda minutes: dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)
    # Made-up bars of item 1 at 0, 5, 10, 12 and 20 minutes and of item 2 at 15, some of them twice.
    bars = spark.createDataFrame([(at(m), item, 1, 1, 1, 1, at(0)) for m, item in (
        (0, 1), (5, 1), (5, 1), (10, 1), (12, 1), (20, 1), (15, 2))], schemas.PRICES)
    spans = [(1, 0, 15), (1, 0, 20), (1, 2, 13), (1, 2, 14), (None, 0, 25), (None, 0, 525_600), (2, 15, 20), (3, 0, 5), (1, 5, 5), (1, 0, 15)]
    ledger = spark.createDataFrame([(n, item, at(a), at(b), "open") for n, (item, a, b) in enumerate(spans)],
                                   "gap_id long, item_id long, gap_start timestamp, gap_end timestamp, status string")
    for field in schemas.DATA_GAPS.fields:
        if field.name not in ledger.columns:
            ledger = ledger.withColumn(field.name, F.lit(None).cast(field.dataType))
    # Slots of a gap lie every 5 minutes from its start, so (2, 13) has those at 2, 7 and 12.
    left = {(r.item_id, r.gap_start, r.gap_end): r.remaining_intervals for r in gaps.remaining_intervals(ledger, bars).collect()}
    assert sorted(left.values()) == sorted([0, 1, 2, 2, 0, 105_115, 0, 1, 0])
    resolved = {r.gap_id for r in gaps.resolve_gaps(ledger, bars, at(0), "x").collect() if r.status == "filled"}
    assert resolved == {0, 4, 6, 9}
