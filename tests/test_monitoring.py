import datetime as dt

import pytest
from pyspark.sql import Row

from marketlake.operators import gaps, health
from marketlake.plans import monitoring
from marketlake.schemas import PRICES
from tests.oracle import assert_same, duck, rows_of_spark, rows_of_sql

CASES = [
    (monitoring.last_hour_summary, health.LAST_HOUR_SUMMARY_SQL, True),
    (monitoring.record_count, health.RECORD_COUNT_SQL, True),
    (monitoring.time_bounds, health.TIME_BOUNDS_SQL, True),
    (monitoring.table_summary, health.TABLE_SUMMARY_SQL, True),
    (monitoring.freshness, health.FRESHNESS_SQL, True),
    (monitoring.insert_rate, health.INSERT_RATE_SQL, True),
    (monitoring.data_flowing, health.DATA_FLOWING_SQL, True),
    (monitoring.newest_bars, health.NEWEST_BARS_SQL, True),
    (monitoring.monitoring_snapshot, health.MONITORING_SNAPSHOT_SQL, True),
    (monitoring.item_missing_slots, gaps.ITEM_MISSING_SLOTS_SQL, False),
    (monitoring.item_gap_runs, gaps.ITEM_GAP_RUNS_SQL, False),
    (monitoring.missing_slots_day, gaps.MISSING_SLOTS_DAY_SQL, True),
    (monitoring.missing_slots_recent, gaps.MISSING_SLOTS_RECENT_SQL, True),
    (monitoring.missing_slots_range, gaps.MISSING_SLOTS_RANGE_SQL, True),
    (monitoring.slot_record_series, gaps.SLOT_RECORD_SERIES_SQL, True),
    (monitoring.completeness, gaps.COMPLETENESS_SQL, True),
    (monitoring.outages, gaps.OUTAGES_SQL, True),
    (monitoring.presence_heatmap, gaps.PRESENCE_HEATMAP_SQL, True),
    (monitoring.slot_fill_stats, gaps.SLOT_FILL_STATS_SQL, True),
    (monitoring.stale_items, gaps.STALE_ITEMS_SQL, True),
    (monitoring.silent_items, gaps.SILENT_ITEMS_SQL, True),
    (monitoring.item_coverage, gaps.ITEM_COVERAGE_SQL, True),
    (monitoring.recent_gaps, gaps.RECENT_GAPS_SQL, True),
    (monitoring.gap_resolution, gaps.GAP_RESOLUTION_SQL, False),
    (monitoring.gap_ledger_scan, gaps.GAP_LEDGER_SCAN_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_dir, folder, job, sql, ordered):
    root = f"{data_dir}/{folder}"
    got = rows_of_spark(job(spark, root))
    want = rows_of_sql(duck(root), sql)
    assert_same(got, want, ordered=ordered)


T0 = dt.datetime(2024, 1, 15, 10, 0, tzinfo=dt.timezone.utc)


def _bars(spark, rows):
    data = [Row(timestamp=t, item_id=i, avg_high_price=h, avg_low_price=lo, high_price_volume=hv,
                low_price_volume=lv, inserted_at=ins or t) for t, i, h, lo, hv, lv, ins in rows]
    return spark.createDataFrame(data, PRICES)


def _m(n):
    return T0 + dt.timedelta(minutes=n)


def _naive(x):
    return x.replace(tzinfo=None)


def test_missing_slots_and_runs_on_small_range(spark):
    prices = _bars(spark, [(_m(0), 1, 5, 4, 1, 1, None), (_m(15), 1, 5, 4, 1, 1, None),
                           (_m(25), 1, 5, 4, 1, 1, None)])
    slots = sorted(gaps.item_missing_slots(prices, _m(0), _m(25)).collect())
    assert [(r.gap_start, r.gap_end, r.missing_intervals) for r in slots] == [
        (_naive(_m(5)), _naive(_m(10)), 1), (_naive(_m(10)), _naive(_m(20)), 1), (_naive(_m(20)), _naive(_m(25)), 1)]
    runs = sorted(gaps.item_gap_runs(prices, _m(0), _m(25), _m(30)).collect())
    assert [(r.gap_start, r.gap_end, r.missing_intervals, r.duration_minutes) for r in runs] == [
        (_naive(_m(5)), _naive(_m(15)), 2, 10), (_naive(_m(20)), _naive(_m(25)), 1, 5)]


def test_runs_sum_to_missing_slots_on_odd_rows(spark):
    # Made-up rows: a repeated key, an off-grid bar and an item that is only present at the ends.
    prices = _bars(spark, [(_m(0), 1, 1, 1, 1, 1, None), (_m(0), 1, 2, 2, 2, 2, _m(9)),
                           (_m(7), 2, 1, 1, 1, 1, None), (_m(60), 3, 1, 1, 1, 1, None),
                           (_m(0), 3, None, None, None, None, None)])
    slots = gaps.item_missing_slots(prices, _m(0), _m(60)).count()
    runs = gaps.item_gap_runs(prices, _m(0), _m(60), _m(60)).groupBy().sum("missing_intervals").first()[0]
    assert slots == runs == 12 + 13 + 11


def test_completeness_grades(spark):
    now = _m(60)
    full = _bars(spark, [(_m(5 * i + 5), 1, 1, 1, 1, 1, None) for i in range(12)])
    row = gaps.completeness(full, now).first()
    assert (row.total_expected, row.total_actual, row.completeness_percentage, row.status) == (13, 12, 92.31, "PARTIAL")
    ten = _bars(spark, [(_m(5 * i + 5), 1, 1, 1, 1, 1, None) for i in range(10)])
    row = gaps.completeness(ten, now).first()
    assert (row.completeness_percentage, row.status) == (76.92, "CRITICAL")
    assert gaps.completeness(full, now, exact=True).first().status == "COMPLETE"


def test_outage_thresholds(spark):
    now = _m(60)
    ten_apart = _bars(spark, [(_m(0), 1, 1, 1, 1, 1, None), (_m(10), 1, 1, 1, 1, 1, None)])
    assert gaps.outages(ten_apart, now).count() == 0
    fifteen = _bars(spark, [(_m(0), 1, 1, 1, 1, 1, None), (_m(15), 1, 1, 1, 1, 1, None)])
    row = gaps.outages(fifteen, now).first()
    assert (row.duration_minutes, row.missing_intervals) == (15.0, 3)


@pytest.mark.parametrize("lag,grade", [(5, "HEALTHY"), (15, "WARNING"), (16, "CRITICAL")])
def test_freshness_grades(spark, lag, grade):
    prices = _bars(spark, [(_m(0), 1, 1, 1, 1, 1, None)])
    assert health.freshness(prices, _m(lag)).first().status == grade


def test_empty_table_reports(spark):
    empty = spark.createDataFrame([], PRICES)
    assert health.freshness(empty, T0).first().status == "CRITICAL"
    assert health.data_flowing(empty, T0).first().data_status == "NO - No recent data"
    assert health.record_count(empty).first().total_records == 0
    assert tuple(health.time_bounds(empty).first()) == (None, None, None)
    row = health.insert_rate(empty, T0).first()
    assert (row.avg_records_per_minute, row.minutes_sampled) == (None, 0)
    snap = health.monitoring_snapshot(empty, T0).first()
    assert (snap.freshness, snap.bars_last_hour, snap.data_flowing) == ("CRITICAL", 0, "NO - No recent data")


def test_heatmap_estimate_within_five_percent(spark, sf_dir):
    exact = {r.time_interval: r.unique_items for r in monitoring.presence_heatmap(spark, sf_dir).collect()}
    approx = {r.time_interval: r.unique_items_estimate for r in monitoring.presence_heatmap_approx(spark, sf_dir).collect()}
    assert exact and set(exact) <= set(approx)
    for bucket, n in exact.items():
        assert abs(approx[bucket] - n) <= 0.05 * n


def test_parameter_variants(spark):
    prices = _bars(spark, [(_m(0), 1, 1, 1, 1, 1, None), (_m(0), 1, 1, 1, 1, 1, _m(3)), (_m(5), 2, 1, 1, 1, 1, None),
                           (_m(20), 1, 1, 1, 1, 1, None)])
    # The grid starts at the range start unless aligned: 10:02 makes every slot missing.
    unaligned = [r.time for r in gaps.missing_slots_range(prices, _m(2), _m(20)).collect()]
    aligned = [r.time for r in gaps.missing_slots_range(prices, _m(2), _m(20), align=True).collect()]
    assert len(unaligned) == 4 and aligned == [_naive(_m(10)), _naive(_m(15))]
    sparse = gaps.slot_record_series(prices, _m(0), _m(20)).collect()
    assert [(r.records, r.gap_indicator) for r in sparse] == [(2, 0), (1, 0), (1, 0)]
    dense = gaps.slot_record_series(prices, _m(0), _m(20), dense=True).collect()
    assert [r.gap_indicator for r in dense] == [0, 0, 1, 1, 0]
    assert health.record_count(prices).first().total_records == 3
    assert health.record_count(prices, _m(20), "10 minutes").first().total_records == 1
    row = gaps.outages(prices, _m(30), exact=True).first()
    assert (row.outage_start, row.duration_minutes, row.missing_intervals) == (_naive(_m(5)), 15.0, 2)


def test_recent_gaps_status_filter(spark):
    from marketlake.schemas import DATA_GAPS

    cols = [f.name for f in DATA_GAPS.fields]

    def gap(gid, status, detected):
        values = dict.fromkeys(cols)
        values.update(gap_id=gid, gap_start=T0, gap_end=_m(5), status=status, detected_at=detected)
        return Row(**values)

    ledger = spark.createDataFrame([gap(1, "open", _m(10)), gap(2, "filled", _m(20)), gap(3, "open", _m(-20000)),
                                    gap(4, "OPEN", _m(30))], DATA_GAPS)
    assert [r.gap_id for r in gaps.recent_gaps(ledger, _m(60)).collect()] == [4, 2, 1]
    assert [r.gap_id for r in gaps.recent_gaps(ledger, _m(60), status="open").collect()] == [1]
