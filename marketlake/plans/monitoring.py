"""Health, gap and completeness report jobs over a warehouse folder.

Range reports cover the day before the reporting time: start = now - 1 day,
end = now - 5 minutes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.time import to_utc
from marketlake.operators import gaps, health
from marketlake.session import scratch_path
from marketlake.sources.tables import Warehouse
from marketlake.sources.versioned import read_current, read_or, write_version

RESOLVED_BY = "gap_check"


def _last_day(now):
    now = to_utc(now)
    return now - dt.timedelta(days=1), now - dt.timedelta(minutes=5)


def last_hour_summary(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return health.last_hour_summary(wh.prices, now or wh.as_of())


def record_count(spark: SparkSession, root: str) -> DataFrame:
    return health.record_count(Warehouse(spark, root).prices)


def time_bounds(spark: SparkSession, root: str) -> DataFrame:
    return health.time_bounds(Warehouse(spark, root).prices)


def table_summary(spark: SparkSession, root: str) -> DataFrame:
    return health.table_summary(Warehouse(spark, root).prices)


def freshness(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return health.freshness(wh.prices, now or wh.as_of())


def insert_rate(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return health.insert_rate(wh.prices, now or wh.as_of())


def data_flowing(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return health.data_flowing(wh.prices, now or wh.as_of())


def newest_bars(spark: SparkSession, root: str) -> DataFrame:
    return health.newest_bars(Warehouse(spark, root).prices)


def monitoring_snapshot(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return health.monitoring_snapshot(wh.prices, now or wh.as_of())


def item_missing_slots(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    start, end = _last_day(now or wh.as_of())
    return gaps.item_missing_slots(wh.prices, start, end)


def item_gap_runs(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    now = now or wh.as_of()
    start, end = _last_day(now)
    return gaps.item_gap_runs(wh.prices, start, end, now)


def missing_slots_day(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return gaps.missing_slots_day(wh.prices, now or wh.as_of())


def missing_slots_recent(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return gaps.missing_slots_recent(wh.prices, now or wh.as_of())


def missing_slots_range(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    start, end = _last_day(now or wh.as_of())
    return gaps.missing_slots_range(wh.prices, start, end)


def slot_record_series(spark: SparkSession, root: str, now=None, dense: bool = False) -> DataFrame:
    wh = Warehouse(spark, root)
    start, end = _last_day(now or wh.as_of())
    return gaps.slot_record_series(wh.prices, start, end, dense=dense)


def completeness(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return gaps.completeness(wh.prices, now or wh.as_of())


def outages(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return gaps.outages(wh.prices, now or wh.as_of())


def presence_heatmap(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return gaps.presence_heatmap(wh.prices, now or wh.as_of())


def presence_heatmap_approx(spark: SparkSession, root: str) -> DataFrame:
    """Over the whole stored history."""
    wh = Warehouse(spark, root)
    start, end = wh.time_bounds()
    if start is None:
        return gaps.presence_heatmap_approx(wh.prices.limit(0), dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 1))
    return gaps.presence_heatmap_approx(wh.prices, start, end)


def slot_fill_stats(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return gaps.slot_fill_stats(wh.prices, now or wh.as_of())


def stale_items(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return gaps.stale_items(wh.prices, now or wh.as_of())


def silent_items(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return gaps.silent_items(wh.item_catalog, wh.prices, now or wh.as_of())


def item_coverage(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return gaps.item_coverage(wh.prices, wh.item_catalog, now or wh.as_of())


def recent_gaps(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return gaps.recent_gaps(wh.data_gaps, now or wh.as_of())


def gap_ledger_trend(spark: SparkSession, root: str) -> DataFrame:
    return gaps.gap_ledger_trend(Warehouse(spark, root).data_gaps)


def gap_resolution(spark: SparkSession, root: str, now=None, ledger_root: str | None = None) -> DataFrame:
    """Marks covered open gaps filled and writes the ledger as a new version.

    Returns the new version as read back.
    """
    wh = Warehouse(spark, root)
    updated = gaps.resolve_gaps(read_or(wh.data_gaps, ledger_root), wh.prices, now or wh.as_of(), RESOLVED_BY)
    target = ledger_root or scratch_path(spark, "data_gaps")
    write_version(updated, target)
    return read_current(spark, target)


def append_to_ledger(prices: DataFrame, ledger: DataFrame, start, end, now, target: str) -> int:
    """Writes `ledger` plus the new gaps in [start, end] as the next version at `target`.

    New gaps get ids above the returned one, the highest so far. They are materialised by a reliable
    checkpoint before ids are assigned, so a recomputed task yields the same ids.
    """
    fresh = gaps.new_ledger_gaps(prices, ledger, start, end, now).checkpoint()
    top = ledger.agg(F.max("gap_id")).first()[0] or 0
    appended = fresh.withColumns({"gap_id": F.lit(top) + 1 + F.monotonically_increasing_id(), "fill_attempts": F.lit(0)})
    write_version(ledger.unionByName(appended, allowMissingColumns=True), target)
    return top


def gap_ledger_scan(spark: SparkSession, root: str, now=None, ledger_root: str | None = None) -> DataFrame:
    """Finds new gap runs over the last day, appends them to the ledger with fresh ids and returns them."""
    wh = Warehouse(spark, root)
    now = now or wh.as_of()
    target = ledger_root or scratch_path(spark, "data_gaps")
    top = append_to_ledger(wh.prices, read_or(wh.data_gaps, ledger_root), *_last_day(now), now, target)
    ledger = read_current(spark, target)
    return ledger.filter(F.col("gap_id") > F.lit(top)).select(
        "item_id", "gap_start", "gap_end", "duration_minutes", "expected_intervals", "missing_intervals",
        "status", "detected_at", "detected_by")
