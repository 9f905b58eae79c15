"""Dashboard refresh: every monitoring panel for one time point, published together.

All panels are computed for the same `now` and written as one new version of
the dashboard table (panel name plus each row as JSON), so readers switch from
one complete refresh to the next and never see a mix. Run it on the 5-minute
cadence with `now` set to the slot time.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import errors, feeds, gaps, health, market
from marketlake.operators.bars import in_last
from marketlake.session import scratch_path
from marketlake.sources.tables import Warehouse
from marketlake.sources.versioned import read_current, write_version


def panels(wh: Warehouse, now, recent: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every panel's rows for `now`. `recent` may hold the bars of the last day, read once for all panels over it."""
    p = wh.prices
    day = p if recent is None else recent
    # One collector-state plan feeds both collector panels, so identical shuffles can be reused.
    state = feeds.feed_state(wh.ingest_log)
    runs = feeds.backfill_progress(wh.ingest_log)
    return {
        "monitoring_snapshot": health.monitoring_snapshot(p, now),
        "table_summary": health.table_summary(p),
        "newest_bars": health.newest_bars(p),
        "bars_last_5_minutes": health.record_count(day, now, "5 minutes"),
        "last_hour_summary": health.last_hour_summary(day, now),
        "freshness": health.freshness(p, now),
        "data_flowing": health.data_flowing(day, now),
        "insert_rate": health.insert_rate(p, now),
        "completeness": gaps.completeness(day, now),
        "missing_slots_recent": gaps.missing_slots_recent(day, now),
        "outages": gaps.outages(day, now),
        "presence_heatmap": gaps.presence_heatmap(day, now),
        "slot_fill_stats": gaps.slot_fill_stats(day, now),
        "slot_volume_stats": market.slot_volume_stats(day, now),
        "stale_items": gaps.stale_items(day, now),
        "silent_items": gaps.silent_items(wh.item_catalog, day, now),
        "top_volume_items": market.top_volume_items(day, wh.item_catalog, now),
        "recent_gaps": gaps.recent_gaps(wh.data_gaps, now),
        "feed_status": feeds.feed_status(state, now),
        "feed_lag": feeds.feed_lag(state, now),
        "backfill_progress": runs,
        "active_backfills": feeds.active_backfills(runs),
        "error_summary": errors.error_summary(wh.collection_errors),
    }


def dashboard_refresh(spark: SparkSession, root: str, now=None, dashboard_root: str | None = None) -> DataFrame:
    """Computes every panel for `now` and publishes them as one version; returns it."""
    wh = Warehouse(spark, root)
    now = now or wh.as_of()
    recent = in_last(wh.prices, now, "24 hours").persist(StorageLevel.MEMORY_AND_DISK)
    rows = [df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
            for name, df in panels(wh, now, recent).items()]
    published = reduce(DataFrame.unionByName, rows).withColumn("refreshed_for", F.lit(now).cast("timestamp"))
    target = dashboard_root or scratch_path(spark, "dashboard")
    try:
        write_version(published, target)
    finally:
        recent.unpersist()
    return read_current(spark, target)
