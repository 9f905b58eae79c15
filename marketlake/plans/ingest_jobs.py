"""Payload decoding, merge and data-quality jobs over a warehouse folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from marketlake.operators import catalog, merge, quality
from marketlake.plans.storage_jobs import bars_in_store
from marketlake.session import scratch_path
from marketlake.sources import payloads as P
from marketlake.sources import timestamps as T
from marketlake.sources.tables import Warehouse
from marketlake.sources.versioned import read_current, read_or, write_version
from marketlake.streaming import ingest_runs

log = logging.getLogger(__name__)


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    return P.payload_tags(Warehouse(spark, root).payloads)


def decode_bars(spark: SparkSession, root: str) -> DataFrame:
    bars = P.decode_bars(Warehouse(spark, root).payloads)
    return bars.select("arrival", "feed", "item_id", *P.BAR_FIELDS, "body_ts")


def decode_quotes(spark: SparkSession, root: str) -> DataFrame:
    quotes = P.decode_quotes(Warehouse(spark, root).payloads)
    return quotes.select("arrival", "item_id", "timestamp", "avg_high_price", "avg_low_price",
                         "high_price_volume", "low_price_volume")


def decode_catalog(spark: SparkSession, root: str) -> DataFrame:
    return P.decode_catalog(Warehouse(spark, root).catalog_payloads)


def catalog_ids(spark: SparkSession, root: str) -> DataFrame:
    return P.catalog_ids(Warehouse(spark, root).catalog_payloads)


def normalize_timestamps(spark: SparkSession, root: str, strict: bool = True) -> DataFrame:
    return T.normalize_timestamps(Warehouse(spark, root).payloads, strict=strict)


def audit_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return T.audit_timestamps(Warehouse(spark, root).payloads)


def resolve_slots(spark: SparkSession, root: str) -> DataFrame:
    return P.resolve_slots(Warehouse(spark, root).payloads)


def append_prices(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return merge.append_prices(wh.prices, P.decode_bars(wh.payloads), P.resolve_slots(wh.payloads))


def upsert_latest(spark: SparkSession, root: str, by_event_time: bool = False) -> DataFrame:
    wh = Warehouse(spark, root)
    return merge.upsert_latest(wh.latest_prices, merge.live_bar_candidates(wh.payloads), wh.item_catalog,
                               by_event_time=by_event_time)


def merge_items_changes(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return merge.merge_items_changes(wh.item_catalog, P.newest_catalog(wh.catalog_payloads))


def catalog_refresh(spark: SparkSession, root: str, now=None, catalog_root: str | None = None) -> DataFrame:
    """Merges the newest usable catalog payload, writes the catalog as a new version and logs how
    many items were added and updated."""
    wh = Warehouse(spark, root)
    items, incoming = read_or(wh.item_catalog, catalog_root), P.newest_catalog(wh.catalog_payloads)
    counts = Observation()
    merged = merge.merge_items(items, incoming, now or wh.as_of("catalog_payloads", "received_at"), counts)
    target = catalog_root or scratch_path(spark, "item_catalog")
    write_version(merged, target)
    log.info("catalog refresh: %d items added, %d updated", counts.get["added"], counts.get["updated"])
    return read_current(spark, target)


def catalog_refresh_log(spark: SparkSession, root: str, now=None, catalog_root: str | None = None) -> DataFrame:
    """Applies every landed catalog payload, writes the final catalog as a new version and returns the log."""
    wh = Warehouse(spark, root)
    items = read_or(wh.item_catalog, catalog_root)
    merged = merge.merge_items(items, catalog.last_entries(wh.catalog_payloads),
                              now or wh.as_of("catalog_payloads", "received_at"))
    write_version(merged, catalog_root or scratch_path(spark, "item_catalog"))
    return catalog.catalog_refresh_log(items, wh.catalog_payloads)


def batch_metrics(spark: SparkSession, root: str, metrics_root: str | None = None) -> DataFrame:
    """Per landed bar payload metrics, appended to a collection metrics table."""
    wh = Warehouse(spark, root)
    metrics = merge.batch_metrics(wh.payloads, wh.prices)
    target = metrics_root or scratch_path(spark, "collection_metrics")
    write_version(metrics if metrics_root is None else read_or(metrics.limit(0), metrics_root).unionByName(metrics), target)
    return read_current(spark, target)


def daily_ingest_runs(spark: SparkSession, root: str, store_root: str | None = None, history_root: str | None = None) -> DataFrame:
    wh = Warehouse(spark, root)
    return ingest_runs.daily_ingest_runs(bars_in_store(spark, wh, store_root), wh.payloads,
                                         history_root or scratch_path(spark, "ingest-runs"))


def payload_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.payload_quality_report(Warehouse(spark, root).payloads)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return quality.check_constraints(wh.prices, wh.item_catalog, wh.latest_prices, wh.data_gaps, wh.ingest_log)
