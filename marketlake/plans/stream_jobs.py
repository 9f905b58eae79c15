"""Streaming jobs run to completion over a warehouse folder's landed payloads and bars.

Each job seeds its own store or snapshot (under the session's checkpoint
folder) from the folder's tables, runs the stream with `availableNow` so it
processes everything landed and stops, and returns the resulting table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.time import collect_times, SLOT, to_utc, ts
from marketlake.operators import gaps
from marketlake.plans.monitoring import append_to_ledger
from marketlake.plans.storage_jobs import bars_in_store
from marketlake.session import scratch_path
from marketlake.sources.tables import Warehouse, stream_path, table_path
from marketlake.sources.versioned import read_current, read_or, write_version
from marketlake.streaming import ingest, rollup, slot_stats


def live_bar_ingest(spark: SparkSession, root: str, store_root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Adds the bars of everything landed to the store at `store_root`, or to a new copy of the folder's bars.

    With the `checkpoint` of an earlier run, only payloads landed since then are read.
    """
    store = bars_in_store(spark, Warehouse(spark, root), store_root)
    inbox = stream_path(spark, table_path(root, "payloads"))
    ingest.stream_prices(spark, inbox, store.root, checkpoint or scratch_path(spark, "ingest-ckpt"),
                         available_now=True).awaitTermination()
    return store.read().select(*schemas.PRICE_COLUMNS)


def backfill_load(spark: SparkSession, root: str, store_root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Like `live_bar_ingest`, for the payloads of backfill feeds."""
    store = bars_in_store(spark, Warehouse(spark, root), store_root)
    inbox = stream_path(spark, table_path(root, "payloads"))
    ingest.run_backfill(spark, inbox, store.root, checkpoint or scratch_path(spark, "backfill-ckpt")).awaitTermination()
    return store.read().select(*schemas.PRICE_COLUMNS)


def gap_repair_cycle(spark: SparkSession, root: str, start=None, end=None, now=None, filled_by: str = "gap_check",
                     store_root: str | None = None, ledger_root: str | None = None) -> DataFrame:
    """Records missing slots as gaps, loads the landed backfill bars, closes the gaps they fill.

    Each step works on what the one before stored. Returns every gap of the final ledger with the
    number of its slots that still have no bar. By default the day before `now` is scanned.
    """
    wh = Warehouse(spark, root)
    now = to_utc(now or wh.as_of())
    start, end = start or now - dt.timedelta(days=1), end or now - SLOT
    store, ledger = bars_in_store(spark, wh, store_root), ledger_root or scratch_path(spark, "data_gaps")
    append_to_ledger(store.read(), read_or(wh.data_gaps, ledger), start, end, now, ledger)
    backfill_load(spark, root, store.root)
    bars = store.read()
    write_version(gaps.resolve_gaps(read_current(spark, ledger, schemas.DATA_GAPS), bars, now, filled_by), ledger)
    return gaps.remaining_intervals(read_current(spark, ledger, schemas.DATA_GAPS), bars)


def hourly_rollup_refresh(spark: SparkSession, root: str, store_root: str | None = None, rollup_root: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Live ingest that keeps the hourly rollup of the bars up to date; returns the rollup."""
    store = bars_in_store(spark, Warehouse(spark, root), store_root)
    table = rollup.rollup_table(spark, rollup_root or scratch_path(spark, "hourly-rollup"))
    refresh = lambda: rollup.refresh_rollup(store, table)
    refresh()
    inbox = stream_path(spark, table_path(root, "payloads"))
    ingest.stream_prices(spark, inbox, store.root, checkpoint or scratch_path(spark, "rollup-ckpt"), available_now=True,
                         then=refresh).awaitTermination()
    return table.read()


def latest_snapshot_refresh(spark: SparkSession, root: str, snapshot_root: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Applies everything landed to the snapshot at `snapshot_root`, or to a new copy of the folder's."""
    wh = Warehouse(spark, root)
    snapshot = ingest.latest_table(spark, snapshot_root or scratch_path(spark, "latest_prices"))
    if not snapshot.exists():
        snapshot.write(wh.latest_prices)
    inbox = stream_path(spark, table_path(root, "payloads"))
    ingest.stream_latest(spark, inbox, lambda: Warehouse(spark, root).item_catalog, snapshot.root,
                         checkpoint or scratch_path(spark, "latest-ckpt"), available_now=True).awaitTermination()
    return snapshot.read()


def stream_slot_stats(spark: SparkSession, root: str, lateness: str = "15 minutes") -> DataFrame:
    """Live slot statistics over the bars read as a stream, written to a Parquet sink.

    The stream emits each slot once the watermark passes it. When the landed
    bars run out, the slots still open (within `lateness` of the newest bar)
    are closed by one final batch over the same bars, as if the watermark had
    moved past the end of the input.
    """
    path = table_path(root, "prices")
    bars = spark.readStream.schema(schemas.PRICES).parquet(stream_path(spark, path))
    out = scratch_path(spark, "slot_stats")
    query = (slot_stats.stream_slot_stats(bars, lateness).writeStream.format("parquet").outputMode("append")
             .option("path", out).option("checkpointLocation", scratch_path(spark, "slot-stats-ckpt"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    emitted = spark.read.schema(slot_stats.OUTPUT_SCHEMA).parquet(out)
    [last] = collect_times(emitted, F.max("interval_time"))
    stored = spark.read.schema(schemas.PRICES).parquet(path)
    if last is not None:
        stored = stored.filter(F.col("timestamp") >= ts(to_utc(last) + SLOT))
    rest = slot_stats.slot_stats_batch(stored)
    if last is not None:
        rest = rest.filter(F.col("interval_time") > ts(last))
    # A stream sink folder is read through the stream's own commit log, so the
    # final slots go to a folder of their own.
    flushed = scratch_path(spark, "slot_stats_final")
    rest.select(*emitted.columns).write.parquet(flushed)
    return emitted.unionByName(spark.read.schema(slot_stats.OUTPUT_SCHEMA).parquet(flushed))
