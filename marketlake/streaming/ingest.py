"""Streaming ingest of landed payloads into the bar store and the latest-price snapshot.

Delivery is at least once: a micro-batch can be replayed after a failure. Every
write is therefore idempotent: bars are appended only for (timestamp, item_id)
keys the store does not hold yet, so a replay or a restart adds nothing. There
is no watermark on ingest, so late payloads of any age are accepted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake import schemas
from marketlake.functions.time import collect_days
from marketlake.operators import merge
from marketlake.session import configure
from marketlake.sources import payloads as P
from marketlake.sources.bar_store import BarStore
from marketlake.sources.keyed_table import KeyedTable


def inbox_stream(spark: SparkSession, inbox: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed payloads as a stream, with the declared schema.

    `inbox` is a folder (or glob) that landing jobs add Parquet files to, or a stream with the same
    columns, such as raw response files (see `sources.responses`).
    """
    configure(spark)
    if isinstance(inbox, DataFrame):
        return inbox
    reader = spark.readStream.schema(schemas.PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(inbox)


@contextmanager
def new_bars(store: BarStore, bars: DataFrame) -> Iterator[DataFrame]:
    """For each (slot, item) not yet stored, the bar of the smallest arrival, held for a `with` block.

    Only the days the incoming bars touch are read from the store.
    """
    incoming = merge.first_arrivals(bars).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = store.read_days(collect_days(incoming, "timestamp")).select("timestamp", "item_id").distinct()
        new = incoming.join(stored, ["timestamp", "item_id"], "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield new
        finally:
            new.unpersist()
    finally:
        incoming.unpersist()


def append_new_bars(store: BarStore, bars: DataFrame) -> int:
    """Appends the new ones of these bars; returns how many."""
    with new_bars(store, bars) as new:
        count = new.count()
        if count:
            store.append(new, unique=True)
        return count


def _bar_sink(store: BarStore, backfill_only: bool, then: Callable[[], object] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        payloads = batch.filter(F.col("kind") == "5m")
        if backfill_only:
            payloads = payloads.filter(P.is_backfill() & F.col("requested_ts").isNotNull())
        append_new_bars(store, P.decode_bars(payloads))
        if then is not None:
            then()
    return write


def stream_prices(spark: SparkSession, inbox: str | DataFrame, store_root: str, checkpoint: str,
                  available_now: bool = False, processing_time: str = "1 minute",
                  then: Callable[[], object] | None = None) -> StreamingQuery:
    """Continuous inbox -> decode -> first-arrival append into the bar store.

    Restarts resume from `checkpoint` without loss; replays add nothing. With
    `available_now`, everything landed so far is processed and the query stops.
    `then` is called after each micro-batch, to refresh what depends on the store.
    """
    store = BarStore(spark, store_root)
    writer = (inbox_stream(spark, inbox).writeStream.foreachBatch(_bar_sink(store, False, then))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_backfill(spark: SparkSession, inbox: str | DataFrame, store_root: str, checkpoint: str) -> StreamingQuery:
    """Loads every landed backfill bar payload (slot = requested slot), then stops.

    Must not run at the same time as `stream_prices` on the same store: neither
    would see the bars that the other is about to commit, and both could store them.
    """
    store = BarStore(spark, store_root)
    return (inbox_stream(spark, inbox).writeStream.foreachBatch(_bar_sink(store, True))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_table(spark: SparkSession, root: str) -> KeyedTable:
    """The latest-price snapshot: one row per item."""
    return KeyedTable(spark, root, schemas.LATEST_PRICES, ["item_id"])


def _snapshot_sink(snapshot_root: str, items: Callable[[], DataFrame], by_event_time: bool):
    def write(batch: DataFrame, batch_id: int) -> None:
        live = batch.filter(~P.is_backfill())
        candidates = merge.live_bar_candidates(live).unionByName(merge.quote_candidates(live)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            known = candidates.join(items().select("item_id"), "item_id", "left_semi")
            table = latest_table(batch.sparkSession, snapshot_root)
            current = table.read().join(known.select("item_id").distinct(), "item_id", "left_semi")
            table.write(merge.upsert_latest(current, known, known.select("item_id").distinct(), by_event_time=by_event_time))
        finally:
            candidates.unpersist()
    return write


def stream_latest(spark: SparkSession, inbox: str | DataFrame, items: Callable[[], DataFrame], snapshot_root: str, checkpoint: str,
                  available_now: bool = False, by_event_time: bool = False,
                  processing_time: str = "1 minute") -> StreamingQuery:
    """Keeps the latest-price snapshot current from live bars and quotes, last arrival winning.

    Each micro-batch adds the rows of the items it names to the snapshot (see `latest_table`);
    backfill payloads never touch it. `items` returns the item catalog; it is called for
    each micro-batch, so items added while the stream runs are not skipped.
    """
    writer = (inbox_stream(spark, inbox).writeStream
              .foreachBatch(_snapshot_sink(snapshot_root, items, by_event_time))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
