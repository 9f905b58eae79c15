"""Collector state, backfill and error jobs over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import errors, feeds
from marketlake.session import configure, scratch_path
from marketlake.sources.tables import Warehouse, stream_path, table_path
from marketlake.sources.versioned import newest_version, read_current, read_or, write_version
from marketlake.streaming import alerts, collector_state


def feed_state_rebuild(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Folds ingest_log into collector state rows and writes them as a new version."""
    state = feeds.feed_state(Warehouse(spark, root).ingest_log)
    target = state_root or scratch_path(spark, "collector_state")
    write_version(state, target)
    return read_current(spark, target)


def live_collector_state(spark: SparkSession, root: str, state_root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Collector state rows kept by a stream over ingest_log; a later run with the same folders goes on from there."""
    log = configure(spark).readStream.schema(schemas.INGEST_LOG).parquet(stream_path(spark, table_path(root, "ingest_log")))
    target = state_root or scratch_path(spark, "live-state")
    collector_state.stream_collector_state(log, target, checkpoint or scratch_path(spark, "live-state-ckpt"),
                                           available_now=True).awaitTermination()
    return collector_state.state_table(spark, target).read().drop("seq")


def collector_alerts(spark: SparkSession, root: str, alerts_root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Error alerts kept by a stream over ingest_log; a later run with the same folders goes on from there."""
    log = configure(spark).readStream.schema(schemas.INGEST_LOG).parquet(stream_path(spark, table_path(root, "ingest_log")))
    target = alerts_root or scratch_path(spark, "alerts")
    alerts.stream_alerts(log, target, checkpoint or scratch_path(spark, "alerts-ckpt"), available_now=True).awaitTermination()
    return alerts.AlertBook(spark, target).read()


def feed_state_guarded(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Folds the log events since the last run at `state_root` into its state, and writes the result there."""
    log = Warehouse(spark, root).ingest_log
    target = state_root or scratch_path(spark, "guarded_state")
    previous = read_current(spark, target) if newest_version(spark, target) else None
    through = None if previous is None else previous.agg(F.max("through_seq")).first()[0]
    newest = log.agg(F.max("seq")).first()[0]
    if through is not None:
        log = log.filter(F.col("seq") > through)
    state = feeds.feed_state_guarded(log, None if through is None else previous.drop("through_seq"))
    write_version(state.withColumn("through_seq", F.lit(newest).cast("bigint")), target)
    return read_current(spark, target).drop("through_seq")


def feed_status(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return feeds.feed_status(feeds.feed_state(wh.ingest_log), now or wh.log_as_of())


def feed_lag(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return feeds.feed_lag(feeds.feed_state(wh.ingest_log), now or wh.log_as_of())


def resume_points(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return feeds.resume_points(wh.ingest_log, wh.prices)


def backfill_slots(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return feeds.backfill_slots(wh.prices, now or wh.as_of())


def backfill_plan_with_holes(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return feeds.backfill_plan_with_holes(wh.prices, now or wh.as_of())


def slot_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return feeds.slot_outcomes(Warehouse(spark, root).ingest_log)


def feed_slot_summary(spark: SparkSession, root: str) -> DataFrame:
    return feeds.feed_slot_summary(Warehouse(spark, root).ingest_log)


def ingest_lag(spark: SparkSession, root: str) -> DataFrame:
    return feeds.ingest_lag(Warehouse(spark, root).ingest_log)


def backfill_progress_report(spark: SparkSession, root: str) -> DataFrame:
    return feeds.backfill_progress(Warehouse(spark, root).ingest_log)


def active_backfills(spark: SparkSession, root: str) -> DataFrame:
    return feeds.active_backfills(feeds.backfill_progress(Warehouse(spark, root).ingest_log))


def backfill_estimate(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return feeds.backfill_estimate(feeds.backfill_progress(wh.ingest_log), now or wh.log_as_of())


def error_triage(spark: SparkSession, root: str, now=None, errors_root: str | None = None) -> DataFrame:
    """Categorises and resolves stale errors, writing the error table as a new version."""
    wh = Warehouse(spark, root)
    triaged = errors.error_triage(read_or(wh.collection_errors, errors_root), now or wh.as_of("collection_errors", "error_timestamp"))
    target = errors_root or scratch_path(spark, "collection_errors")
    write_version(triaged, target)
    return read_current(spark, target)


def error_summary(spark: SparkSession, root: str) -> DataFrame:
    return errors.error_summary(Warehouse(spark, root).collection_errors)


def collector_uptime(spark: SparkSession, root: str) -> DataFrame:
    return feeds.collector_uptime(Warehouse(spark, root).ingest_log)


def incident_timeline(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return errors.incident_timeline(wh.prices, wh.collection_errors)
