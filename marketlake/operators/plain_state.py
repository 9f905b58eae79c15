"""Collector state under the plain save rule, from running counts and aggregations alone.

Clears cut a collector's events into error streaks. The streak an event belongs to is the number of
clears before it: counted within blocks of events, plus the total of the blocks before. Everything in a
state row then follows from one aggregation per streak and one per collector, both combined map-side, so
no task holds the whole log of a busy collector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators.state_fold import BLOCK_EVENTS, STREAK_LIMIT, with_blocks

_BEFORE_ALL = -(2 ** 63)


def with_streaks(events: DataFrame, block_events: int = BLOCK_EVENTS) -> DataFrame:
    """Adds `streak`: the number of clears of the collector up to and including the event."""
    blocks = with_blocks(events, block_events)
    in_block = Window.partitionBy("collector_name", "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("collector_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    is_clear = (F.col("event") == "clear").cast("bigint")
    totals = (blocks.groupBy("collector_name", "block").agg(F.sum(is_clear).alias("clears"))
              .select("collector_name", "block", F.coalesce(F.sum("clears").over(earlier), F.lit(0)).alias("cleared")))
    return (blocks.withColumn("clears", F.sum(is_clear).over(in_block)).join(totals, ["collector_name", "block"])
            .withColumn("streak", F.col("clears") + F.col("cleared")).drop("block", "clears", "cleared"))


def plain_state(log: DataFrame, previous: DataFrame | None = None, block_events: int = BLOCK_EVENTS) -> DataFrame:
    """State rows (schemas.COLLECTOR_STATE), folding the log's events onto `previous` ones if given."""
    if previous is None:
        previous = log.sparkSession.createDataFrame([], schemas.COLLECTOR_STATE)
    old = previous.select("collector_name", F.struct(*[c for c in previous.columns if c != "collector_name"]).alias("old"))
    events = log.filter(F.col("event").isin("save", "error", "clear"))
    # A collector's first save starts its state; what comes before it doesn't count.
    starts = (events.filter("event = 'save'").groupBy("collector_name").agg(F.min("seq").alias("start"))
              .join(old.select("collector_name", F.lit(_BEFORE_ALL).alias("known")), "collector_name", "full_outer")
              .select("collector_name", F.coalesce("known", "start").alias("start")))
    events = with_streaks(events.join(starts, "collector_name").filter("seq >= start"), block_events)
    saved, failed = (F.when(F.col("event") == event, F.col("seq")) for event in ("save", "error"))
    streaks = events.groupBy("collector_name", "streak").agg(
        F.count(failed).alias("errors"), F.max(failed).alias("error_seq"),
        F.max_by(F.struct("message", "event_ts"), failed).alias("error"),
        F.min(saved).alias("first_seq"), F.min_by("event_ts", saved).alias("started_at"),
        F.max(saved).alias("save_seq"), F.max_by(F.struct("slot", "status", "metadata", "event_ts"), saved).alias("save"))
    # The first streak goes on from the errors that the previous state ended with.
    carried = F.when(F.col("streak") == 0, F.coalesce("old.consecutive_errors", F.lit(0))).otherwise(0)
    streaks = streaks.join(old, "collector_name", "left").withColumn("length", F.col("errors") + carried)
    new = streaks.groupBy("collector_name").agg(
        F.max("streak").alias("streak"), F.max_by("length", "streak").alias("length"), F.max_by("error", "streak").alias("error"),
        F.min_by("started_at", "first_seq").alias("started_at"), F.max("save_seq").alias("save_seq"),
        F.max_by("save", "save_seq").alias("save"),
        F.max(F.when(F.col("length") > STREAK_LIMIT, F.col("error_seq"))).alias("alarm_seq"))
    is_saved, has_error = F.col("save_seq").isNotNull(), F.col("error").isNotNull()
    untouched = F.coalesce(F.col("streak") == 0, F.lit(True)) & ~has_error
    alarmed = F.coalesce(F.col("alarm_seq") > F.coalesce("save_seq", F.lit(_BEFORE_ALL)), F.lit(False))
    return new.join(old, "collector_name", "full_outer").select(
        "collector_name",
        F.when(is_saved, F.col("save.slot")).otherwise(F.col("old.last_processed_timestamp")).alias("last_processed_timestamp"),
        F.when(alarmed, "error").when(is_saved, F.col("save.status")).otherwise(F.col("old.status")).alias("status"),
        F.when(is_saved, F.coalesce("save.metadata", F.lit("{}"))).otherwise(F.col("old.metadata")).alias("metadata"),
        F.when(F.col("old").isNull(), F.col("started_at")).otherwise(F.col("old.started_at")).alias("started_at"),
        F.when(is_saved, F.col("save.event_ts")).otherwise(F.col("old.updated_at")).alias("updated_at"),
        F.when(untouched, F.col("old.last_error_message")).otherwise(F.col("error.message")).alias("last_error_message"),
        F.when(untouched, F.col("old.last_error_at")).otherwise(F.col("error.event_ts")).alias("last_error_at"),
        F.coalesce("length", "old.consecutive_errors").cast("int").alias("consecutive_errors"),
    ).select(*schemas.COLLECTOR_STATE.fieldNames())
