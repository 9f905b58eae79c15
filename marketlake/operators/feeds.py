"""Collector state, backfill planning and ingest-log analytics.

Collector bookkeeping is an append-only `ingest_log` of events ordered by
`seq`; state rows and run progress are folds over it, computed per collector
or per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import pct
from marketlake.functions.time import (
    collect_times,
    SLOT,
    ceil_value,
    hours_between,
    minus_months,
    minutes_between,
    plus,
    seconds_between,
    span_micros,
    to_span,
    to_utc,
    ts,
)
from marketlake.operators.gaps import grid
from marketlake.operators.plain_state import plain_state
from marketlake.operators.state_fold import fold_state

# Seconds per remaining slot assumed by the backfill finish estimate.
SECONDS_PER_SLOT = 1.2


def feed_state(log: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Current state row per collector with at least one save (the collector's own save rule).

    A save sets cursor, status, metadata ('{}' when null) and updated_at; an
    error records itself and turns the status to 'error' once five errors
    precede it in the streak; a clear ends the streak and the last error but
    leaves the status. Run it on a new slice of the log with the last state as `previous`.
    """
    return plain_state(log, previous)


def feed_state_guarded(log: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """State rows under the guarded save rule, optionally continuing from a previous state.

    A save is refused while the collector is in error unless it says
    'running' (or when its status is null); an empty metadata object keeps the
    old one; started_at is set once, by the first running save; accepted saves
    and clears end the error streak. Run it on each new slice of the log with
    the last state as `previous`; the result equals a fold over the whole log.
    """
    return fold_state(log, previous)


def feed_status(state: DataFrame, now) -> DataFrame:
    return state.select("collector_name", "status", "last_processed_timestamp", "consecutive_errors", "updated_at",
                        seconds_between(ts(now), F.col("updated_at")).alias("seconds_since_update")
                        ).orderBy("collector_name")


def feed_lag(state: DataFrame, now) -> DataFrame:
    mode = F.try_variant_get(F.try_parse_json(F.col("metadata")), "$.mode", "string")
    is_object = F.try_variant_get(F.try_parse_json(F.col("metadata")), "$", "map<string,variant>").isNotNull()
    return state.select("collector_name", "status", "last_processed_timestamp",
                        minutes_between(ts(now), F.col("last_processed_timestamp")).alias("minutes_since_last"),
                        "consecutive_errors", F.when(is_object, mode).alias("mode")).orderBy("collector_name")


def resume_points(log: DataFrame, prices: DataFrame, overlap="5 minutes") -> DataFrame:
    """Per collector: the earlier of its saved cursor and the newest stored bar, minus the overlap."""
    collectors = log.select("collector_name").distinct()
    cursors = log.filter(F.col("event") == "save").groupBy("collector_name").agg(
        F.max_by("slot", "seq").alias("cursor"))
    [newest] = collect_times(prices, F.max("timestamp"))
    joined = collectors.join(cursors, "collector_name", "left").withColumn(
        "newest_bar", F.lit(None).cast("timestamp") if newest is None else ts(newest))
    resume = F.timestamp_micros(F.unix_micros(F.least("cursor", "newest_bar")) - F.lit(span_micros(overlap)))
    return joined.select("collector_name", "cursor", "newest_bar", resume.alias("resume_ts")).select(
        "*", plus(F.col("resume_ts"), SLOT).alias("next_slot"),
        minutes_between(F.col("cursor"), F.col("newest_bar")).alias("discrepancy_minutes"))


def backfill_target(now, months: int = 6) -> dt.datetime:
    """UTC midnight of now's UTC date minus calendar months, the day clamped to the month's end."""
    day = minus_months(to_utc(now), months)
    return day.replace(hour=0, minute=0, second=0, microsecond=0)


def backfill_slots(prices: DataFrame, now, months: int = 6, overlap="10 minutes") -> DataFrame:
    """Slots from the oldest stored bar back to the target (exclusive), newest first in time order."""
    target = backfill_target(now, months)
    [oldest] = collect_times(prices, F.min("timestamp"))
    spark = prices.sparkSession
    if oldest is None or to_utc(oldest) <= target + to_span(overlap):
        return spark.createDataFrame([], "slot timestamp, target timestamp")
    return _history(spark, to_utc(oldest), target).withColumn("target", ts(target))


def _history(spark, oldest: dt.datetime, target: dt.datetime) -> DataFrame:
    step = span_micros(SLOT)
    distance = (oldest - target) // dt.timedelta(microseconds=1)
    count = (distance - 1) // step + 1
    return spark.range(count).select(
        F.timestamp_micros(F.lit(int(oldest.timestamp() * 1_000_000)) - F.col("id") * F.lit(step)).alias("slot"))


def backfill_plan_with_holes(prices: DataFrame, now, months: int = 6, overlap="10 minutes") -> DataFrame:
    """History slots before the oldest bar down to the target, plus interior grid slots with no bar."""
    spark = prices.sparkSession
    target = backfill_target(now, months)
    oldest, newest = collect_times(prices, F.min("timestamp"), F.max("timestamp"))
    if oldest is None:
        return spark.createDataFrame([], "slot timestamp, reason string")
    parts = []
    if oldest > target + to_span(overlap):
        parts.append(_history(spark, oldest, target).withColumn("reason", F.lit("history")))
    first_hole = max(ceil_value(oldest, SLOT), ceil_value(target, SLOT))
    if first_hole == oldest:
        first_hole += SLOT
    if first_hole == target:
        first_hole += SLOT
    last_hole = newest - dt.timedelta(microseconds=1)
    interior = grid(spark, first_hole, last_hole)
    present = prices.filter(F.col("timestamp").between(ts(first_hole), ts(last_hole))).select(
        F.col("timestamp").alias("slot")).distinct()
    holes = interior.join(present, "slot", "left_anti").withColumn("reason", F.lit("hole"))
    if parts:
        holes = holes.join(parts[0].select("slot"), "slot", "left_anti")
        return parts[0].unionByName(holes)
    return holes


def slot_outcomes(log: DataFrame, max_attempts: int = 900) -> DataFrame:
    """Per collector and requested slot: attempts, productive attempts and the outcome."""
    attempts = log.filter((F.col("event") == "attempt") & F.col("slot").isNotNull())
    per_slot = attempts.groupBy("collector_name", "slot").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.coalesce(F.col("records") > 0, F.lit(False))).alias("productive"),
        F.min("event_ts").alias("first_attempt_at"),
        F.max("event_ts").alias("last_attempt_at"))
    outcome = (F.when(F.col("productive") > 0, "ingested")
               .when(F.col("collector_name").startswith("backfill") | (F.col("attempts") >= max_attempts), "skipped")
               .otherwise("pending"))
    return per_slot.withColumn("outcome", outcome)


def feed_slot_summary(log: DataFrame, max_attempts: int = 900) -> DataFrame:
    """Per collector and UTC day of slot: slots by outcome, attempts and the hardest slot's attempts."""
    slots = slot_outcomes(log, max_attempts)
    return slots.groupBy("collector_name", F.to_date("slot").alias("day")).agg(
        F.count("*").alias("slots"),
        F.count_if(F.col("outcome") == "ingested").alias("ingested"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
        F.count_if(F.col("outcome") == "pending").alias("pending"),
        F.sum("attempts").alias("attempts"),
        F.max("attempts").alias("max_attempts_per_slot"))


def collector_uptime(log: DataFrame, max_attempts: int = 900) -> DataFrame:
    """Per collector and UTC day of slot: slots, ingested slots, the share ingested on the
    first attempt, and the longest run of consecutive skipped slots (in slot order).

    The run length is a gaps-and-islands count over one collector-day's slots
    (at most one row per requested slot), so each window group is bounded by a day.
    """
    attempts = log.filter((F.col("event") == "attempt") & F.col("slot").isNotNull())
    productive = F.coalesce(F.col("records") > 0, F.lit(False))
    per_slot = slot_outcomes(log, max_attempts).join(
        attempts.groupBy("collector_name", "slot").agg(F.min_by(productive, "seq").alias("first_try")),
        ["collector_name", "slot"])
    day = Window.partitionBy("collector_name", F.to_date("slot")).orderBy("slot")
    skipped = F.col("outcome") == "skipped"
    # Skipped slots of one run share the number of non-skipped slots before them.
    runs = per_slot.withColumn("_run", F.sum(F.when(skipped, 0).otherwise(1)).over(
        day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    run_lengths = (runs.filter(skipped).groupBy("collector_name", F.to_date("slot").alias("day"), "_run")
                   .agg(F.count("*").alias("length")).groupBy("collector_name", "day")
                   .agg(F.max("length").alias("longest_skip_run")))
    ingested = F.col("outcome") == "ingested"
    daily = per_slot.groupBy("collector_name", F.to_date("slot").alias("day")).agg(
        F.count("*").alias("slots"),
        F.count_if(ingested).alias("ingested"),
        F.count_if(ingested & F.col("first_try")).alias("first_try"))
    return daily.join(run_lengths, ["collector_name", "day"], "left").select(
        "collector_name", "day", "slots", "ingested",
        F.round(F.try_divide(F.col("first_try") * F.lit(100.0), F.col("ingested")), 2).alias("first_try_pct"),
        F.coalesce("longest_skip_run", F.lit(0)).cast("bigint").alias("longest_skip_run"))


def ingest_lag(log: DataFrame) -> DataFrame:
    """Lag of each live collection attempt behind its slot, with mode and severity."""
    attempts = log.filter((F.col("event") == "attempt") & ~F.col("collector_name").startswith("backfill"))
    lag = F.coalesce(minutes_between(F.col("event_ts"), F.col("slot")), F.lit(0.0))
    out = attempts.select("collector_name", "seq", "slot", lag.alias("lag_minutes"))
    return out.select(
        "*",
        F.when(F.col("slot").isNull(), "INIT").when(F.col("lag_minutes") > 2, "CATCH-UP").otherwise("LIVE").alias("mode"),
        F.when(F.col("lag_minutes") > 30, "significant").when(F.col("lag_minutes") > 10, "catching_up")
        .otherwise("normal").alias("severity"))


def backfill_progress(log: DataFrame) -> DataFrame:
    """Per backfill run: position, slots, items, calls, errors, status, percent done and ETA."""
    runs = log.filter(F.col("run_id").isNotNull())
    starts = runs.filter(F.col("event") == "run_start").groupBy("run_id").agg(
        F.min_by("collector_name", "seq").alias("collector_name"),
        F.min_by("target_timestamp", "seq").alias("target_timestamp"),
        F.min_by("event_ts", "seq").alias("started_at"),
        F.min_by("slot", "seq").alias("start_position"))
    attempt = F.col("event") == "attempt"
    totals = runs.groupBy("run_id").agg(
        F.count_if(attempt).alias("api_calls_made"),
        F.count_if(attempt & F.coalesce(F.col("records") > 0, F.lit(False))).alias("intervals_processed"),
        F.sum(F.when(attempt, F.coalesce(F.col("records"), F.lit(0))).otherwise(0)).cast("bigint").alias("items_processed"),
        F.count_if(F.col("event") == "error").alias("errors_encountered"),
        F.max_by("slot", F.when(attempt, F.col("seq"))).alias("last_attempt_slot"),
        F.max_by("status", F.when(F.col("status").isNotNull(), F.col("seq"))).alias("status"),
        F.max_by("event_ts", "seq").alias("updated_at"))
    joined = starts.join(totals, "run_id")
    position = F.coalesce(F.col("last_attempt_slot"), F.col("start_position"))
    slot_s = span_micros(SLOT) // 1_000_000
    total = F.floor(seconds_between(F.col("start_position"), F.col("target_timestamp")) / F.lit(slot_s)).cast("bigint")
    remaining = F.floor(seconds_between(F.col("position_ts"), F.col("target_timestamp")) / F.lit(slot_s))
    eta = F.timestamp_micros(F.unix_micros("updated_at")
                             + (remaining * F.lit(SECONDS_PER_SLOT * 1_000_000)).cast("bigint"))
    return (joined.withColumn("position_ts", position).withColumn("total_intervals_to_process", total)
            .select("run_id", "collector_name", "target_timestamp", "started_at", "position_ts",
                    "total_intervals_to_process", "intervals_processed", "items_processed", "api_calls_made",
                    "errors_encountered", "status",
                    F.when(F.col("total_intervals_to_process") <= 0, F.lit(0.0))
                    .otherwise(pct(F.col("intervals_processed"), F.col("total_intervals_to_process")))
                    .alias("progress_percentage"),
                    "updated_at",
                    F.when(~F.col("status").eqNullSafe(F.lit("completed")), eta).alias("estimated_completion_at")))


def _latest_run_per_collector(progress: DataFrame) -> DataFrame:
    newest = Window.partitionBy("collector_name").orderBy(F.desc("started_at"), F.desc("run_id"))
    return progress.withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") == 1).drop("_r")


def active_backfills(progress: DataFrame) -> DataFrame:
    """Per collector: its latest running or paused run, with stored and recalculated progress."""
    live = _latest_run_per_collector(progress.filter(F.col("status").isin("running", "paused")))
    divisor = seconds_between(F.col("position_ts"), F.col("target_timestamp")) / F.lit(300.0)
    return live.select("collector_name", "run_id", "position_ts", "target_timestamp", "status",
                       F.col("progress_percentage").alias("pct_complete"), "intervals_processed", "api_calls_made",
                       "updated_at", pct(F.col("intervals_processed"), F.nullif(divisor, F.lit(0.0))).alias(
                           "calculated_progress"))


def backfill_estimate(progress: DataFrame, now) -> DataFrame:
    """Per collector: its latest unfinished run, hours running and the time-based share ahead."""
    open_runs = _latest_run_per_collector(progress.filter(~F.col("status").eqNullSafe(F.lit("completed"))))
    now_ts = ts(now)
    ahead = F.unix_micros("position_ts") - F.unix_micros("target_timestamp")
    whole = F.unix_micros(now_ts) - F.unix_micros("target_timestamp")
    estimate = (F.when(F.col("position_ts").isNull() | F.col("target_timestamp").isNull(), F.lit(0.0))
                .when(whole == 0, F.lit(None).cast("double"))
                .otherwise(pct(ahead, whole)))
    return open_runs.select("collector_name", "run_id", "target_timestamp", "position_ts", "intervals_processed",
                            "items_processed", "api_calls_made", "started_at",
                            hours_between(now_ts, F.col("started_at")).alias("hours_running"),
                            estimate.alias("estimated_progress_percentage"))


# Expected-result SQL (DuckDB). Collector state is written as a recursive fold over
# each collector's control events, one event per step, in seq order.
_STATE_FOLD_CTE = """
WITH RECURSIVE ev AS (
    SELECT l.collector_name, l.seq, l.event, timezone('UTC', l.event_ts) AS event_ts, l.status, l.metadata, l.message,
           timezone('UTC', l.slot) AS slot,
           row_number() OVER (PARTITION BY l.collector_name ORDER BY l.seq) AS n
    FROM ingest_log l
    WHERE l.event IN ('save', 'error', 'clear')
      AND l.seq >= (SELECT min(f.seq) FROM ingest_log f WHERE f.collector_name = l.collector_name AND f.event = 'save')
),
fold AS (
    SELECT collector_name, n, slot AS last_processed_timestamp, status, coalesce(metadata, '{}') AS metadata,
           event_ts AS started_at, event_ts AS updated_at, CAST(NULL AS VARCHAR) AS last_error_message,
           CAST(NULL AS TIMESTAMP) AS last_error_at, 0 AS consecutive_errors
    FROM ev WHERE n = 1
    UNION ALL
    SELECT f.collector_name, e.n,
           CASE WHEN e.event = 'save' THEN e.slot ELSE f.last_processed_timestamp END,
           CASE WHEN e.event = 'save' THEN e.status
                WHEN e.event = 'error' AND f.consecutive_errors >= 5 THEN 'error' ELSE f.status END,
           CASE WHEN e.event = 'save' THEN coalesce(e.metadata, '{}') ELSE f.metadata END,
           f.started_at,
           CASE WHEN e.event = 'save' THEN e.event_ts ELSE f.updated_at END,
           CASE WHEN e.event = 'error' THEN e.message WHEN e.event = 'clear' THEN NULL ELSE f.last_error_message END,
           CASE WHEN e.event = 'error' THEN e.event_ts WHEN e.event = 'clear' THEN NULL ELSE f.last_error_at END,
           CASE WHEN e.event = 'error' THEN f.consecutive_errors + 1 WHEN e.event = 'clear' THEN 0
                ELSE f.consecutive_errors END
    FROM fold f JOIN ev e ON e.collector_name = f.collector_name AND e.n = f.n + 1
),
state AS (
    SELECT collector_name, last_processed_timestamp, status, metadata, started_at, updated_at, last_error_message,
           last_error_at, CAST(consecutive_errors AS INTEGER) AS consecutive_errors
    FROM fold QUALIFY row_number() OVER (PARTITION BY collector_name ORDER BY n DESC) = 1
),
log_as_of AS (SELECT date_trunc('hour', max(timezone('UTC', event_ts))) + INTERVAL 1 HOUR AS now FROM ingest_log)
"""

FEED_STATE_REBUILD_SQL = _STATE_FOLD_CTE + "SELECT * FROM state"

FEED_STATUS_SQL = _STATE_FOLD_CTE + """
SELECT collector_name, status, last_processed_timestamp, consecutive_errors, updated_at,
       (epoch_us(now) - epoch_us(updated_at)) / 1e6 AS seconds_since_update
FROM state, log_as_of ORDER BY collector_name
"""

FEED_LAG_SQL = _STATE_FOLD_CTE + """
SELECT collector_name, status, last_processed_timestamp,
       (epoch_us(now) - epoch_us(last_processed_timestamp)) / 6e7 AS minutes_since_last, consecutive_errors,
       CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' THEN json_extract_string(metadata, '$.mode') END
           AS mode
FROM state, log_as_of ORDER BY collector_name
"""

FEED_STATE_GUARDED_SQL = """
WITH RECURSIVE ev AS (
    SELECT l.collector_name, l.seq, l.event, timezone('UTC', l.event_ts) AS event_ts, l.status, l.metadata, l.message,
           timezone('UTC', l.slot) AS slot,
           row_number() OVER (PARTITION BY l.collector_name ORDER BY l.seq) AS n
    FROM ingest_log l
    WHERE l.event IN ('save', 'error', 'clear')
      AND l.seq >= (SELECT min(f.seq) FROM ingest_log f
                    WHERE f.collector_name = l.collector_name AND f.event = 'save' AND f.status IS NOT NULL)
),
step AS (
    SELECT e.*, e.event = 'save' AND e.status IS NOT NULL AS usable_save,
           e.metadata IS NULL OR CASE WHEN json_valid(e.metadata)
                                      THEN json_type(e.metadata) = 'OBJECT' AND len(json_keys(e.metadata)) = 0
                                      ELSE false END AS empty_meta
    FROM ev e
),
fold AS (
    SELECT collector_name, n, slot AS last_processed_timestamp, status, coalesce(metadata, '{}') AS metadata,
           CASE WHEN status = 'running' THEN event_ts END AS started_at, event_ts AS updated_at,
           CAST(NULL AS VARCHAR) AS last_error_message, CAST(NULL AS TIMESTAMP) AS last_error_at, 0 AS consecutive_errors
    FROM step WHERE n = 1
    UNION ALL
    SELECT collector_name, n,
           CASE WHEN ok THEN slot ELSE last_processed_timestamp END,
           CASE WHEN ok THEN e_status WHEN event = 'error' AND consecutive_errors >= 5 THEN 'error' ELSE status END,
           CASE WHEN ok AND NOT empty_meta THEN e_metadata ELSE metadata END,
           CASE WHEN ok AND started_at IS NULL AND e_status = 'running' THEN event_ts ELSE started_at END,
           CASE WHEN ok OR event = 'error' THEN event_ts ELSE updated_at END,
           CASE WHEN ok OR event = 'clear' THEN NULL WHEN event = 'error' THEN message ELSE last_error_message END,
           CASE WHEN ok OR event = 'clear' THEN NULL WHEN event = 'error' THEN event_ts ELSE last_error_at END,
           CASE WHEN ok OR event = 'clear' THEN 0 WHEN event = 'error' THEN consecutive_errors + 1
                ELSE consecutive_errors END
    FROM (
        SELECT f.collector_name, e.n, f.last_processed_timestamp, f.status, f.metadata, f.started_at, f.updated_at,
               f.last_error_message, f.last_error_at, f.consecutive_errors, e.event, e.slot, e.event_ts, e.message,
               e.status AS e_status, e.metadata AS e_metadata, e.empty_meta,
               e.usable_save AND NOT (f.status = 'error' AND e.status <> 'running') AS ok
        FROM fold f JOIN step e ON e.collector_name = f.collector_name AND e.n = f.n + 1
    )
)
SELECT collector_name, last_processed_timestamp, status, metadata, started_at, updated_at, last_error_message,
       last_error_at, CAST(consecutive_errors AS INTEGER) AS consecutive_errors
FROM fold QUALIFY row_number() OVER (PARTITION BY collector_name ORDER BY n DESC) = 1
"""

SLOT_OUTCOMES_CTE = """
WITH outcomes AS (
    SELECT collector_name, timezone('UTC', slot) AS slot, count(*) AS attempts,
           count(*) FILTER (WHERE records > 0) AS productive,
           timezone('UTC', min(event_ts)) AS first_attempt_at, timezone('UTC', max(event_ts)) AS last_attempt_at,
           CASE WHEN count(*) FILTER (WHERE records > 0) > 0 THEN 'ingested'
                WHEN starts_with(collector_name, 'backfill') OR count(*) >= 900 THEN 'skipped'
                ELSE 'pending' END AS outcome
    FROM ingest_log WHERE event = 'attempt' AND slot IS NOT NULL GROUP BY collector_name, slot
)
"""

SLOT_OUTCOMES_SQL = SLOT_OUTCOMES_CTE + "SELECT * FROM outcomes"

FEED_SLOT_SUMMARY_SQL = SLOT_OUTCOMES_CTE + """
SELECT collector_name, CAST(slot AS DATE) AS day, count(*) AS slots,
       count(*) FILTER (WHERE outcome = 'ingested') AS ingested, count(*) FILTER (WHERE outcome = 'skipped') AS skipped,
       count(*) FILTER (WHERE outcome = 'pending') AS pending, CAST(sum(attempts) AS BIGINT) AS attempts,
       max(attempts) AS max_attempts_per_slot
FROM outcomes GROUP BY ALL
"""

INGEST_LAG_SQL = """
WITH a AS (
    SELECT collector_name, seq, timezone('UTC', slot) AS slot,
           coalesce((epoch_us(event_ts) - epoch_us(slot)) / 6e7, 0) AS lag_minutes
    FROM ingest_log WHERE event = 'attempt' AND NOT starts_with(collector_name, 'backfill')
)
SELECT collector_name, seq, slot, lag_minutes,
       CASE WHEN slot IS NULL THEN 'INIT' WHEN lag_minutes > 2 THEN 'CATCH-UP' ELSE 'LIVE' END AS mode,
       CASE WHEN lag_minutes > 30 THEN 'significant' WHEN lag_minutes > 10 THEN 'catching_up' ELSE 'normal' END AS severity
FROM a
"""

BACKFILL_PROGRESS_CTE = """
WITH runs AS (SELECT * FROM ingest_log WHERE run_id IS NOT NULL),
starts AS (
    SELECT run_id, collector_name, timezone('UTC', target_timestamp) AS target_timestamp,
           timezone('UTC', event_ts) AS started_at, timezone('UTC', slot) AS start_position
    FROM runs WHERE event = 'run_start'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq) = 1
),
totals AS (
    SELECT run_id,
           count(*) FILTER (WHERE event = 'attempt') AS api_calls_made,
           count(*) FILTER (WHERE event = 'attempt' AND records > 0) AS intervals_processed,
           CAST(coalesce(sum(records) FILTER (WHERE event = 'attempt'), 0) AS BIGINT) AS items_processed,
           count(*) FILTER (WHERE event = 'error') AS errors_encountered,
           first(timezone('UTC', slot) ORDER BY seq DESC) FILTER (WHERE event = 'attempt') AS last_attempt_slot,
           first(status ORDER BY seq DESC) FILTER (WHERE status IS NOT NULL) AS status,
           first(timezone('UTC', event_ts) ORDER BY seq DESC) AS updated_at
    FROM runs GROUP BY run_id
),
j AS (
    SELECT s.*, t.*, coalesce(t.last_attempt_slot, s.start_position) AS position_ts,
           CAST(floor((epoch_us(s.start_position) - epoch_us(s.target_timestamp)) / 300000000.0) AS BIGINT)
               AS total_intervals_to_process
    FROM starts s JOIN totals t ON t.run_id = s.run_id
),
progress AS (
    SELECT j.run_id, collector_name, target_timestamp, started_at, position_ts, total_intervals_to_process,
           intervals_processed, items_processed, api_calls_made, errors_encountered, status,
           CASE WHEN total_intervals_to_process <= 0 THEN 0.0
                ELSE CAST(round(CAST(100 * intervals_processed AS DECIMAL(38, 6)) / total_intervals_to_process, 2)
                          AS DOUBLE) END AS progress_percentage,
           updated_at,
           CASE WHEN status IS DISTINCT FROM 'completed' THEN updated_at + to_microseconds(CAST(1200000 * floor(
               (epoch_us(position_ts) - epoch_us(target_timestamp)) / 300000000.0) AS BIGINT)) END
               AS estimated_completion_at
    FROM j
),
log_as_of AS (SELECT date_trunc('hour', max(timezone('UTC', event_ts))) + INTERVAL 1 HOUR AS now FROM ingest_log)
"""

BACKFILL_PROGRESS_REPORT_SQL = BACKFILL_PROGRESS_CTE + "SELECT * FROM progress"

ACTIVE_BACKFILLS_SQL = BACKFILL_PROGRESS_CTE + """
SELECT collector_name, run_id, position_ts, target_timestamp, status, progress_percentage AS pct_complete,
       intervals_processed, api_calls_made, updated_at,
       CASE WHEN epoch_us(position_ts) = epoch_us(target_timestamp) THEN NULL
            ELSE round(100.0 * intervals_processed / ((epoch_us(position_ts) - epoch_us(target_timestamp)) / 300000000.0), 2)
       END AS calculated_progress
FROM progress WHERE status IN ('running', 'paused')
QUALIFY row_number() OVER (PARTITION BY collector_name ORDER BY started_at DESC, run_id DESC) = 1
"""

BACKFILL_ESTIMATE_SQL = BACKFILL_PROGRESS_CTE + """
SELECT collector_name, run_id, target_timestamp, position_ts, intervals_processed, items_processed, api_calls_made,
       started_at, (epoch_us(now) - epoch_us(started_at)) / 3.6e9 AS hours_running,
       CASE WHEN position_ts IS NULL OR target_timestamp IS NULL THEN 0.0
            WHEN epoch_us(now) = epoch_us(target_timestamp) THEN NULL
            ELSE round(100.0 * (epoch_us(position_ts) - epoch_us(target_timestamp))
                       / (epoch_us(now) - epoch_us(target_timestamp)), 2) END AS estimated_progress_percentage
FROM progress, log_as_of WHERE status IS DISTINCT FROM 'completed'
QUALIFY row_number() OVER (PARTITION BY collector_name ORDER BY started_at DESC, run_id DESC) = 1
"""

RESUME_POINTS_SQL = """
WITH c AS (SELECT DISTINCT collector_name FROM ingest_log),
s AS (
    SELECT collector_name, first(timezone('UTC', slot) ORDER BY seq DESC) AS cursor
    FROM ingest_log WHERE event = 'save' GROUP BY collector_name
),
n AS (SELECT max(timezone('UTC', "timestamp")) AS newest_bar FROM prices),
r AS (
    SELECT c.collector_name, s.cursor, n.newest_bar,
           CASE WHEN s.cursor IS NULL THEN n.newest_bar WHEN n.newest_bar IS NULL THEN s.cursor
                ELSE least(s.cursor, n.newest_bar) END - INTERVAL 5 MINUTE AS resume_ts
    FROM c LEFT JOIN s ON s.collector_name = c.collector_name, n
)
SELECT collector_name, cursor, newest_bar, resume_ts, resume_ts + INTERVAL 5 MINUTE AS next_slot,
       (epoch_us(cursor) - epoch_us(newest_bar)) / 6e7 AS discrepancy_minutes
FROM r
"""

BACKFILL_SLOTS_SQL = """
WITH b AS (
    SELECT min(timezone('UTC', "timestamp")) AS oldest,
           date_trunc('day', date_trunc('hour', max(timezone('UTC', "timestamp"))) + INTERVAL 1 HOUR - INTERVAL 6 MONTH)
               AS target
    FROM prices
)
SELECT slot, target FROM (
    SELECT unnest(generate_series(oldest, target, -INTERVAL 5 MINUTE)) AS slot, target
    FROM b WHERE oldest > target + INTERVAL 10 MINUTE
) WHERE slot > target
"""

BACKFILL_PLAN_WITH_HOLES_SQL = """
WITH b AS (
    SELECT min(timezone('UTC', "timestamp")) AS oldest, max(timezone('UTC', "timestamp")) AS newest,
           date_trunc('day', date_trunc('hour', max(timezone('UTC', "timestamp"))) + INTERVAL 1 HOUR - INTERVAL 6 MONTH)
               AS target
    FROM prices
),
history AS (
    SELECT slot FROM (
        SELECT unnest(generate_series(oldest, target, -INTERVAL 5 MINUTE)) AS slot, target
        FROM b WHERE oldest > target + INTERVAL 10 MINUTE
    ) WHERE slot > target
),
grid AS (
    SELECT unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, oldest, TIMESTAMP '1970-01-01'), newest,
                                  INTERVAL 5 MINUTE)) AS slot, oldest, newest, target FROM b
),
holes AS (
    SELECT slot FROM grid
    WHERE slot > oldest AND slot < newest AND slot > target
      AND slot NOT IN (SELECT timezone('UTC', "timestamp") FROM prices)
)
SELECT slot, 'history' AS reason FROM history
UNION ALL
SELECT slot, 'hole' FROM holes WHERE slot NOT IN (SELECT slot FROM history)
"""

COLLECTOR_UPTIME_SQL = SLOT_OUTCOMES_CTE + """,
first_try AS (
    SELECT collector_name, timezone('UTC', slot) AS slot, first(coalesce(records > 0, false) ORDER BY seq) AS ok
    FROM ingest_log WHERE event = 'attempt' AND slot IS NOT NULL GROUP BY ALL
),
s AS (
    SELECT o.*, f.ok, CAST(o.slot AS DATE) AS day,
           row_number() OVER (PARTITION BY o.collector_name, CAST(o.slot AS DATE) ORDER BY o.slot)
         - row_number() OVER (PARTITION BY o.collector_name, CAST(o.slot AS DATE), o.outcome = 'skipped' ORDER BY o.slot)
           AS grp
    FROM outcomes o JOIN first_try f ON f.collector_name = o.collector_name AND f.slot = o.slot
),
runs AS (
    SELECT collector_name, day, max(n) AS longest FROM (
        SELECT collector_name, day, grp, count(*) AS n FROM s WHERE outcome = 'skipped' GROUP BY ALL
    ) GROUP BY ALL
)
SELECT s.collector_name, s.day, count(*) AS slots, count(*) FILTER (WHERE outcome = 'ingested') AS ingested,
       round(100.0 * count(*) FILTER (WHERE outcome = 'ingested' AND ok)
             / nullif(count(*) FILTER (WHERE outcome = 'ingested'), 0), 2) AS first_try_pct,
       CAST(coalesce(any_value(r.longest), 0) AS BIGINT) AS longest_skip_run
FROM s LEFT JOIN runs r ON r.collector_name = s.collector_name AND r.day = s.day
GROUP BY s.collector_name, s.day
"""
