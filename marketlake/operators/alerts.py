"""Error alerts: one row per streak of collector errors, from its first error to the clear that ends it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators.plain_state import with_streaks

# An alert escalates with this error of its streak.
ESCALATION = 6


def error_alerts(events: DataFrame) -> DataFrame:
    """Alert rows (schemas.COLLECTOR_ALERTS) of log events; only errors and clears count, in seq order.

    Counts are combined map-side and at most ESCALATION errors of a streak are ranked, so neither a busy
    collector nor an endless streak is held by one task.
    """
    events = with_streaks(events.filter("event in ('error', 'clear')").select("collector_name", "seq", "event_ts", "event", "message"))
    is_error = F.col("event") == "error"
    # A clear belongs to the streak that it ends.
    events = events.withColumn("streak", F.when(is_error, F.col("streak")).otherwise(F.col("streak") - 1))
    failed = F.when(is_error, F.col("seq"))
    streaks = events.groupBy("collector_name", "streak").agg(
        F.min(failed).alias("first_seq"), F.min_by("event_ts", failed).alias("opened_at"), F.count(failed).alias("errors"),
        F.max_by("message", failed).alias("last_error_message"),
        F.max(F.when(~is_error, F.col("event_ts"))).alias("closed_at")).filter("errors > 0")
    in_streak = Window.partitionBy("collector_name", "streak").orderBy("seq")
    escalated = (events.filter(is_error).withColumn("nth", F.row_number().over(in_streak)).filter(F.col("nth") <= ESCALATION)
                 .filter(F.col("nth") == ESCALATION).select("collector_name", "streak", F.col("event_ts").alias("escalated_at")))
    return streaks.join(escalated, ["collector_name", "streak"], "left").select(*schemas.COLLECTOR_ALERTS.fieldNames())


# Expected-result SQL (DuckDB) over the whole log.
COLLECTOR_ALERTS_SQL = """
WITH marked AS (
    SELECT *, timezone('UTC', event_ts) AS logged_at,
           coalesce(sum(CAST(event = 'clear' AS INT)) OVER (
               PARTITION BY collector_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS streak
    FROM ingest_log WHERE event IN ('error', 'clear')
)
SELECT collector_name, min(seq) FILTER (event = 'error') AS first_seq, min(logged_at) FILTER (event = 'error') AS opened_at,
       count(*) FILTER (event = 'error') AS errors,
       (list(message ORDER BY seq DESC) FILTER (event = 'error'))[1] AS last_error_message,
       (list(logged_at ORDER BY seq) FILTER (event = 'error'))[6] AS escalated_at, max(logged_at) FILTER (event = 'clear') AS closed_at
FROM marked GROUP BY collector_name, streak HAVING errors > 0
"""
