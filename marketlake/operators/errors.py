"""Collector error analytics: keyword categories, stale-error resolution, hourly summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.time import SLOT, collect_times, floor_value, to_utc, ts
from marketlake.operators.bars import bar_keys
from marketlake.operators.gaps import grid

# Error categories and their keywords, matched as case-insensitive substrings of
# the message; the first matching category wins, UNKNOWN when none matches.
CATEGORY_KEYWORDS = [
    ("NETWORK", ["connection", "timeout", "network"]),
    ("RATE_LIMIT", ["rate limit", "429", "too many requests"]),
    ("DATABASE", ["database", "sql", "postgres"]),
    ("API", ["api", "http", "json"]),
    ("RESOURCE", ["memory", "disk", "resource"]),
]
STALE_AFTER = dt.timedelta(hours=24)
MIN_RETRIES = 3
MESSAGE_PREFIX_CHARS = 100


def category_of(message) -> F.Column:
    lowered = F.lower(message)
    expr = None
    for category, words in CATEGORY_KEYWORDS:
        hit = None
        for word in words:
            test = F.instr(lowered, word) > 0
            hit = test if hit is None else hit | test
        expr = F.when(hit, F.lit(category)) if expr is None else expr.when(hit, F.lit(category))
    return F.coalesce(expr.otherwise(F.lit("UNKNOWN")), F.lit("UNKNOWN"))


def categorize_errors(errors: DataFrame) -> DataFrame:
    """Fills a null error_category from message keywords; a given category is kept as is."""
    return errors.withColumn("error_category", F.coalesce(F.col("error_category"), category_of(F.col("error_message"))))


def resolve_stale_errors(errors: DataFrame, now) -> DataFrame:
    """Stamps resolved_timestamp = now on unresolved errors older than 24 hours retried at least 3 times."""
    stale = (F.col("resolved_timestamp").isNull() & (F.col("error_timestamp") < ts(to_utc(now) - STALE_AFTER))
             & (F.col("retry_count") >= MIN_RETRIES))
    return errors.withColumn("resolved_timestamp",
                             F.when(F.coalesce(stale, F.lit(False)), ts(now)).otherwise(F.col("resolved_timestamp")))


def error_triage(errors: DataFrame, now) -> DataFrame:
    return resolve_stale_errors(categorize_errors(errors), now).select(*errors.columns)


def incident_timeline(prices: DataFrame, errors: DataFrame) -> DataFrame:
    """Per UTC hour with a collector error or an empty 5-minute slot: the errors, who had them, and the bars.

    Tells which errors cost data, and which outages no error explains. Slots lie between the oldest
    and the newest bar; `empty_slots` is null in an hour outside of that span.
    """
    def hour(column: str) -> F.Column:
        return F.date_trunc("hour", column).alias("hour")

    by_category = categorize_errors(errors).groupBy(hour("error_timestamp"), "error_category").agg(
        F.count("*").alias("n"), F.collect_set("collector_name").alias("names"))
    incidents = by_category.groupBy("hour").agg(
        F.sum("n").alias("errors"), F.min(F.struct(-F.col("n"), "error_category"))["error_category"].alias("main_category"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("collectors"))
    stamps = bar_keys(prices).groupBy("timestamp").agg(F.count("*").alias("bars"))
    oldest, newest = collect_times(prices, F.min("timestamp"), F.max("timestamp"))
    slots = (grid(prices.sparkSession, floor_value(oldest, SLOT), newest, column="timestamp")
             .filter((F.col("timestamp") > ts(oldest)) & (F.col("timestamp") < ts(newest))) if oldest
             else stamps.select("timestamp").limit(0))
    hours = (stamps.join(slots.withColumn("slot", F.lit(True)), "timestamp", "full_outer").groupBy(hour("timestamp"))
             .agg(F.sum("bars").alias("bars"), F.count("slot").alias("slots"),
                  F.count_if(F.col("slot") & F.col("bars").isNull()).alias("empty")))
    return (hours.join(incidents, "hour", "full_outer").filter("errors is not null or empty > 0")
            .select("hour", F.coalesce("errors", F.lit(0)).alias("errors"), "main_category",
                    F.coalesce("collectors", F.array().cast("array<string>")).alias("collectors"),
                    F.when(F.col("slots") > 0, F.col("empty")).alias("empty_slots"),
                    F.coalesce("bars", F.lit(0)).alias("bars")))


def error_summary(errors: DataFrame) -> DataFrame:
    """Unresolved errors per collector, category and UTC hour, newest hour first.

    The distinct message openings keep a null message as one null element:
    one-field structs are collected (a null field survives where a bare null
    would be dropped), then unwrapped and sorted with null last.
    """
    open_errors = errors.filter(F.col("resolved_timestamp").isNull())
    prefix = F.substring(F.col("error_message"), 1, MESSAGE_PREFIX_CHARS)
    grouped = open_errors.groupBy("collector_name", "error_category",
                                  F.date_trunc("hour", "error_timestamp").alias("error_hour")).agg(
        F.count("*").alias("error_count"),
        F.min("error_timestamp").alias("first_occurrence"),
        F.max("error_timestamp").alias("last_occurrence"),
        F.collect_set(F.struct(prefix.alias("m"))).alias("_msgs"))
    messages = F.array_sort(F.transform("_msgs", lambda s: s["m"]))
    return (grouped.select("collector_name", "error_category", "error_hour", "error_count", "first_occurrence",
                           "last_occurrence", messages.alias("sample_messages"))
            .orderBy(F.desc("error_hour"), F.desc("error_count"), F.asc("collector_name"), F.asc("error_category")))


_CATEGORY_CASE = "CASE " + " ".join(
    "WHEN " + " OR ".join(f"contains(lower(error_message), '{w}')" for w in words) + f" THEN '{category}'"
    for category, words in CATEGORY_KEYWORDS) + " ELSE 'UNKNOWN' END"

ERROR_TRIAGE_SQL = """
WITH as_of AS (
    SELECT date_trunc('hour', max(timezone('UTC', error_timestamp))) + INTERVAL 1 HOUR AS now FROM collection_errors
)
SELECT error_id, collector_name, timezone('UTC', error_timestamp) AS error_timestamp, error_message,
       coalesce(error_category, """ + _CATEGORY_CASE + """) AS error_category,
       stack_trace, api_endpoint, http_status_code, retry_count,
       CASE WHEN resolved_timestamp IS NULL AND timezone('UTC', error_timestamp) < now - INTERVAL 24 HOUR
                 AND retry_count >= 3 THEN now
            ELSE timezone('UTC', resolved_timestamp) END AS resolved_timestamp
FROM collection_errors, as_of
"""

ERROR_SUMMARY_SQL = """
SELECT collector_name, error_category, date_trunc('hour', timezone('UTC', error_timestamp)) AS error_hour,
       count(*) AS error_count, min(timezone('UTC', error_timestamp)) AS first_occurrence,
       max(timezone('UTC', error_timestamp)) AS last_occurrence,
       list_sort(list_distinct(list(left(error_message, 100))))
         || CASE WHEN bool_or(error_message IS NULL) THEN [NULL::VARCHAR] ELSE []::VARCHAR[] END AS sample_messages
FROM collection_errors WHERE resolved_timestamp IS NULL
GROUP BY ALL
"""
