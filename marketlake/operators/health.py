"""Ingest health of the bar table: counts, bounds, freshness, insert rate, flow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numeric import pct
from marketlake.functions.time import (
    collect_times,
    floor_to,
    hours_between,
    minutes_between,
    seconds_between,
    to_span,
    to_utc,
    ts,
)
from marketlake.operators.bars import bar_keys, first_arrival, in_last
from marketlake.operators.sql_parts import BARS_CTE
from marketlake.schemas import PRICE_COLUMNS

FLOWING = "YES - Data flowing"
NOT_FLOWING = "NO - No recent data"


def freshness_grade(minutes_lag):
    """HEALTHY up to 5 minutes, WARNING up to 15, else (and when unknown) CRITICAL."""
    return (F.when(minutes_lag <= 5, "HEALTHY").when(minutes_lag <= 15, "WARNING").otherwise("CRITICAL"))


def completeness_grade(actual, expected):
    return (F.when(actual == expected, "COMPLETE")
            .when(actual >= expected * F.lit(0.95), "NEAR_COMPLETE")
            .when(actual >= expected * F.lit(0.80), "PARTIAL")
            .otherwise("CRITICAL"))


def last_hour_summary(prices: DataFrame, now) -> DataFrame:
    """Newest bar timestamp and bar count over timestamp > now - 1 hour."""
    keys = bar_keys(in_last(prices, now, "1 hour"))
    return keys.agg(F.max("timestamp").alias("latest_timestamp"), F.count("*").alias("total_records_last_hour"))


def record_count(prices: DataFrame, now=None, span=None) -> DataFrame:
    """Number of bars, overall or with timestamp > now - span."""
    rows = in_last(prices, now, span) if now is not None and span is not None else prices
    return bar_keys(rows).agg(F.count("*").alias("total_records"))


def time_bounds(prices: DataFrame, item_id: int | None = None) -> DataFrame:
    """Oldest and newest timestamp and the span in seconds (nulls on no rows)."""
    rows = prices if item_id is None else prices.filter(F.col("item_id") == F.lit(item_id))
    bounds = rows.agg(F.min("timestamp").alias("oldest_timestamp"), F.max("timestamp").alias("newest_timestamp"))
    return bounds.withColumn("data_span_seconds",
                             seconds_between(F.col("newest_timestamp"), F.col("oldest_timestamp")))


def table_summary(prices: DataFrame) -> DataFrame:
    """Bars, distinct items, oldest and newest bar, and span in fractional hours."""
    return bar_keys(prices).agg(
        F.count("*").alias("total_records"),
        F.countDistinct("item_id").alias("unique_items"),
        F.min("timestamp").alias("oldest_record"),
        F.max("timestamp").alias("newest_record"),
    ).withColumn("data_span_hours", hours_between(F.col("newest_record"), F.col("oldest_record")))


def freshness(prices: DataFrame, now) -> DataFrame:
    """Minutes since the newest bar and a health grade."""
    latest = prices.agg(F.max("timestamp").alias("latest_timestamp"))
    lag = minutes_between(ts(now), F.col("latest_timestamp"))
    return latest.select("latest_timestamp", lag.alias("minutes_lag"), freshness_grade(lag).alias("status"))


def insert_rate(prices: DataFrame, now, span="10 minutes") -> DataFrame:
    """Mean, peak and lowest bars written per minute over minutes that saw writes.

    A bar's write time is its first arrival. Only keys with a write inside the
    window can qualify, so those keys are found from the recent rows alone; a
    key is then dropped if any row of it was written earlier, which only needs
    the older rows in the slot range the recent keys cover.
    """
    bound = ts(to_utc(now) - to_span(span))
    recent = (prices.filter(F.col("inserted_at") > bound).groupBy("timestamp", "item_id")
              .agg(F.min("inserted_at").alias("inserted_at")))
    lo, hi = collect_times(recent, F.min("timestamp"), F.max("timestamp"))
    if lo is not None:
        earlier = (prices.filter(F.col("timestamp").between(ts(lo), ts(hi)) & (F.col("inserted_at") <= bound))
                   .select("timestamp", "item_id").distinct())
        recent = recent.join(earlier, ["timestamp", "item_id"], "left_anti")
    per_minute = recent.groupBy(floor_to("inserted_at", "1 minute").alias("minute")).count()
    return per_minute.agg(
        F.avg("count").alias("avg_records_per_minute"),
        F.max("count").alias("peak_records_per_minute"),
        F.min("count").alias("min_records_per_minute"),
        F.count("*").alias("minutes_sampled"),
    )


def data_flowing(prices: DataFrame, now, span="10 minutes") -> DataFrame:
    """One row: whether any bar has timestamp > now - span."""
    probe = in_last(prices, now, span).select(F.lit(1).alias("one")).limit(1)
    return probe.agg(F.when(F.count("*") > 0, FLOWING).otherwise(NOT_FLOWING).alias("data_status"))


def newest_bars(prices: DataFrame, k: int = 5) -> DataFrame:
    """The k newest bars (ties: smaller item_id) with all seven columns.

    Every distinct timestamp holds at least one bar, so the k newest bars lie
    at or after the k-th newest distinct timestamp. That bound comes from a
    timestamps-only distinct (collapsed map-side), and only rows at or after it
    are de-duplicated.
    """
    stamps = prices.select("timestamp").distinct().orderBy(F.desc("timestamp")).limit(k).collect()
    rows = prices.filter(F.col("timestamp") >= ts(stamps[-1][0])) if stamps else prices
    return first_arrival(rows).select(*PRICE_COLUMNS).orderBy(F.desc("timestamp"), F.asc("item_id")).limit(k)


def monitoring_snapshot(prices: DataFrame, now) -> DataFrame:
    """One-row health panel: newest bar, freshness, last-hour bars and completeness, flow.

    The newest bar is a plain maximum over the table (duplicates cannot change
    it); only the last hour is reduced to distinct bar keys.
    """
    now_ts = ts(now)
    ten_ago = ts(_shift(now, "10 minutes"))
    [newest] = collect_times(prices, F.max("timestamp"))
    keys = bar_keys(in_last(prices, now, "1 hour"))
    agg = keys.agg(
        F.count("*").alias("bars_last_hour"),
        F.countDistinct("timestamp").alias("slots_last_hour"),
        F.max(F.col("timestamp") > ten_ago).alias("flowing"),
    ).withColumn("newest_bar", F.lit(None).cast("timestamp") if newest is None else ts(newest))
    lag = minutes_between(now_ts, F.col("newest_bar"))
    slots = F.col("slots_last_hour")
    return agg.select(
        "newest_bar",
        lag.alias("minutes_since_newest"),
        freshness_grade(lag).alias("freshness"),
        "bars_last_hour",
        "slots_last_hour",
        pct(slots, F.lit(13)).alias("completeness_pct"),
        completeness_grade(slots, F.lit(13)).alias("completeness_status"),
        F.when(F.coalesce(F.col("flowing"), F.lit(False)), FLOWING).otherwise(NOT_FLOWING).alias("data_flowing"),
    )


def _shift(now, span):
    return to_utc(now) - to_span(span)


LAST_HOUR_SUMMARY_SQL = BARS_CTE + """
SELECT max(ts) AS latest_timestamp, count(*) AS total_records_last_hour
FROM bars, as_of WHERE ts > as_of.now - INTERVAL 1 HOUR
"""

RECORD_COUNT_SQL = BARS_CTE + """
SELECT count(*) AS total_records FROM bars
"""

TIME_BOUNDS_SQL = BARS_CTE + """
SELECT min(ts) AS oldest_timestamp, max(ts) AS newest_timestamp,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS data_span_seconds
FROM raw
"""

TABLE_SUMMARY_SQL = BARS_CTE + """
SELECT count(*) AS total_records, count(DISTINCT item_id) AS unique_items, min(ts) AS oldest_record,
       max(ts) AS newest_record, (epoch_us(max(ts)) - epoch_us(min(ts))) / 3.6e9 AS data_span_hours
FROM bars
"""

FRESHNESS_SQL = BARS_CTE + """
SELECT max(ts) AS latest_timestamp, (epoch_us(any_value(now)) - epoch_us(max(ts))) / 6e7 AS minutes_lag,
       CASE WHEN (epoch_us(any_value(now)) - epoch_us(max(ts))) / 6e7 <= 5 THEN 'HEALTHY'
            WHEN (epoch_us(any_value(now)) - epoch_us(max(ts))) / 6e7 <= 15 THEN 'WARNING'
            ELSE 'CRITICAL' END AS status
FROM raw, as_of
"""

INSERT_RATE_SQL = BARS_CTE + """,
writes AS (
    SELECT date_trunc('minute', inserted_at) AS minute, count(*) AS n
    FROM bars, as_of WHERE inserted_at > as_of.now - INTERVAL 10 MINUTE
    GROUP BY 1
)
SELECT avg(n) AS avg_records_per_minute, max(n) AS peak_records_per_minute, min(n) AS min_records_per_minute,
       count(*) AS minutes_sampled
FROM writes
"""

DATA_FLOWING_SQL = BARS_CTE + """
SELECT CASE WHEN EXISTS (SELECT 1 FROM raw, as_of WHERE ts > as_of.now - INTERVAL 10 MINUTE)
            THEN 'YES - Data flowing' ELSE 'NO - No recent data' END AS data_status
"""

NEWEST_BARS_SQL = BARS_CTE + """
SELECT ts AS "timestamp", item_id, avg_high_price, avg_low_price, high_price_volume, low_price_volume, inserted_at
FROM bars ORDER BY ts DESC, item_id LIMIT 5
"""

MONITORING_SNAPSHOT_SQL = BARS_CTE + """,
s AS (
    SELECT max(ts) AS newest_bar,
           count(*) FILTER (WHERE ts > now - INTERVAL 1 HOUR) AS bars_last_hour,
           count(DISTINCT ts) FILTER (WHERE ts > now - INTERVAL 1 HOUR) AS slots_last_hour,
           bool_or(ts > now - INTERVAL 10 MINUTE) AS flowing,
           any_value(now) AS now
    FROM bars, as_of
)
SELECT newest_bar, (epoch_us(now) - epoch_us(newest_bar)) / 6e7 AS minutes_since_newest,
       CASE WHEN (epoch_us(now) - epoch_us(newest_bar)) / 6e7 <= 5 THEN 'HEALTHY'
            WHEN (epoch_us(now) - epoch_us(newest_bar)) / 6e7 <= 15 THEN 'WARNING' ELSE 'CRITICAL' END AS freshness,
       bars_last_hour, slots_last_hour,
       CAST(round(CAST(100 * slots_last_hour AS DECIMAL(38, 6)) / 13, 2) AS DOUBLE) AS completeness_pct,
       CASE WHEN slots_last_hour = 13 THEN 'COMPLETE' WHEN slots_last_hour >= 12.35 THEN 'NEAR_COMPLETE'
            WHEN slots_last_hour >= 10.4 THEN 'PARTIAL' ELSE 'CRITICAL' END AS completeness_status,
       CASE WHEN coalesce(flowing, false) THEN 'YES - Data flowing' ELSE 'NO - No recent data' END AS data_flowing
FROM s
"""
