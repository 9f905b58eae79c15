"""Stored bars: first-arrival view, derived measures, time windows and buckets.

`prices` is appended at least once per (timestamp, item_id), so a key can repeat.
Reports read *bars*: per key, the row with the earliest `inserted_at`. Rows tied
on (timestamp, item_id, inserted_at) are exact copies, so the choice is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numeric import volume
from marketlake.functions.time import floor_to, to_span, to_utc, ts
from marketlake.schemas import MEASURES, PRICE_COLUMNS

KEY = ["timestamp", "item_id"]


def first_arrival(prices: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """One row per (timestamp, item_id): the earliest inserted row.

    Written as `min_by` per fixed-width column so Spark plans a hash aggregate
    with a map-side partial step; the shuffle is keyed on the full (timestamp,
    item_id) key, which spreads a hot item over all partitions.
    """
    measures = MEASURES if measures is None else measures
    return prices.groupBy(*KEY).agg(
        *[F.min_by(c, "inserted_at").alias(c) for c in measures],
        F.min("inserted_at").alias("inserted_at"),
    )


def bar_keys(prices: DataFrame) -> DataFrame:
    """Distinct (timestamp, item_id): the bars' keys, when no measure is needed."""
    return prices.select(*KEY).distinct()


def in_last(df: DataFrame, now, span, col: str = "timestamp") -> DataFrame:
    """Rows with col > now - span: strict lower bound, no upper bound."""
    return df.filter(F.col(col) > ts(to_utc(now) - to_span(span)))


def in_range(df: DataFrame, start, end, col: str = "timestamp") -> DataFrame:
    """Rows with start <= col <= end; empty when end < start."""
    return df.filter(F.col(col).between(ts(start), ts(end)))


def with_measures(prices: DataFrame) -> DataFrame:
    """Adds spread (null when either price is null) and total_volume (null volume as 0)."""
    return prices.withColumns({
        "spread": F.col("avg_high_price") - F.col("avg_low_price"),
        "total_volume": volume(),
    })


def time_bucket(prices: DataFrame, width="5 minutes") -> DataFrame:
    """Floors each row's timestamp to a multiple of `width` since the epoch."""
    return prices.select("timestamp", "item_id", "inserted_at", floor_to("timestamp", width).alias("bucket"))


def time_window_rows(prices: DataFrame, now=None, span=None, start=None, end=None) -> DataFrame:
    """Stored rows in a trailing window (now, span) or an inclusive range (start, end)."""
    if now is not None and span is not None:
        return in_last(prices, now, span).select(*PRICE_COLUMNS)
    return in_range(prices, start, end).select(*PRICE_COLUMNS)


# Expected-result SQL (DuckDB); times become naive UTC, the reporting time is the hour after the newest bar.
_ROWS = """
WITH as_of AS (
    SELECT date_trunc('hour', max(timezone('UTC', "timestamp"))) + INTERVAL 1 HOUR AS now FROM prices
),
rows AS (
    SELECT timezone('UTC', "timestamp") AS "timestamp", item_id, avg_high_price, avg_low_price, high_price_volume,
           low_price_volume, timezone('UTC', inserted_at) AS inserted_at
    FROM prices
)
"""

WITH_MEASURES_SQL = _ROWS + """
SELECT *, avg_high_price - avg_low_price AS spread,
       coalesce(high_price_volume, 0) + coalesce(low_price_volume, 0) AS total_volume
FROM rows
"""

TIME_WINDOW_ROWS_SQL = _ROWS + """
SELECT rows.* FROM rows, as_of WHERE "timestamp" > now - INTERVAL 24 HOUR
"""

TIME_BUCKET_SQL = _ROWS + """
SELECT "timestamp", item_id, inserted_at, time_bucket(INTERVAL 5 MINUTE, "timestamp", TIMESTAMP '1970-01-01') AS bucket
FROM rows
"""
