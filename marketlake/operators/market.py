"""Market analytics over first-arrival bars: volume, spread, trend, volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numeric import pct, ratio_pct, volume
from marketlake.functions.time import floor_to
from marketlake.operators.bars import first_arrival, in_last
from marketlake.operators.sql_parts import BARS_CTE


def _names(items: DataFrame) -> DataFrame:
    # Aggregated results are joined to the catalog after grouping, so the join
    # sees one row per item; Spark broadcasts whichever side its size check
    # allows and falls back to a sort-merge join otherwise.
    return items.select("item_id", "name")


def top_volume_items(prices: DataFrame, items: DataFrame, now, span="24 hours", k: int = 20) -> DataFrame:
    """The k catalog items with the largest traded volume over the trailing span."""
    bars = first_arrival(in_last(prices, now, span))
    per_item = bars.groupBy("item_id").agg(
        F.sum(volume()).alias("total_volume"),
        F.avg("avg_high_price").alias("avg_high_price"),
        F.avg("avg_low_price").alias("avg_low_price"),
        F.avg(F.col("avg_high_price") - F.col("avg_low_price")).alias("avg_spread"),
    )
    return (
        per_item.join(_names(items), "item_id")
        .select("item_id", "name", "total_volume", "avg_high_price", "avg_low_price", "avg_spread")
        .orderBy(F.desc("total_volume"), F.asc("item_id"))
        .limit(k)
    )


def widest_spreads(prices: DataFrame, items: DataFrame, now, span="24 hours", min_price: int = 1000,
                   k: int = 20) -> DataFrame:
    """Items with the widest mean spread relative to mean buy price (a ratio of means)."""
    bars = first_arrival(in_last(prices, now, span), ["avg_high_price", "avg_low_price"]).filter(
        F.col("avg_high_price").isNotNull() & F.col("avg_low_price").isNotNull()
        & (F.col("avg_high_price") > F.lit(min_price))
    )
    per_item = bars.groupBy("item_id").agg(
        F.avg(F.col("avg_high_price") - F.col("avg_low_price")).alias("avg_spread"),
        F.avg("avg_high_price").alias("avg_price"),
    ).filter(F.col("avg_spread") > 0)
    return (
        per_item.join(_names(items), "item_id")
        .select("item_id", "name", "avg_spread", "avg_price",
                ratio_pct(F.col("avg_spread"), F.col("avg_price")).alias("spread_percent"))
        .orderBy(F.desc("spread_percent"), F.asc("item_id"))
        .limit(k)
    )


def price_trend(prices: DataFrame, item_id: int, now, span="7 days") -> DataFrame:
    """Hourly mean buy price and summed volume of one item, oldest hour first."""
    bars = first_arrival(in_last(prices.filter(F.col("item_id") == F.lit(item_id)), now, span))
    return (
        bars.groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(F.avg("avg_high_price").alias("avg_price"), F.sum(volume()).alias("volume"))
        .orderBy("hour")
    )


def price_volatility(prices: DataFrame, items: DataFrame, now, span="24 hours", min_bars: int = 10,
                     k: int = 20) -> DataFrame:
    """Items whose buy price varied most relative to its mean, given enough priced bars."""
    bars = first_arrival(in_last(prices, now, span), ["avg_high_price"]).filter(
        F.col("avg_high_price").isNotNull())
    per_item = bars.groupBy("item_id").agg(
        F.count("*").alias("n"),
        F.stddev_samp("avg_high_price").alias("price_stddev"),
        F.avg("avg_high_price").alias("avg_price"),
    ).filter(F.col("n") >= min_bars)
    return (
        per_item.join(_names(items), "item_id")
        .select("item_id", "name", "price_stddev", "avg_price",
                ratio_pct(F.col("price_stddev"), F.col("avg_price")).alias("volatility_pct"))
        .orderBy(F.desc_nulls_first("volatility_pct"), F.asc("item_id"))
        .limit(k)
    )


def volume_change(prices: DataFrame, items: DataFrame, now, span="2 hours", k: int = 20) -> DataFrame:
    """Hour-over-hour volume change per catalog item, largest absolute change first.

    Every later/earlier pair of an item's hours is a candidate. An item has at
    most span/1h + 1 hours in the window, so the self-join emits a number of
    pairs bounded by the span, not by the data.
    """
    hourly = (
        first_arrival(in_last(prices, now, span), ["high_price_volume", "low_price_volume"])
        .groupBy("item_id", F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(F.sum(volume()).alias("volume"))
    )
    later = hourly.select("item_id", F.col("hour").alias("last_hour"), F.col("volume").alias("last_hour_volume"))
    earlier = hourly.select("item_id", F.col("hour").alias("previous_hour"),
                            F.col("volume").alias("previous_hour_volume"))
    pairs = later.join(earlier, "item_id").filter(F.col("last_hour") > F.col("previous_hour"))
    change = F.col("last_hour_volume") - F.col("previous_hour_volume")
    return (
        pairs.join(_names(items), "item_id")
        .select("item_id", "name", "last_hour", "previous_hour", "last_hour_volume", "previous_hour_volume",
                change.alias("volume_change"),
                pct(change, F.col("previous_hour_volume")).alias("volume_change_pct"))
        .orderBy(F.desc(F.abs("volume_change")), F.asc("item_id"), F.desc("last_hour"), F.desc("previous_hour"))
        .limit(k)
    )


def volume_by_hour_of_day(prices: DataFrame, now, span="7 days") -> DataFrame:
    """Mean volume per bar and bar count per UTC hour of day, busiest first."""
    bars = first_arrival(in_last(prices, now, span), ["high_price_volume", "low_price_volume"])
    return (
        bars.groupBy(F.hour("timestamp").alias("hour_of_day"))
        .agg(F.avg(volume()).alias("avg_volume"), F.count("*").alias("data_points"))
        .orderBy(F.desc("avg_volume"), F.asc("hour_of_day"))
    )


def slot_volume_stats(prices: DataFrame, now, span="1 hour", k: int = 12) -> DataFrame:
    """Per 5-minute bucket: summed and mean volume per side and combined volume; newest k."""
    bars = first_arrival(in_last(prices, now, span), ["high_price_volume", "low_price_volume"])
    return (
        bars.groupBy(floor_to("timestamp", "5 minutes").alias("interval_time"))
        .agg(
            F.sum("high_price_volume").alias("total_high_volume"),
            F.sum("low_price_volume").alias("total_low_volume"),
            F.sum(volume()).alias("combined_volume"),
            F.avg("high_price_volume").alias("avg_high_volume"),
            F.avg("low_price_volume").alias("avg_low_volume"),
        )
        .orderBy(F.desc("interval_time"))
        .limit(k)
    )


def item_daily_rollup(prices: DataFrame) -> DataFrame:
    """Per item and UTC day: bars, first and last bar, mean buy and sell price, traded volume.

    A compact daily history of every item (catalog or not). The first-arrival
    shuffle is keyed on the full bar key; the per-(item, day) aggregation then
    combines map-side, so a hot item adds one partial row per task and day.
    """
    bars = first_arrival(prices)
    return bars.groupBy("item_id", F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("bars"),
        F.min("timestamp").alias("first_bar"),
        F.max("timestamp").alias("last_bar"),
        F.avg("avg_high_price").alias("avg_high_price"),
        F.avg("avg_low_price").alias("avg_low_price"),
        F.sum(volume()).alias("total_volume"),
    )


def spread_outliers(prices: DataFrame, now, span="24 hours", z: float = 4.0, min_bars: int = 10) -> DataFrame:
    """Bars whose buy-sell spread lies more than `z` sample standard deviations from the
    item's mean spread over the trailing span (items with at least `min_bars` priced bars).

    Flags bad prints before they reach the reports. Per-item statistics are a
    partial aggregate (one row per item) joined back to the window's bars.
    """
    bars = (first_arrival(in_last(prices, now, span), ["avg_high_price", "avg_low_price"])
            .filter(F.col("avg_high_price").isNotNull() & F.col("avg_low_price").isNotNull())
            .withColumn("spread", F.col("avg_high_price") - F.col("avg_low_price")))
    stats = (bars.groupBy("item_id").agg(F.count("*").alias("n"), F.avg("spread").alias("mean_spread"),
                                         F.stddev_samp("spread").alias("spread_stddev"))
             .filter((F.col("n") >= min_bars) & (F.col("spread_stddev") > 0)))
    score = (F.col("spread") - F.col("mean_spread")) / F.col("spread_stddev")
    return (bars.join(stats, "item_id").withColumn("z_score", score).filter(F.abs("z_score") > F.lit(z))
            .select("timestamp", "item_id", "avg_high_price", "avg_low_price", "spread", "mean_spread",
                    "spread_stddev", "z_score")
            .orderBy(F.desc(F.abs("z_score")), F.asc("item_id"), F.asc("timestamp")))


# Expected-result SQL (DuckDB) for the reports above, with default parameters and the
# reporting time of `sql_parts.BARS_CTE`.
TOP_VOLUME_ITEMS_SQL = BARS_CTE + """
SELECT b.item_id, c.name,
       CAST(sum(coalesce(high_price_volume, 0) + coalesce(low_price_volume, 0)) AS BIGINT) AS total_volume,
       avg(avg_high_price) AS avg_high_price, avg(avg_low_price) AS avg_low_price,
       avg(avg_high_price - avg_low_price) AS avg_spread
FROM bars b JOIN item_catalog c ON c.item_id = b.item_id, as_of
WHERE b.ts > as_of.now - INTERVAL 24 HOUR
GROUP BY b.item_id, c.name
ORDER BY total_volume DESC, b.item_id
LIMIT 20
"""

WIDEST_SPREADS_SQL = BARS_CTE + """
SELECT * FROM (
    SELECT b.item_id, c.name, avg(avg_high_price - avg_low_price) AS avg_spread, avg(avg_high_price) AS avg_price,
           100.0 * avg(avg_high_price - avg_low_price) / avg(avg_high_price) AS spread_percent
    FROM bars b JOIN item_catalog c ON c.item_id = b.item_id, as_of
    WHERE b.ts > as_of.now - INTERVAL 24 HOUR AND avg_high_price IS NOT NULL AND avg_low_price IS NOT NULL
      AND avg_high_price > 1000
    GROUP BY b.item_id, c.name
) WHERE avg_spread > 0
ORDER BY spread_percent DESC, item_id
LIMIT 20
"""

PRICE_VOLATILITY_SQL = BARS_CTE + """
SELECT b.item_id, c.name, stddev_samp(avg_high_price) AS price_stddev, avg(avg_high_price) AS avg_price,
       CASE WHEN avg(avg_high_price) = 0 THEN NULL
            ELSE 100.0 * stddev_samp(avg_high_price) / avg(avg_high_price) END AS volatility_pct
FROM bars b JOIN item_catalog c ON c.item_id = b.item_id, as_of
WHERE b.ts > as_of.now - INTERVAL 24 HOUR AND avg_high_price IS NOT NULL
GROUP BY b.item_id, c.name
HAVING count(*) >= 10
ORDER BY volatility_pct DESC NULLS FIRST, item_id
LIMIT 20
"""

VOLUME_CHANGE_SQL = BARS_CTE + """,
hourly AS (
    SELECT item_id, date_trunc('hour', ts) AS hour,
           sum(coalesce(high_price_volume, 0) + coalesce(low_price_volume, 0)) AS volume
    FROM bars, as_of WHERE ts > as_of.now - INTERVAL 2 HOUR
    GROUP BY ALL
)
SELECT a.item_id, c.name, a.hour AS last_hour, b.hour AS previous_hour,
       CAST(a.volume AS BIGINT) AS last_hour_volume, CAST(b.volume AS BIGINT) AS previous_hour_volume,
       CAST(a.volume - b.volume AS BIGINT) AS volume_change,
       CASE WHEN b.volume = 0 THEN NULL
            ELSE CAST(round(CAST(100 * (a.volume - b.volume) AS DECIMAL(38, 6)) / b.volume, 2) AS DOUBLE) END
           AS volume_change_pct
FROM hourly a JOIN hourly b ON a.item_id = b.item_id AND a.hour > b.hour
JOIN item_catalog c ON c.item_id = a.item_id
ORDER BY abs(a.volume - b.volume) DESC, a.item_id, a.hour DESC, b.hour DESC
LIMIT 20
"""

VOLUME_BY_HOUR_OF_DAY_SQL = BARS_CTE + """
SELECT CAST(hour(ts) AS INTEGER) AS hour_of_day,
       avg(coalesce(high_price_volume, 0) + coalesce(low_price_volume, 0)) AS avg_volume,
       count(*) AS data_points
FROM bars, as_of WHERE ts > as_of.now - INTERVAL 7 DAY
GROUP BY 1 ORDER BY avg_volume DESC, hour_of_day
"""

SLOT_VOLUME_STATS_SQL = BARS_CTE + """
SELECT time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMP '1970-01-01') AS interval_time,
       CAST(sum(high_price_volume) AS BIGINT) AS total_high_volume,
       CAST(sum(low_price_volume) AS BIGINT) AS total_low_volume,
       CAST(sum(coalesce(high_price_volume, 0) + coalesce(low_price_volume, 0)) AS BIGINT) AS combined_volume,
       avg(high_price_volume) AS avg_high_volume, avg(low_price_volume) AS avg_low_volume
FROM bars, as_of WHERE ts > as_of.now - INTERVAL 1 HOUR
GROUP BY 1 ORDER BY 1 DESC LIMIT 12
"""

# price_trend runs for the item with the most stored rows (ties: smaller id).
PRICE_TREND_SQL = BARS_CTE + """,
busiest AS (SELECT item_id FROM prices GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 1)
SELECT date_trunc('hour', ts) AS hour, avg(avg_high_price) AS avg_price,
       CAST(sum(coalesce(high_price_volume, 0) + coalesce(low_price_volume, 0)) AS BIGINT) AS volume
FROM bars, as_of WHERE item_id = (SELECT item_id FROM busiest) AND ts > as_of.now - INTERVAL 7 DAY
GROUP BY 1 ORDER BY 1
"""

ITEM_DAILY_ROLLUP_SQL = BARS_CTE + """
SELECT item_id, CAST(ts AS DATE) AS day, count(*) AS bars, min(ts) AS first_bar, max(ts) AS last_bar,
       avg(avg_high_price) AS avg_high_price, avg(avg_low_price) AS avg_low_price,
       CAST(sum(coalesce(high_price_volume, 0) + coalesce(low_price_volume, 0)) AS BIGINT) AS total_volume
FROM bars GROUP BY ALL
"""

SPREAD_OUTLIERS_SQL = BARS_CTE + """,
priced AS (
    SELECT ts, item_id, avg_high_price, avg_low_price, avg_high_price - avg_low_price AS spread
    FROM bars, as_of WHERE ts > now - INTERVAL 24 HOUR AND avg_high_price IS NOT NULL AND avg_low_price IS NOT NULL
),
stats AS (
    SELECT item_id, avg(spread) AS mean_spread, stddev_samp(spread) AS spread_stddev
    FROM priced GROUP BY item_id HAVING count(*) >= 10 AND stddev_samp(spread) > 0
)
SELECT p.ts AS "timestamp", p.item_id, avg_high_price, avg_low_price, spread, mean_spread, spread_stddev,
       (spread - mean_spread) / spread_stddev AS z_score
FROM priced p JOIN stats s ON s.item_id = p.item_id
WHERE abs((spread - mean_spread) / spread_stddev) > 4
"""
