"""Price series and comparisons for traders: hourly candles, market index, resale margins, quote drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import ratio_pct, volume
from marketlake.functions.time import floor_to, minutes_between, plus, ts
from marketlake.operators.bars import first_arrival, in_last
from marketlake.operators.sql_parts import BARS_CTE

BUY_LIMIT_PERIOD = "4 hours"


def hourly_candles(prices: DataFrame) -> DataFrame:
    """Open, high, low and close price and traded volume of each item for every hour between its
    first and last priced bar. An hour without a priced bar repeats the last close.

    Bars are first reduced to hours, so a window holds at most one row for each hour of history.
    """
    price = F.col("avg_high_price")
    at = F.when(price.isNotNull(), F.col("timestamp"))
    hours = first_arrival(prices, ["avg_high_price", "high_price_volume", "low_price_volume"]).groupBy(
        "item_id", floor_to("timestamp", "1 hour").alias("hour")).agg(
        F.min_by(price, at).alias("open"), F.max(price).alias("high"), F.min(price).alias("low"),
        F.max_by(price, at).alias("close"), F.sum(volume()).alias("volume"))
    item = Window.partitionBy("item_id")
    so_far = item.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    known = hours.withColumns({
        "last_close": F.last("close", ignorenulls=True).over(so_far),
        "last_priced": F.max(F.when(F.col("close").isNotNull(), F.col("hour"))).over(item),
        "next_hour": F.lead("hour").over(item.orderBy("hour")),
    }).filter("last_close is not null and hour <= last_priced")
    # Each row also stands for the hours up to the item's next row.
    until = F.when(F.col("hour") < F.col("last_priced"), F.col("next_hour") - F.expr("interval 1 hour")).otherwise(F.col("hour"))
    filled = known.withColumn("at", F.explode(F.sequence("hour", until, F.expr("interval 1 hour"))))
    own = F.col("at") == F.col("hour")
    carried = ~own | F.col("close").isNull()

    def value(name: str) -> Column:
        return F.when(carried, F.col("last_close")).otherwise(F.col(name)).alias(name)

    return filled.select("item_id", F.col("at").alias("hour"), value("open"), value("high"), value("low"), value("close"),
                         F.when(own, F.col("volume")).otherwise(0).alias("volume"), carried.alias("carried"))


def market_price_index(prices: DataFrame) -> DataFrame:
    """Per day with bars, the price level of the whole market; the first day is 100.

    A day's ratio compares the items priced on both that day and the one before it, weighted by the
    earlier day's volume. A day without such items keeps the level.
    """
    daily = first_arrival(prices, ["avg_high_price", "high_price_volume", "low_price_volume"]).groupBy(
        F.to_date("timestamp").alias("day"), "item_id").agg(F.avg("avg_high_price").alias("p"), F.sum(volume()).alias("q"))
    # One row for each day of history, so these windows stay small.
    in_order = Window.orderBy("day")
    days = (prices.select(F.to_date("timestamp").alias("day")).distinct()
            .withColumn("before", F.lag("day").over(in_order)))
    earlier = daily.select(F.col("day").alias("before"), "item_id", F.col("p").alias("p0"), F.col("q").alias("q0"))
    matched = (daily.join(days, "day").join(earlier, ["before", "item_id"]).filter("p is not null and p0 is not null")
               .groupBy("day").agg(F.count("*").alias("matched_items"),
                                   F.try_divide(F.sum(F.col("p") * F.col("q0")), F.sum(F.col("p0") * F.col("q0"))).alias("day_ratio")))
    level = F.product(F.coalesce("day_ratio", F.lit(1.0))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (days.join(matched, "day", "left")
            .select("day", F.coalesce("matched_items", F.lit(0)).alias("matched_items"), "day_ratio",
                    (level * F.lit(100.0)).alias("price_index")).orderBy("day"))


def resale_margins(latest: DataFrame, items: DataFrame, prices: DataFrame, now) -> DataFrame:
    """What buying at the low and selling at the high price could earn in one buy-limit period.

    The units are bounded by the item's buy limit and by what was traded on each side in the last
    four hours. Fees and taxes are not deducted.
    """
    high, low = F.col("avg_high_price"), F.col("avg_low_price")
    traded = first_arrival(in_last(prices, now, BUY_LIMIT_PERIOD), ["high_price_volume", "low_price_volume"]).groupBy(
        "item_id").agg(F.sum("high_price_volume").alias("sold"), F.sum("low_price_volume").alias("bought"))
    offers = (latest.filter(high > low).join(items.select("item_id", "name", "buy_limit"), "item_id")
              .join(traded, "item_id", "left"))
    # `least` passes over a missing buy limit.
    units = F.least("buy_limit", F.coalesce("sold", F.lit(0)), F.coalesce("bought", F.lit(0)))
    return offers.select(
        "item_id", "name", (high - low).alias("margin"), ratio_pct(high - low, low).alias("margin_pct"),
        minutes_between(ts(now), F.col("timestamp")).alias("quote_age_minutes"), units.alias("units"),
        ((high - low) * units).alias("potential_profit"))


def resale_backtest(prices: DataFrame, items: DataFrame) -> DataFrame:
    """What buying each item at the mean low price of every past buy-limit period, and selling at the mean high
    price of the next one, would have earned.

    The units are bounded by the buy limit and by what was traded on each side. Fees are not deducted.
    """
    period = floor_to("timestamp", BUY_LIMIT_PERIOD).alias("period")
    periods = first_arrival(prices).groupBy("item_id", period).agg(
        F.avg("avg_low_price").alias("buy"), F.avg("avg_high_price").alias("sell"),
        F.sum("low_price_volume").alias("bought"), F.sum("high_price_volume").alias("sold"))
    # At most six rows for each day of an item's history, so a window stays small.
    following = F.lead(F.struct("period", "sell", "sold")).over(Window.partitionBy("item_id").orderBy("period"))
    trades = (periods.withColumn("next", following).filter(F.col("next.period") == plus(F.col("period"), BUY_LIMIT_PERIOD))
              .join(items.select("item_id", "name", "buy_limit"), "item_id")
              .withColumn("units", F.least("buy_limit", F.coalesce("bought", F.lit(0)), F.coalesce("next.sold", F.lit(0))))
              .withColumn("profit", F.col("units") * (F.col("next.sell") - F.col("buy")))
              .filter("units > 0 and profit is not null"))
    return trades.groupBy("item_id").agg(
        F.first("name").alias("name"), F.count("*").alias("trades"), F.count_if(F.col("next.sell") > F.col("buy")).alias("winning_trades"),
        F.sum("units").alias("units"), F.sum("profit").alias("profit"), F.min("profit").alias("worst_trade"))


def quote_vs_bar_drift(quotes: DataFrame, prices: DataFrame) -> DataFrame:
    """Per item and hour, the mean distance of the quotes from the mean bar price, in percent.

    Repeated polls of one quote count once. Only hours with both quotes and bars give a row.
    """
    hour = floor_to("timestamp", "1 hour").alias("hour")
    bars = first_arrival(prices, ["avg_high_price", "avg_low_price"]).groupBy("item_id", hour).agg(
        F.count("*").alias("bars"), F.avg("avg_high_price").alias("bar_high_price"), F.avg("avg_low_price").alias("bar_low_price"))
    polled = quotes.select("item_id", "timestamp", "avg_high_price", "avg_low_price").distinct().withColumn("hour", hour)

    def drift(quote: str, bar: str) -> Column:
        return F.avg(ratio_pct(F.abs(F.col(quote) - F.col(bar)), F.col(bar)))

    return polled.join(bars, ["item_id", "hour"]).groupBy("item_id", "hour").agg(
        F.count("*").alias("quotes"), F.first("bars").alias("bars"),
        F.first("bar_high_price").alias("bar_high_price"), drift("avg_high_price", "bar_high_price").alias("high_drift_pct"),
        F.first("bar_low_price").alias("bar_low_price"), drift("avg_low_price", "bar_low_price").alias("low_drift_pct"))


# Expected-result SQL (DuckDB); times become naive UTC, the reporting time is the hour after the newest bar.
HOURLY_CANDLES_SQL = BARS_CTE + """,
priced AS (
    SELECT item_id, date_trunc('hour', ts) AS hour, arg_min(avg_high_price, ts) AS open, max(avg_high_price) AS high,
           min(avg_high_price) AS low, arg_max(avg_high_price, ts) AS close
    FROM bars WHERE avg_high_price IS NOT NULL GROUP BY ALL
),
traded AS (
    SELECT item_id, date_trunc('hour', ts) AS hour,
           CAST(sum(coalesce(high_price_volume, 0) + coalesce(low_price_volume, 0)) AS BIGINT) AS volume
    FROM bars GROUP BY ALL
),
hours AS (
    SELECT item_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM priced GROUP BY item_id
),
carried AS (
    SELECT h.item_id, h.hour, p.open, p.high, p.low, p.close, coalesce(t.volume, 0) AS volume,
           last_value(p.close IGNORE NULLS) OVER (PARTITION BY h.item_id ORDER BY h.hour) AS known
    FROM hours h LEFT JOIN priced p USING (item_id, hour) LEFT JOIN traded t USING (item_id, hour)
)
SELECT item_id, hour, coalesce(open, known), coalesce(high, known), coalesce(low, known), coalesce(close, known), volume,
       close IS NULL AS carried
FROM carried
"""

MARKET_PRICE_INDEX_SQL = BARS_CTE + """,
daily AS (
    SELECT CAST(ts AS DATE) AS day, item_id, avg(avg_high_price) AS p,
           sum(coalesce(high_price_volume, 0) + coalesce(low_price_volume, 0)) AS q
    FROM bars GROUP BY ALL
),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS prior FROM (SELECT DISTINCT day FROM daily)),
ratios AS (
    SELECT days.day, count(b.p) AS matched_items,
           sum(a.p * b.q) FILTER (b.p IS NOT NULL) / nullif(sum(b.p * b.q), 0) AS day_ratio
    FROM days LEFT JOIN daily a ON a.day = days.day AND a.p IS NOT NULL
    LEFT JOIN daily b ON b.day = days.prior AND b.item_id = a.item_id AND b.p IS NOT NULL
    GROUP BY days.day
)
SELECT day, matched_items, day_ratio,
       100 * product(coalesce(day_ratio, 1)) OVER (ORDER BY day ROWS UNBOUNDED PRECEDING) AS price_index
FROM ratios ORDER BY day
"""

RESALE_MARGINS_SQL = BARS_CTE + """,
traded AS (
    SELECT item_id, sum(coalesce(high_price_volume, 0)) AS sold, sum(coalesce(low_price_volume, 0)) AS bought
    FROM bars, as_of WHERE ts > now - INTERVAL 4 HOUR GROUP BY item_id
),
offers AS (
    SELECT l.item_id, i.name, l.avg_high_price - l.avg_low_price AS margin, l.avg_low_price AS low,
           timezone('UTC', l."timestamp") AS quoted_at,
           CAST(least(coalesce(i.buy_limit, 9223372036854775807), coalesce(sold, 0), coalesce(bought, 0)) AS BIGINT) AS units
    FROM latest_prices l JOIN item_catalog i USING (item_id) LEFT JOIN traded USING (item_id)
    WHERE l.avg_high_price > l.avg_low_price
)
SELECT item_id, name, margin, 100.0 * margin / nullif(low, 0) AS margin_pct,
       (epoch_us(now) - epoch_us(quoted_at)) / 6e7 AS quote_age_minutes, units, margin * units AS potential_profit
FROM offers, as_of
"""

RESALE_BACKTEST_SQL = BARS_CTE + """,
periods AS (
    SELECT item_id, time_bucket(INTERVAL 4 HOUR, ts, TIMESTAMP '1970-01-01') AS period, avg(avg_low_price) AS buy, avg(avg_high_price) AS sell,
           coalesce(sum(low_price_volume), 0) AS bought, coalesce(sum(high_price_volume), 0) AS sold
    FROM bars GROUP BY ALL
),
trades AS (
    SELECT a.item_id, i.name, a.buy, b.sell, least(coalesce(i.buy_limit, 9223372036854775807), a.bought, b.sold) AS units
    FROM periods a JOIN periods b ON b.item_id = a.item_id AND b.period = a.period + INTERVAL 4 HOUR
    JOIN item_catalog i ON i.item_id = a.item_id
    WHERE a.buy IS NOT NULL AND b.sell IS NOT NULL
)
SELECT item_id, name, count(*) AS trades, count(*) FILTER (sell > buy) AS winning_trades, CAST(sum(units) AS BIGINT) AS units,
       sum(units * (sell - buy)) AS profit, min(units * (sell - buy)) AS worst_trade
FROM trades WHERE units > 0 GROUP BY item_id, name
"""
