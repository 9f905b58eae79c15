"""Hourly price forecasts for the day ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.time import floor_to, hours_between, to_utc, ts
from marketlake.operators.bars import first_arrival

HOURS_AHEAD = 24
# Hours after which a bar counts 1/e as much as the newest one.
MEMORY_HOURS = 2.0


def price_forecast(prices: DataFrame, origin) -> DataFrame:
    """A forecast for each item with a priced bar before `origin`, a full hour, and each of the 24 hours from then on.

    Prices wander without a daily rhythm or a way back to their mean, so the best guess for every hour is
    the present level: the geometric mean of the latest prices, in which a bar's weight falls with its distance
    from the item's newest one. That evens out the noise of single bars. `actual_price` is the hour's mean price,
    where it is known.
    """
    origin = to_utc(origin)
    bars = first_arrival(prices.filter(F.col("timestamp") < ts(origin + dt.timedelta(hours=HOURS_AHEAD))),
                         ["avg_high_price"]).filter("avg_high_price > 0")
    past = bars.filter(F.col("timestamp") < ts(origin))
    newest = past.groupBy("item_id").agg(F.max("timestamp").alias("newest"), F.max_by("avg_high_price", "timestamp").alias("last_price"))
    weight = F.exp(-hours_between(F.col("newest"), F.col("timestamp")) / F.lit(MEMORY_HOURS))
    level = F.exp(F.sum(weight * F.log("avg_high_price")) / F.sum(weight))
    forecasts = past.join(newest, "item_id").groupBy("item_id").agg(level.alias("forecast_price"), F.first("last_price").alias("last_price"))
    last_hour = origin + dt.timedelta(hours=HOURS_AHEAD - 1)
    ahead = forecasts.withColumn("hour", F.explode(F.sequence(ts(origin), ts(last_hour), F.expr("interval 1 hour"))))
    actual = bars.filter(F.col("timestamp") >= ts(origin)).groupBy("item_id", floor_to("timestamp", "1 hour").alias("hour")).agg(
        F.avg("avg_high_price").alias("actual_price"))
    return ahead.join(actual, ["item_id", "hour"], "left").select("item_id", "hour", "forecast_price", "last_price", "actual_price")
