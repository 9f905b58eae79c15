"""Market report jobs over a warehouse folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import bars, catalog, comovement, forecast, market, merge, trading
from marketlake.sources import payloads as P
from marketlake.sources.tables import Warehouse


def busiest_item(wh: Warehouse) -> int | None:
    """The item with the most stored rows (ties: smaller id)."""
    row = (wh.prices.groupBy("item_id").count()
           .orderBy(F.desc("count"), F.asc("item_id")).select("item_id").first())
    return None if row is None else row[0]


def top_volume_items(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return market.top_volume_items(wh.prices, wh.item_catalog, now or wh.as_of())


def widest_spreads(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return market.widest_spreads(wh.prices, wh.item_catalog, now or wh.as_of())


def price_trend(spark: SparkSession, root: str, now=None, item_id: int | None = None) -> DataFrame:
    wh = Warehouse(spark, root)
    item = busiest_item(wh) if item_id is None else item_id
    return market.price_trend(wh.prices, -1 if item is None else item, now or wh.as_of())


def price_volatility(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return market.price_volatility(wh.prices, wh.item_catalog, now or wh.as_of())


def volume_change(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return market.volume_change(wh.prices, wh.item_catalog, now or wh.as_of())


def volume_by_hour_of_day(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return market.volume_by_hour_of_day(wh.prices, now or wh.as_of())


def slot_volume_stats(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return market.slot_volume_stats(wh.prices, now or wh.as_of())


def with_measures(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row with spread and total volume."""
    return bars.with_measures(Warehouse(spark, root).prices)


def time_window_rows(spark: SparkSession, root: str, now=None, span="24 hours") -> DataFrame:
    """Stored rows in the trailing day before the reporting time (rows after it kept)."""
    wh = Warehouse(spark, root)
    return bars.time_window_rows(wh.prices, now=now or wh.as_of(), span=span)


def time_bucket(spark: SparkSession, root: str, width="5 minutes") -> DataFrame:
    """Every stored row's timestamp floored to 5-minute buckets."""
    return bars.time_bucket(Warehouse(spark, root).prices, width)


def item_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per item and UTC day over the whole stored history."""
    return market.item_daily_rollup(Warehouse(spark, root).prices)


def spread_outliers(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return market.spread_outliers(wh.prices, now or wh.as_of())


def hourly_candles(spark: SparkSession, root: str) -> DataFrame:
    return trading.hourly_candles(Warehouse(spark, root).prices)


def market_price_index(spark: SparkSession, root: str) -> DataFrame:
    return trading.market_price_index(Warehouse(spark, root).prices)


def resale_margins(spark: SparkSession, root: str, now=None) -> DataFrame:
    wh = Warehouse(spark, root)
    return trading.resale_margins(wh.latest_prices, wh.item_catalog, wh.prices, now or wh.as_of())


def quote_vs_bar_drift(spark: SparkSession, root: str) -> DataFrame:
    """Quotes against the stored bars and those that the landed payloads add; each payload is parsed once."""
    wh = Warehouse(spark, root)
    added = merge.append_prices(wh.prices, P.decode_bars(wh.payloads).checkpoint())
    return trading.quote_vs_bar_drift(P.decode_quotes(wh.payloads), wh.prices.unionByName(added))


def catalog_changes_history(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_changes_history(Warehouse(spark, root).catalog_payloads)


def resale_backtest(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return trading.resale_backtest(wh.prices, wh.item_catalog)


def co_moving_items(spark: SparkSession, root: str, k: int = 10, min_hours: int = 30) -> DataFrame:
    return comovement.co_moving_items(Warehouse(spark, root).prices, k, min_hours)


def price_forecast(spark: SparkSession, root: str, origin=None) -> DataFrame:
    """Forecasts a day from `origin` on, by default the newest day with bars, so that they can be compared."""
    wh = Warehouse(spark, root)
    return forecast.price_forecast(wh.prices, origin or wh.as_of() - dt.timedelta(hours=forecast.HOURS_AHEAD))
