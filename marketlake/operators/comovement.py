"""Items whose prices move together: correlations of hourly price changes between all items."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.time import floor_to
from marketlake.operators.bars import first_arrival
from marketlake.operators.sql_parts import BARS_CTE

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Most hours and roughly the most items on either side that one task multiplies at a time.
BLOCK_HOURS = 2048
TILE_ITEMS = 512
# A variance this small beside the squares it comes from is rounding: the changes are equal.
_ROUNDING = 1e-12
_SUMS = ["shared_hours", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy"]
_PAIR_SUMS = "item_id bigint, peer_item_id bigint, " + ", ".join(f"{name} double" for name in _SUMS)


def hourly_changes(prices: DataFrame) -> DataFrame:
    """Log change of each item's mean price from one hour to the next, where both have one; `hour` counts from 1970."""
    hour = F.unix_seconds(floor_to("timestamp", "1 hour")) / 3600
    hours = (first_arrival(prices, ["avg_high_price"]).filter("avg_high_price > 0 and item_id is not null")
             .groupBy("item_id", hour.cast("bigint").alias("hour")).agg(F.avg("avg_high_price").alias("price")))
    # One row for each hour of an item's history.
    before = F.lag(F.struct("hour", "price")).over(Window.partitionBy("item_id").orderBy("hour"))
    return (hours.withColumn("before", before).filter("before.hour = hour - 1")
            .select("item_id", "hour", F.log(F.col("price") / F.col("before.price")).alias("change")))


def _matrices(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(item ids, changes by hour and item, 1 where there is one)"""
    items, column = np.unique(rows["item_id"].to_numpy(), return_inverse=True)
    changes, known = np.zeros((BLOCK_HOURS, len(items))), np.zeros((BLOCK_HOURS, len(items)))
    at = (rows["hour"].to_numpy() % BLOCK_HOURS, column)
    changes[at], known[at] = rows["change"].to_numpy(), 1.0
    return items, changes, known


def pair_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over the shared hours of every pair of a left and a right item, by matrix products."""
    left, x, in_x = _matrices(rows[rows["tile"] == rows["left"]])
    right, y, in_y = _matrices(rows[rows["tile"] == rows["right"]])
    sums = [in_x.T @ in_y, x.T @ in_y, in_x.T @ y, (x * x).T @ in_y, in_x.T @ (y * y), x.T @ y]
    # Within one tile, each pair counts once.
    wanted = (sums[0] > 0) & ((left[:, None] < right[None, :]) | (rows["left"].iat[0] != rows["right"].iat[0]))
    i, j = np.nonzero(wanted)
    return pd.DataFrame({"item_id": left[i], "peer_item_id": right[j]} | {name: s[i, j] for name, s in zip(_SUMS, sums)})


def co_moving_items(prices: DataFrame, k: int = 10, min_hours: int = 30, tile_items: int = TILE_ITEMS) -> DataFrame:
    """For every item, the k others whose hourly price changes correlate most with its own.

    Pairs with fewer than `min_hours` shared hours are left out, and those where the changes of one item are
    all equal. Items are cut into tiles and time into blocks. A task multiplies two tiles over one block, so its
    memory has a bound whatever the length of the history, and only sums for pairs leave it.
    """
    changes = hourly_changes(prices)
    tiles = 1 + prices.select("item_id").distinct().count() // tile_items
    tile = F.pmod(F.xxhash64("item_id"), F.lit(tiles)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    dealt = (changes.withColumn("tile", tile).withColumn("other", other)
             .withColumns({"left": F.least("tile", "other"), "right": F.greatest("tile", "other"),
                           "block": F.floor(F.col("hour") / BLOCK_HOURS)}))
    sums = (dealt.groupBy("block", "left", "right").applyInPandas(pair_sums, _PAIR_SUMS)
            .groupBy("item_id", "peer_item_id").agg(*[F.sum(name).alias(name) for name in _SUMS])
            .filter(F.col("shared_hours") >= min_hours))
    n, x, y, xx, yy, xy = (F.col(name) for name in _SUMS)
    spread_x, spread_y = n * xx - x * x, n * yy - y * y
    pairs = (sums.filter((spread_x > n * xx * _ROUNDING) & (spread_y > n * yy * _ROUNDING))
             .select("item_id", "peer_item_id", n.cast("bigint").alias("shared_hours"),
                     F.round((n * xy - x * y) / F.sqrt(spread_x) / F.sqrt(spread_y), 6).alias("correlation")))
    both = F.explode(F.array(F.struct("item_id", "peer_item_id"), F.struct(F.col("peer_item_id").alias("item_id"), F.col("item_id").alias("peer_item_id"))))
    best = Window.partitionBy("item_id").orderBy(F.desc("correlation"), "peer_item_id")
    return (pairs.select(both.alias("pair"), "shared_hours", "correlation").select("pair.*", "shared_hours", "correlation")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "peer_item_id", "shared_hours", "correlation"))


# Expected-result SQL (DuckDB), for 10 peers and 30 shared hours.
CO_MOVING_ITEMS_SQL = BARS_CTE + """,
hours AS (
    SELECT item_id, date_trunc('hour', ts) AS hour, avg(avg_high_price) AS price FROM bars WHERE avg_high_price > 0 GROUP BY ALL
),
changes AS (
    SELECT a.item_id, a.hour, ln(a.price / b.price) AS change
    FROM hours a JOIN hours b ON b.item_id = a.item_id AND b.hour = a.hour - INTERVAL 1 HOUR
),
pairs AS (
    SELECT a.item_id, b.item_id AS peer_item_id, count(*) AS shared_hours, round(corr(a.change, b.change), 6) AS correlation
    FROM changes a JOIN changes b ON a.hour = b.hour AND a.item_id <> b.item_id
    GROUP BY ALL HAVING count(*) >= 30 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY correlation DESC, peer_item_id) AS rank, peer_item_id, shared_hours, correlation
FROM pairs QUALIFY rank <= 10
"""
