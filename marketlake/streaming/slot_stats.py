"""Live 5-minute slot statistics over the bar table read as a stream.

Three chained event-time aggregations in append mode, all bounded by one
watermark of `lateness` on the bar timestamp:

1. per (slot window, timestamp, item): the first-inserted bar (`min_by`
   inserted_at), which de-duplicates re-deliveries;
2. per (slot window, item): bar count and per-item sums;
3. per slot window: bars, distinct items (rows of step 2) and volumes.

Each window is emitted once, after the watermark passes its end, and its state
is dropped then; bars later than the allowance are not counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numeric import volume
from marketlake.functions.time import floor_to
from marketlake.operators.bars import first_arrival

SLOT = "5 minutes"
OUTPUT_SCHEMA = ("interval_time timestamp, bars bigint, unique_items bigint, with_high_price bigint, "
                 "with_low_price bigint, total_high_volume bigint, total_low_volume bigint, combined_volume bigint")


def stream_slot_stats(bars: DataFrame, lateness: str = "15 minutes") -> DataFrame:
    first = (bars.withWatermark("timestamp", lateness)
             .groupBy(F.window("timestamp", SLOT).alias("w"), F.unix_micros("timestamp").alias("ts_us"), "item_id")
             .agg(*[F.min_by(c, "inserted_at").alias(c)
                    for c in ("avg_high_price", "avg_low_price", "high_price_volume", "low_price_volume")]))
    per_item = (first.groupBy(F.window(F.window_time("w"), SLOT).alias("w"), "item_id")
                .agg(F.count("*").alias("bars"),
                     F.count("avg_high_price").alias("with_high"),
                     F.count("avg_low_price").alias("with_low"),
                     F.sum("high_price_volume").alias("high_volume"),
                     F.sum("low_price_volume").alias("low_volume"),
                     F.sum(volume()).alias("combined")))
    per_slot = (per_item.groupBy(F.window(F.window_time("w"), SLOT).alias("w"))
                .agg(F.sum("bars").alias("bars"),
                     F.count("*").alias("unique_items"),
                     F.sum("with_high").alias("with_high_price"),
                     F.sum("with_low").alias("with_low_price"),
                     F.sum("high_volume").alias("total_high_volume"),
                     F.sum("low_volume").alias("total_low_volume"),
                     F.sum("combined").alias("combined_volume")))
    return per_slot.select(F.col("w.start").alias("interval_time"), "bars", "unique_items", "with_high_price",
                           "with_low_price", "total_high_volume", "total_low_volume", "combined_volume")


def slot_stats_batch(bars: DataFrame) -> DataFrame:
    """The same per-slot figures over a bounded set of rows (first-inserted bar per key)."""
    first = first_arrival(bars)
    per_item = first.groupBy(floor_to("timestamp", SLOT).alias("interval_time"), "item_id").agg(
        F.count("*").alias("bars"), F.count("avg_high_price").alias("with_high"),
        F.count("avg_low_price").alias("with_low"), F.sum("high_price_volume").alias("high_volume"),
        F.sum("low_price_volume").alias("low_volume"), F.sum(volume()).alias("combined"))
    return per_item.groupBy("interval_time").agg(
        F.sum("bars").alias("bars"), F.count("*").alias("unique_items"),
        F.sum("with_high").alias("with_high_price"), F.sum("with_low").alias("with_low_price"),
        F.sum("high_volume").alias("total_high_volume"), F.sum("low_volume").alias("total_low_volume"),
        F.sum("combined").alias("combined_volume"))
