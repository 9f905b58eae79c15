"""The hourly rollup: prices and volume per item and hour, kept up to date as bars arrive.

The rollup remembers which batches of the bar store it covers. A refresh looks at the others only: it
finds the hours their bars touch and computes these again from the store. So late bars of any age count,
hours without new bars are not written, and a refresh that was lost is made up for by the next.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators.bars import first_arrival
from marketlake.sources.bar_store import BarStore
from marketlake.sources.keyed_table import KeyedTable


def rollup_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, schemas.HOURLY_ROLLUP, ["item_id", "hour"])


def hourly_rollup(bars: DataFrame) -> DataFrame:
    """Bars, mean prices and volumes per item and UTC hour; of repeated bars the first arrival counts."""
    total = lambda column: F.sum(F.coalesce(column, F.lit(0)))
    return first_arrival(bars).groupBy("item_id", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count("*").alias("bars"), F.count("avg_high_price").alias("high_priced_bars"),
        F.count("avg_low_price").alias("low_priced_bars"), F.avg("avg_high_price").alias("avg_high_price"),
        F.avg("avg_low_price").alias("avg_low_price"), total("high_price_volume").alias("high_volume"),
        total("low_price_volume").alias("low_volume"))


def refresh_rollup(store: BarStore, table: KeyedTable) -> int:
    """Brings the rollup up to date with the store; returns the number of days it had to read."""
    covered = json.loads(table.note() or "{}")
    entries = [entry for entry in store.manifest().collect() if entry.day]
    live = {}
    for entry in entries:
        live.setdefault(entry.day.isoformat(), []).append(entry.batch)
    fresh = [entry for entry in entries if entry.batch not in covered.get(entry.day.isoformat(), ())]
    if not fresh:
        return 0
    # A day seen for the first time is computed whole; so is one whose new batch is a compaction,
    # which may have taken in bars that the rollup hasn't seen.
    whole = {entry.day for entry in fresh if entry.day.isoformat() not in covered or entry.compacted_from_bytes is not None}
    partly = [entry for entry in fresh if entry.day not in whole]
    changes = hourly_rollup(store.read_days(sorted(whole)))
    if partly:
        hour = F.date_trunc("hour", "timestamp")
        touched = store.read_entries(partly).select("item_id", hour.alias("hour")).distinct()
        bars = store.read_days(sorted({entry.day for entry in partly})).withColumn("hour", hour)
        changes = changes.unionByName(hourly_rollup(bars.join(touched, ["item_id", "hour"], "left_semi")))
    table.write(changes, json.dumps(covered | live))
    return len({entry.day for entry in fresh})
