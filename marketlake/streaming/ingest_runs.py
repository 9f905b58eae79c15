"""Daily ingest: one run per landing date, with a history of what each run did.

A run's bars and its metrics lie in two tables, and a run can die between the two writes. So its
metrics are committed with its bars, as a note in the store's manifest, and the history is brought up
to date from these notes. A run that is repeated finds its name in the manifest and adds nothing.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketlake.functions.time import collect_days, collect_times, ts
from marketlake.sources.bar_store import BarStore
from marketlake.sources.payloads import decode_bars
from marketlake.sources.versioned import read_or, write_version
from marketlake.streaming.ingest import new_bars

HISTORY = ("run_date date, payloads bigint, unusable_payloads bigint, bars bigint, records_inserted bigint, "
           "records_skipped bigint, stored_rows bigint, newest_bar timestamp")
_NAME = "bars of "


def _publish(store: BarStore, history_root: str) -> DataFrame:
    """The history, with the rows of all runs that the store knows and the history didn't."""
    noted = (store.runs().filter(F.col("run").startswith(_NAME))
             .select(F.from_json("run_note", HISTORY).alias("run")).select("run.*"))
    history = read_or(store.spark.createDataFrame([], HISTORY), history_root)
    missing = noted.join(history.select("run_date"), "run_date", "left_anti")
    if missing.isEmpty():
        return history
    write_version(history.unionByName(missing).coalesce(1), history_root)
    return read_or(history, history_root)


def _run(store: BarStore, payloads: DataFrame, day: dt.date, rows: int, newest: dt.datetime | None) -> tuple:
    """Adds the bars landed on `day`; returns the store's rows and newest bar afterwards."""
    landed = payloads.filter((F.col("received_at") >= ts(day)) & (F.col("received_at") < ts(day + dt.timedelta(days=1))))
    seen = Observation()
    bars = decode_bars(landed, seen).filter(F.col("slot").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_bars = bars.select("arrival", "item_id").distinct().count()
        with new_bars(store, bars) as new:
            inserted = new.count()
            [newest_new] = collect_times(new, F.max("timestamp"))
            rows, newest = rows + inserted, max(filter(None, (newest, newest_new)), default=None)
            note = {"run_date": day.isoformat(), **seen.get, "bars": n_bars, "records_inserted": inserted,
                    "records_skipped": n_bars - inserted, "stored_rows": rows,
                    "newest_bar": newest and newest.isoformat()}
            store.append(new, unique=True, run=f"{_NAME}{day}", run_note=json.dumps(note))
    finally:
        bars.unpersist()
    return rows, newest


def daily_ingest_runs(store: BarStore, payloads: DataFrame, history_root: str, before: dt.date | None = None) -> DataFrame:
    """Runs live ingest once for each UTC date on which bar payloads landed, earliest first.

    Each run starts from the bars that the one before stored. Returns the history at `history_root`,
    a row per run ever made on this store. A date is ingested once: while payloads of a date can still
    land, leave it out with `before`. No other job may add bars at the same time.
    """
    wanted = payloads.filter(F.col("kind") == "5m")
    if before is not None:
        wanted = wanted.filter(F.col("received_at") < ts(before))
    done = {row.run for row in store.runs().select("run").collect()}
    days = [day for day in collect_days(wanted, "received_at") if f"{_NAME}{day}" not in done]
    if days:
        rows = sum(store.rows_by_day().values())
        [newest] = collect_times(store.read(), F.max("timestamp"))
        for day in days:
            rows, newest = _run(store, payloads, day, rows, newest)
            _publish(store, history_root)
    return _publish(store, history_root)
