"""Storage jobs: bars stored by day, read, compacted and expired; tables repaired and backed up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.time import to_utc
from marketlake.operators import repair
from marketlake.session import scratch_path
from marketlake.sources import backups, bar_store
from marketlake.sources.tables import Warehouse
from marketlake.sources.versioned import newest_version, read_current, read_or, write_version

BACKED_UP = ["prices", "item_catalog", "latest_prices", "ingest_log", "collection_errors", "data_gaps"]


def bars_in_store(spark: SparkSession, wh: Warehouse, store_root: str | None) -> bar_store.BarStore:
    """The store at `store_root`, filled with the folder's bars when it is new."""
    store = bar_store.BarStore(spark, store_root or scratch_path(spark, "prices"))
    if not store.exists():
        store.append(wh.prices)
    return store


def read_prices_range(spark: SparkSession, root: str, now=None, store_root: str | None = None) -> DataFrame:
    """Stores the bars by UTC day, then reads back the two days before the reporting time."""
    wh = Warehouse(spark, root)
    end = to_utc(now or wh.as_of())
    store = bars_in_store(spark, wh, store_root)
    return bar_store.read_prices_range(store, end - dt.timedelta(days=2), end)


def compact_prices(spark: SparkSession, root: str, now=None, store_root: str | None = None) -> DataFrame:
    wh = Warehouse(spark, root)
    store = bars_in_store(spark, wh, store_root)
    return bar_store.compact_prices(store, now or wh.as_of())


def apply_retention(spark: SparkSession, root: str, now=None, months: int = 6,
                    store_root: str | None = None) -> DataFrame:
    wh = Warehouse(spark, root)
    store = bars_in_store(spark, wh, store_root)
    return bar_store.apply_retention(store, wh.ingest_log, now or wh.as_of(), months)


def storage_report(spark: SparkSession, root: str, now=None, store_root: str | None = None) -> DataFrame:
    """Stores the bars, compacts days older than a week, and reports per day."""
    wh = Warehouse(spark, root)
    store = bars_in_store(spark, wh, store_root)
    store.compact(now or wh.as_of())
    return bar_store.storage_report(store)


def storage_maintenance(spark: SparkSession, root: str, now=None, older_than="7 days", months: int | None = 6,
                        store_root: str | None = None) -> DataFrame:
    wh = Warehouse(spark, root)
    store = bars_in_store(spark, wh, store_root)
    return bar_store.storage_maintenance(store, now or wh.as_of(), older_than, months)


def constraint_repair(spark: SparkSession, root: str, repaired_root: str | None = None) -> DataFrame:
    """Moves rows that break a rule from the stored tables to quarantine; reports the moved and remaining rows.

    Repaired tables are versioned tables below `repaired_root`, which readers switch to when all their rows are written.
    `quarantine/<table>` keeps the rows moved so far with all columns, the rule and the number of the repair. A later run
    with the same folder goes on from the repaired tables.
    """
    wh = Warehouse(spark, root)
    target = repaired_root or scratch_path(spark, "repaired")
    prices, latest, gaps = (read_or(getattr(wh, name), f"{target}/{name}") for name in ("prices", "latest_prices", "data_gaps"))
    repairs = {
        "prices": (repair.repair_prices(prices), ["duplicate_key"]),
        "latest_prices": (repair.repair_latest(latest, wh.item_catalog), ["orphan_item"]),
        "data_gaps": (repair.repair_gaps(gaps), ["bad_range", "bad_status"]),
    }
    report = []
    for name, (repaired, rules) in repairs.items():
        version = newest_version(spark, f"{target}/{name}")
        moving = repaired.quarantined.withColumn("repair", F.lit(version + 1))
        # What an interrupted run has moved to quarantine under this number is replaced.
        earlier = read_or(moving.limit(0), f"{target}/quarantine/{name}").filter(F.col("repair") <= version)
        write_version(earlier.unionByName(moving), f"{target}/quarantine/{name}")
        quarantined = read_current(spark, f"{target}/quarantine/{name}", moving.schema).filter(F.col("repair") > version)
        moved = {row.rule: row["count"] for row in quarantined.groupBy("rule").count().collect()}
        if moved or not version:
            write_version(repaired.kept, f"{target}/{name}", after=version)
        remaining = read_current(spark, f"{target}/{name}", repaired.kept.schema).count()
        report += [(name, rule, moved.get(rule, 0), remaining) for rule in rules]
    return spark.createDataFrame(report, "table_name string, rule string, quarantined_rows bigint, remaining_rows bigint").coalesce(1)


def verified_backup(spark: SparkSession, root: str, now=None, retention_days: int = 30,
                    backup_root: str | None = None) -> DataFrame:
    """Backs up the stored tables, restores them to a scratch folder and compares every row."""
    wh = Warehouse(spark, root)
    tables = {name: getattr(wh, name) for name in BACKED_UP}
    return backups.verified_backup(backups.Backups(spark, backup_root or scratch_path(spark, "backups")), tables,
                                   to_utc(now or wh.as_of()), scratch_path(spark, "restored"), retention_days)
