"""Repair of stored tables: rows that break a declared rule are set apart, all others stay as they are."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.bars import KEY
from marketlake.operators.quality import GAP_STATUSES


class Repair(NamedTuple):
    """The rows that a table keeps, and those that leave it with the `rule` they break."""

    kept: DataFrame
    quarantined: DataFrame


def repair_prices(prices: DataFrame) -> Repair:
    """Keeps the earliest row of each (timestamp, item_id), and one of exact copies.

    Only the rows of repeated keys are compared; all others pass through without a sort. Missing keys
    count as equal, and a missing `inserted_at` as latest.
    """
    repeated = prices.groupBy(*KEY).agg(F.count("*").alias("rows")).filter("rows > 1").select(
        *[F.col(name).alias(f"repeated_{name}") for name in KEY])
    same = reduce(lambda a, b: a & b, [F.col(name).eqNullSafe(F.col(f"repeated_{name}")) for name in KEY])
    suspects = prices.join(repeated, same, "left_semi")
    others = [name for name in prices.columns if name not in KEY]
    order = F.struct(F.col("inserted_at").isNull().alias("late"), F.col("inserted_at").alias("first"), *others)
    earliest = suspects.groupBy(*KEY).agg(F.min(order).alias("row")).select(
        *KEY, *[F.col(f"row.{name}").alias(name) for name in others]).select(*prices.columns)
    return Repair(prices.join(repeated, same, "left_anti").unionByName(earliest),
                  suspects.exceptAll(earliest).withColumn("rule", F.lit("duplicate_key")))


def repair_latest(latest: DataFrame, items: DataFrame) -> Repair:
    """Keeps the quotes of catalog items; a quote without an item breaks no reference."""
    known = items.select("item_id").distinct()
    orphans = latest.filter("item_id is not null").join(known, "item_id", "left_anti").select(*latest.columns)
    kept = latest.join(known, "item_id", "left_semi").select(*latest.columns).unionByName(latest.filter("item_id is null"))
    return Repair(kept, orphans.withColumn("rule", F.lit("orphan_item")))


def repair_gaps(gaps: DataFrame) -> Repair:
    """Keeps gaps that end after they start and have an allowed status."""
    rule = (F.when(F.col("gap_end") <= F.col("gap_start"), "bad_range")
            .when(~F.coalesce(F.col("status").isin(GAP_STATUSES), F.lit(False)), "bad_status"))
    ruled = gaps.withColumn("rule", rule)
    return Repair(ruled.filter("rule is null").drop("rule"), ruled.filter("rule is not null"))


# Expected-result SQL (DuckDB) of a first repair.
CONSTRAINT_REPAIR_SQL = """
WITH gaps AS (
    SELECT CASE WHEN gap_end <= gap_start THEN 'bad_range'
                WHEN status IS NULL OR status NOT IN ('open', 'in_progress', 'filled', 'unfillable') THEN 'bad_status' END AS rule
    FROM data_gaps
),
keys AS (SELECT count(*) AS n FROM prices GROUP BY "timestamp", item_id),
quotes AS (SELECT item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM item_catalog) AS orphan FROM latest_prices)
SELECT 'prices' AS table_name, 'duplicate_key' AS rule, CAST(coalesce(sum(n - 1), 0) AS BIGINT), count(*) FROM keys
UNION ALL SELECT 'latest_prices', 'orphan_item', count(*) FILTER (orphan), count(*) FILTER (NOT orphan) FROM quotes
UNION ALL SELECT 'data_gaps', 'bad_range', count(*) FILTER (rule = 'bad_range'), count(*) FILTER (rule IS NULL) FROM gaps
UNION ALL SELECT 'data_gaps', 'bad_status', count(*) FILTER (rule = 'bad_status'), count(*) FILTER (rule IS NULL) FROM gaps
"""
