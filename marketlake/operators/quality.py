"""Data quality: landed payload tags per feed and day, and stored-table constraint checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.sources import payloads as P

GAP_STATUSES = ["open", "in_progress", "filled", "unfillable"]
SAVE_STATUSES = ["running", "stopped", "error", "paused"]
# Required (not null) columns per stored table.
REQUIRED = {
    "prices": ["timestamp", "item_id", "inserted_at"],
    "item_catalog": ["name"],
    "data_gaps": ["gap_start", "gap_end", "status"],
}


def payload_quality_report(payloads: DataFrame) -> DataFrame:
    """Per (feed, kind, UTC day of landing): payloads, counts per tag and distinct requested slots."""
    tagged = P.tag_payloads(payloads)
    tag = F.col("tag")
    return tagged.groupBy("feed", "kind", F.to_date("received_at").alias("day")).agg(
        F.count("*").alias("payloads"),
        F.count_if(tag == P.OK).alias("ok"),
        F.count_if(tag == P.EMPTY).alias("empty"),
        F.count_if(tag == P.NO_DATA).alias("no_data"),
        F.count_if(tag == P.CORRUPT).alias("corrupt"),
        F.countDistinct("requested_ts").alias("distinct_slots"),
    )


def _ts_text(col: str):
    return F.date_format(F.col(col), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def _violations(df: DataFrame, table: str, rule: str, key) -> DataFrame:
    return df.groupBy(key.alias("row_key")).agg(F.count("*").alias("rows")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "row_key", "rows")


def check_constraints(prices: DataFrame, items: DataFrame, latest: DataFrame, gaps: DataFrame,
                      log: DataFrame) -> DataFrame:
    """One row per (table, rule, offending key) with the number of offending rows."""
    dup_prices = (prices.groupBy("timestamp", "item_id").agg(F.count("*").alias("rows"))
                  .filter(F.col("rows") > 1)
                  .select(F.lit("prices").alias("table_name"), F.lit("duplicate_key").alias("rule"),
                          F.concat_ws("|", _ts_text("timestamp"), F.col("item_id").cast("string")).alias("row_key"),
                          "rows"))
    catalog_ids = items.select("item_id").filter(F.col("item_id").isNotNull()).distinct()
    orphan_prices = (prices.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.count("*").alias("rows"))
                     .join(catalog_ids, "item_id", "left_anti")
                     .select(F.lit("prices").alias("table_name"), F.lit("orphan_item").alias("rule"),
                             F.col("item_id").cast("string").alias("row_key"), "rows"))
    orphan_latest = (latest.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.count("*").alias("rows"))
                     .join(catalog_ids, "item_id", "left_anti")
                     .select(F.lit("latest_prices").alias("table_name"), F.lit("orphan_item").alias("rule"),
                             F.col("item_id").cast("string").alias("row_key"), "rows"))
    dup_items = (items.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.count("*").alias("rows"))
                 .filter(F.col("rows") > 1)
                 .select(F.lit("item_catalog").alias("table_name"), F.lit("duplicate_key").alias("rule"),
                         F.col("item_id").cast("string").alias("row_key"), "rows"))
    bad_status = _violations(
        gaps.filter(~F.coalesce(F.col("status").isin(GAP_STATUSES), F.lit(False))),
        "data_gaps", "bad_status", F.col("gap_id").cast("string"))
    bad_range = _violations(gaps.filter(F.col("gap_end") <= F.col("gap_start")), "data_gaps", "bad_range",
                            F.col("gap_id").cast("string"))
    saves = log.filter(F.col("event") == "save")
    bad_save = _violations(saves.filter(~F.coalesce(F.col("status").isin(SAVE_STATUSES), F.lit(False))),
                           "ingest_log", "bad_status", F.col("seq").cast("string"))
    frames = {"prices": prices, "item_catalog": items, "data_gaps": gaps}
    nulls = []
    for table, columns in REQUIRED.items():
        counts = frames[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("row_key"), F.col(c).alias("rows")) for c in columns])).alias("s"))
        nulls.append(stacked.select(F.lit(table).alias("table_name"), F.lit("null_required").alias("rule"),
                                    "s.row_key", "s.rows").filter(F.col("rows") > 0))
    parts = [dup_prices, orphan_prices, orphan_latest, dup_items, bad_status, bad_range, bad_save, *nulls]
    return reduce(DataFrame.unionByName, parts)


PAYLOAD_QUALITY_REPORT_SQL = P.PAYLOAD_TAGS_CTE + """
SELECT feed, kind, CAST(received_at AS DATE) AS day, count(*) AS payloads,
       count(*) FILTER (WHERE tag = 'ok') AS ok, count(*) FILTER (WHERE tag = 'empty') AS empty,
       count(*) FILTER (WHERE tag = 'no_data') AS no_data, count(*) FILTER (WHERE tag = 'corrupt') AS corrupt,
       count(DISTINCT requested_ts) AS distinct_slots
FROM slotted GROUP BY ALL
"""

CHECK_CONSTRAINTS_SQL = """
WITH nulls AS (
    SELECT 'prices' AS t, 'timestamp' AS c, count(*) FILTER (WHERE "timestamp" IS NULL) AS n FROM prices
    UNION ALL SELECT 'prices', 'item_id', count(*) FILTER (WHERE item_id IS NULL) FROM prices
    UNION ALL SELECT 'prices', 'inserted_at', count(*) FILTER (WHERE inserted_at IS NULL) FROM prices
    UNION ALL SELECT 'item_catalog', 'name', count(*) FILTER (WHERE name IS NULL) FROM item_catalog
    UNION ALL SELECT 'data_gaps', 'gap_start', count(*) FILTER (WHERE gap_start IS NULL) FROM data_gaps
    UNION ALL SELECT 'data_gaps', 'gap_end', count(*) FILTER (WHERE gap_end IS NULL) FROM data_gaps
    UNION ALL SELECT 'data_gaps', 'status', count(*) FILTER (WHERE status IS NULL) FROM data_gaps
)
SELECT 'prices' AS table_name, 'duplicate_key' AS rule,
       strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S.%f') || '|' || CAST(item_id AS VARCHAR) AS row_key,
       count(*) AS "rows"
FROM prices GROUP BY "timestamp", item_id HAVING count(*) > 1
UNION ALL
SELECT 'prices', 'orphan_item', CAST(item_id AS VARCHAR), count(*) FROM prices
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM item_catalog WHERE item_id IS NOT NULL)
GROUP BY item_id
UNION ALL
SELECT 'latest_prices', 'orphan_item', CAST(item_id AS VARCHAR), count(*) FROM latest_prices
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM item_catalog WHERE item_id IS NOT NULL)
GROUP BY item_id
UNION ALL
SELECT 'item_catalog', 'duplicate_key', CAST(item_id AS VARCHAR), count(*) FROM item_catalog
WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1
UNION ALL
SELECT 'data_gaps', 'bad_status', CAST(gap_id AS VARCHAR), count(*) FROM data_gaps
WHERE status IS NULL OR status NOT IN ('open', 'in_progress', 'filled', 'unfillable') GROUP BY gap_id
UNION ALL
SELECT 'data_gaps', 'bad_range', CAST(gap_id AS VARCHAR), count(*) FROM data_gaps WHERE gap_end <= gap_start GROUP BY gap_id
UNION ALL
SELECT 'ingest_log', 'bad_status', CAST(seq AS VARCHAR), count(*) FROM ingest_log
WHERE event = 'save' AND (status IS NULL OR status NOT IN ('running', 'stopped', 'error', 'paused')) GROUP BY seq
UNION ALL
SELECT t, 'null_required', c, n FROM nulls WHERE n > 0
"""
