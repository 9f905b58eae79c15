"""How the item catalog changes from one fetch to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.sources.payloads import DECODED_ORDER, chosen_payloads, decode_catalog


def catalog_changes_history(catalog_payloads: DataFrame) -> DataFrame:
    """Per item and fetch date, the attributes that differ from the item's last earlier entry.

    Each date counts with the payload chosen for it. A first appearance and an absence are no change.
    The decoded rows are checkpointed, so the large bodies are parsed once.
    """
    decoded = decode_catalog(catalog_payloads).checkpoint()
    chosen = chosen_payloads(catalog_payloads, decoded.select("arrival", "item_id"))
    entries = decoded.join(chosen.select("arrival", F.col("fetch_date").alias("change_date")), "arrival")
    # At most one row for each fetch date.
    before = F.lag(F.struct(*DECODED_ORDER)).over(Window.partitionBy("item_id").orderBy("change_date"))
    compared = entries.withColumn("before", before).filter("before is not null")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(name).eqNullSafe(F.col("before")[name]), F.lit(name)) for name in sorted(DECODED_ORDER)]))
    return compared.select("item_id", "change_date", changed.alias("changed_attributes")).filter(F.size("changed_attributes") > 0)


def catalog_refresh_log(items: DataFrame, catalog_payloads: DataFrame) -> DataFrame:
    """What applying every catalog payload in turn does: per payload the items added, updated and
    really changed, and the size of the catalog afterwards.

    Each entry is compared with the item's last one before it, so all payloads are judged in one pass.
    """
    stored = items.select(F.lit(None).cast("bigint").alias("arrival"), "item_id", *DECODED_ORDER)
    entries = stored.unionByName(decode_catalog(catalog_payloads, named=True).drop("source"))
    attributes = F.struct(*DECODED_ORDER)
    # At most one row for each payload; the stored item, without an arrival, comes first.
    before = F.lag(attributes).over(Window.partitionBy("item_id").orderBy(F.asc_nulls_first("arrival")))
    known = F.col("before").isNotNull()
    counts = entries.withColumn("before", before).filter("arrival is not null").groupBy("arrival").agg(
        F.count_if(~known).alias("items_added"), F.count_if(known).alias("items_updated"),
        F.count_if(known & ~attributes.eqNullSafe(F.col("before"))).alias("items_changed"))
    applied = catalog_payloads.select("arrival", "received_at", "source").join(counts, "arrival", "left").fillna(
        0, ["items_added", "items_updated", "items_changed"])
    so_far = F.sum("items_added").over(Window.orderBy("arrival").rowsBetween(Window.unboundedPreceding, 0))
    return applied.withColumn("catalog_items", F.lit(items.count()) + so_far)


def last_entries(catalog_payloads: DataFrame) -> DataFrame:
    """Each item's entry in the last payload that names it."""
    entries = decode_catalog(catalog_payloads, named=True)
    return entries.groupBy("item_id").agg(F.max_by(F.struct(*DECODED_ORDER), "arrival").alias("entry")).select("item_id", "entry.*")
