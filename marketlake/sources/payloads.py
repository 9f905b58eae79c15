"""Landed API responses: tag, decode bars, quotes and catalog entries, resolve slots.

The inbox holds one row per raw response (see `schemas.PAYLOADS`). Each body is
parsed once into a Variant; every decoder below is a column expression plus an
`explode`, so decoding runs in the executors, partition by partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import json as J
from marketlake.functions.time import from_epoch_seconds, on_grid
from marketlake.session import configure

OK, EMPTY, NO_DATA, CORRUPT = "ok", "empty", "no_data", "corrupt"
BAR_FIELDS = {
    "avg_high_price": "avgHighPrice",
    "avg_low_price": "avgLowPrice",
    "high_price_volume": "highPriceVolume",
    "low_price_volume": "lowPriceVolume",
}
# Allowed distance between a live response's own timestamp and the slot asked for.
MAX_SLOT_DRIFT_SECONDS = 300


def read_payloads(spark: SparkSession, path: str, kind: str | None = None, stream: bool = False) -> DataFrame:
    """Scan landed payloads (Parquet, declared schema) as a batch or as a stream, tagged
    ok, empty, no_data or corrupt; optionally only one kind ('5m' or 'latest')."""
    configure(spark)
    reader = spark.readStream if stream else spark.read
    rows = reader.schema(schemas.PAYLOADS).parquet(path)
    if kind is not None:
        rows = rows.filter(F.col("kind") == F.lit(kind))
    return payload_tags(rows)


def spread(rows: DataFrame) -> DataFrame:
    """Spreads a batch input over all cores when it arrives in fewer splits than cores.

    JSON parsing is the heaviest per-row work here. A large inbox already comes
    in many file splits and is left as it is; a few large files would otherwise
    be parsed by a few tasks, so they are redistributed round-robin first.
    """
    if rows.isStreaming:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() < cores else rows


def _parsed(payloads: DataFrame) -> DataFrame:
    payloads = spread(payloads)
    top = J.as_object(J.parse(F.col("body")))
    return payloads.withColumn("_top", top).withColumn("_data_raw", F.col("_top").getItem("data"))


def _tag_columns() -> dict:
    data_raw = F.col("_data_raw")
    data = J.as_object(data_raw)
    tag = (F.when(F.col("_top").isNull(), F.lit(CORRUPT))
           .when(data_raw.isNull() | J.is_json_null(data_raw), F.lit(NO_DATA))
           .when(data.isNull(), F.lit(CORRUPT))
           .when(F.size(data) == 0, F.lit(EMPTY))
           .otherwise(F.lit(OK)))
    return {"_data": data, "tag": tag, "body_timestamp": J.integer(F.col("_top").getItem("timestamp"))}


def tag_payloads(payloads: DataFrame) -> DataFrame:
    """Adds tag (ok, empty, no_data, corrupt), body_timestamp and the parsed data map `_data`."""
    return _parsed(payloads).withColumns(_tag_columns())


def payload_tags(payloads: DataFrame) -> DataFrame:
    """One row per payload: envelope, tag, body_timestamp and the number of entries in data."""
    tagged = tag_payloads(payloads)
    entries = F.when(F.col("tag").isin(OK, EMPTY), F.size("_data"))
    body_ts = F.when(F.col("tag") != CORRUPT, F.col("body_timestamp"))
    return tagged.select("arrival", "feed", "kind", "requested_ts", "received_at", "tag",
                         body_ts.alias("body_timestamp"), entries.cast("int").alias("entries"))


def is_backfill(feed_col: str = "feed"):
    return F.col(feed_col).startswith("backfill")


def slot_rule() -> tuple:
    """(slot, rule) for a bar payload: backfill feeds use the requested slot; live
    feeds use the body timestamp unless the requested slot is more than 300 s
    away, and the landing time when the body has no timestamp."""
    body_ts = from_epoch_seconds(F.col("body_timestamp"))
    drift = F.abs(F.unix_micros("requested_ts") - F.unix_micros(body_ts))
    far = F.col("requested_ts").isNotNull() & (drift > F.lit(MAX_SLOT_DRIFT_SECONDS * 1_000_000))
    rule = (F.when(is_backfill(), F.lit("backfill"))
            .when(F.col("body_timestamp").isNull(), F.lit("received"))
            .when(far, F.lit("requested"))
            .otherwise(F.lit("body")))
    slot = (F.when(rule == "backfill", F.col("requested_ts"))
            .when(rule == "received", F.col("received_at"))
            .when(rule == "requested", F.col("requested_ts"))
            .otherwise(body_ts))
    return slot, rule


def resolve_slots(payloads: DataFrame) -> DataFrame:
    """Slot and rule of every bar payload whose body holds a data object, with an on-grid flag."""
    tagged = tag_payloads(payloads.filter(F.col("kind") == "5m")).filter(F.col("tag").isin(OK, EMPTY))
    slot, rule = slot_rule()
    return tagged.select("arrival", "feed", slot.alias("slot"), rule.alias("rule")).withColumn(
        "on_grid", F.when(F.col("slot").isNotNull(), on_grid(F.col("slot"))))


def _entries(tagged: DataFrame, *keep: str) -> DataFrame:
    """Explodes the data map of usable payloads into (key, value) rows with a decimal-integer key."""
    usable = tagged.filter(F.col("tag") == OK)
    exploded = usable.select(*keep, F.explode("_data").alias("_key", "_value"))
    return exploded.withColumn("item_id", J.digits_to_long(F.col("_key"))).filter(F.col("item_id").isNotNull())


def bar_entries(payloads: DataFrame, seen: Observation | None = None) -> DataFrame:
    """Every data entry with a decimal-integer key of usable bar payloads, with its
    measures (non-integer values read as null) and the payload's slot.

    `seen` counts the bar payloads, and the unusable ones among them, while they are decoded."""
    tagged = tag_payloads(payloads.filter(F.col("kind") == "5m"))
    if seen is not None:
        tagged = tagged.observe(seen, F.count("*").alias("payloads"),
                                F.count_if(~F.col("tag").isin(OK, EMPTY)).alias("unusable_payloads"))
    slot, _ = slot_rule()
    tagged = tagged.withColumn("slot", slot)
    entries = _entries(tagged, "arrival", "feed", "requested_ts", "received_at", "body_timestamp", "slot")
    measures = {name: J.integer_field(F.col("_value"), key) for name, key in BAR_FIELDS.items()}
    return entries.withColumns(measures).drop("_key", "_value")


def has_price():
    return F.col("avg_high_price").isNotNull() | F.col("avg_low_price").isNotNull()


def decode_bars(payloads: DataFrame, seen: Observation | None = None) -> DataFrame:
    """One row per (payload, item) bar with the four measures, body_ts and slot.

    Entries whose two prices are both null are dropped; a zero price is kept. `seen`: see `bar_entries`.
    """
    bars = bar_entries(payloads, seen).filter(has_price())
    return bars.select("arrival", "feed", "item_id", *BAR_FIELDS, from_epoch_seconds("body_timestamp").alias("body_ts"),
                       "requested_ts", "received_at", "slot")


def decode_quotes(payloads: DataFrame) -> DataFrame:
    """One row per (payload, item) quote with a price: high, low and the trade time.

    Time is highTime, else lowTime (0 counts as missing), else the landing time.
    """
    tagged = tag_payloads(payloads.filter(F.col("kind") == "latest"))
    entries = _entries(tagged, "arrival", "feed", "received_at")
    value = F.col("_value")
    high, low = J.integer_field(value, "high"), J.integer_field(value, "low")
    when_s = F.coalesce(F.nullif(J.integer_field(value, "highTime"), F.lit(0)),
                        F.nullif(J.integer_field(value, "lowTime"), F.lit(0)))
    quotes = entries.select("arrival", "feed", "item_id", "received_at",
                            F.coalesce(from_epoch_seconds(when_s), F.col("received_at")).alias("timestamp"),
                            high.alias("avg_high_price"), low.alias("avg_low_price"))
    return quotes.filter(F.col("avg_high_price").isNotNull() | F.col("avg_low_price").isNotNull()).select(
        "arrival", "feed", "item_id", "timestamp", "avg_high_price", "avg_low_price",
        F.lit(None).cast("bigint").alias("high_price_volume"), F.lit(None).cast("bigint").alias("low_price_volume"),
        "received_at")


# --- catalog payloads -------------------------------------------------------------------------

# Catalog fields that come from a differently named key; the rest use their own name.
CATALOG_RENAMES = {"description": "examine", "buy_limit": "limit"}
# Flags that default to true when the key is absent; every other flag defaults to false.
TRUE_BY_DEFAULT = ("tradeable", "tradeable_on_ge")


def _catalog_shapes(payloads: DataFrame) -> DataFrame:
    """Adds `_form` (object, list or null) and the parsed `_obj` / `_arr`.

    Catalog bodies are few and large, so they are first spread one per task;
    an explicit partition count keeps adaptive execution from merging them back.
    """
    payloads = payloads.repartition(payloads.sparkSession.sparkContext.defaultParallelism, "arrival")
    v = J.parse(F.col("body"))
    obj, arr = J.as_object(v), J.as_array(v)
    all_objects_map = F.forall(F.map_values(obj), lambda x: J.as_object(x).isNotNull())
    all_objects_arr = F.forall(arr, lambda x: J.as_object(x).isNotNull())
    form = (F.when(obj.isNotNull() & all_objects_map, F.lit("object"))
            .when(arr.isNotNull() & all_objects_arr, F.lit("list")))
    return payloads.withColumns({"_obj": obj, "_arr": arr}).withColumn("_form", form)


def _catalog_entries(shaped: DataFrame, *keep: str, named: bool = False) -> DataFrame:
    """(payload columns, pos, item_id, _entry) for every entry with a usable id and, if `named`, a name."""
    from_object = (shaped.filter(F.col("_form") == "object")
                   .select(*keep, F.posexplode("_obj").alias("pos", "_key", "_entry"))
                   .withColumn("item_id", J.digits_to_long(F.col("_key"))).drop("_key"))
    from_list = (shaped.filter(F.col("_form") == "list")
                 .select(*keep, F.posexplode("_arr").alias("pos", "_entry"))
                 .withColumn("item_id", J.id_value(J.field(F.col("_entry"), "id"))))
    entries = from_object.unionByName(from_list).filter(F.col("item_id").isNotNull() & (F.col("item_id") != 0))
    if named:
        entries = entries.filter(F.try_variant_get(J.field(F.col("_entry"), "name"), "$", "string").isNotNull())
    # A repeated id within one body keeps its later entry.
    later_first = Window.partitionBy("arrival", "item_id").orderBy(F.desc("pos"))
    return entries.withColumn("_n", F.row_number().over(later_first)).filter(F.col("_n") == 1).drop("_n")


def _attribute(entry, name: str, dtype) -> F.Column:
    raw = J.field(entry, CATALOG_RENAMES.get(name, name))
    type_name = dtype.simpleString()
    if type_name == "boolean":
        value = F.try_variant_get(raw, "$", "boolean")
        default = F.lit(name in TRUE_BY_DEFAULT)
        return F.when(raw.isNull(), default).otherwise(value)
    if type_name.startswith("decimal"):
        return F.round(F.try_variant_get(raw, "$", "decimal(38,10)"), 3).try_cast(type_name)
    if type_name == "date":
        return F.to_date(F.try_to_timestamp(F.try_variant_get(raw, "$", "string"), F.lit("yyyy-MM-dd")))
    return F.try_variant_get(raw, "$", type_name)


def catalog_attributes(entry) -> list:
    return [_attribute(entry, name, dtype).alias(name) for name, dtype in schemas.ITEM_ATTRIBUTES]


# Decoded catalog rows list the text fields, then the flags, then everything else.
DECODED_ORDER = (["name", "description"]
                 + [n for n, t in schemas.ITEM_ATTRIBUTES if t.simpleString() == "boolean"]
                 + [n for n, t in schemas.ITEM_ATTRIBUTES
                    if t.simpleString() != "boolean" and n not in ("name", "description")])


def decode_catalog(catalog_payloads: DataFrame, named: bool = False) -> DataFrame:
    """One catalog row per kept entry (if `named`, of those with a name) of every catalog payload."""
    entries = _catalog_entries(_catalog_shapes(catalog_payloads), "arrival", "source", named=named)
    return entries.select("arrival", "source", "item_id", *catalog_attributes(F.col("_entry"))).select(
        "arrival", "source", "item_id", *DECODED_ORDER)


def newest_catalog(catalog_payloads: DataFrame) -> DataFrame:
    """Entries (with a name) of the newest catalog payload whose body has a usable shape."""
    shaped = _catalog_shapes(catalog_payloads.select("arrival", "received_at", "body"))
    newest = shaped.filter(F.col("_form").isNotNull()).orderBy(F.desc("arrival")).limit(1)
    entries = _catalog_entries(newest, "arrival", named=True)
    return entries.select("item_id", *catalog_attributes(F.col("_entry")))


def chosen_payloads(catalog_payloads: DataFrame, ids: DataFrame) -> DataFrame:
    """Per UTC fetch date: the newest primary payload if it yields an entry, else the newest
    fallback that yields one, with its number of items. `ids` holds every payload's (arrival, item_id)."""
    per_payload = catalog_payloads.select(
        "arrival", "source", F.to_date("received_at").alias("fetch_date")).join(
        ids.groupBy("arrival").agg(F.countDistinct("item_id").alias("n")), "arrival", "left")
    newest_primary = (per_payload.filter(F.col("source") == "primary")
                      .withColumn("_r", F.row_number().over(Window.partitionBy("fetch_date").orderBy(F.desc("arrival"))))
                      .filter((F.col("_r") == 1) & (F.col("n") > 0)))
    newest_fallback = (per_payload.filter((F.col("source") == "fallback") & (F.col("n") > 0))
                       .withColumn("_r", F.row_number().over(Window.partitionBy("fetch_date").orderBy(F.desc("arrival"))))
                       .filter(F.col("_r") == 1))
    return (newest_primary.select("fetch_date", "arrival", "n", F.lit(0).alias("_pref"))
            .unionByName(newest_fallback.select("fetch_date", "arrival", "n", F.lit(1).alias("_pref")))
            .withColumn("_r", F.row_number().over(Window.partitionBy("fetch_date").orderBy("_pref")))
            .filter(F.col("_r") == 1).select("fetch_date", "arrival", F.col("n").alias("item_count")))


def catalog_ids(catalog_payloads: DataFrame) -> DataFrame:
    """Per UTC fetch date: the ids of the chosen payload (see `chosen_payloads`) and their count."""
    shaped = _catalog_shapes(catalog_payloads.select("arrival", "source", "received_at", "body"))
    ids = _catalog_entries(shaped, "arrival", "source", "received_at").select(
        "arrival", "source", F.to_date("received_at").alias("fetch_date"), "item_id")
    chosen = chosen_payloads(catalog_payloads, ids)
    return ids.join(chosen, ["fetch_date", "arrival"]).select("fetch_date", "item_id", "source", "item_count").distinct()


# Expected-result SQL (DuckDB) for the payload decoders. Times become naive UTC.
# `tagged`: one row per payload with its tag, body timestamp and bar slot.
PAYLOAD_TAGS_CTE = """
WITH p AS (
    SELECT arrival, feed, kind, timezone('UTC', requested_ts) AS requested_ts,
           timezone('UTC', received_at) AS received_at, body,
           CASE WHEN json_valid(body) THEN json_type(body) END AS body_type
    FROM payloads
),
q AS (
    SELECT *, CASE WHEN body_type = 'OBJECT' THEN json_type(body, '$.data') END AS data_type,
              CASE WHEN body_type = 'OBJECT' AND json_type(body, '$.timestamp') IN ('UBIGINT', 'BIGINT')
                   THEN CAST(json_extract(body, '$.timestamp') AS BIGINT) END AS body_timestamp
    FROM p
),
tagged AS (
    SELECT *,
           CASE WHEN body_type IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
                WHEN data_type IS NULL OR data_type = 'NULL' THEN 'no_data'
                WHEN data_type <> 'OBJECT' THEN 'corrupt'
                WHEN len(json_keys(body, '$.data')) = 0 THEN 'empty' ELSE 'ok' END AS tag,
           CASE WHEN starts_with(feed, 'backfill') THEN 'backfill'
                WHEN body_timestamp IS NULL THEN 'received'
                WHEN requested_ts IS NOT NULL
                     AND abs(epoch_us(requested_ts) - body_timestamp * 1000000) > 300000000 THEN 'requested'
                ELSE 'body' END AS rule
    FROM q
),
slotted AS (
    SELECT *, CASE rule WHEN 'backfill' THEN requested_ts WHEN 'received' THEN received_at
                        WHEN 'requested' THEN requested_ts ELSE make_timestamp(body_timestamp * 1000000) END AS slot
    FROM tagged
)
"""

# `entries`: every data entry with a decimal-integer key of ok payloads (last occurrence of a key).
ENTRIES_CTE = PAYLOAD_TAGS_CTE + """,
raw_entries AS (
    SELECT s.arrival, s.feed, s.kind, s.requested_ts, s.received_at, s.body_timestamp, s.slot, j.key, j.value
    FROM slotted s, json_each(s.body, '$.data') j
    WHERE s.tag = 'ok'
    QUALIFY row_number() OVER (PARTITION BY s.arrival, j.key ORDER BY j.id DESC) = 1
),
entries AS (
    SELECT arrival, feed, kind, requested_ts, received_at, body_timestamp, slot, CAST(key AS BIGINT) AS item_id, value,
           CASE WHEN json_type(value, '$.avgHighPrice') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract(value, '$.avgHighPrice') AS BIGINT) END AS avg_high_price,
           CASE WHEN json_type(value, '$.avgLowPrice') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract(value, '$.avgLowPrice') AS BIGINT) END AS avg_low_price,
           CASE WHEN json_type(value, '$.highPriceVolume') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract(value, '$.highPriceVolume') AS BIGINT) END AS high_price_volume,
           CASE WHEN json_type(value, '$.lowPriceVolume') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract(value, '$.lowPriceVolume') AS BIGINT) END AS low_price_volume
    FROM raw_entries WHERE regexp_full_match(key, '[0-9]+')
)
"""

READ_PAYLOADS_SQL = PAYLOAD_TAGS_CTE + """
SELECT arrival, feed, kind, requested_ts, received_at, tag,
       CASE WHEN tag <> 'corrupt' THEN body_timestamp END AS body_timestamp,
       CASE WHEN tag IN ('ok', 'empty') THEN CAST(len(list_distinct(json_keys(body, '$.data'))) AS INTEGER) END AS entries
FROM slotted
"""

DECODE_BARS_SQL = ENTRIES_CTE + """
SELECT arrival, feed, item_id, avg_high_price, avg_low_price, high_price_volume, low_price_volume,
       make_timestamp(body_timestamp * 1000000) AS body_ts
FROM entries WHERE kind = '5m' AND (avg_high_price IS NOT NULL OR avg_low_price IS NOT NULL)
"""

DECODE_QUOTES_SQL = ENTRIES_CTE + """,
quotes AS (
    SELECT arrival, item_id, received_at,
           CASE WHEN json_type(value, '$.high') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(value, '$.high') AS BIGINT) END AS high,
           CASE WHEN json_type(value, '$.low') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(value, '$.low') AS BIGINT) END AS low,
           CASE WHEN json_type(value, '$.highTime') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(value, '$.highTime') AS BIGINT) END AS high_time,
           CASE WHEN json_type(value, '$.lowTime') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(value, '$.lowTime') AS BIGINT) END AS low_time
    FROM entries WHERE kind = 'latest'
)
SELECT arrival, item_id,
       coalesce(make_timestamp(nullif(high_time, 0) * 1000000), make_timestamp(nullif(low_time, 0) * 1000000), received_at)
           AS "timestamp",
       high AS avg_high_price, low AS avg_low_price,
       CAST(NULL AS BIGINT) AS high_price_volume, CAST(NULL AS BIGINT) AS low_price_volume
FROM quotes WHERE high IS NOT NULL OR low IS NOT NULL
"""

RESOLVE_SLOTS_SQL = PAYLOAD_TAGS_CTE + """
SELECT arrival, feed, slot, rule, CASE WHEN slot IS NOT NULL THEN epoch_us(slot) % 300000000 = 0 END AS on_grid
FROM slotted WHERE kind = '5m' AND tag IN ('ok', 'empty')
"""
