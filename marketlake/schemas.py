"""Declared schemas of every stored table and landed payload. Nothing is inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MEASURES = ["avg_high_price", "avg_low_price", "high_price_volume", "low_price_volume"]

PRICES = _struct(
    ("timestamp", TimestampType()),
    ("item_id", LongType()),
    ("avg_high_price", LongType()),
    ("avg_low_price", LongType()),
    ("high_price_volume", LongType()),
    ("low_price_volume", LongType()),
    ("inserted_at", TimestampType()),
)
PRICE_COLUMNS = [f.name for f in PRICES.fields]

PAYLOADS = _struct(
    ("arrival", LongType()),
    ("feed", StringType()),
    ("kind", StringType()),
    ("requested_ts", TimestampType()),
    ("received_at", TimestampType()),
    ("body", StringType()),
)

CATALOG_PAYLOADS = _struct(
    ("arrival", LongType()),
    ("feed", StringType()),
    ("kind", StringType()),
    ("source", StringType()),
    ("received_at", TimestampType()),
    ("body", StringType()),
)

# The 22 catalog attributes, in stored column order, with their types.
ITEM_ATTRIBUTES = [
    ("name", StringType()),
    ("description", StringType()),
    ("members", BooleanType()),
    ("tradeable", BooleanType()),
    ("tradeable_on_ge", BooleanType()),
    ("stackable", BooleanType()),
    ("noted", BooleanType()),
    ("noteable", BooleanType()),
    ("equipable", BooleanType()),
    ("equipable_by_player", BooleanType()),
    ("equipable_weapon", BooleanType()),
    ("cost", IntegerType()),
    ("lowalch", IntegerType()),
    ("highalch", IntegerType()),
    ("weight", DecimalType(10, 3)),
    ("buy_limit", IntegerType()),
    ("quest_item", BooleanType()),
    ("release_date", DateType()),
    ("duplicate", BooleanType()),
    ("placeholder", BooleanType()),
    ("wiki_name", StringType()),
    ("wiki_url", StringType()),
]

ITEM_CATALOG = _struct(
    ("item_id", LongType()),
    *ITEM_ATTRIBUTES,
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

LATEST_PRICES = _struct(
    ("item_id", LongType()),
    ("timestamp", TimestampType()),
    ("avg_high_price", LongType()),
    ("avg_low_price", LongType()),
    ("updated_at", TimestampType()),
)

INGEST_LOG = _struct(
    ("collector_name", StringType()),
    ("seq", LongType()),
    ("event_ts", TimestampType()),
    ("event", StringType()),
    ("run_id", StringType()),
    ("status", StringType()),
    ("metadata", StringType()),
    ("message", StringType()),
    ("slot", TimestampType()),
    ("target_timestamp", TimestampType()),
    ("records", IntegerType()),
)

COLLECTION_ERRORS = _struct(
    ("error_id", LongType()),
    ("collector_name", StringType()),
    ("error_timestamp", TimestampType()),
    ("error_message", StringType()),
    ("error_category", StringType()),
    ("stack_trace", StringType()),
    ("api_endpoint", StringType()),
    ("http_status_code", IntegerType()),
    ("retry_count", IntegerType()),
    ("resolved_timestamp", TimestampType()),
)

DATA_GAPS = _struct(
    ("gap_id", LongType()),
    ("item_id", LongType()),
    ("gap_start", TimestampType()),
    ("gap_end", TimestampType()),
    ("duration_minutes", IntegerType()),
    ("expected_intervals", IntegerType()),
    ("missing_intervals", IntegerType()),
    ("detected_at", TimestampType()),
    ("detected_by", StringType()),
    ("status", StringType()),
    ("filled_at", TimestampType()),
    ("filled_by", StringType()),
    ("fill_attempts", IntegerType()),
    ("last_error_message", StringType()),
    ("notes", StringType()),
)

COLLECTOR_STATE = _struct(
    ("collector_name", StringType()),
    ("last_processed_timestamp", TimestampType()),
    ("status", StringType()),
    ("metadata", StringType()),
    ("started_at", TimestampType()),
    ("updated_at", TimestampType()),
    ("last_error_message", StringType()),
    ("last_error_at", TimestampType()),
    ("consecutive_errors", IntegerType()),
)

COLLECTOR_ALERTS = _struct(
    ("collector_name", StringType()),
    ("first_seq", LongType()),
    ("opened_at", TimestampType()),
    ("errors", LongType()),
    ("last_error_message", StringType()),
    ("escalated_at", TimestampType()),
    ("closed_at", TimestampType()),
)

HOURLY_ROLLUP = _struct(
    ("item_id", LongType()),
    ("hour", TimestampType()),
    ("bars", LongType()),
    ("high_priced_bars", LongType()),
    ("low_priced_bars", LongType()),
    ("avg_high_price", DoubleType()),
    ("avg_low_price", DoubleType()),
    ("high_volume", LongType()),
    ("low_volume", LongType()),
)

TABLES = {
    "prices": PRICES,
    "payloads": PAYLOADS,
    "catalog_payloads": CATALOG_PAYLOADS,
    "item_catalog": ITEM_CATALOG,
    "latest_prices": LATEST_PRICES,
    "ingest_log": INGEST_LOG,
    "collection_errors": COLLECTION_ERRORS,
    "data_gaps": DATA_GAPS,
}

STRING_ARRAY = ArrayType(StringType())
