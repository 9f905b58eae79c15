"""Shared pieces of the DuckDB SQL that states what each report returns; tests compare the reports with it.

That SQL reads the same tables as DuckDB views. Times are turned into
naive UTC first so results do not depend on DuckDB's time zone. The reporting
time is the start of the hour after the newest bar, as the report runners use.
"""

# CTEs: as_of(now), raw (prices with naive UTC times), bars (first arrival per key).
BARS_CTE = """
WITH as_of AS (
    SELECT date_trunc('hour', max(timezone('UTC', "timestamp"))) + INTERVAL 1 HOUR AS now FROM prices
),
raw AS (
    SELECT timezone('UTC', "timestamp") AS ts, item_id, avg_high_price, avg_low_price,
           high_price_volume, low_price_volume, timezone('UTC', inserted_at) AS inserted_at
    FROM prices
),
bars AS (
    SELECT * FROM raw
    QUALIFY row_number() OVER (PARTITION BY ts, item_id ORDER BY inserted_at) = 1
)
"""
