"""marketlake: market price time series on Spark.

Ingest raw exchange API responses into day-partitioned Parquet tables without
duplicates (batch or Structured Streaming), keep an item catalog and a latest
price snapshot, and report on the stored bars: volume, spread, trend and
volatility, gaps and outages, completeness and freshness, backfill planning and
collector health.

Every report is a function from DataFrames to a DataFrame; `now` and all
thresholds are explicit arguments.
"""

from marketlake.session import configure

__all__ = ["configure"]
