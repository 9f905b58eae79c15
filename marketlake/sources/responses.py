"""Raw API responses that collectors land as one JSON file each, read as payloads.

A response lies at `<feed>/<kind>/<received>[-<requested>].json` below the landing folder: the time it was
received in microseconds, and the slot it was asked for in seconds, if any. Collectors write a file under
another name and rename it when it is complete. No table has to be written first: the files are the input
of batch reads and of the ingest streams alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.time import UTC, to_utc
from marketlake.session import configure

_NAME = r"/([^/]+)/([^/]+)/(\d{1,16})(?:-(\d{1,10}))?\.json$"
# Arrival numbers per microsecond, so that responses received at the same time differ.
_PER_MICROSECOND = 1000


def response_path(feed: str, kind: str, received_at: dt.datetime, requested: dt.datetime | None = None) -> str:
    """Where a collector lands a response, below the landing folder."""
    micros = (to_utc(received_at) - dt.datetime.fromtimestamp(0, UTC)) // dt.timedelta(microseconds=1)
    slot = "" if requested is None else f"-{int(to_utc(requested).timestamp())}"
    return f"{feed}/{kind}/{micros}{slot}.json"


def read_responses(spark: SparkSession, folder: str, stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed responses with the columns of `payloads`, as a batch or as a stream.

    `arrival` rises with the time of receipt. Files with other names are passed over; an empty file is a
    payload with an empty body.
    """
    configure(spark)
    reader = (spark.readStream if stream else spark.read).format("text").options(
        wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json")
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = F.col("_metadata.file_path")
    files = reader.load(folder).select(F.col("value").alias("body"), path.alias("path")).filter(F.col("path").rlike(_NAME))
    part = lambda group: F.regexp_extract("path", _NAME, group)
    received = part(3).cast("bigint")
    return files.select(
        (received * _PER_MICROSECOND + F.pmod(F.xxhash64("path"), F.lit(_PER_MICROSECOND))).alias("arrival"),
        part(1).alias("feed"), part(2).alias("kind"),
        F.timestamp_seconds(F.nullif(part(4), F.lit("")).cast("bigint")).alias("requested_ts"),
        F.timestamp_micros(received).alias("received_at"), "body").select(*schemas.PAYLOADS.fieldNames())
