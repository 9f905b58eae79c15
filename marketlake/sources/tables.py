"""Load the stored tables of one warehouse folder with their declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.time import collect_times
from marketlake.session import configure


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as it is, a single file as a one-file glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read `<root>/<name>.parquet` with the declared schema of `name`."""
    configure(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


class Warehouse:
    """The tables of one folder, read lazily and cached per instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def as_of(self, table: str = "prices", column: str = "timestamp") -> dt.datetime:
        """Reporting time for this folder: the start of the hour after the newest value
        of `table.column` (by default the newest bar).

        Falls back to the current wall clock for an empty table.
        """
        [newest] = collect_times(getattr(self, table), F.max(column))
        if newest is None:
            return dt.datetime.now(dt.timezone.utc)
        return newest.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)

    def log_as_of(self) -> dt.datetime:
        """Reporting time for collector reports: the hour after the newest ingest_log event."""
        return self.as_of("ingest_log", "event_ts")

    def time_bounds(self) -> tuple[dt.datetime | None, dt.datetime | None]:
        return collect_times(self.prices, F.min("timestamp"), F.max("timestamp"))
