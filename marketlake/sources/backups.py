"""Full backups of stored tables, each proved by restoring it.

A backup is a folder of its own with one Parquet folder per table. The manifest, a versioned table, lists
every backup with its tables' columns, rows and bytes, and marks the latest; a backup is listed only once
all its tables are written, so one that was interrupted is never restored.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.functions.time import to_utc, ts
from marketlake.sources.own_files import delete, file_system, written
from marketlake.sources.versioned import newest_version, read_or, write_version

_MANIFEST = "backup string, made_at timestamp, table_name string, columns string, rows bigint, bytes bigint, latest boolean"
REPORT = "table_name string, rows bigint, restored_rows bigint, differing_rows bigint, bytes bigint"


def compare_rows(left: DataFrame, right: DataFrame) -> tuple[int, int, int]:
    """(rows of left, rows of right, rows that only one side holds), from one pass over both.

    Copies count and nulls are equal. Where columns differ in name, order or type, every row differs.
    """
    if left.dtypes != right.dtypes:
        sizes = left.count(), right.count()
        return *sizes, sum(sizes)
    sides = left.withColumn("side", F.lit(1)).unionByName(right.withColumn("side", F.lit(-1)))
    counts = sides.groupBy(*left.columns).agg(F.count_if(F.col("side") > 0).alias("ours"), F.count_if(F.col("side") < 0).alias("theirs"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    return tuple(counts.agg(total("ours"), total("theirs"), total(F.abs(F.col("ours") - F.col("theirs")))).first())


class Backups:
    """The backups below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def manifest(self) -> DataFrame:
        return read_or(self.spark.createDataFrame([], _MANIFEST), f"{self.root}/manifest")

    def latest(self) -> str | None:
        """Name of the latest complete backup."""
        return next((row.backup for row in self.manifest().filter("latest").select("backup").take(1)), None)

    def _path(self, backup: str, table: str) -> str:
        return f"{self.root}/{backup}/{table}"

    def write(self, tables: dict[str, DataFrame], now: dt.datetime) -> str:
        """Writes all of `tables` as a new backup, which becomes the latest; returns its name."""
        version = newest_version(self.spark, f"{self.root}/manifest")
        backup = f"backup-{to_utc(now):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        written(f"{self.root}/{backup}")
        entries = []
        for name, rows in tables.items():
            path = self._path(backup, name)
            rows.write.option("compression", "zstd").parquet(path)
            fs, folder = file_system(self.spark, path)
            stored = self.spark.read.schema(rows.schema).parquet(path).count()
            entries.append((backup, to_utc(now), name, rows.schema.json(), stored, fs.getContentSummary(folder).getLength(), True))
        listed = self.manifest().withColumn("latest", F.lit(False)).unionByName(self.spark.createDataFrame(entries, _MANIFEST))
        write_version(listed.coalesce(1), f"{self.root}/manifest", after=version)
        return backup

    def restore(self, target: str, backup: str | None = None) -> dict[str, DataFrame]:
        """Writes the tables of a backup, by default the latest, below the new folder `target`, from the backup's files alone."""
        backup = backup or self.latest()
        entries = self.manifest().filter(F.col("backup") == backup).collect()
        if not entries:
            raise FileNotFoundError(f"no complete backup {backup} under {self.root}")
        written(target)
        restored = {}
        for entry in entries:
            columns = StructType.fromJson(json.loads(entry.columns))
            path = f"{target}/{entry.table_name}"
            self.spark.read.schema(columns).parquet(self._path(backup, entry.table_name)).write.parquet(path)
            restored[entry.table_name] = self.spark.read.parquet(path)
        return restored

    def expire(self, before: dt.datetime) -> list[str]:
        """Takes backups made before a time off the manifest, except the latest, and deletes their files.

        Only files that this process has written are deleted; returns the names of the backups whose files stay.
        """
        version = newest_version(self.spark, f"{self.root}/manifest")
        old = (F.col("made_at") < ts(before)) & ~F.col("latest")
        names = [row.backup for row in self.manifest().filter(old).select("backup").distinct().collect()]
        if names:
            write_version(self.manifest().filter(~old).coalesce(1), f"{self.root}/manifest", after=version)
        return [name for name in names if not delete(self.spark, f"{self.root}/{name}")]


def verified_backup(backups: Backups, tables: dict[str, DataFrame], now: dt.datetime, restore_root: str,
                    retention_days: int = 30) -> DataFrame:
    """Backs `tables` up, restores them below the new folder `restore_root` and compares both, row by row.

    One row per table; a sound backup has as many restored rows as rows, and none that differ. Older
    backups expire after `retention_days`, but only when the new one is sound.
    """
    backup = backups.write(tables, now)
    restored = backups.restore(restore_root, backup)
    size = {row.table_name: row.bytes for row in backups.manifest().filter(F.col("backup") == backup).collect()}
    report = [(name, *compare_rows(rows, restored[name]), size[name]) for name, rows in tables.items()]
    if not any(row[3] for row in report):
        backups.expire(to_utc(now) - dt.timedelta(days=retention_days))
    delete(backups.spark, restore_root)
    return backups.spark.createDataFrame(report, REPORT).coalesce(1)


# Expected-result SQL (DuckDB) of a sound run, without the size of the files.
SOUND_BACKUP_SQL = " UNION ALL ".join(
    f"SELECT '{name}', count(*), count(*), 0 FROM {name}"
    for name in ("prices", "item_catalog", "latest_prices", "ingest_log", "collection_errors", "data_gaps"))
