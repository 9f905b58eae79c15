"""Versioned Parquet tables: write a new version, then readers switch to it.

A table is a folder of versions `v=000000000001`, `v=000000000002`, ... A write
is staged in a folder of its own. To commit it, the writer claims the next number
by creating a file that must not exist yet, and renames the staged folder. So a
reader never sees a half-written version, two writers never share a number, and
what an interrupted write leaves behind is passed over. A process that writes many
versions deletes its own old ones, so a commit costs the same after a year.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlake.sources.own_files import delete, file_system, written

_PREFIX = "v="
_CLAIM = "claimed="
# Seconds a claimed version may take to appear before its writer counts as lost.
PATIENCE = 10.0
# Newest versions that a writer leaves for readers that started earlier.
KEPT_VERSIONS = 100


class VersionConflict(RuntimeError):
    """Another writer has committed since the version that a change is based on."""


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under `root` whose write has committed, oldest first."""
    return [version for version in sorted(_numbers(spark, root, _PREFIX)) if _is_committed(spark, root, version)]


def _numbers(spark: SparkSession, root: str, *prefixes: str) -> list[int]:
    """The numbers in use under `root`, from one listing of the folder."""
    fs, hroot = file_system(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(hroot)] if fs.exists(hroot) else []
    return [int(name.partition("=")[2]) for name in names if name.startswith(prefixes) and name.partition("=")[2].isdigit()]


def _is_committed(spark: SparkSession, root: str, version: int) -> bool:
    fs, marker = file_system(spark, f"{version_path(root, version)}/_SUCCESS")
    return fs.exists(marker)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:012d}"


def newest_version(spark: SparkSession, root: str) -> int:
    """The newest committed version number, 0 for a table without any."""
    newest_first = sorted(_numbers(spark, root, _PREFIX), reverse=True)
    return next((version for version in newest_first if _is_committed(spark, root, version)), 0)


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None, after: int | None = None) -> str:
    """Write `df` as the next version of the table at `root`; returns its path.

    A change that is based on a version passes its number as `after`: if another
    version has been committed since, VersionConflict is raised and nothing changes.
    """
    staged = f"{root.rstrip('/')}/staged-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staged)
    version = _claim(df.sparkSession, root, after)
    path = written(version_path(root, version))
    fs, source = file_system(df.sparkSession, staged)
    if not fs.rename(source, file_system(df.sparkSession, path)[1]):
        raise RuntimeError(f"could not rename {staged} to {path}")
    if version > KEPT_VERSIONS:
        delete(df.sparkSession, version_path(root, version - KEPT_VERSIONS))
        delete(df.sparkSession, _claim_path(root, version - KEPT_VERSIONS))
    return path


def _claim_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_CLAIM}{version:012d}"


def _claim(spark: SparkSession, root: str, after: int | None) -> int:
    """Reserves the next free version number for this writer alone."""
    patient_until = time.monotonic() + PATIENCE
    while True:
        taken = max(_numbers(spark, root, _PREFIX, _CLAIM), default=0)
        newest = newest_version(spark, root)
        if after is not None and newest != after:
            raise VersionConflict(f"{root} is at version {newest}, not {after}")
        if taken > newest and time.monotonic() < patient_until:
            time.sleep(0.2)
        else:
            fs, claim = file_system(spark, _claim_path(root, taken + 1))
            if fs.createNewFile(claim):
                written(_claim_path(root, taken + 1))
                return taken + 1


def read_or(default: DataFrame, root: str | None) -> DataFrame:
    """The newest version of the table at `root`, or `default` while it has none."""
    spark = default.sparkSession
    return read_current(spark, root, default.schema) if root and newest_version(spark, root) else default


def read_current(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """The newest committed version of the table at `root`."""
    newest = newest_version(spark, root)
    if not newest:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(root, newest))
