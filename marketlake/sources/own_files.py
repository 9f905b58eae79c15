"""Deletion of files, limited to what this process has written itself."""

from __future__ import annotations

from pyspark.sql import SparkSession

_written: set[str] = set()


def file_system(spark: SparkSession, path: str):
    """(Hadoop file system, Hadoop path) of `path`."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def written(path: str) -> str:
    """Notes that this process creates the file or folder `path`."""
    _written.add(path)
    return path


def delete(spark: SparkSession, path: str) -> bool:
    """Deletes `path` if this process has written it or a folder above it; returns whether it did."""
    parts = path.split("/")
    if not any("/".join(parts[:n]) in _written for n in range(len(parts), 0, -1)):
        return False
    fs, hpath = file_system(spark, path)
    _written.discard(path)
    return fs.delete(hpath, True)
