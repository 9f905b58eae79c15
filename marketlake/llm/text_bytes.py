"""Shared access to the corpus tables and to the UTF-8 bytes of Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from marketlake.session import configure, scratch_path

# The ASCII white space every operator here splits words at: space and \t \n \v \f \r.
SPACE = b" \t\n\v\f\r"
# A word as a regular expression for Spark's own functions: a run of anything but SPACE.
WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """`<root>/<name>.parquet`, read through Spark."""
    return configure(spark).read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes `df` below the shared checkpoint folder and reads it back: lineage ends, its size is known."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column without a copy, and the n + 1 offsets of its rows; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "" if pa.types.is_string(column.type) else b"")
    _, offsets, data = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), ends.astype(np.int64)


def texts(column: pa.Array) -> Iterator[bytes]:
    """The rows of a text column as bytes; null counts as empty."""
    data, ends = utf8(column)
    view = memoryview(data)
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        yield bytes(view[start:end])


def row_blocks(ends: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges of at most `limit` bytes; a longer row gets a range of its own."""
    first = 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, last
        first = last
