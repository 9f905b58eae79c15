"""Tables with one current row per key that change often: a log of changes, folded now and then.

A write adds only the rows that changed, as a part of its own; readers take the newest row of each key.
Once there are FOLD_AFTER parts, they are folded into one. The parts are listed in a versioned manifest
(see `versioned`), so readers always see whole changes, and a writer can note with a change what it
covers, such as the input it has dealt with: both appear together or not at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlake.sources.own_files import delete, written
from marketlake.sources.versioned import newest_version, read_or, write_version

FOLD_AFTER = 20
_MANIFEST = "part string, note string"


class KeyedTable:
    """One writer at a time; of two that race, one gets VersionConflict and nothing is lost."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: list[str]):
        self.spark, self.root = spark, root.rstrip("/")
        self.schema, self.keys = schema, keys
        # Folders of parts that this object has folded, to be deleted at the fold after the next.
        self._folded: list[str] = []

    def _manifest(self) -> list:
        return read_or(self.spark.createDataFrame([], _MANIFEST), f"{self.root}/manifest").collect()

    def note(self) -> str | None:
        """What the newest change has noted."""
        return next((row.note for row in self._manifest()), None)

    def exists(self) -> bool:
        return newest_version(self.spark, f"{self.root}/manifest") > 0

    def read(self) -> DataFrame:
        """The current row of every key."""
        parts = [row.part for row in self._manifest() if row.part]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(StructType([*self.schema.fields, StructField("change", LongType())])).parquet(
            *(f"{self.root}/parts/{part}" for part in parts))
        values = [name for name in self.schema.fieldNames() if name not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "change").alias("row"))
        return newest.select(*self.keys, "row.*").select(*self.schema.fieldNames())

    def write(self, changes: DataFrame, note: str | None = None) -> None:
        """Sets the rows of `changes`, which has each key once, and replaces the note."""
        version = newest_version(self.spark, f"{self.root}/manifest")
        parts = [row.part for row in self._manifest() if row.part]
        parts.append(self._part(changes, version + 1))
        self._commit(parts, note, version)
        if len(parts) >= FOLD_AFTER:
            self._commit([self._part(self.read(), version + 1)], note, version + 1)
            for folder in self._folded:
                delete(self.spark, folder)
            self._folded = [f"{self.root}/parts/{part}" for part in parts]

    def _part(self, rows: DataFrame, change: int) -> str:
        part = uuid.uuid4().hex
        (rows.select(*self.schema.fieldNames(), F.lit(change).cast("bigint").alias("change"))
         .write.option("compression", "zstd").parquet(written(f"{self.root}/parts/{part}")))
        return part

    def _commit(self, parts: list[str], note: str | None, after: int) -> None:
        rows = self.spark.createDataFrame([(part, note) for part in parts], _MANIFEST)
        write_version(rows.coalesce(1), f"{self.root}/manifest", after=after)
