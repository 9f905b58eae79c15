"""The stored bars: Parquet files by UTC day, with atomic appends and day rewrites.

Layout under the store root:

    data/batch=<id>/day=<yyyy-mm-dd>/part-*.parquet   immutable files, one batch per write
    manifest/v=<n>/                                   versioned list of live (batch, day) pairs

Every write stages a new batch folder first and then commits a new manifest
version (see `versioned`). Readers read one committed manifest and open only
the listed folders of the days they ask for, so they always see a consistent
table, and a day range prunes to its folders before any file is listed. Files
are never modified; a day rewrite (compaction) or drop only changes which
batches the manifest lists. What it no longer lists is deleted by `sweep`, once no
reader holds it.

Bars without a timestamp are kept under a day of their own, null. A manifest also
names the ingest runs it holds, so a run that is repeated after a crash adds nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
import warnings
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from marketlake import schemas
from marketlake.functions.time import minus_months, to_span, to_utc, ts
from marketlake.sources.own_files import delete, file_system, written
from marketlake.sources.versioned import VersionConflict, newest_version, read_or, version_path, write_version

MANIFEST = StructType([
    StructField("batch", StringType()),
    StructField("day", DateType()),
    StructField("compacted_from_bytes", LongType()),
    # Rows without a batch: an ingest run that has committed its bars, and what it notes about itself.
    StructField("run", StringType()),
    StructField("run_note", StringType()),
])
STORED = StructType(schemas.PRICES.fields + [StructField("day", DateType())])
# Rows per output file; keeps files a few hundred MB at most.
MAX_RECORDS_PER_FILE = 5_000_000
# The day folder of bars without a timestamp.
NO_DAY = "day=__HIVE_DEFAULT_PARTITION__"
# A reader that has held its files for longer than this is taken for lost.
LEASE = dt.timedelta(days=1)


class BarStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data = f"{self.root}/data"
        self.manifest_root = f"{self.root}/manifest"
        # (version, folder): day folders that commits of this object have taken off the manifest.
        self._unlisted: list[tuple[int, str]] = []

    # -- reading -----------------------------------------------------------------------------
    def _manifest(self) -> DataFrame:
        return read_or(self.spark.createDataFrame([], MANIFEST), self.manifest_root)

    def manifest(self) -> DataFrame:
        """The live (batch, day) pairs."""
        return self._manifest().filter(F.col("batch").isNotNull()).drop("run", "run_note")

    def runs(self) -> DataFrame:
        """(run, run_note) of the ingest runs whose bars are in the store."""
        return self._manifest().filter(F.col("run").isNotNull()).select("run", "run_note")

    def exists(self) -> bool:
        """Whether anything has ever been committed to the store."""
        return newest_version(self.spark, self.manifest_root) > 0

    def _entries(self, first_day=None, last_day=None) -> list:
        m = self.manifest()
        if first_day is not None:
            m = m.filter(F.col("day") >= F.lit(first_day))
        if last_day is not None:
            m = m.filter(F.col("day") <= F.lit(last_day))
        return m.collect()

    def _folder(self, entry) -> str:
        return f"{self.data}/batch={entry.batch}/{f'day={entry.day.isoformat()}' if entry.day else NO_DAY}"

    def read(self, start=None, end=None) -> DataFrame:
        """Stored rows, optionally with start <= timestamp <= end; only the days in range are opened."""
        start, end = to_utc(start), to_utc(end)
        if start is not None and end is not None and end < start:
            return self.spark.createDataFrame([], STORED)
        entries = self._entries(start.date() if start else None, end.date() if end else None)
        if not entries:
            return self.spark.createDataFrame([], STORED)
        rows = self._read_batches(entries)
        if start is not None:
            rows = rows.filter(F.col("timestamp") >= ts(start))
        if end is not None:
            rows = rows.filter(F.col("timestamp") <= ts(end))
        return rows.select(*STORED.fieldNames())

    @contextmanager
    def reading(self, start=None, end=None) -> Iterator[DataFrame]:
        """`read` for the length of a `with` block, in which no sweep deletes the files it needs."""
        lease = written(f"{self.root}/readers/{uuid.uuid4().hex}={newest_version(self.spark, self.manifest_root)}")
        fs, path = file_system(self.spark, lease)
        fs.createNewFile(path)
        try:
            yield self.read(start, end)
        finally:
            delete(self.spark, lease)

    def read_days(self, days: list[dt.date]) -> DataFrame:
        """Stored rows of exactly these UTC days; no other day is opened."""
        return self.read_entries(self.manifest().filter(F.col("day").isin(days)).collect() if days else [])

    def read_entries(self, entries: list) -> DataFrame:
        """Stored rows of these rows of the manifest."""
        if not entries:
            return self.spark.createDataFrame([], STORED)
        return self._read_batches(entries).select(*STORED.fieldNames())

    def _read_batches(self, entries) -> DataFrame:
        # Each path is `.../batch=<id>/day=<d>`; with `data` as base path Spark adds
        # both partition columns, and `batch` is dropped again.
        schema = StructType(STORED.fields + [StructField("batch", StringType())])
        return (self.spark.read.schema(schema).option("basePath", self.data).parquet(*map(self._folder, entries))
                .drop("batch"))

    # -- writing -----------------------------------------------------------------------------
    def _write_batch(self, rows: DataFrame, newest_first: bool = False, unique: bool = False) -> tuple[str, DataFrame]:
        """Stages rows as a new batch, clustered by day, item and time; returns (batch, days)."""
        batch = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        order = F.desc("timestamp") if newest_first else F.asc("timestamp")
        # Range partitioning splits even one hot item's day over several tasks, and by a row id many
        # copies of one bar. That id is stable only for rows read from files; unique bars need none.
        keys = ["day", "item_id", "timestamp"] + ([] if unique else [F.monotonically_increasing_id()])
        staged = (rows.select(*schemas.PRICE_COLUMNS).withColumn("day", F.to_date("timestamp"))
                  .repartitionByRange(*keys)
                  .sortWithinPartitions("day", "item_id", order))
        (staged.write.mode("errorifexists").option("compression", "zstd")
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
         .partitionBy("day").parquet(written(f"{self.data}/batch={batch}")))
        return batch, self._days_of(f"{self.data}/batch={batch}")

    def _days_of(self, folder: str) -> DataFrame:
        """The `day=` partitions a batch folder holds, listed from the file system."""
        fs, path = file_system(self.spark, folder)
        names = [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]
        days = [None if name == NO_DAY else dt.date.fromisoformat(name[4:]) for name in names if name.startswith("day=")]
        return self.spark.createDataFrame([(d,) for d in days], "day date")

    def _commit(self, change) -> int:
        """Commits `change` of the manifest, again on top of any version committed meanwhile; returns
        the new version. A change that turns out to be needless is None and commits nothing (0)."""
        while True:
            version = newest_version(self.spark, self.manifest_root)
            manifest = (self.spark.read.schema(MANIFEST).parquet(version_path(self.manifest_root, version)) if version
                        else self.spark.createDataFrame([], MANIFEST))
            changed = change(manifest)
            if changed is None:
                return 0
            try:
                path = write_version(changed.coalesce(1), self.manifest_root, after=version)
                return int(path.rpartition("=")[2])
            except VersionConflict:
                continue

    def append(self, rows: DataFrame, unique: bool = False, run: str | None = None, run_note: str | None = None) -> None:
        """Adds rows as a new batch and commits it. Rows that come out of a join or an aggregation
        must be `unique` by timestamp and item, and say so. A named `run` is committed once at most:
        its bars and its note appear together, and repeating it adds nothing."""
        batch, days = self._write_batch(rows, unique=unique)
        added = days.select(F.lit(batch).alias("batch"), "day")
        if run is not None:
            added = added.unionByName(self.spark.createDataFrame([(run, run_note)], "run string, run_note string"),
                                      allowMissingColumns=True)

        def change(manifest: DataFrame) -> DataFrame | None:
            known = run is not None and not manifest.filter(F.col("run") == run).isEmpty()
            return None if known else manifest.unionByName(added, allowMissingColumns=True)

        if not self._commit(change):
            delete(self.spark, f"{self.data}/batch={batch}")

    def compact(self, now, older_than="7 days") -> list:
        """Rewrites each day ending at or before now - older_than into one batch clustered by
        item, newest first. Rows are unchanged; days that are one compacted batch already are left
        alone, and bars appended meanwhile stay. Returns the rewritten days."""
        limit = to_utc(now) - to_span(older_than)
        old = [e for e in self.manifest().collect() if e.day and _day_end(e.day) <= limit]
        batches = Counter(e.day for e in old)
        old = [e for e in old if batches[e.day] > 1 or e.compacted_from_bytes is None]
        old_days = sorted({e.day for e in old})
        if not old_days:
            return []
        before = Counter()
        for entry in old:
            before[entry.day] += self.disk_bytes(entry)
        sizes = self.spark.createDataFrame(list(before.items()), "day date, compacted_from_bytes bigint")
        rows = self._read_batches(old)
        batch, days = self._write_batch(rows, newest_first=True)
        rewritten = self.spark.createDataFrame([(e.batch, e.day) for e in old], "batch string, day date")
        added = days.join(sizes, "day", "left").select(F.lit(batch).alias("batch"), "day", "compacted_from_bytes")
        self._unlist(old, self._commit(lambda manifest: manifest.join(rewritten, ["batch", "day"], "left_anti")
                                       .unionByName(added, allowMissingColumns=True)))
        return old_days

    def drop_before(self, cutoff) -> list:
        """Drops every whole day d with d + 1 day <= cutoff; returns the dropped days."""
        cutoff = to_utc(cutoff)
        expired = [e for e in self.manifest().collect() if e.day and _day_end(e.day) <= cutoff]
        dropped = sorted({e.day for e in expired})
        if dropped:
            self._unlist(expired, self._commit(
                lambda manifest: manifest.filter(F.col("day").isNull() | ~F.col("day").isin(dropped))))
        return dropped

    def _unlist(self, entries: list, version: int) -> None:
        self._unlisted += [(version, self._folder(entry)) for entry in entries]

    def sweep(self) -> list[str]:
        """Deletes the day folders that this object has taken off the manifest; returns them.

        Folders that a reader (see `reading`) may still need stay for a later sweep. So do those that
        another process has written: `leftovers` lists them for whoever administers the storage.
        """
        held = self._oldest_reader()
        free = [folder for version, folder in self._unlisted if held is None or version <= held]
        self._unlisted = [(version, folder) for version, folder in self._unlisted if folder not in free]
        return [folder for folder in free if delete(self.spark, folder)]

    def _oldest_reader(self) -> int | None:
        """The oldest manifest version that a reader holds."""
        fs, path = file_system(self.spark, f"{self.root}/readers")
        lost = (dt.datetime.now(dt.timezone.utc) - LEASE).timestamp() * 1000
        leases = [st.getPath().getName() for st in fs.listStatus(path) if st.getModificationTime() > lost] if fs.exists(path) else []
        return min((int(name.partition("=")[2]) for name in leases if not name.startswith(".")), default=None)

    def leftovers(self) -> list[str]:
        """Day folders on disk that the manifest doesn't list: replaced, expired or never committed."""
        fs, path = file_system(self.spark, self.data)
        live = {self._folder(entry).rpartition("/data/")[2] for entry in self.manifest().collect()}
        batches = [st.getPath() for st in fs.listStatus(path)] if fs.exists(path) else []
        found = [f"{batch.getName()}/{st.getPath().getName()}" for batch in batches for st in fs.listStatus(batch) if st.isDirectory()]
        return sorted(f"{self.data}/{folder}" for folder in set(found) - live)

    # -- reporting ---------------------------------------------------------------------------
    def disk_bytes(self, entry) -> int:
        """Bytes on disk of a (batch, day) pair, 0 once it is deleted."""
        fs, path = file_system(self.spark, self._folder(entry))
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def data_files(self, entry) -> list[int]:
        """The size of every data file of a live (batch, day) pair; no file is opened."""
        fs, path = file_system(self.spark, self._folder(entry))
        return [st.getLen() for st in fs.listStatus(path) if st.isFile() and st.getPath().getName().endswith(".parquet")]

    def rows_by_day(self) -> dict[dt.date | None, int]:
        """Stored rows per UTC day."""
        return {r.day: r["count"] for r in self.read().groupBy("day").count().collect()}


def _day_end(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(0), dt.timezone.utc)


def write_prices(spark: SparkSession, prices: DataFrame, root: str) -> BarStore:
    """Stores `prices` by UTC day as the store at `root` (appending when it exists)."""
    store = BarStore(spark, root)
    store.append(prices)
    return store


def read_prices(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Stored bars of the store at `root`, optionally with start <= timestamp <= end."""
    return BarStore(spark, root).read(start, end)


def read_prices_range(store: BarStore, start, end) -> DataFrame:
    """Every stored row with start <= timestamp <= end, with its UTC day; empty when end < start."""
    return store.read(start, end)


def compact_prices(store: BarStore, now, older_than="7 days") -> DataFrame:
    store.compact(now, older_than)
    return store.read().select(*schemas.PRICE_COLUMNS)


def retention_cutoff(now, months: int = 6) -> dt.datetime:
    """now minus calendar months, the day clamped to the month's end, time of day kept."""
    return minus_months(now, months)


def apply_retention(store: BarStore, log: DataFrame, now, months: int = 6) -> DataFrame:
    """Drops whole days older than the horizon (opt-in) and warns when a backfill target lies beyond it."""
    cutoff = retention_cutoff(now, months)
    early = log.filter((F.col("event") == "run_start") & (F.col("target_timestamp") < ts(cutoff))).limit(1).count()
    if early:
        warnings.warn(f"a backfill target lies before the retention cutoff {cutoff.isoformat()}", stacklevel=2)
    store.drop_before(cutoff)
    return store.read().select(*schemas.PRICE_COLUMNS)


def storage_report(store: BarStore) -> DataFrame:
    """Per UTC day, newest first: stored rows, data files, bytes and the share saved by compaction.

    Bars without a timestamp come last, as a day that is null.
    """
    files, before = {}, {}
    for entry in store.manifest().collect():
        files.setdefault(entry.day, []).extend(store.data_files(entry))
        before[entry.day] = max(before.get(entry.day, 0), entry.compacted_from_bytes or 0)
    rows = [(day, n, len(files[day]), sum(files[day]),
             round((before[day] - sum(files[day])) * 100 / before[day], 2) if before[day] else None)
            for day, n in store.rows_by_day().items()]
    return store.spark.createDataFrame(
        rows, "day date, rows bigint, files bigint, bytes bigint, saved_pct double").orderBy(F.desc_nulls_last("day"))


def storage_maintenance(store: BarStore, now, older_than="7 days", months: int | None = 6) -> DataFrame:
    """Applies the storage policy and reports it per UTC day: action, rows before and after, bytes freed.

    Days that end `months` calendar months before `now` or earlier are dropped (none if null), others
    that end `older_than` before `now` or earlier are compacted, unless they are already. Then the files
    that no reader needs any more are deleted. A repeated run rewrites nothing. Bars without a timestamp
    stay and have no row.
    """
    entries, rows_before = store.manifest().collect(), store.rows_by_day()
    freed = Counter()
    for entry in entries:
        freed[entry.day] += store.disk_bytes(entry)
    cutoff = None if months is None else retention_cutoff(now, months)
    if cutoff:
        store.drop_before(cutoff)
    store.compact(now, older_than)
    store.sweep()
    listed = {(e.batch, e.day): e for e in entries + store.manifest().collect()}
    for entry in listed.values():
        freed[entry.day] -= store.disk_bytes(entry)
    rows_after, old = store.rows_by_day(), to_utc(now) - to_span(older_than)

    def action(day: dt.date) -> str:
        if cutoff and _day_end(day) <= cutoff:
            return "dropped"
        return "compacted" if _day_end(day) <= old else "kept"

    return store.spark.createDataFrame(
        [(day, action(day), n, rows_after.get(day, 0), freed[day]) for day, n in rows_before.items() if day],
        "day date, action string, rows_before bigint, rows_after bigint, bytes_freed bigint")


# Expected-result SQL (DuckDB) for the store jobs; the reporting time is the hour after the newest bar.
_STORE_AS_OF = """
WITH as_of AS (
    SELECT date_trunc('hour', max(timezone('UTC', "timestamp"))) + INTERVAL 1 HOUR AS now FROM prices
),
rows AS (
    SELECT timezone('UTC', "timestamp") AS "timestamp", item_id, avg_high_price, avg_low_price, high_price_volume,
           low_price_volume, timezone('UTC', inserted_at) AS inserted_at
    FROM prices
)
"""

READ_PRICES_RANGE_SQL = _STORE_AS_OF + """
SELECT rows.*, CAST("timestamp" AS DATE) AS day FROM rows, as_of
WHERE "timestamp" BETWEEN now - INTERVAL 2 DAY AND now
"""

COMPACT_PRICES_SQL = _STORE_AS_OF + "SELECT * FROM rows"

APPLY_RETENTION_SQL = _STORE_AS_OF + """
SELECT rows.* FROM rows, as_of
WHERE CAST(CAST("timestamp" AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) > now - INTERVAL 6 MONTH
"""

# The bytes freed depend on the files and are left out.
STORAGE_MAINTENANCE_SQL = _STORE_AS_OF + """,
days AS (SELECT CAST("timestamp" AS DATE) AS day, count(*) AS n FROM rows WHERE "timestamp" IS NOT NULL GROUP BY 1),
judged AS (
    SELECT day, n, CASE WHEN day + INTERVAL 1 DAY <= now - INTERVAL 6 MONTH THEN 'dropped'
                        WHEN day + INTERVAL 1 DAY <= now - INTERVAL 7 DAY THEN 'compacted' ELSE 'kept' END AS action
    FROM days, as_of
)
SELECT day, action, n AS rows_before, CASE WHEN action = 'dropped' THEN 0 ELSE n END AS rows_after FROM judged
"""
