"""Repeated passages: every byte covered by a long string that also starts elsewhere in the corpus.

Each string of that length owes its place to one anchor: the smallest hash of 64 bytes inside it. Equal
strings have equal anchors, so only strings whose anchor occurs twice can repeat, and sorting the corpus
by anchor brings all copies together. The stretches around repeated anchors form shards. A shard gets a
suffix array and its common prefixes, which show the strings that start twice. An anchor too common for
one shard is dealt to several, on any number of tasks. Each lists its distinct strings as sorted hashes,
and ranges of these lists are merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.shingles import mix, powers
from marketlake.llm.suffix_arrays import common_prefixes, suffix_array
from marketlake.llm.text_bytes import corpus_table, stored, texts, utf8

LENGTH = 400
ANCHOR_BYTES = 64
# Bytes of text in a suffix array, and strings of one text looked at together.
SHARD_BYTES = 1 << 20
BLOCK_STRINGS = 1 << 16
# Shards of one anchor whose string hashes one task merges.
MERGED_SHARDS = 8


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` bytes."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    up, down = powers(len(data) + 1)
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], dtype=np.uint64)]
    return mix((sums[size:] - sums[:-size]) * down[:len(data) - size + 1])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of `width` values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.int64).max)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchored(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with the same anchor: (anchor, start, strings, occurrences)."""
    size = min(ANCHOR_BYTES, length)
    found = []
    for begin in range(0, max(0, len(data) - length + 1), BLOCK_STRINGS):
        hashes = _hashes(data[begin:begin + BLOCK_STRINGS + length - 1], size)
        # The position in the low bits makes the first of equal hashes the smallest.
        packed = ((hashes >> np.uint64(18)).astype(np.int64) << 17) | np.arange(len(hashes))
        at = _smallest(packed, length - size + 1) & (1 << 17) - 1
        anchor = hashes[at]
        starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        moves = np.add.reduceat(np.r_[0, at[1:] != at[:-1]], starts)
        moves[1:] -= 1
        found.append((anchor[starts].view(np.int64), starts + begin, np.diff(np.r_[starts, len(anchor)]), moves + 1))
    return tuple(np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _anchors(length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = utf8(batch.column("text"))
            runs = [anchored(data[a:b], length) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            keys = np.repeat(batch.column("key").to_numpy(), [len(run[0]) for run in runs])
            columns = [np.concatenate([run[i] for run in runs]) if runs else [] for i in range(4)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *(pa.array(c, pa.int64()) for c in columns)],
                                             ["key", "anchor", "start", "strings", "times"])
    return scan


def _stretches(length: int, frequent: bool):
    """Cuts the text that the strings of each repeated anchor cover, of frequent anchors or of the others."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, runs in zip(batch.column("key").to_pylist(), texts(batch.column("text")), batch.column("runs").to_pylist()):
                for run in runs:
                    start, parts = run["start"], run["parts"]
                    if (parts > 1) == frequent:
                        rows.append((run["anchor"], parts, hash((key, start)) % parts, key, start,
                                     text[start:start + run["strings"] + length - 1]))
                if len(rows) > 20_000:
                    yield _stretch_batch(rows)
                    rows = []
            if rows:
                yield _stretch_batch(rows)
    return cut


_STRETCH = "anchor bigint, parts bigint, part bigint, key bigint, start bigint, stretch binary"


def _stretch_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
        zip(*rows), (*[pa.int64()] * 5, pa.binary()))], ["anchor", "parts", "part", "key", "start", "stretch"])


class _Shard:
    """Stretches of text, (key, start, bytes) each, laid end to end."""

    def __init__(self, rows: list[tuple], length: int):
        self.rows, self.length = rows, length
        self.text = np.frombuffer(b"".join(row[2] for row in rows), np.uint8)
        ends = np.cumsum([len(row[2]) for row in rows])
        self.begins = np.r_[0, ends[:-1]]
        # A stretch's last bytes only complete strings that start before them.
        change = np.zeros(len(self.text) + 1, np.int64)
        np.add.at(change, self.begins, 1)
        np.add.at(change, ends - length + 1, -1)
        self.strings = np.flatnonzero(np.cumsum(change[:-1]) > 0)

    def repeated(self) -> np.ndarray:
        """Which of the strings start twice in this shard, by its suffix array."""
        order = suffix_array(self.text)
        string = np.empty(len(self.text), np.int64)
        string[order] = np.cumsum(common_prefixes(self.text, order) < self.length)
        return np.bincount(string[self.strings])[string[self.strings]] > 1

    def hashes(self) -> np.ndarray:
        return _hashes(self.text, self.length)[self.strings]

    def covered(self, repeated: np.ndarray) -> list[tuple[int, int, int]]:
        """(key, first, end) byte ranges that the strings marked in `repeated` cover."""
        marked = np.zeros(len(self.text) + 2, np.int8)
        marked[self.strings[repeated] + 1] = 1
        edges = np.flatnonzero(np.diff(marked))
        first, last = edges[::2], edges[1::2]
        row = np.searchsorted(self.begins, first, "right") - 1
        keys, starts = (np.array([r[i] for r in self.rows])[row] for i in (0, 1))
        shift = starts - self.begins[row]
        return list(zip(keys.tolist(), (first + shift).tolist(), (last + shift + self.length - 1).tolist()))


def _shards(groups: Iterator[list[tuple]], length: int, limit: int) -> Iterator[_Shard]:
    """Shards of at most `limit` bytes that hold whole groups; a larger group gets one of its own."""
    shard, size = [], 0
    for group in groups:
        added = sum(len(row[2]) for row in group)
        if shard and size + added > limit:
            yield _Shard(shard, length)
            shard, size = [], 0
        shard, size = shard + group if shard else group, size + added
    if shard:
        yield _Shard(shard, length)


def _rows(data: pa.RecordBatch | pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(data.column(name).to_pylist() for name in columns))


def _repeats(length: int, limit: int):
    """Byte ranges that repeated strings cover, from stretches sorted by anchor."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _rows(batch, "anchor", "key", "start", "stretch"))
        anchors = ([row[1:] for row in group] for _, group in groupby(rows, itemgetter(0)))
        for shard in _shards(anchors, length, limit):
            if found := shard.covered(shard.repeated()):
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)], ["key", "first", "end"])
    return scan


def _part_shards(part: pa.Table, length: int, limit: int) -> Iterator[_Shard]:
    return _shards(([row] for row in _rows(part, "key", "start", "stretch")), length, limit)


def _part_strings(length: int, limit: int):
    """Lists the distinct strings of one part of a frequent anchor as hashes, those that repeat in it twice."""
    def scan(part: pa.Table) -> pa.Table:
        anchor, parts, number = (part.column(name)[0].as_py() for name in ("anchor", "parts", "part"))
        found = []
        for shard in _part_shards(part, length, limit):
            hashes, at = np.unique(shard.hashes(), return_index=True)
            found += [hashes, hashes[shard.repeated()[at]]]
        hashes = np.sort(np.concatenate(found))
        ranges = -(-parts // MERGED_SHARDS)
        target = ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        numbers, starts = np.unique(target, return_index=True)
        return _lists([(anchor, int(n), number, own.tobytes()) for n, own in zip(numbers, np.split(hashes, starts[1:]))])
    return scan


def _lists(rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(
        (*[pa.int64()] * 3, pa.binary()))], ["anchor", "range", "part", "hashes"])


def _merged(lists: pa.Table) -> pa.Table:
    """Keeps of each part's list the strings that all parts together list more than once, by binary search."""
    rows = [(*row[:3], np.frombuffer(row[3], np.uint64)) for row in _rows(lists, "anchor", "range", "part", "hashes")]
    merged = np.sort(np.concatenate([row[3] for row in rows]))
    kept = []
    for *place, own in rows:
        own = np.unique(own)
        own = own[np.searchsorted(merged, own, "right") - np.searchsorted(merged, own) > 1]
        if len(own):
            kept.append((*place, own.tobytes()))
    return _lists(kept)


def _marked(length: int, limit: int):
    """Byte ranges of one part of a frequent anchor that the strings listed for it cover."""
    def mark(part: pa.Table, lists: pa.Table) -> pa.Table:
        listed = np.sort(np.frombuffer(b"".join(lists.column("hashes").to_pylist()), np.uint64))
        found = []
        for shard in _part_shards(part, length, limit) if len(listed) else ():
            hashes = shard.hashes()
            found += shard.covered(listed[np.minimum(np.searchsorted(listed, hashes), len(listed) - 1)] == hashes)
        return pa.table([pa.array([row[i] for row in found], pa.int64()) for i in range(3)], ["key", "first", "end"])
    return mark


def _rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unites the ranges of every text and hashes the bytes outside them."""
    for batch in batches:
        keys, spans, digests = batch.column("key"), [], []
        for text, ranges in zip(texts(batch.column("text")), batch.column("ranges").to_pylist()):
            united = []
            for r in sorted(ranges, key=lambda r: r["first"]):
                if united and r["first"] <= united[-1]["end"]:
                    united[-1]["end"] = max(united[-1]["end"], r["end"])
                else:
                    united.append(dict(r))
            rest, at = hashlib.sha256(), 0
            for r in united:
                rest.update(text[at:r["first"]])
                at = r["end"]
            rest.update(text[at:])
            spans.append(united)
            digests.append(rest.hexdigest())
        kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([keys, pa.array(spans, kind), pa.array(digests)], ["key", "spans", "kept_sha256"])


def _key(text: Column) -> Column:
    return F.xxhash64(text)


def _clashing(info: DataFrame) -> list[str]:
    """The SHA-256 of texts whose short key another text has too: a handful among ten billion texts."""
    clashes = info.groupBy("key").agg(F.min("sha256").alias("low"), F.max("sha256").alias("high")).filter("low <> high")
    return [digest for row in clashes.collect() for digest in (row.low, row.high)]


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      length: int = LENGTH) -> DataFrame:
    """For each document the bytes that lie in a string of `length` bytes found more than once.

    Texts are UTF-8 bytes, null is empty. A string repeats if it starts anywhere else, in the same text
    or another; occurrences may overlap. All texts are judged as they came. Returns a row per input
    row: the id, `n_bytes`, `spans` (maximal byte ranges to remove, end exclusive) and `kept_sha256` of
    the remaining bytes. Rows that repeat an id are documents of their own; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    # Equal texts are looked at once; being repeated as a whole, they go as a whole.
    info = stored(rows.select("id", F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("sha256"),
                              _key(F.col("text")).alias("key")), "texts")
    clashing = _clashing(info)
    if clashing:
        info = info.withColumn("key", F.when(F.col("sha256").isin(clashing), F.xxhash64("sha256")).otherwise(F.col("key")))
        digest = F.sha2("text", 256)
        rows = rows.withColumn("key", F.when(digest.isin(clashing), F.xxhash64(digest)).otherwise(_key(F.col("text"))))
    else:
        rows = rows.withColumn("key", _key(F.col("text")))
    copies = info.groupBy("key").agg(F.count("*").alias("copies"))
    runs = stored(rows.select("key", "text").mapInArrow(
        _anchors(length), "key bigint, anchor bigint, start bigint, strings bigint, times bigint"), "anchors").distinct()
    covered = F.sum(F.col("strings") + (length - 1))
    common = (runs.groupBy("anchor").agg(F.sum("times").alias("times"), F.ceil(covered / SHARD_BYTES).alias("parts"))
              .filter("times > 1").select("anchor", "parts"))
    wanted = runs.join(common, "anchor").groupBy("key").agg(
        F.collect_list(F.struct("anchor", "start", "strings", "parts")).alias("runs"))
    suspects = stored(rows.select("key", "text").dropDuplicates(["key"]).join(wanted, "key"), "suspects")
    found = (suspects.mapInArrow(_stretches(length, frequent=False), _STRETCH)
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_repeats(length, SHARD_BYTES), "key bigint, first bigint, end bigint"))
    frequent = stored(suspects.filter(F.exists("runs", lambda run: run.parts > 1))
                      .mapInArrow(_stretches(length, frequent=True), _STRETCH), "frequent")
    lists = "anchor bigint, range bigint, part bigint, hashes binary"
    repeated = (frequent.groupBy("anchor", "part").applyInArrow(_part_strings(length, SHARD_BYTES), lists)
                .groupBy("anchor", "range").applyInArrow(_merged, lists))
    marked = (frequent.groupBy("anchor", "part").cogroup(repeated.groupBy("anchor", "part"))
              .applyInArrow(_marked(length, SHARD_BYTES), "key bigint, first bigint, end bigint"))
    ranges = found.union(marked).groupBy("key").agg(F.collect_list(F.struct("first", "end")).alias("ranges"))
    kept = suspects.select("key", "text").join(ranges, "key").mapInArrow(
        _rest, "key bigint, spans array<struct<first:bigint,end:bigint>>, kept_sha256 string")
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    everything = F.array(F.struct(F.lit(0).cast("bigint").alias("first"), F.col("n_bytes").alias("end")))
    nothing = F.array().cast("array<struct<first:bigint,end:bigint>>")
    return (info.join(copies, "key").join(kept, "key", "left")
            .select(F.col("id").alias(id_column), "n_bytes",
                    F.when(whole, everything).otherwise(F.coalesce("spans", nothing)).alias("spans"),
                    F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256")))


def passage_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document of a corpus folder repeats elsewhere, and the digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["first"])
    return repeated_passages(corpus_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256", "spans")
