"""Exact nearest neighbours: the highest inner products of each query vector with every other vector.

Vectors are scaled to whole numbers and packed into blocks. Queries form groups, blocks form shards, and
each pair of a group and a shard is one task: it multiplies tiles of both as matrices and keeps of each
tile only what can still reach a query's list. The lists of all shards are then merged in a tree, so no
task sees more than a few of a query's lists, and nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.text_bytes import corpus_table, stored

NEIGHBOURS = 20
SCALE = 64
# Values in a block of vectors, and in the vectors of a group of queries.
BLOCK_VALUES = 1 << 19
GROUP_VALUES = 1 << 22
# Queries and candidates multiplied at a time.
TILE_QUERIES, TILE_CANDIDATES = 1024, 4096
# Tasks per core, and lists of one query that are merged at a time.
TASKS_PER_CORE = 3
FAN_IN = 32

_BLOCK = "block bigint, width int, kind string, ids binary, asked binary, n bigint, n_asked bigint, vectors binary"
_BEST = "query bigint, query_id bigint, shard int, best array<struct<loss:bigint,id:bigint,row:bigint>>"


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column as rows, shorter ones filled up with zeros."""
    ends = column.offsets.to_numpy().astype(np.int64)
    values = column.values.to_numpy(zero_copy_only=False).astype(np.float64)[ends[0]:ends[-1]]
    sizes = np.diff(ends)
    matrix = np.zeros((len(sizes), int(sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _narrow(matrix: np.ndarray) -> np.ndarray:
    """Whole numbers in the smallest type that holds them all."""
    top = np.abs(matrix).max(initial=0)
    kind = next((k for k in (np.int8, np.int16, np.int32) if top <= np.iinfo(k).max), np.float64)
    return matrix.astype(kind)


def _pack(scale: int):
    """Packs vectors into numbered blocks; a vector's row number is that of its block and its place there."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 24
        for batch in batches:
            width = max(1, int(np.diff(batch.column("vector").offsets.to_numpy()).max(initial=0)))
            for part in (batch.slice(at, max(1, BLOCK_VALUES // width))
                         for at in range(0, batch.num_rows, max(1, BLOCK_VALUES // width))):
                ids, asked = (part.column(name).to_numpy(zero_copy_only=False) for name in ("id", "asked"))
                with np.errstate(over="ignore"):
                    whole = _narrow(np.clip(np.floor(_matrix(part.column("vector")) * scale), -1e300, 1e300))
                row = (block, whole.shape[1], whole.dtype.name, ids.astype(np.int64).tobytes(), asked.astype(bool).tobytes(),
                       len(ids), int(asked.sum()), whole.tobytes())
                yield pa.RecordBatch.from_pylist([dict(zip(_NAMES, row))], _ARROW)
                block += 1
    return pack


_NAMES = ["block", "width", "kind", "ids", "asked", "n", "n_asked", "vectors"]
_ARROW = pa.schema(list(zip(_NAMES, [pa.int64(), pa.int32(), pa.string(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.binary()])))


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row numbers, ids, vectors) of a block."""
    ids = np.frombuffer(row["ids"], np.int64)
    return (row["block"] << 20) + np.arange(len(ids)), ids, np.frombuffer(row["vectors"], row["kind"]).reshape(len(ids), row["width"])


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products in the cheapest type in which they are exact; beyond 64 bits they stop at the limit."""
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    bound = float(width) * float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    if bound < 2 ** 53:
        kind = np.float32 if bound < 2 ** 24 else np.float64
        return queries.astype(kind) @ vectors.astype(kind).T
    exact = np.array([[int(x) for x in row] for row in queries], object) @ np.array([[int(x) for x in row] for row in vectors], object).T
    return np.clip(exact, -(2 ** 63 - 1), 2 ** 63 - 1).astype(np.int64)


class _TopLists:
    """The best candidates of some queries so far, as flat rows sorted by query, score (high first), id and row."""

    def __init__(self, queries: int, keep: int):
        self.keep, self.queries = keep, queries
        self.number = self.score = self.id = self.row = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Takes in a tile: only scores that can reach a query's list are looked at one by one."""
        sizes = np.bincount(self.number, minlength=self.queries)
        if (sizes == self.keep).all():
            last = np.cumsum(sizes) - 1
            number, at = np.nonzero(scores >= self.score[last].astype(scores.dtype)[:, None])
            wins = (scores[number, at] > self.score[last][number]) | (ids[at] <= self.id[last][number])
            number, at = number[wins], at[wins]
        else:
            place = max(0, scores.shape[1] - self.keep)
            number, at = np.nonzero(scores >= np.partition(scores, place, axis=1)[:, place, None])
        number = np.r_[self.number, number]
        score = np.r_[self.score, scores[number[len(self.number):], at].astype(np.int64)]
        id_, row = np.r_[self.id, ids[at]], np.r_[self.row, rows[at]]
        order = np.lexsort((row, id_, -score, number))
        starts = np.cumsum(np.r_[0, np.bincount(number, minlength=self.queries)[:-1]])
        order = order[np.arange(len(order)) - starts[number[order]] < self.keep]
        self.number, self.score, self.id, self.row = number[order], score[order], id_[order], row[order]


def _search(keep: int):
    """Searches one shard for one group of queries after the other; each task gets the queries first."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (dict(zip(batch.schema.names, row)) for batch in batches for row in zip(*map(pa.Array.to_pylist, batch.columns)))
        for (_, shard), tile in groupby(blocks, itemgetter("group", "shard")):
            yield from _searched(tile, shard, keep)
    return search


def _searched(tile: Iterator[dict], shard: int, keep: int) -> Iterator[pa.RecordBatch]:
    queries, lists, waiting = [], [], []
    for is_candidate, blocks in groupby(tile, itemgetter("is_candidate")):
        for block in blocks:
            if is_candidate:
                waiting.append(_unpack(block))
                if sum(len(own[0]) for own in waiting) >= TILE_CANDIDATES:
                    _compare(queries, lists, waiting)
                    waiting = []
            else:
                queries.append((np.frombuffer(block["rows"], np.int64), *_unpack(block)[1:]))
        if not is_candidate:
            queries = [tuple(part[at:at + TILE_QUERIES] for part in _stacked(queries)) for at in range(
                0, sum(len(own[0]) for own in queries), TILE_QUERIES)]
            lists = [_TopLists(len(own[0]), keep) for own in queries]
    if waiting:
        _compare(queries, lists, waiting)
    for (rows, ids, _), found in zip(queries, lists):
        sizes = np.bincount(found.number, minlength=len(rows))
        best = pa.StructArray.from_arrays([pa.array(-found.score), pa.array(found.id), pa.array(found.row)], ["loss", "id", "row"])
        yield pa.RecordBatch.from_arrays([
            pa.array(rows), pa.array(ids), pa.array(np.full(len(rows), shard, np.int32)),
            pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), best)], ["query", "query_id", "shard", "best"])


def _stacked(blocks: list[tuple]) -> tuple[np.ndarray, ...]:
    """Blocks of vectors as one, shorter vectors filled up with zeros."""
    width = max(own[2].shape[1] for own in blocks)
    return (*(np.concatenate([own[i] for own in blocks]) for i in (0, 1)),
            np.concatenate([np.pad(own[2], ((0, 0), (0, width - own[2].shape[1]))) for own in blocks]))


def _compare(queries: list[tuple], lists: list[_TopLists], blocks: list[tuple]) -> None:
    rows, ids, vectors = _stacked(blocks)
    for at in range(0, len(rows), TILE_CANDIDATES):
        part = slice(at, at + TILE_CANDIDATES)
        for (_, _, asked), found in zip(queries, lists):
            found.add(_products(asked, vectors[part]), ids[part], rows[part])


def _query_groups(groups: int):
    """The queries in each block, dealt to groups."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows, ids, vectors = _unpack(row)
                asked = np.flatnonzero(np.frombuffer(row["asked"], bool))
                group = (rows[asked] * np.int64(0x9E3779B97F4A7C1 | 1) >> np.int64(20)) % groups
                for number in np.unique(group).tolist():
                    own = asked[group == number]
                    yield pa.RecordBatch.from_pylist([{**row, "group": number, "rows": rows[own].tobytes(),
                                                       "ids": ids[own].tobytes(), "vectors": vectors[own].tobytes()}], _DEALT)
    return deal


_DEALT = pa.schema([("group", pa.int32()), ("rows", pa.binary()), *((name, _ARROW.field(name).type) for name in (
    "block", "width", "kind", "ids", "vectors"))])


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, scale: int = SCALE, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """For each row of `vectors` that `is_query` picks, the `k` other rows with the highest inner product.

    Every component x counts as floor(scale * x). Returns (query_id, rank from 1, `id_column`, score);
    equal scores are ranked by id, smaller first. All rows are compared, whatever their number. Vectors
    that are null or hold null, NaN or infinite components take no part, nor do rows without an id, as
    results could not name them. Ids are whole numbers; rows that repeat an id are rows of their own,
    as queries and as results. Missing components of shorter vectors count as zero. Scores beyond 64
    bits count as the highest or lowest 64-bit number. Other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asked"),
                           F.col(vector_column).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite))
    blocks = stored(rows.mapInArrow(_pack(scale), _BLOCK), "vectors")
    size = blocks.agg(F.sum("n").alias("n"), F.sum("n_asked").alias("asked"), F.max("width").alias("width"), F.count("*").alias("blocks")).first()
    groups = -(-(size.asked or 0) * max(1, size.width or 1) // GROUP_VALUES) or 1
    shards = max(1, min(size.blocks, -(-TASKS_PER_CORE * spark.sparkContext.defaultParallelism // groups)))
    queries = (blocks.filter("n_asked > 0").mapInArrow(
        _query_groups(groups), "group int, rows binary, block bigint, width int, kind string, ids binary, vectors binary")
        .withColumn("is_candidate", F.lit(False))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    candidates = (blocks.select("block", "width", "kind", "ids", "vectors", F.lit(None).cast("binary").alias("rows"),
                                F.lit(True).alias("is_candidate"), F.pmod(F.xxhash64("block"), F.lit(shards)).cast("int").alias("shard"))
                  .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    lists = (queries.unionByName(candidates).repartitionById(groups * shards, F.col("group") * shards + F.col("shard"))
             .sortWithinPartitions("group", "shard", "is_candidate").mapInArrow(_search(k + 1), _BEST))
    while shards > 1:
        shards = -(-shards // FAN_IN)
        lists = lists.groupBy("query", "query_id", F.pmod("shard", F.lit(shards)).alias("shard")).agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k + 1).alias("best"))
    others = F.slice(F.filter("best", lambda b: b.row != F.col("query")), 1, k)
    return (lists.select("query_id", F.posexplode(others).alias("place", "found"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("found.id").alias(id_column), (-F.col("found.loss")).alias("score")))


def search_report(spark: SparkSession, root: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector of a corpus folder."""
    return nearest(corpus_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
