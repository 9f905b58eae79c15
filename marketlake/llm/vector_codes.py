"""Vector compression: each vector as a few bytes that name the nearest entries of learned codebooks.

Vectors are cut into parts, and each part position has its own codebook, refined by k-means rounds. The
parts of each shard of vectors are held in metric trees, built once and stored. A round sends the
codebooks to the trees and adds up counts and sums per entry, so only the codebooks pass the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.metric_trees import MetricTree
from marketlake.llm.text_bytes import corpus_table, stored

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
# Larger components count as this, so that all distances and sums are exact.
LARGEST = 1 << 22
# Vectors in a shard.
SHARD_ROWS = 4096

_TREE = pa.struct([("order", pa.binary()), ("points", pa.binary()), ("balls", pa.binary())])


def _whole(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """Scaled whole-number components, shorter vectors filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = np.clip(np.floor(vectors.flatten().to_numpy() * scale), -LARGEST, LARGEST)
    return matrix


def _plant(width: int, parts: int, scale: int):
    """Gathers vectors into shards and builds a tree over each part position."""
    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD_ROWS):
                rows = batch.slice(at, SHARD_ROWS)
                trees = [MetricTree.plant(part) for part in np.split(_whole(rows.column("vector"), width, scale), parts, axis=1)]
                trees = [{"order": t.order.astype(np.int32).tobytes(), "points": t.points.astype(np.int32).tobytes(),
                          "balls": t.balls.tobytes()} for t in trees]
                ends = pa.array([0, rows.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays([
                    *(pa.ListArray.from_arrays(ends, rows.column(name)) for name in ("id", "label")),
                    pa.array([trees], pa.list_(_TREE))], ["id", "label", "trees"])
    return plant


def _trees(row: list[dict], width: int) -> list[MetricTree]:
    return [MetricTree(np.frombuffer(t["order"], np.int32), np.frombuffer(t["points"], np.int32).reshape(-1, width).astype(float),
                       np.frombuffer(t["balls"]).reshape(-1, 4 + width)) for t in row]


def _sums(codebooks: np.ndarray):
    """Per part position and entry the count and sum of the parts nearest to it, over a whole partition."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for row in batch.column("trees"):
                for part, tree in enumerate(_trees(row.as_py(), width)):
                    _, n, total = tree.nearest(codebooks[part])
                    counts[part] += n
                    sums[part] += total
        part, entry = np.nonzero(counts)
        lists = pa.ListArray.from_arrays(np.arange(0, len(part) * width + 1, width, dtype=np.int32), sums[part, entry].ravel())
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), lists],
                                         ["part", "entry", "n", "sums"])
    return add


def _codes(codebooks: np.ndarray):
    """The nearest entries of every vector and the squared distance to them."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, width = codebooks.shape
        for batch in batches:
            for number, row in enumerate(batch.column("trees")):
                trees = _trees(row.as_py(), width)
                codes = np.zeros((len(trees[0].order), parts), np.uint8)
                error = np.zeros(len(codes), np.int64)
                for part, tree in enumerate(trees):
                    nearest, _, _ = tree.nearest(codebooks[part])
                    codes[tree.order, part] = nearest
                    error[tree.order] += ((tree.points - codebooks[part][nearest]) ** 2).sum(axis=1).astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id")[number].values, batch.column("label")[number].values,
                    pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(error)], ["id", "label", "code", "error"])
    return encode


def _first_codebooks(rows: DataFrame, width: int, parts: int, entries: int, scale: int) -> np.ndarray:
    first = [row.vector for row in rows.orderBy("id", "vector").select("vector").limit(entries).collect()]
    return np.stack(np.split(_whole(pa.array(first, pa.list_(pa.float64())), width, scale), parts, axis=1))


def compress(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, (id, label, `code`, `error`), and the codebooks by part, entry and component.

    Every component x counts as floor(scale * x), at most 2^22 in size. Vectors are cut into `parts`
    equal parts; a shorter vector, or one that does not divide evenly, is filled up with zeros. The
    codebooks start as the parts of the `entries` (up to 256) smallest ids; each round moves an entry to
    the rounded-down mean of the parts nearest to it, ties going to the lower entry. `code` holds a byte
    per part, `error` the squared distance in scaled units. Rows whose vector is null or holds null, NaN
    or infinite components are left out; rows that repeat an id are rows of their own, a null id sorts
    first. Without any vector the result is empty. Other columns are ignored.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has a byte per part, so a codebook has 1 to 256 entries")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"),
                           F.col(vector_column).cast("array<double>").alias("vector"))
            .filter(F.col("vector").isNotNull() & finite))
    width = -(-(rows.agg(F.max(F.size("vector"))).first()[0] or 1) // parts)
    codebooks = _first_codebooks(rows, width * parts, parts, entries, scale)
    kinds = {name: rows.schema[name].dataType.simpleString() for name in ("id", "label")}
    trees = stored(rows.mapInArrow(_plant(width * parts, parts, scale), (
        f"id array<{kinds['id']}>, label array<{kinds['label']}>, "
        "trees array<struct<order:binary,points:binary,balls:binary>>")), "metric-trees")
    for _ in range(rounds if codebooks.size else 0):
        found = (trees.select("trees").mapInArrow(_sums(codebooks), "part bigint, entry bigint, n bigint, sums array<bigint>")
                 .groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")))
        codebooks = codebooks.copy()
        for r in found.collect():
            codebooks[r.part, r.entry] = np.array(r.sums) // r.n
    coded = trees.mapInArrow(_codes(codebooks), f"id {kinds['id']}, label {kinds['label']}, code binary, error bigint")
    return coded.withColumnsRenamed({"id": id_column, "label": label_column}), codebooks.astype(np.int64)


def code_report(spark: SparkSession, root: str) -> DataFrame:
    """Codes and errors of the vectors of a corpus folder, the error of each label, and a digest of the codebooks."""
    coded, codebooks = compress(corpus_table(spark, root, "embeddings"))
    coded = stored(coded, "codes")
    by_label = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["of"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.sha2(F.lit(",".join(map(str, codebooks.ravel().tolist()))), 256).alias("codebooks_sha256"))
