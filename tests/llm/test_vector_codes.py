import hashlib

import numpy as np
import pytest

from marketlake.llm import metric_trees, vector_codes
from marketlake.llm.metric_trees import MetricTree
from marketlake.llm.vector_codes import compress

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def brute_force(rows, parts, entries, rounds, scale=1024):
    """k-means spelled out over whole numbers: {id: (code, error)} and the codebooks."""
    rows = sorted(rows)
    whole = np.array([[int(np.floor(scale * float(np.float32(x)))) for x in vector] for _, vector in rows])
    books, codes, errors = [], [], 0
    for part in np.split(whole, parts, axis=1):
        book = part[:entries].copy()
        nearest = lambda: ((part[:, None] - book[None]) ** 2).sum(axis=2)
        for _ in range(rounds):
            own = nearest().argmin(axis=1)
            for entry in np.unique(own):
                book[entry] = part[own == entry].sum(axis=0) // (own == entry).sum()
        books.append(book)
        codes.append(nearest().argmin(axis=1))
        errors = errors + nearest().min(axis=1)
    return {key: (bytes(code), int(error)) for (key, _), code, error in zip(rows, np.array(codes).T.tolist(), errors)}, np.array(books)


@pytest.mark.parametrize("leaf,shard", [(64, 4096), (3, 50)])
def test_equals_brute_force(spark, monkeypatch, leaf, shard):
    monkeypatch.setattr(metric_trees, "LEAF_POINTS", leaf)
    monkeypatch.setattr(vector_codes, "SHARD_ROWS", shard)
    rng = np.random.default_rng(9)
    rows = [(key, (rng.normal(size=8) / 4).tolist()) for key in range(500)]
    rows += [(1000 + i, rows[7][1]) for i in range(300)]
    table = spark.createDataFrame([(*row, row[0] % 3 or None, "x") for row in rows], SCHEMA).repartition(3)
    coded, codebooks = compress(table, entries=20, parts=2, rounds=3)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    codes, books = brute_force(rows, 2, 20, 3)
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == codes and (codebooks == books).all()


def test_odd_vectors_are_left_out_and_short_ones_filled_up(spark):
    odd = [(0, None), (1, [None, 1.0]), (2, [float("nan")]), (3, [float("-inf")])]
    good = [(None, [0.5, -0.0001, 1.0]), (4, [0.5]), (4, [0.5]), (9, []), (10, [3e38])]
    coded, codebooks = compress(spark.createDataFrame([(*row, None, None) for row in odd + good], SCHEMA))
    assert codebooks.tolist() == [[[512], [512], [512], [0], [1 << 22]], [[-1], [0], [0], [0], [0]], [[1024], [0], [0], [0], [0]], [[0]] * 5]
    found = sorted(((r.vec_id, bytes(r.code), r.error) for r in coded.collect()), key=str)
    assert found == sorted([(None, b"\0\0\0\0", 0), (4, b"\0\1\1\0", 0), (4, b"\0\1\1\0", 0), (9, b"\3\1\1\0", 0), (10, b"\4\1\1\0", 0)], key=str)
    coded, codebooks = compress(spark.createDataFrame([], SCHEMA))
    assert coded.collect() == [] and codebooks.size == 0


def test_report_sums_errors_by_label(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(key, rng.normal(size=8).tolist(), [None, 1, 2][key % 3], "x") for key in range(400)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    codes, books = brute_force([row[:2] for row in rows], 4, 256, 4)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    of_label = {label: sum(codes[key][1] for key, _, own, _ in rows if own == label) for label in (None, 1, 2)}
    assert sorted(map(tuple, vector_codes.code_report(spark, str(tmp_path)).collect())) == [
        (key, codes[key][0].hex(), codes[key][1], of_label[label], digest) for key, _, label, _ in rows]


def test_trees_of_uneven_and_equal_points():
    uneven = np.floor(np.exp(np.random.default_rng(1).normal(size=(3000, 4)) * 4))
    for points in (uneven, np.repeat(uneven[:3], 400, axis=0), uneven[:1]):
        entries = uneven[:40]
        tree = MetricTree.plant(points)
        nearest, counts, sums = tree.nearest(entries)
        expected = ((points[:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)
        assert (expected[tree.order] == nearest).all() and (np.bincount(expected, minlength=40) == counts).all()
        assert (sums.sum(axis=0) == points.sum(axis=0)).all()
