import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import exact_search
from marketlake.llm.exact_search import nearest

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def brute_force(rows, k, every, scale=64):
    whole = [(number, key, [int(np.floor(scale * float(np.float32(x)))) for x in vector]) for number, (key, vector) in enumerate(rows)]
    found = []
    for own, key, vector in whole:
        if key % every == 0:
            ranked = sorted((-sum(a * b for a, b in zip(vector, other)), other_key) for row, other_key, other in whole if row != own)
            found += [(key, rank, other_key, -loss) for rank, (loss, other_key) in enumerate(ranked[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(spark, monkeypatch, small):
    if small:  # many groups, shards and tiles, and lists merged in several steps
        for name, value in {"BLOCK_VALUES": 64, "GROUP_VALUES": 300, "TILE_QUERIES": 5, "TILE_CANDIDATES": 16, "FAN_IN": 3}.items():
            monkeypatch.setattr(exact_search, name, value)
    rng = np.random.default_rng(4)
    rows = [(int(key), (rng.normal(size=8) / 3).tolist()) for key in rng.permutation(400)]
    common = rows[0][1]
    rows += [(1000 + i, common) for i in range(150)] + [(5, rows[3][1]), (10, rows[3][1]), (10, rows[3][1]), (2000, rows[9][1][:3])]
    vectors = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(5)
    found = nearest(vectors, F.col("vec_id") % 5 == 0, k=7)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 7, 5)


def test_odd_vectors_take_no_part_and_few_rows_give_short_lists(spark):
    odd = [(0, None), (5, [1.0, None]), (10, [float("nan"), 1.0]), (15, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    good = [(20, [1.0, -0.001]), (21, [-3.0, 2.0]), (22, [])]
    found = nearest(spark.createDataFrame([(*row, None) for row in odd + good], SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == [(20, 1, 22, 0), (20, 2, 21, -64 * 64 * 3 - 128)]
    assert nearest(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).collect() == []


def test_huge_components_stay_exact_up_to_64_bits(spark):
    rows = [(0, [2.0 ** 24, 1.0, 0.0]), (1, [2.0 ** 24, 3.0, 0.0]), (2, [2.0 ** 24, 2.0, 0.0]), (3, [3e38, 0.0, 0.0])]
    found = nearest(spark.createDataFrame([(*row, None) for row in rows], SCHEMA), F.col("vec_id") == 0)
    assert [tuple(r)[2:] for r in found.orderBy("rank").collect()] == [
        (3, 2 ** 63 - 1), (1, 2 ** 60 + 3 * 64 ** 2), (2, 2 ** 60 + 2 * 64 ** 2)]
