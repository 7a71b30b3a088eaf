"""The best matches of vectors compared with all inner products."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pressoir.llm import vector_search


def vectors(scale: int) -> list[tuple]:
    """Clusters, evenly spread vectors, many copies of one, zeros, short ones and repeated ids."""
    draw = random.Random(3)
    centres = [[draw.randint(-99, 99) for _ in range(6)] for _ in range(4)]
    made = [[x + draw.randint(-3, 3) for x in draw.choice(centres)] for _ in range(150)]
    made += [[draw.randint(-120, 120) for _ in range(6)] for _ in range(60)] + [[7, 7, 7, 7, 7, 7]] * 90
    made += [[0] * 6, [5], [], [90, -90]]
    rows = [(3 * i, [scale * x for x in v]) for i, v in enumerate(made)]
    return rows + [rows[0], (rows[1][0], rows[2][1]), (None, rows[5][1]), (10_000, None)]


def brute(rows: list[tuple], k: int) -> list[tuple]:
    rows, out = [r for r in rows if r[1] is not None], []
    for i, (q, v) in enumerate(rows):
        if q is not None and q % 2 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), c is None, c or 0) for j, (c, w) in enumerate(rows) if j != i)
            out += [(q, n + 1, None if none else c, -s) for n, (s, none, c) in enumerate(scores[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("scale", [1, 10 ** 7])
def test_exact_matches_in_small_blocks(spark, monkeypatch, scale):
    for name, value in (("BLOCK", 40), ("TILE", 30), ("STEP", 4), ("PIVOTS", 8)):
        monkeypatch.setattr(vector_search, name, value)
    rows = vectors(scale)
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(5)
    got = vector_search.nearest_by_product(df, F.col("vec_id") % 2 == 0, 5).collect()
    assert sorted(map(tuple, got), key=str) == brute(rows, 5)


def test_few_rows(spark):
    schema = "vec_id long, vector array<long>"
    three = spark.createDataFrame([(1, [1, 2]), (2, [3, 1]), (4, None)], schema)
    assert [tuple(r) for r in vector_search.nearest_by_product(three, F.col("vec_id") == 1).collect()] == [(1, 1, 2, 5)]
    assert vector_search.nearest_by_product(three, F.col("vec_id") == 4).count() == 0
    assert vector_search.nearest_by_product(spark.createDataFrame([], schema), F.lit(True)).count() == 0
