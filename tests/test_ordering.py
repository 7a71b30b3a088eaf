"""Row numbering that spreads a hot key over many tasks gives the same positions as a sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pressoir.operators.ordering import global_position, positions_within, top_k


def _rows(n=600, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 7 if i % 3 == 0 else rnd.randint(1, 40)   # key 7 holds a third of the rows
        rows.append((key, rnd.randint(0, 50), i, rnd.choice(["a", "b", None])))
    rows.append((None, 1, n, "a"))                        # a NULL key is a group too
    return rows


def test_global_position_matches_python_sort(spark):
    df = spark.createDataFrame(_rows(), "k long, v long, id long, s string").repartition(5)
    got = {r["id"]: r["position"] for r in global_position(df, ["v", "id"]).collect()}
    expected = sorted(_rows(), key=lambda r: (r[1], r[2]))
    assert got == {r[2]: i + 1 for i, r in enumerate(expected)}


def test_positions_within_hot_key_and_previous_value(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, v long, id long, s string").repartition(7)
    out = positions_within(df, ["k"], ["v", "id"], previous=["s"]).collect()
    got = {r["id"]: (r["pos"], r["prev_s"]) for r in out}
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    expected = {}
    for seq in by_key.values():
        for i, r in enumerate(seq):
            expected[r[2]] = (i + 1, seq[i - 1][3] if i > 0 else None)
    assert got == expected


def test_positions_do_not_depend_on_partitioning(spark):
    rows = _rows(300, seed=9)
    a = spark.createDataFrame(rows, "k long, v long, id long, s string").repartition(1)
    b = spark.createDataFrame(rows, "k long, v long, id long, s string").repartition(11, "v")
    pa = sorted(map(tuple, positions_within(a, ["k"], ["v", "id"]).select("id", "pos").collect()))
    pb = sorted(map(tuple, positions_within(b, ["k"], ["v", "id"]).select("id", "pos").collect()))
    assert pa == pb


def test_top_k_ties_and_short_input(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1)], "w string, n long")
    got = [tuple(r) for r in top_k(df, 5, [F.col("n").desc(), F.col("w").asc()]).orderBy("rank")
           .select("rank", "w").collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c")]


def test_group_over_whole_ranges(spark):
    """One group fills several ranges, another starts where they end, and values repeat NULL and NaN."""
    rows = [(float("nan") if i < 400 else None if i < 500 else 1.0, i, None if i % 7 else i) for i in range(900)]
    df = spark.createDataFrame(rows, "k double, v long, w long").repartition(9)
    got = {r["v"]: (r["pos"], r["prev_w"]) for r in positions_within(df, ["k"], ["v"], previous=["w"]).collect()}
    starts = {0, 400, 500}
    expected = {i: (i - max(s for s in starts if s <= i) + 1, None if i in starts else rows[i - 1][2]) for i in range(900)}
    assert got == expected


def test_positions_take_one_sort_of_the_rows(spark):
    df = spark.createDataFrame(_rows(), "k long, v long, id long, s string")
    plan = positions_within(df, ["k"], ["v", "id"], previous=["s"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "rangepartitioning" not in plan  # sorted before, joined to a row per range


def test_empty_input(spark):
    df = spark.createDataFrame([], "k long, v long")
    assert positions_within(df, ["k"], ["v"], previous=["v"]).count() == 0
