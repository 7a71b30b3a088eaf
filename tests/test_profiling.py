"""Keys and dependencies found from rows, on small tables written by hand.

What should be found is worked out from the rows themselves: a column set determines a column if no
two rows agree on the set and differ in the column.
"""

from __future__ import annotations

from itertools import combinations

import pytest

from pressoir.operators import difference_sets, profiling
from pressoir.plans.profiling import normal_form_rows

#: Cellar rows: a bottle's shelf fixes its room, and grower and year fix the label.
BOTTLES = (["bottle", "shelf", "room", "grower", "year", "label"], [
    (1, "s1", "north", "Ada", 1999, "red"), (2, "s1", "north", "Ada", 2001, "blue"), (3, "s2", "north", "Bo", 1999, "blue"),
    (4, "s3", "south", "Bo", 2001, "red"), (5, "s3", "south", "Ada", 1999, "red"), (6, "s2", "north", "Bo", 1999, "blue")])
#: Price depends on three columns together and on no two of them; the shop never changes.
PRICES = (["visit", "size", "colour", "cork", "price", "shop"], [
    (n, a, b, c, a + b + c if a + b + c < 2 else 9 + a * b * c, "x")
    for n, (a, b, c) in enumerate([(0, 0, 0), (0, 0, 1), (0, 1, 0), (0, 1, 1), (1, 0, 0), (1, 0, 1), (1, 1, 0), (1, 1, 1)] * 2)])
NULLS = (["a", "b"], [(1, None), (1, None), (2, "x"), (None, "y")])
NO_KEY = (["a", "b"], [(1, 1), (1, 2), (2, 1)])
TABLES = {"bottles": BOTTLES, "prices": PRICES, "nulls": NULLS, "no key": NO_KEY}


def fixed_by(columns, rows, x):
    """Columns outside ``x`` in which rows that agree on ``x`` never differ."""
    at = [columns.index(c) for c in x]
    pairs = [(r, s) for r, s in combinations(rows, 2) if all(r[i] == s[i] for i in at)]
    return {c for i, c in enumerate(columns) if c not in x and all(r[i] == s[i] for r, s in pairs)}


def column_sets(columns, sizes):
    return [frozenset(c) for k in sizes for c in combinations(columns, k)]


@pytest.mark.parametrize("name", TABLES)
def test_found_sets_follow_from_the_rows(spark, name):
    columns, rows = TABLES[name]
    df = spark.createDataFrame(rows, columns)
    fixes_all = [x for x in column_sets(columns, range(1, len(columns) + 1)) if len(fixed_by(columns, rows, x)) + len(x) == len(columns)]
    keys = {x for x in fixes_all if not any(y < x for y in fixes_all)}
    assert {frozenset(k) for k, _ in profiling.discover_keys(df)} == keys
    proper = {x for x in fixes_all if len(x) < len(columns)}
    assert {frozenset(k) for k, _ in profiling.discover_superkeys(df, len(columns))} == proper
    found = {frozenset(x): set(det) for x, det in profiling.discover_dependencies(df, len(columns))}
    assert found == {x: det for x in column_sets(columns, range(1, len(columns) + 1)) if (det := fixed_by(columns, rows, x))}
    for key in keys:
        assert profiling.candidate_key_check(df, sorted(key)) == (True, 0, True)


def test_closure_of_a_column(spark):
    df = spark.createDataFrame(BOTTLES[1], BOTTLES[0])
    assert dict(profiling.attribute_closure(df, ["shelf"])) == {"shelf": True, "room": False}


def test_report_finds_wide_and_empty_left_sides(spark):
    found = normal_form_rows(spark.createDataFrame(PRICES[1], PRICES[0]))
    assert ("key", ["visit"], []) in found
    assert ("non_key_dependency", [], ["shop"]) in found
    assert ("non_key_dependency", ["colour", "cork", "size"], ["price"]) in found


def test_report_prepares_the_rows_of_a_table_once(spark, monkeypatch):
    made, init = [], difference_sets.Evidence.__init__
    monkeypatch.setattr(difference_sets.Evidence, "__init__", lambda self, df: (made.append(df), init(self, df))[1])
    normal_form_rows(spark.createDataFrame(BOTTLES[1], BOTTLES[0]))
    assert len(made) == 1
