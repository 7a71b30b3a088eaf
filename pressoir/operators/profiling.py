"""Functional dependencies and keys discovered from a table's rows.

For a column set ``X`` write ``d(X)`` for the number of distinct value combinations of ``X``
(NULL being a value).  ``X -> a`` holds in the data exactly when ``d(X) = d(X ∪ {a})``
(Huhtala et al., TANE, The Computer Journal, 1999), and ``X`` is a superkey when ``d(X)``
equals the number of distinct rows.

``distinct_counts`` computes ``d`` for many column sets in one job with ``GROUPING SETS``: the
rows are deduplicated, expanded once per set, grouped (with map-side partial aggregation) and
only the per-set group counts reach the driver.  Keys and dependencies are searched for with
difference sets (``difference_sets``), so that few column sets are ever grouped over all rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressoir.operators import difference_sets


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def distinct_counts(df: DataFrame, column_sets: Iterable[Sequence[str]],
                    batch: int = 256, rows_are_distinct: bool = False) -> dict[frozenset, int]:
    """``d(X)`` for each column set (``frozenset`` of names); the empty set is allowed."""
    cols = list(df.columns)
    sets = list(dict.fromkeys(frozenset(s) for s in column_sets))
    out: dict[frozenset, int] = {}
    if not sets:
        return out
    rows = df if rows_are_distinct else df.distinct()
    n = len(cols)
    for i in range(0, len(sets), batch):
        part = sets[i:i + batch]
        spec = ", ".join("(" + ", ".join(_q(c) for c in cols if c in s) + ")" for s in part)
        view = f"_profile_{id(rows)}_{i}"
        rows.createOrReplaceTempView(view)
        grouped = rows.sparkSession.sql(
            f"SELECT grouping_id() AS gid FROM {view} "
            f"GROUP BY {', '.join(_q(c) for c in cols)} GROUPING SETS ({spec})")
        counts = {r["gid"]: r["n"] for r in
                  grouped.groupBy("gid").agg(F.count(F.lit(1)).alias("n")).collect()}
        rows.sparkSession.catalog.dropTempView(view)
        for s in part:
            gid = 0
            for j, c in enumerate(cols):
                if c not in s:
                    gid |= 1 << (n - 1 - j)
            out[s] = counts.get(gid, 0)
    return out


def attribute_closure(df: DataFrame, x: Sequence[str]) -> list[tuple[str, bool]]:
    """Columns determined by ``x`` in the data, ``x`` included, with an in-input flag."""
    cols = list(df.columns)
    xs = frozenset(x)
    d = distinct_counts(df, [xs] + [xs | {a} for a in cols if a not in xs])
    return [(a, a in xs) for a in cols if a in xs or d[xs | {a}] == d[xs]]


def superkey_check(df: DataFrame, x: Sequence[str]) -> tuple[int, int, bool]:
    cols = frozenset(df.columns)
    d = distinct_counts(df, [frozenset(x), cols])
    return d[frozenset(x)], d[cols], d[frozenset(x)] == d[cols]


def candidate_key_check(df: DataFrame, x: Sequence[str]) -> tuple[bool, int, bool]:
    cols = frozenset(df.columns)
    xs = frozenset(x)
    smaller = [xs - {a} for a in xs]
    d = distinct_counts(df, [xs, cols, *smaller])
    is_super = d[xs] == d[cols]
    n_smaller = sum(1 for s in smaller if d[s] == d[cols])
    return is_super, n_smaller, is_super and n_smaller == 0


@contextmanager
def evidence_of(df: DataFrame) -> Iterator[difference_sets.Evidence]:
    """What is known about the rows of ``df``, for several searches to share."""
    found = difference_sets.Evidence(df)
    try:
        yield found
    finally:
        found.close()


def discover_dependencies(df: DataFrame, max_lhs: int = 3) -> list[tuple[list[str], list[str]]]:
    """Every non-empty column set of at most ``max_lhs`` columns with the columns outside it
    that it determines (non-minimal sets included)."""
    n = len(df.columns)
    with evidence_of(df) as evidence:
        least = difference_sets.find_determinants(evidence, range(n), max_lhs)
        out = []
        for chosen in (c for size in range(1, min(max_lhs, n) + 1) for c in combinations(range(n), size)):
            x = sum(1 << i for i in chosen)
            fixed = sum(1 << a for a, sets in least.items() if not x >> a & 1 and any(s & x == s for s in sets))
            if fixed:
                out.append((evidence.names_of(x), evidence.names_of(fixed)))
    return out


def discover_superkeys(df: DataFrame, max_size: int = 3) -> list[tuple[list[str], int]]:
    """Proper non-empty column sets of at most ``max_size`` columns that are superkeys."""
    keys, columns = [set(k) for k, _ in discover_keys(df)], df.columns
    return [(sorted(c), size) for size in range(1, min(max_size, len(columns) - 1) + 1)
            for c in combinations(columns, size) if any(k <= set(c) for k in keys)]


def discover_keys(df: DataFrame) -> list[tuple[list[str], int]]:
    """All minimal keys, smallest first; the full column set when no proper subset is one."""
    with evidence_of(df) as evidence:
        return keys_in(evidence)


def keys_in(evidence: difference_sets.Evidence) -> list[tuple[list[str], int]]:
    """``discover_keys`` on evidence that other searches may share."""
    found = [evidence.names_of(x) for x in difference_sets.find_keys(evidence)]
    return [(k, len(k)) for k in sorted(found, key=lambda k: (len(k), ",".join(k)))]


def minimal_dependencies(evidence: difference_sets.Evidence, targets: Iterable[str],
                         superkeys: Sequence[frozenset]) -> dict[frozenset, set[str]]:
    """For each column in ``targets``, the smallest column sets of any size that determine it, but
    for sets that hold one of ``superkeys``."""
    numbers = [evidence.columns.index(t) for t in targets]
    least = difference_sets.find_determinants(evidence, numbers, len(evidence.columns))
    found: dict[frozenset, set[str]] = {}
    for a, sets in least.items():
        for x in (frozenset(evidence.names_of(s)) for s in sets if s):
            if not any(k <= x for k in superkeys):
                found.setdefault(x, set()).add(evidence.columns[a])
    return found


CLOSURE_SCHEMA = T.StructType([T.StructField("attribute", T.StringType()),
                               T.StructField("in_input", T.BooleanType())])
