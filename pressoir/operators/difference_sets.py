"""Which columns identify a row or fix another column, from pairs of rows and the columns they differ in.

Two rows that differ in exactly the columns ``D`` prove that every key has a column of ``D``, and that
what fixes a column ``a`` of ``D`` has another one.  So keys and left sides of dependencies are among
the smallest sets that meet all such difference sets (Papenbrock and Naumann, A hybrid approach to
functional dependency discovery, SIGMOD 2016).

Pairs of similar rows from a bounded sample rule out almost all sets on Spark's driver.  Each set they leave is
grouped over all rows once.  If it fails there, the pairs that break it join the evidence, so the
answer is exact whatever the sample holds.  Sets of columns are bit masks here.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: About as many rows are compared first.
SAMPLE_ROWS = 20_000
#: Most difference sets taken from all rows for one failed set.
MOST_FOUND = 1000


def least_sets(sets: Iterable[int]) -> list[int]:
    """Those of ``sets`` that contain no other of them."""
    out: list[int] = []
    for s in sorted(set(sets), key=lambda s: (s.bit_count(), s)):
        if not any(t & s == t for t in out):
            out.append(s)
    return out


def hitting_sets(differences: Iterable[int], most: int) -> list[int]:
    """The smallest sets, of at most ``most`` columns, that share a column with each difference set."""
    found = [0]
    for d in least_sets(differences):
        bits = [1 << i for i in range(d.bit_length()) if d >> i & 1]
        hit = [s for s in found if s & d]
        longer = [s | b for s in found if not s & d and s.bit_count() < most for b in bits]
        found = least_sets(hit + longer)
    return found


class Evidence:
    """A table's distinct rows and the difference sets found in them so far."""

    def __init__(self, df: DataFrame, sample_rows: int = SAMPLE_ROWS):
        self.columns = list(df.columns)
        self.rows = df.toDF(*(f"c{i}" for i in range(len(self.columns)))).distinct().persist()
        self.names = self.rows.columns
        share = min(1.0, sample_rows / max(self.rows.count(), 1))
        some = self.rows.where(F.pmod(F.xxhash64(*self.names), F.lit(1 << 30)) < share * (1 << 30)).toPandas()
        self.differences = self._compare(some)

    def _compare(self, rows: pd.DataFrame) -> set[int]:
        """Difference sets of rows that are neighbours when sorted by some column, then the others."""
        codes = np.stack([pd.factorize(rows[c], use_na_sentinel=False)[0] for c in self.names], axis=1)
        weights = 1 << np.arange(len(self.names), dtype=object)
        out: set[int] = set()
        for first in range(len(self.names)):
            for step in (1, -1):
                order = np.lexsort(np.roll(codes, -first, axis=1)[:, ::-step].T)
                differ = codes[order[1:]] != codes[order[:-1]]
                out |= {int(weights[d].sum()) for d in np.unique(differ, axis=0)}
        return out - {0}

    def compare_groups(self, x: int, firsts: int) -> int:
        """Columns in which some rows that agree on ``x`` differ, at least as far as ``firsts`` are concerned.

        For each column of ``firsts``, the least and the greatest row of a group by that column and
        then by the others are compared; they differ in it if any two rows of the group do.  The
        difference sets of these pairs are kept.
        """
        of = lambda mask: [c for i, c in enumerate(self.names) if mask >> i & 1]
        rest, ends, pairs = of(~x), [], []
        for t in of(firsts):
            row = F.struct(t, *[c for c in rest if c != t])
            ends += [F.min(row).alias(f"low_{t}"), F.max(row).alias(f"high_{t}")]
            pairs.append(sum((F.when(F.col(f"low_{t}.{c}").eqNullSafe(F.col(f"high_{t}.{c}")), 0).otherwise(1 << self.names.index(c))
                              for c in rest), F.lit(0)).cast("long"))
        found = self.rows.groupBy(*of(x)).agg(*ends).select(F.explode(F.array(*pairs)).alias("d")).where("d > 0")
        union, sets = found.agg(F.bit_or("d"), F.slice(F.collect_set("d"), 1, MOST_FOUND)).first()
        self.differences |= set(sets)
        return union or 0

    def names_of(self, x: int) -> list[str]:
        return sorted(c for i, c in enumerate(self.columns) if x >> i & 1)

    def close(self) -> None:
        self.rows.unpersist()


def find_keys(evidence: Evidence) -> list[int]:
    """All smallest non-empty column sets in which no two distinct rows agree."""
    n = len(evidence.columns)
    every, good = (1 << n) - 1, {(1 << n) - 1}
    while todo := [x for x in hitting_sets(evidence.differences, n) if x not in good]:
        left = every & ~todo[0]
        if not evidence.compare_groups(todo[0], left & -left):
            good.add(todo[0])
    found = hitting_sets(evidence.differences, n)
    return found if found != [0] else [1 << i for i in range(n)]  # a single row at most


def find_determinants(evidence: Evidence, targets: Iterable[int], most: int) -> dict[int, list[int]]:
    """For each column in ``targets``, all smallest sets of at most ``most`` other columns that fix it (the
    empty set if the column never changes)."""
    targets, good = list(targets), set()

    def left_sides(a: int) -> list[int]:
        return hitting_sets((d & ~(1 << a) for d in evidence.differences if d >> a & 1), most)

    while True:
        found = {a: left_sides(a) for a in targets}
        todo: dict[int, int] = {}
        for a, sets in found.items():
            for x in sets:
                if (x, a) not in good:
                    todo[x] = todo.get(x, 0) | 1 << a
        if not todo:
            return found
        for x, firsts in todo.items():
            differ = evidence.compare_groups(x, firsts)
            good |= {(x, a) for a in targets if firsts >> a & 1 and not differ >> a & 1}
            if differ & firsts:
                break  # the new difference sets rule out more than this set
