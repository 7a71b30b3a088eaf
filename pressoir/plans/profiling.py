"""Data quality of the wide wine tables: declared dependencies, conflicts, keys found in rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressoir.functions.text import strip
from pressoir.operators import profiling
from pressoir.sources import tables

# The lab's declared dependencies, as (lhs columns, rhs column), per wide table.
DECLARED_DEPENDENCIES = {
    "wine_production": [
        (["np"], "nom"), (["np"], "prenom"), (["np"], "region"),
        (["nv"], "cru"), (["nv"], "degre"), (["nv"], "mill"),
        (["np", "nv"], "qte"),
    ],
    "wine_purchases": [
        (["nv"], "cru"), (["nv"], "degre"), (["nv"], "mill"), (["nv"], "region"),
        (["nb"], "nom"), (["nb"], "prenom"), (["nb"], "type"),
        (["nb", "nv"], "dates"), (["nb", "nv"], "lieu"), (["nb", "nv"], "qte"),
    ],
}


def check_dependencies(df: DataFrame, table_name: str,
                       fds: Sequence[tuple[Sequence[str], str]]) -> DataFrame:
    """For each declared ``lhs -> rhs``: lhs groups, groups with several rhs values, holds.

    Dependencies sharing a left side are checked in one aggregation.  A group breaks
    ``lhs -> rhs`` when the smallest and largest ``struct(rhs)`` differ, which treats NULL as a
    value and, unlike a distinct count, combines partially on each map task.
    """
    by_lhs: dict[tuple, list[str]] = {}
    for lhs, rhs in fds:
        by_lhs.setdefault(tuple(lhs), []).append(rhs)
    parts = []
    for lhs, rhss in by_lhs.items():
        known = F.lit(True)
        for c in lhs:
            known = known & F.col(c).isNotNull()
        aggs = [(F.min(F.struct(F.col(r).alias("v"))) != F.max(F.struct(F.col(r).alias("v"))))
                .cast("int").alias(f"_bad_{i}") for i, r in enumerate(rhss)]
        per_group = df.where(known).groupBy(*lhs).agg(*aggs)
        totals = per_group.agg(F.count(F.lit(1)).alias("groups"),
                               *[F.coalesce(F.sum(f"_bad_{i}"), F.lit(0)).alias(f"v_{i}")
                                 for i in range(len(rhss))])
        stack = ", ".join(f"'{r}', v_{i}" for i, r in enumerate(rhss))
        parts.append(totals.selectExpr(
            f"'{table_name}' AS table_name", f"'{','.join(lhs)}' AS lhs", "groups",
            f"stack({len(rhss)}, {stack}) AS (rhs, violating_groups)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "lhs", "rhs", "groups",
                      F.col("violating_groups").cast("long").alias("violating_groups"),
                      (F.col("violating_groups") == 0).alias("holds"))


def check_wine_dependencies(spark: SparkSession, base: str) -> DataFrame:
    """The lab's declared dependencies tested against both wide tables."""
    prod = tables.wine_production(spark, base)
    purch = tables.wine_purchases(spark, base)
    return check_dependencies(prod, "wine_production", DECLARED_DEPENDENCIES["wine_production"]) \
        .unionByName(check_dependencies(purch, "wine_purchases",
                                        DECLARED_DEPENDENCIES["wine_purchases"]))


def _fd_sql(table: str, lhs: Sequence[str], rhs: str) -> str:
    keys = ", ".join(lhs)
    known = " AND ".join(f"{c} IS NOT NULL" for c in lhs)
    return f"""
SELECT '{table}' AS table_name, '{','.join(lhs)}' AS lhs, '{rhs}' AS rhs, count(*) AS groups,
       count(*) FILTER (WHERE k > 1) AS violating_groups, count(*) FILTER (WHERE k > 1) = 0 AS holds
FROM (SELECT {keys}, count(DISTINCT {rhs}) + max(CASE WHEN {rhs} IS NULL THEN 1 ELSE 0 END) AS k
      FROM {table} WHERE {known} GROUP BY {keys})"""


CHECK_WINE_DEPENDENCIES_SQL = "\nUNION ALL\n".join(
    _fd_sql(t, lhs, rhs) for t, fds in DECLARED_DEPENDENCIES.items() for lhs, rhs in fds)


def cru_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Wines whose raw harvest rows disagree on the cru, with the variants found."""
    prod = tables.wine_production(spark, base).where(F.col("nv").isNotNull())
    per_wine = prod.groupBy("nv").agg(
        F.sort_array(F.collect_set("cru")).alias("variants"),
        F.bool_or(F.col("cru").isNull()).alias("has_null"),
        F.count(F.lit(1)).alias("n_rows"))
    return per_wine.where(F.size("variants") + F.col("has_null").cast("int") > 1)


CRU_CONFLICTS_SQL = """
SELECT nv, list_sort(list_distinct(list(cru) FILTER (WHERE cru IS NOT NULL))) AS variants,
       bool_or(cru IS NULL) AS has_null, count(*) AS n_rows
FROM wine_production WHERE nv IS NOT NULL GROUP BY nv
HAVING count(DISTINCT cru) + max(CASE WHEN cru IS NULL THEN 1 ELSE 0 END) > 1
"""

def cru_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Cru names that differ only by case or surrounding white space, across both wide tables.

    One row per normalised name (lower-cased, trimmed) written in more than one way: the
    spellings found (ascending by code point) and how many distinct wines use any of them.
    """
    crus = (tables.wine_production(spark, base).select("nv", "cru")
            .unionByName(tables.wine_purchases(spark, base).select("nv", "cru"))
            .where(F.col("cru").isNotNull()))
    key = F.lower(strip(F.col("cru")))
    per_key = crus.groupBy(key.alias("cru_key")).agg(
        F.sort_array(F.collect_set("cru")).alias("spellings"),
        F.countDistinct("nv").alias("wines"))
    return per_key.where(F.size("spellings") > 1)


def buyer_type_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Buyers whose purchase rows carry more than one type value as stored (case and spacing
    variants count as different), with the values and the number of rows of each buyer."""
    rows = tables.wine_purchases(spark, base).where(F.col("nb").isNotNull())
    per_buyer = rows.groupBy("nb").agg(
        F.sort_array(F.collect_set("type")).alias("types"),
        F.bool_or(F.col("type").isNull()).alias("has_null"),
        F.count(F.lit(1)).alias("n_rows"))
    return per_buyer.where(F.size("types") + F.col("has_null").cast("int") > 1)


BUYER_TYPE_CONFLICTS_SQL = """
SELECT nb, list_sort(list_distinct(list(type) FILTER (WHERE type IS NOT NULL))) AS types,
       bool_or(type IS NULL) AS has_null, count(*) AS n_rows
FROM wine_purchases WHERE nb IS NOT NULL GROUP BY nb
HAVING count(DISTINCT type) + max(CASE WHEN type IS NULL THEN 1 ELSE 0 END) > 1
"""

# ---------------------------------------------------------------------------------------------
# Keys and dependencies discovered from the rows

DEFAULT_X = ("np", "nv")


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return tables.read_table(spark, base, name)


def attribute_closure(spark: SparkSession, base: str, table: str = "wine_production",
                      x: Sequence[str] = DEFAULT_X) -> DataFrame:
    """The columns ``x`` determines in the rows of ``table`` (its closure), flagged by input."""
    rows = profiling.attribute_closure(_table(spark, base, table), x)
    return spark.createDataFrame(rows, profiling.CLOSURE_SCHEMA)


def is_superkey(spark: SparkSession, base: str, table: str = "wine_production",
                x: Sequence[str] = DEFAULT_X) -> DataFrame:
    d_x, d_all, ok = profiling.superkey_check(_table(spark, base, table), x)
    return spark.createDataFrame([(d_x, d_all, ok)], "d_x bigint, d_all bigint, is_superkey boolean")


IS_SUPERKEY_SQL = """
WITH d AS (SELECT (SELECT count(*) FROM (SELECT DISTINCT np, nv FROM wine_production)) AS d_x,
                  (SELECT count(*) FROM (SELECT DISTINCT * FROM wine_production)) AS d_all)
SELECT d_x, d_all, d_x = d_all AS is_superkey FROM d
"""


def is_candidate_key(spark: SparkSession, base: str, table: str = "wine_production",
                     x: Sequence[str] = DEFAULT_X) -> DataFrame:
    ok, smaller, key = profiling.candidate_key_check(_table(spark, base, table), x)
    return spark.createDataFrame([(ok, smaller, key)],
                                 "is_superkey boolean, smaller_superkeys bigint, is_key boolean")


IS_CANDIDATE_KEY_SQL = """
WITH d AS (SELECT (SELECT count(*) FROM (SELECT DISTINCT np, nv FROM wine_production)) AS d_x,
                  (SELECT count(*) FROM (SELECT DISTINCT np FROM wine_production)) AS d_np,
                  (SELECT count(*) FROM (SELECT DISTINCT nv FROM wine_production)) AS d_nv,
                  (SELECT count(*) FROM (SELECT DISTINCT * FROM wine_production)) AS d_all)
SELECT d_x = d_all AS is_superkey,
       CAST((d_np = d_all)::INT + (d_nv = d_all)::INT AS BIGINT) AS smaller_superkeys,
       d_x = d_all AND NOT (d_np = d_all) AND NOT (d_nv = d_all) AS is_key
FROM d
"""


def discover_dependencies(spark: SparkSession, base: str, table: str = "wine_production",
                          max_lhs: int = 3) -> DataFrame:
    rows = profiling.discover_dependencies(_table(spark, base, table), max_lhs)
    return spark.createDataFrame(rows, "lhs array<string>, determined array<string>")


def discover_superkeys(spark: SparkSession, base: str, table: str = "wine_production",
                       max_size: int = 3) -> DataFrame:
    rows = profiling.discover_superkeys(_table(spark, base, table), max_size)
    return spark.createDataFrame(rows, "columns array<string>, size int")


def discover_keys(spark: SparkSession, base: str, table: str = "wine_production") -> DataFrame:
    rows = profiling.discover_keys(_table(spark, base, table))
    return spark.createDataFrame([(c, s, i + 1) for i, (c, s) in enumerate(rows)],
                                 "columns array<string>, size int, position int")


def normal_form_rows(df: DataFrame) -> list[tuple[str, list[str], list[str]]]:
    """``(kind, columns, determined)``: the keys found in the rows of ``df``, and each minimal
    dependency ``X -> a`` with ``X`` not a superkey and ``a`` not part of any key.

    Left sides of every size count; that of a column with one value throughout is empty.
    """
    constant = {c for c, _ in profiling.attribute_closure(df, [])}
    with profiling.evidence_of(df) as evidence:
        keys = [frozenset(k) for k, _ in profiling.keys_in(evidence)]
        prime = frozenset().union(*keys)
        constant -= prime
        found = profiling.minimal_dependencies(evidence, set(df.columns) - prime - constant, keys)
    out = [("key", sorted(k), []) for k in keys]
    if constant:
        out.append(("non_key_dependency", [], sorted(constant)))
    out += [("non_key_dependency", sorted(x), sorted(det)) for x, det in found.items()]
    return out


def normal_form_report(spark: SparkSession, base: str) -> DataFrame:
    """Per wide table, its keys and the dependencies that keep it out of third normal form (the
    reason the lab splits it)."""
    rows = [(name, *row) for name in ("wine_production", "wine_purchases")
            for row in normal_form_rows(_table(spark, base, name))]
    return spark.createDataFrame(
        rows, "table_name string, kind string, columns array<string>, determined array<string>")
