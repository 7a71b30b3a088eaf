"""Reports over producers, buyers and the normalised tables: recalls, returning buyers, and rows
that the normalised tables make up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressoir.plans import loading, wine_lab
from pressoir.sources import tables


def producer_reach(spark: SparkSession, base: str) -> DataFrame:
    """Per producer, the wines it made, how many of them were sold, to how many buyers and how many
    bottles: whom to tell when the producer recalls its wines.

    Lines are summed per wine and per wine and buyer before they meet the producers, so a wine or a
    buyer with very many lines is as cheap as others.
    """
    prod = tables.wine_production(spark, base)
    made = wine_lab.harvests(prod).select("np", "nv").distinct()
    sold = wine_lab.purchase_lines(tables.wine_purchases(spark, base)).groupBy("nv", "nb").agg(F.sum("qte").alias("bottles"))
    wines = sold.groupBy("nv").agg(F.coalesce(F.sum("bottles"), F.lit(0)).alias("bottles"))
    per_producer = made.join(wines, "nv", "left").groupBy("np").agg(
        F.count(F.lit(1)).alias("wines"), F.count("bottles").alias("wines_sold"), F.sum("bottles").alias("bottles"))
    buyers = made.join(sold.select("nv", "nb"), "nv").select("np", "nb").distinct().groupBy("np").agg(F.count(F.lit(1)).alias("buyers"))
    return (prod.where(F.col("np").isNotNull()).select("np").distinct()
            .join(per_producer, "np", "left").join(buyers, "np", "left").na.fill(0)
            .select("np", "wines", "wines_sold", "buyers", "bottles"))


PRODUCER_REACH_SQL = f"""
WITH h AS (SELECT DISTINCT np, nv FROM ({wine_lab.BUILD_HARVESTS_SQL})),
     l AS ({wine_lab.BUILD_PURCHASE_LINES_SQL})
SELECT np, (SELECT count(*) FROM h WHERE h.np = p.np) AS wines, count(DISTINCT l.nv) AS wines_sold,
       count(DISTINCT nb) AS buyers, CAST(coalesce(sum(qte), 0) AS BIGINT) AS bottles
FROM (SELECT DISTINCT np FROM wine_production WHERE np IS NOT NULL) p LEFT JOIN h USING (np) LEFT JOIN l ON l.nv = h.nv
GROUP BY np
"""


def buyer_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the buyers whose first clean purchase line is in a month (their cohort), how many buy again in
    each later month."""
    checked = loading.purchase_reasons(tables.wine_purchases(spark, base)).where(F.size("reasons") == 0)
    active = checked.select("nb", F.trunc("dates", "month").alias("month")).distinct()
    first = active.groupBy("nb").agg(F.min("month").alias("cohort"))
    number = lambda d: F.year(d) * 12 + F.month(d)
    since = (number("month") - number("cohort")).alias("months_since")
    counts = active.join(first, "nb").groupBy("cohort", since).agg(F.count(F.lit(1)).alias("active_buyers"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_buyers"))
    return counts.join(sizes, "cohort").select("cohort", "months_since", "cohort_buyers", "active_buyers",
                                               (F.col("active_buyers") / F.col("cohort_buyers")).alias("retention"))


BUYER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT nb, CAST(date_trunc('month', dates) AS DATE) AS month FROM wine_purchases
           WHERE nb IS NOT NULL AND nv IS NOT NULL AND qte > 0 AND dates BETWEEN DATE '2016-01-01' AND DATE '2025-12-31'),
     c AS (SELECT nb, month, min(month) OVER (PARTITION BY nb) AS cohort FROM a)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INT) AS months_since, cohort_buyers,
       count(*) AS active_buyers, count(*) / cohort_buyers AS retention
FROM c JOIN (SELECT cohort, count(DISTINCT nb) AS cohort_buyers FROM c GROUP BY cohort) USING (cohort)
GROUP BY cohort, months_since, cohort_buyers
"""


def invented_by_joins(name: str, raw: DataFrame, lines: DataFrame, sides: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """How many rows ``lines`` gives when each of ``sides`` (key column, table of distinct rows) is joined back.

    Every combination of a line with a row from each side is a different row, so they are counted as
    products and never made.  All rows of ``raw`` with both keys come back; the rest is invented.
    """
    keys = [k for k, _ in sides]
    linked = F.lit(True)
    for k in keys:
        linked = linked & F.col(k).isNotNull()
    rows = raw.distinct().agg(F.count_if(~linked).alias("unlinked_rows"), F.count_if(linked).alias("linked_rows"))
    ways = F.lit(1).cast("long")
    for i, (key, side) in enumerate(sides):
        lines = lines.join(side.groupBy(key).agg(F.count(F.lit(1)).alias(f"_n{i}")), key)
        ways = ways * F.col(f"_n{i}")
    joined = lines.agg(F.coalesce(F.sum(ways), F.lit(0)).alias("rejoined_rows"))
    return rows.join(joined, F.lit(True)).select(  # one row each
        F.lit(name).alias("table_name"), "unlinked_rows", "linked_rows", "rejoined_rows",
        (F.col("rejoined_rows") - F.col("linked_rows")).alias("invented_rows"))


def normalization_check(spark: SparkSession, base: str) -> DataFrame:
    """Per wide table, how many rows its normalised tables give when joined back, and how many of
    those the wide table never held."""
    prod, purch = tables.wine_production(spark, base), tables.wine_purchases(spark, base)
    production = invented_by_joins("wine_production", prod, wine_lab.harvests(prod),
                                   [("np", wine_lab.producers(prod)), ("nv", wine_lab.wines(prod))])
    return production.unionByName(invented_by_joins("wine_purchases", purch, wine_lab.purchase_lines(purch), [
        ("nb", wine_lab.buyers(purch)), ("nv", wine_lab.sold_wines(purch))]))


def _rejoined_sql(table: str, columns: str, key: str, joined: str) -> str:
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM r WHERE {key} IS NULL OR nv IS NULL) AS unlinked_rows,
       (SELECT count(*) FROM r WHERE {key} IS NOT NULL AND nv IS NOT NULL) AS linked_rows,
       (SELECT count(*) FROM j) AS rejoined_rows, (SELECT count(*) FROM (FROM j EXCEPT FROM r)) AS invented_rows
FROM (SELECT 1) WHERE true""".replace("FROM r", f"FROM (SELECT DISTINCT {columns} FROM {table}) r").replace(
        "FROM j", f"FROM (SELECT DISTINCT {columns} FROM {joined}) j")


NORMALIZATION_CHECK_SQL = _rejoined_sql(
    "wine_production", "nv, cru, degre, mill, qte, np, nom, prenom, region", "np",
    f"({wine_lab.BUILD_HARVESTS_SQL}) JOIN ({wine_lab.BUILD_PRODUCERS_SQL}) USING (np) JOIN ({wine_lab.BUILD_WINES_SQL}) USING (nv)",
) + "\nUNION ALL" + _rejoined_sql(
    "wine_purchases", "nv, cru, degre, mill, dates, lieu, qte, nb, nom, prenom, type, region", "nb",
    f"({wine_lab.BUILD_PURCHASE_LINES_SQL}) JOIN ({wine_lab.BUILD_BUYERS_SQL}) USING (nb) JOIN ({wine_lab.BUILD_SOLD_WINES_SQL}) USING (nv)")
