"""The wine database lab as Spark jobs.

Two wide, unnormalised tables (``wine_production``: one row per harvest; ``wine_purchases``: one
row per purchase line) are split into six tables and then questioned.  Every job takes the
folder ``base`` holding the parquet tables and returns a lazy DataFrame; nothing is collected
except single scalar defaults.

The ``*_SQL`` constants state the same questions in plain SQL over the two wide tables; the
tests run them (in DuckDB) against the DataFrame jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressoir.operators import normalize, relational
from pressoir.operators import sequences as seqops
from pressoir.operators.ordering import top_k
from pressoir.sources import tables

# ---------------------------------------------------------------------------------------------
# The six normalised tables


def producers(prod: DataFrame) -> DataFrame:
    return normalize.extract_entity(prod, "np", ["nom", "prenom", "region"])


def wines(prod: DataFrame) -> DataFrame:
    return normalize.extract_entity(prod, "nv", ["cru", "degre", "mill"])


def harvests(prod: DataFrame) -> DataFrame:
    return normalize.extract_link(prod, ["np", "nv"], ["qte"])


def sold_wines(purch: DataFrame) -> DataFrame:
    return normalize.extract_entity(purch, "nv", ["cru", "degre", "mill", "region"])


def buyers(purch: DataFrame) -> DataFrame:
    return normalize.extract_entity(purch, "nb", ["nom", "prenom", "type"])


def purchase_lines(purch: DataFrame) -> DataFrame:
    return normalize.extract_link(purch, ["nb", "nv"], ["dates", "lieu", "qte"])


def build_producers(spark: SparkSession, base: str) -> DataFrame:
    return producers(tables.wine_production(spark, base))


def build_wines(spark: SparkSession, base: str) -> DataFrame:
    return wines(tables.wine_production(spark, base))


def build_harvests(spark: SparkSession, base: str) -> DataFrame:
    return harvests(tables.wine_production(spark, base))


def build_sold_wines(spark: SparkSession, base: str) -> DataFrame:
    return sold_wines(tables.wine_purchases(spark, base))


def build_buyers(spark: SparkSession, base: str) -> DataFrame:
    return buyers(tables.wine_purchases(spark, base))


def build_purchase_lines(spark: SparkSession, base: str) -> DataFrame:
    return purchase_lines(tables.wine_purchases(spark, base))


BUILD_PRODUCERS_SQL = "SELECT DISTINCT np, nom, prenom, region FROM wine_production WHERE np IS NOT NULL"
BUILD_WINES_SQL = "SELECT DISTINCT nv, cru, degre, mill FROM wine_production WHERE nv IS NOT NULL"
BUILD_HARVESTS_SQL = ("SELECT DISTINCT np, nv, qte FROM wine_production "
                      "WHERE np IS NOT NULL AND nv IS NOT NULL")
BUILD_SOLD_WINES_SQL = ("SELECT DISTINCT nv, cru, degre, mill, region FROM wine_purchases "
                        "WHERE nv IS NOT NULL")
BUILD_BUYERS_SQL = "SELECT DISTINCT nb, nom, prenom, type FROM wine_purchases WHERE nb IS NOT NULL"
BUILD_PURCHASE_LINES_SQL = ("SELECT DISTINCT nb, nv, dates, lieu, qte FROM wine_purchases "
                            "WHERE nb IS NOT NULL AND nv IS NOT NULL")

# ---------------------------------------------------------------------------------------------
# Lab questions 2.1 to 2.12


def buyer_types(spark: SparkSession, base: str) -> DataFrame:
    """2.1: the distinct buyer types, NULL included."""
    return relational.distinct_values(build_buyers(spark, base), ["type"])


def buyer_types_non_null(spark: SparkSession, base: str) -> DataFrame:
    """The distinct non-NULL buyer types."""
    return relational.distinct_values(build_buyers(spark, base), ["type"], drop_null=True)


BUYER_TYPES_SQL = f"SELECT DISTINCT type FROM ({BUILD_BUYERS_SQL})"
BUYER_TYPES_NON_NULL_SQL = f"SELECT DISTINCT type FROM ({BUILD_BUYERS_SQL}) WHERE type IS NOT NULL"


def _cru_of_wine(wine_table: DataFrame, nv: int) -> str | None:
    row = wine_table.where(F.col("nv") == nv).agg(F.min("cru").alias("cru")).first()
    return None if row is None else row["cru"]


def _either_join(spark: SparkSession, base: str, a: str | None, b: str | None) -> DataFrame:
    prod = tables.wine_production(spark, base)
    w = wines(prod)
    if a is None:
        a = _cru_of_wine(w, 1)
    if b is None:
        b = _cru_of_wine(w, 2)
    joined = relational.join_through_link(w, harvests(prod), producers(prod), "nv", "np")
    return joined.where(F.col("cru").isin([x for x in (a, b) if x is not None]))


def regions_producing_either(spark: SparkSession, base: str, a: str | None = None,
                             b: str | None = None) -> DataFrame:
    """2.2: cru and producer region of every harvest of cru ``a`` or ``b`` (duplicates kept).

    The crus default to those of wines 1 and 2.
    """
    return _either_join(spark, base, a, b).select("cru", "region")


def regions_producing_both(spark: SparkSession, base: str, a: str | None = None,
                           b: str | None = None) -> DataFrame:
    """2.3: regions in which both crus are produced (two distinct crus, not two rows)."""
    joined = _either_join(spark, base, a, b)
    # After the filter only the two crus remain, so "both" means min and max differ; this is a
    # partial aggregation rather than a count of distinct values.
    return (joined.groupBy("region").agg(F.min("cru").alias("lo"), F.max("cru").alias("hi"))
            .where(F.col("lo") < F.col("hi")).select("region"))


_EITHER_FROM = f"""
FROM ({BUILD_WINES_SQL}) w
JOIN ({BUILD_HARVESTS_SQL}) h ON w.nv = h.nv
JOIN ({BUILD_PRODUCERS_SQL}) p ON h.np = p.np
WHERE w.cru IN ((SELECT min(cru) FROM ({BUILD_WINES_SQL}) WHERE nv = 1),
                (SELECT min(cru) FROM ({BUILD_WINES_SQL}) WHERE nv = 2))
"""
REGIONS_PRODUCING_EITHER_SQL = f"SELECT w.cru, p.region {_EITHER_FROM}"
REGIONS_PRODUCING_BOTH_SQL = (f"SELECT p.region {_EITHER_FROM} GROUP BY p.region "
                              "HAVING count(DISTINCT w.cru) = 2")


def bottles_by_cru_vintage(spark: SparkSession, base: str) -> DataFrame:
    """2.4: bottles bought per cru and vintage.

    Purchase lines with a quantity join the distinct ``(nv, cru, mill)`` of sold wines, so a
    wine sold in several regions is not counted once per region.
    """
    purch = tables.wine_purchases(spark, base)
    lines = purchase_lines(purch).where(F.col("qte").isNotNull()).select("nv", "qte")
    items = sold_wines(purch).select("nv", "cru", "mill").distinct()
    return (lines.join(items, "nv").groupBy("cru", "mill")
            .agg(F.sum("qte").alias("bottles")))


BOTTLES_BY_CRU_VINTAGE_SQL = f"""
SELECT s.cru, s.mill, CAST(sum(l.qte) AS BIGINT) AS bottles
FROM ({BUILD_PURCHASE_LINES_SQL}) l
JOIN (SELECT DISTINCT nv, cru, mill FROM ({BUILD_SOLD_WINES_SQL})) s ON l.nv = s.nv
WHERE l.qte IS NOT NULL
GROUP BY s.cru, s.mill
"""


def wines_with_many_producers(spark: SparkSession, base: str, threshold: int = 3) -> DataFrame:
    """2.5: wines with more than ``threshold`` distinct producers."""
    return relational.groups_with_count_over(build_harvests(spark, base), "nv", "np", threshold,
                                             name="n_producers")


WINES_WITH_MANY_PRODUCERS_SQL = f"""
SELECT nv, count(DISTINCT np) AS n_producers FROM ({BUILD_HARVESTS_SQL})
GROUP BY nv HAVING count(DISTINCT np) > 3
"""


def idle_producers(spark: SparkSession, base: str) -> DataFrame:
    """2.6: producers with no harvest."""
    prod = tables.wine_production(spark, base)
    return relational.entities_without_links(producers(prod), prod.where(F.col("nv").isNotNull()), "np",
                                             ["np", "nom", "prenom"])


IDLE_PRODUCERS_SQL = f"""
SELECT DISTINCT p.np, p.nom, p.prenom FROM ({BUILD_PRODUCERS_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM ({BUILD_HARVESTS_SQL}) h WHERE h.np = p.np)
"""


def _vintage_items(purch: DataFrame, v: int) -> DataFrame:
    return sold_wines(purch).where(F.col("mill") == v).select("nv").distinct()


def buyers_of_vintage(spark: SparkSession, base: str, v: int = 1980) -> DataFrame:
    """2.7: buyers with at least one purchase of a wine of vintage ``v``."""
    purch = tables.wine_purchases(spark, base)
    return relational.linked_to_any(buyers(purch), purchase_lines(purch), _vintage_items(purch, v),
                                    "nb", "nv", ["nb", "nom", "prenom"])


def non_buyers_of_vintage(spark: SparkSession, base: str, v: int = 1980) -> DataFrame:
    """2.8: buyers with no purchase of vintage ``v``, buyers with no purchase included."""
    purch = tables.wine_purchases(spark, base)
    return relational.linked_to_none(buyers(purch), purchase_lines(purch), _vintage_items(purch, v),
                                     "nb", "nv", ["nb", "nom", "prenom"])


_VINTAGE_BUYER_IDS = f"""
SELECT l.nb FROM ({BUILD_PURCHASE_LINES_SQL}) l
WHERE l.nv IN (SELECT nv FROM ({BUILD_SOLD_WINES_SQL}) WHERE mill = 1980)
"""
BUYERS_OF_VINTAGE_SQL = (f"SELECT DISTINCT nb, nom, prenom FROM ({BUILD_BUYERS_SQL}) "
                         f"WHERE nb IN ({_VINTAGE_BUYER_IDS})")
NON_BUYERS_OF_VINTAGE_SQL = (f"SELECT DISTINCT nb, nom, prenom FROM ({BUILD_BUYERS_SQL}) "
                             f"WHERE nb NOT IN ({_VINTAGE_BUYER_IDS})")


def buyers_only_of_vintage(spark: SparkSession, base: str, v: int = 1980) -> DataFrame:
    """2.9: buyers none of whose purchased wines has a known vintage other than ``v``."""
    purch = tables.wine_purchases(spark, base)
    items = sold_wines(purch).select("nv", "mill")
    excluded = F.col("mill").isNotNull() & (F.col("mill") != v)
    return relational.linked_only_to(buyers(purch), purch.select("nb", "nv"), items, "nb", "nv", excluded, ["nb", "nom", "prenom"])


_J = f"""
FROM ({BUILD_PURCHASE_LINES_SQL}) l
JOIN ({BUILD_SOLD_WINES_SQL}) s ON l.nv = s.nv
JOIN ({BUILD_BUYERS_SQL}) b ON l.nb = b.nb
"""
BUYERS_ONLY_OF_VINTAGE_SQL = f"""
SELECT DISTINCT b.nb, b.nom, b.prenom {_J}
EXCEPT
SELECT DISTINCT b.nb, b.nom, b.prenom {_J} WHERE s.mill IS NOT NULL AND s.mill <> 1980
"""


def wines_of_vintage(spark: SparkSession, base: str, v: int = 1980) -> DataFrame:
    """2.10: the distinct sold wines of vintage ``v``."""
    sw = build_sold_wines(spark, base)
    return relational.distinct_values(sw.where(F.col("mill") == v), ["nv", "cru", "mill", "degre"])


WINES_OF_VINTAGE_SQL = (f"SELECT DISTINCT nv, cru, mill, degre FROM ({BUILD_SOLD_WINES_SQL}) "
                        "WHERE mill = 1980")


def vintage_wines_of_buyer(spark: SparkSession, base: str, b: int = 42, v: int = 1980) -> DataFrame:
    """2.11: the distinct wines of vintage ``v`` bought by buyer ``b``."""
    purch = tables.wine_purchases(spark, base)
    lines = purchase_lines(purch).where(F.col("nb") == b).select("nb", "nv")
    lines = lines.join(buyers(purch).where(F.col("nb") == b).select("nb"), "nb", "left_semi")
    items = sold_wines(purch).where(F.col("mill") == v)
    return lines.join(items, "nv").select("nv", "cru", "mill", "degre").distinct()


VINTAGE_WINES_OF_BUYER_SQL = f"""
SELECT DISTINCT s.nv, s.cru, s.mill, s.degre {_J} WHERE l.nb = 42 AND s.mill = 1980
"""


def buyers_of_whole_vintage(spark: SparkSession, base: str, v: int = 1976) -> DataFrame:
    """2.12: buyers who bought every wine of vintage ``v`` (relational division)."""
    purch = tables.wine_purchases(spark, base)
    return relational.linked_to_all(buyers(purch), purchase_lines(purch), _vintage_items(purch, v),
                                    "nb", "nv", ["nb", "nom", "prenom"])


BUYERS_OF_WHOLE_VINTAGE_SQL = f"""
WITH w AS (SELECT DISTINCT nv FROM ({BUILD_SOLD_WINES_SQL}) WHERE mill = 1976)
SELECT DISTINCT nb, nom, prenom FROM ({BUILD_BUYERS_SQL})
WHERE nb IN (
  SELECT l.nb FROM ({BUILD_PURCHASE_LINES_SQL}) l WHERE l.nv IN (SELECT nv FROM w)
  GROUP BY l.nb HAVING count(DISTINCT l.nv) = (SELECT count(*) FROM w))
  AND (SELECT count(*) FROM w) > 0
"""

# ---------------------------------------------------------------------------------------------
# Filters, sorts and counts


def rows_for_wine(spark: SparkSession, base: str, w: int = 1) -> DataFrame:
    """All raw harvest rows of wine ``w``, repeats kept."""
    return tables.wine_production(spark, base).where(F.col("nv") == w)


ROWS_FOR_WINE_SQL = "SELECT * FROM wine_production WHERE nv = 1"


def light_wines(spark: SparkSession, base: str, x: float = 11.0) -> DataFrame:
    """Wines whose alcohol content is at most ``x``."""
    return relational.filter_project(build_wines(spark, base), F.col("degre") <= x,
                                      ["nv", "cru", "degre"])


LIGHT_WINES_SQL = f"SELECT nv, cru, degre FROM ({BUILD_WINES_SQL}) WHERE degre <= 11.0"


def first_producers(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The first ``n`` raw harvest rows in a stated total order, numbered from 1."""
    prod = tables.wine_production(spark, base)
    order = ["nv", "np", "cru", "mill", "degre", "qte", "nom", "prenom", "region"]
    head = top_k(prod, n, order, name="position")
    return head.select(F.col("position").cast("int").alias("position"),
                       *tables.WINE_PRODUCTION_COLUMNS)


FIRST_PRODUCERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY nv NULLS FIRST, np NULLS FIRST, cru NULLS FIRST,
         mill NULLS FIRST, degre NULLS FIRST, qte NULLS FIRST, nom NULLS FIRST,
         prenom NULLS FIRST, region NULLS FIRST) AS INTEGER) AS position,
       nv, cru, degre, mill, qte, np, nom, prenom, region
FROM wine_production
ORDER BY position LIMIT 10
"""


def crus_with_prefix_first(spark: SparkSession, base: str, p: str = "Clos") -> DataFrame:
    """Distinct crus, those starting with ``p`` first, each part in name order, numbered."""
    crus = relational.distinct_values(build_wines(spark, base), ["cru"], drop_null=True)
    ranked = seqops.priority_sort(crus, F.col("cru").startswith(p), [F.col("cru").asc()],
                                  flag="has_prefix", position="position")
    return ranked.select("cru", "has_prefix", "position")


CRUS_WITH_PREFIX_FIRST_SQL = f"""
SELECT cru, starts_with(cru, 'Clos') AS has_prefix,
       row_number() OVER (ORDER BY starts_with(cru, 'Clos') DESC, cru) AS position
FROM (SELECT DISTINCT cru FROM ({BUILD_WINES_SQL}) WHERE cru IS NOT NULL)
"""


def purchase_counts_capped(spark: SparkSession, base: str, cap: int = 9) -> DataFrame:
    """Purchase lines per buyer, labelled ``many`` above ``cap``."""
    return relational.capped_counts(build_purchase_lines(spark, base), ["nb"], cap,
                                    count_name="n_lines", label_name="label")


PURCHASE_COUNTS_CAPPED_SQL = f"""
SELECT nb, count(*) AS n_lines,
       CASE WHEN count(*) > 9 THEN 'many' ELSE CAST(count(*) AS VARCHAR) END AS label
FROM ({BUILD_PURCHASE_LINES_SQL}) GROUP BY nb
"""


def top_buyers_by_bottles(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` buyers with the most bottles over purchase lines."""
    totals = (build_purchase_lines(spark, base).where(F.col("qte").isNotNull())
              .groupBy("nb").agg(F.sum("qte").alias("bottles")))
    ranked = top_k(totals, k, [F.col("bottles").desc(), F.col("nb").asc()], name="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "nb", "bottles")


TOP_BUYERS_BY_BOTTLES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bottles DESC, nb) AS INTEGER) AS rank, nb, bottles
FROM (SELECT nb, CAST(sum(qte) AS BIGINT) AS bottles FROM ({BUILD_PURCHASE_LINES_SQL})
      WHERE qte IS NOT NULL GROUP BY nb)
ORDER BY rank LIMIT 10
"""


def sales_by_region_year(spark: SparkSession, base: str) -> DataFrame:
    """Yearly bottles, lines and buyers per region of sale, exact repeats removed first."""
    purch = tables.wine_purchases(spark, base)
    rows = purch.where(F.col("nv").isNotNull() & F.col("nb").isNotNull()
                       & F.col("dates").isNotNull() & F.col("qte").isNotNull()).distinct()
    return (rows.groupBy("region", F.year("dates").alias("year"))
            .agg(F.sum("qte").alias("bottles"), F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("nb").alias("buyers")))


SALES_BY_REGION_YEAR_SQL = """
SELECT region, CAST(year(dates) AS INTEGER) AS year, CAST(sum(qte) AS BIGINT) AS bottles,
       count(*) AS lines, count(DISTINCT nb) AS buyers
FROM (SELECT DISTINCT * FROM wine_purchases
      WHERE nv IS NOT NULL AND nb IS NOT NULL AND dates IS NOT NULL AND qte IS NOT NULL)
GROUP BY region, year(dates)
"""


def harvest_yield_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Bottles harvested per producer region and vintage.

    Each distinct harvest row ``(np, nv, qte)`` with a quantity counts once for every distinct
    region recorded for its producer and every distinct vintage recorded for its wine, so a
    producer whose region changed appears under both regions (the conflict stays visible).
    """
    prod = tables.wine_production(spark, base)
    h = harvests(prod).where(F.col("qte").isNotNull())
    regions = producers(prod).select("np", "region").distinct()
    vintages = wines(prod).select("nv", "mill").distinct()
    return (h.join(regions, "np").join(vintages, "nv").groupBy("region", "mill")
            .agg(F.sum("qte").alias("bottles"), F.countDistinct("np").alias("producers"),
                 F.countDistinct("nv").alias("wines")))


HARVEST_YIELD_BY_REGION_SQL = f"""
SELECT r.region, v.mill, CAST(sum(h.qte) AS BIGINT) AS bottles, count(DISTINCT h.np) AS producers,
       count(DISTINCT h.nv) AS wines
FROM ({BUILD_HARVESTS_SQL}) h
JOIN (SELECT DISTINCT np, region FROM ({BUILD_PRODUCERS_SQL})) r ON r.np = h.np
JOIN (SELECT DISTINCT nv, mill FROM ({BUILD_WINES_SQL})) v ON v.nv = h.nv
WHERE h.qte IS NOT NULL
GROUP BY r.region, v.mill
"""
