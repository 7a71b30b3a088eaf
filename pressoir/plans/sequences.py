"""Ordered histories: per-buyer purchase sequences and per-user event feeds.

A buyer's history is its dated purchase lines in a total order.  Positions and "previous row"
values come from ``positions_within``, which sorts by range rather than by key, so a buyer
holding a large share of all lines is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressoir.operators import sequences as seqops
from pressoir.plans import wine_lab
from pressoir.sources import tables

HISTORY_ORDER = ["dates", "nv", "lieu", "qte"]


def dated_lines(spark: SparkSession, base: str) -> DataFrame:
    return wine_lab.build_purchase_lines(spark, base).where(F.col("dates").isNotNull())


def collapse_repeat_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Each buyer's history with runs of consecutive lines of the same wine kept once."""
    kept = seqops.collapse_repeats(dated_lines(spark, base), ["nb"], HISTORY_ORDER, "nv")
    return kept.select("nb", "pos", "dates", "nv")


_HISTORY_SQL = """
SELECT nb, nv, dates, row_number() OVER (PARTITION BY nb ORDER BY dates NULLS FIRST,
       nv NULLS FIRST, lieu NULLS FIRST, qte NULLS FIRST) AS pos
FROM (SELECT DISTINCT nb, nv, dates, lieu, qte FROM wine_purchases
      WHERE nb IS NOT NULL AND nv IS NOT NULL AND dates IS NOT NULL)
"""
COLLAPSE_REPEAT_PURCHASES_SQL = f"""
SELECT nb, pos, dates, nv FROM (
  SELECT *, lag(nv) OVER (PARTITION BY nb ORDER BY pos) AS prev_nv FROM ({_HISTORY_SQL}))
WHERE prev_nv IS NULL OR prev_nv <> nv
"""


def vintage_in_first_purchases(spark: SparkSession, base: str, v: int = 1980,
                               n: int = 4) -> DataFrame:
    """Per buyer, whether one of its first ``n`` dated lines is a wine of vintage ``v``."""
    purch = tables.wine_purchases(spark, base)
    vintage = (wine_lab.sold_wines(purch).where(F.col("mill") == v).select("nv").distinct()
               .withColumn("_vintage", F.lit(True)))
    lines = dated_lines(spark, base).join(vintage, "nv", "left")
    return seqops.occurs_in_first_n(lines, ["nb"], HISTORY_ORDER, F.col("_vintage"), n, "hit")


VINTAGE_IN_FIRST_PURCHASES_SQL = f"""
SELECT h.nb, coalesce(bool_or(h.nv IN (SELECT nv FROM wine_purchases
                                        WHERE nv IS NOT NULL AND mill = 1980)), false) AS hit
FROM ({_HISTORY_SQL}) h WHERE h.pos <= 4 GROUP BY h.nb
"""


def buyers_by_last_purchase(spark: SparkSession, base: str) -> DataFrame:
    """Buyers ranked by the wine number of the last line of their history, ties by buyer."""
    ranked = seqops.order_by_last_value(dated_lines(spark, base), ["nb"], HISTORY_ORDER, "nv",
                                        name="last_nv")
    return ranked.select("nb", "last_nv", "position")


BUYERS_BY_LAST_PURCHASE_SQL = f"""
SELECT nb, last_nv, row_number() OVER (ORDER BY last_nv, nb) AS position
FROM (SELECT nb, max_by(nv, pos) AS last_nv FROM ({_HISTORY_SQL}) GROUP BY nb)
"""


def merge_event_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Each user's click and view feeds merged into one time-ordered feed, repeats kept."""
    events = (tables.read_table(spark, base, "events")
              .select("event_id", "ts", "user_id", "event_type", "value", "props")
              .where(F.col("user_id").isNotNull()))
    clicks = events.where(F.col("event_type") == "click")
    views = events.where(F.col("event_type") == "view")
    order = [F.col("ts").asc_nulls_last(), F.col("event_type").asc_nulls_first(),
             F.col("event_id").asc_nulls_first(), F.col("value").asc_nulls_first(),
             F.col("props").asc_nulls_first()]
    seq = seqops.merge_ordered(clicks, views, ["user_id"], order, pos="pos")
    return seq.select("user_id", "pos", "event_id", "event_type", "ts")


MERGE_EVENT_FEEDS_SQL = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, event_type,
       event_id NULLS FIRST, value NULLS FIRST, props NULLS FIRST) AS pos,
       event_id, event_type, ts
FROM events WHERE user_id IS NOT NULL AND event_type IN ('click', 'view')
"""
