"""Declared dependencies checked month by month, as purchases arrive.

Each month leaves a summary behind: for every value of a left side, the least and greatest right-side
values of the month.  A month is then judged from the summaries of earlier ones; their purchases are
never read again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressoir.plans.profiling import DECLARED_DEPENDENCIES
from pressoir.session import run_dir
from pressoir.sources import tables, writes

DEPENDENCIES = DECLARED_DEPENDENCIES["wine_purchases"]
UNDATED = "0000-00"
SUMMARY = "lhs string, rhs string, value string, low string, high string, month string"


def summarise(rows: DataFrame) -> DataFrame:
    """Per ``month``, dependency and left-side value, the least and greatest right-side values.
    Values are written as JSON, in which NULL is a value of its own."""
    parts = []
    for lhs in dict.fromkeys(tuple(x) for x, _ in DEPENDENCIES):
        rhs = [r for x, r in DEPENDENCIES if tuple(x) == lhs]
        known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in lhs])
        ends = [f(F.to_json(F.struct(r))).alias(f"{n}_{r}") for r in rhs for n, f in (("low", F.min), ("high", F.max))]
        groups = rows.where(known).groupBy("month", *lhs).agg(*ends)
        each = F.inline(F.array(*[F.struct(F.lit(r).alias("rhs"), F.col(f"low_{r}").alias("low"), F.col(f"high_{r}").alias("high"))
                                  for r in rhs]))
        parts.append(groups.select("month", F.lit(",".join(lhs)).alias("lhs"), F.to_json(F.struct(*lhs)).alias("value"), each))
    return reduce(DataFrame.unionByName, parts)


def check_new_months(spark: SparkSession, purchases: DataFrame, folder: str, stop_after: int | None = None) -> DataFrame:
    """Summarise the months of ``purchases`` in ``folder`` and report what every month loaded so far broke.

    ``purchases`` holds all rows of the months in it, and no others need to be given again.  Months that
    ``folder`` has with the same rows are skipped; changed ones take the place of their earlier summary.
    A year's months are written together and logged when that is done, so a job that was stopped
    (after ``stop_after`` years, in tests) goes on where it was.
    """
    month = F.coalesce(F.date_format("dates", "yyyy-MM"), F.lit(UNDATED))
    distinct = purchases.distinct().withColumn("month", month)
    # Written in the order of months, so that each year's summary reads little more than its own rows.
    path = f"{run_dir(spark, 'purchase-months')}/rows"
    distinct.sortWithinPartitions("month").write.parquet(path)
    rows = spark.read.schema(distinct.schema).parquet(path)
    log, content = f"{folder}/_months", writes.checksums(rows, "month")
    done = writes.logged(spark, log)
    todo = sorted(m for m, sums in content.items() if done.get(m, "").split("@")[0] != sums)
    for year in sorted({m[:4] for m in todo})[:stop_after]:
        months, run = [m for m in todo if m[:4] == year], uuid.uuid4().hex[:12]
        summarise(rows.where(F.col("month").isin(months))).write.partitionBy("month").parquet(f"{folder}/summaries/{run}")
        for m in months:
            writes.log(spark, log, m, f"{content[m]}@{run}")
    return report_months(spark, folder)


def report_months(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and dependency, left-side values not seen before and those that broke first in it."""
    months = {m: entry.split("@")[1] for m, entry in writes.logged(spark, f"{folder}/_months").items()}
    loads = spark.createDataFrame([(m, ",".join(x), r) for m in months for x, r in DEPENDENCIES], "month string, lhs string, rhs string")
    read = [writes.read_or_empty(spark, f"{folder}/summaries/{run}", SUMMARY).where(F.col("month").isin([m for m in months if months[m] == run]))
            for run in sorted(set(months.values()))]
    summaries = reduce(DataFrame.unionByName, read) if read else spark.createDataFrame([], SUMMARY)
    so_far = Window.partitionBy("lhs", "rhs", "value").orderBy("month")  # a value has one row a month
    judged = (summaries.withColumn("broken", F.min("low").over(so_far) != F.max("high").over(so_far))
              .withColumn("before", F.lag("broken").over(so_far)))
    counts = judged.groupBy("month", "lhs", "rhs").agg(
        F.count_if(F.col("before").isNull()).alias("new_groups"),
        F.count_if(F.col("broken") & ~F.coalesce("before", F.lit(False))).alias("newly_broken"))
    day = F.when(F.col("month") != UNDATED, F.to_date(F.concat("month", F.lit("-01"))))
    return loads.join(counts, ["month", "lhs", "rhs"], "left").na.fill(0).select(day.alias("month"), "lhs", "rhs", "new_groups", "newly_broken")


def monthly_dependency_check(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """What each month of purchases broke of the declared dependencies, after loading every month."""
    return check_new_months(spark, tables.wine_purchases(spark, base), folder or run_dir(spark, "dependency-months"))


def _month_sql(lhs: list[str], rhs: str) -> str:
    keys, known = ", ".join(lhs), " AND ".join(f"{c} IS NOT NULL" for c in lhs)
    return f"""
SELECT m.month, '{",".join(lhs)}' AS lhs, '{rhs}' AS rhs, count(*) FILTER (WHERE k = 1) AS new_groups,
       count(*) FILTER (WHERE k = 2) AS newly_broken
FROM (SELECT DISTINCT date_trunc('month', dates)::DATE AS month FROM wine_purchases) m LEFT JOIN (
  SELECT month, row_number() OVER (PARTITION BY {keys} ORDER BY month NULLS FIRST) AS k
  FROM (SELECT {keys}, {rhs} AS r, CASE WHEN count(*) = count(dates) THEN min(date_trunc('month', dates)::DATE) END AS month
        FROM wine_purchases WHERE {known} GROUP BY ALL)) v ON v.month IS NOT DISTINCT FROM m.month
GROUP BY m.month"""


MONTHLY_DEPENDENCY_CHECK_SQL = "\nUNION ALL".join(_month_sql(lhs, rhs) for lhs, rhs in DEPENDENCIES)
