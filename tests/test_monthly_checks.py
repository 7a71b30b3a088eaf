"""Dependencies checked month by month, with stops, repeats and deliveries of single months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from pressoir.plans.monthly_checks import MONTHLY_DEPENDENCY_CHECK_SQL, check_new_months

from .sqlcheck import duckdb_rows, rows
from .wine_rows import write_wine_tables


def test_deliveries_stops_and_repeats(spark, tmp_path):
    base = write_wine_tables(spark, str(tmp_path / "tables"))
    purchases = spark.read.parquet(f"{base}/wine_purchases.parquet")
    expected = duckdb_rows(base, MONTHLY_DEPENDENCY_CHECK_SQL)
    stopped = str(tmp_path / "stopped")
    assert len(rows(check_new_months(spark, purchases, stopped, stop_after=1).collect())) < len(expected)
    assert rows(check_new_months(spark, purchases, stopped).collect()) == expected
    assert rows(check_new_months(spark, purchases, stopped).collect()) == expected

    years = sorted(r[0] or 0 for r in purchases.select(F.year("dates")).distinct().collect())
    delivered = str(tmp_path / "delivered")
    for part in (purchases.where(F.coalesce(F.year("dates"), F.lit(0)) < years[-1]), purchases.where(F.year("dates") == years[-1])):
        report = check_new_months(spark, part, delivered)
    assert rows(report.collect()) == expected


def test_purchases_are_read_once_for_all_years(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        read.add(1)
        return value

    rows = [(n, "c", 12.0, 1980, date(2001 + n % 6, 3, 1), "l", 1, n, "n", "p", "t", "r") for n in range(30)]
    purchases = spark.createDataFrame(rows, "nv long, cru string, degre double, mill int, dates date, lieu string, qte long, "
                                            "nb long, nom string, prenom string, type string, region string").coalesce(1)
    report = check_new_months(spark, purchases.withColumn("cru", counted("cru")), str(tmp_path / "kept"))
    assert report.where("lhs = 'nv' AND rhs = 'cru'").agg(F.sum("new_groups")).first()[0] == 30
    assert read.value == 30
