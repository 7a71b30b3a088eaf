"""Restartable table loading: normalised tables, checked purchases, buyer upserts, appends."""

from __future__ import annotations

from pyspark.sql import functions as F

from pressoir.plans import loading, wine_lab
from pressoir.sources import tables

from .wine_rows import write_wine_tables


def _base(spark, tmp_path):
    return write_wine_tables(spark, str(tmp_path / "t"))


def test_normalised_tables_equal_their_builds_and_rerun(spark, tmp_path):
    base = _base(spark, tmp_path)
    db = "test_wine_db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tmp_path / 'db'}'")
    first = {r["table_name"]: r["row_count"] for r in loading.write_normalised(spark, base, db).collect()}
    again = {r["table_name"]: r["row_count"] for r in loading.write_normalised(spark, base, db).collect()}
    assert first == again and len(first) == 6
    built = wine_lab.build_purchase_lines(spark, base)
    stored = spark.table(f"{db}.purchase_lines")
    assert stored.exceptAll(built).count() == 0 and built.exceptAll(stored).count() == 0


def test_checked_purchases_split(spark, tmp_path):
    base = _base(spark, tmp_path)
    out = str(tmp_path / "checked")
    quarantined = loading.validate_purchases(spark, base, output=out)
    clean = spark.read.parquet(f"{out}/clean")
    total = tables.wine_purchases(spark, base).count()
    assert clean.count() + quarantined.count() == total
    reasons = {tuple(r["reasons"]) for r in quarantined.collect()}
    assert ("missing_buyer",) in reasons and ("date_out_of_range",) in reasons and ("bad_quantity",) in reasons
    assert ("missing_wine",) in reasons and ("missing_date",) in reasons


def test_buyer_upserts_survive_a_stop(spark, tmp_path):
    base = _base(spark, tmp_path)
    purchases = tables.wine_purchases(spark, base)
    one_run = sorted(map(tuple, loading.upsert_buyers_table(spark, purchases, str(tmp_path / "a")).collect()))
    loading.upsert_buyers_table(spark, purchases, str(tmp_path / "b"), stop_after=2)
    resumed = sorted(map(tuple, loading.upsert_buyers_table(spark, purchases, str(tmp_path / "b")).collect()))
    rerun = sorted(map(tuple, loading.upsert_buyers_table(spark, purchases, str(tmp_path / "b")).collect()))
    assert one_run == resumed == rerun
    b5 = [r for r in one_run if r[0] == 5][0]
    assert b5[2] is None and b5[3] is None


def test_monthly_append_resumes_and_rewrites_a_partial_month(spark, tmp_path):
    base = _base(spark, tmp_path)
    purchases = tables.wine_purchases(spark, base)
    target = str(tmp_path / "months")
    loading.append_purchase_months(spark, purchases, target, stop_after=3)
    # A month written but not logged (a stop between the write and the log) is written again.
    partial = purchases.where(F.col("dates") >= "2017-01-01").limit(1).select(*loading.PURCHASE_TABLE.fieldNames())
    partial.withColumn("purchase_month", F.trunc("dates", "month")).write.mode("append") \
        .partitionBy("purchase_month").parquet(f"{target}/data")
    final = loading.append_purchase_months(spark, purchases, target)
    expected = purchases.where(F.col("nb").isNotNull() & F.col("nv").isNotNull() & F.col("dates").isNotNull()) \
        .select(*loading.PURCHASE_TABLE.fieldNames()).withColumn("purchase_month", F.trunc("dates", "month"))
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, expected.collect()))


def _days(spark, *rows):
    return spark.createDataFrame([(1, 2, d, "here", q) for d, q in rows],
                                 "nb long, nv long, dates string, lieu string, qte long").withColumn(
        "dates", F.col("dates").cast("date"))


def test_monthly_append_takes_new_and_changed_months(spark, tmp_path):
    target = str(tmp_path / "grown")
    first = [("2020-03-01", 1), ("2020-04-02", 2)]
    for rows in (first, [*first, ("2020-01-05", 3), ("2020-05-06", 4)], [*first, ("2020-01-05", 3), ("2020-05-06", 4), ("2020-04-09", 5)]):
        for _ in range(2):
            table = loading.append_purchase_months(spark, _days(spark, *rows), target)
            assert sorted((str(r.dates), r.qte) for r in table.collect()) == sorted(rows)


def _buyers(spark, *rows):
    return spark.createDataFrame([(1, n, None, "gros", d) for n, d in rows],
                                 "nb long, nom string, prenom string, type string, dates string").withColumn(
        "dates", F.col("dates").cast("date"))


def test_buyer_deliveries_in_any_order(spark, tmp_path):
    target = str(tmp_path / "buyers")
    for load, row, name, count in (("b", ("new", "2020-06-01"), "new", 1), ("c", ("newer", "2020-07-01"), "newer", 2),
                                   ("a", ("old", "2018-01-01"), "newer", 3)):
        for _ in range(2):
            state = loading.upsert_buyers_table(spark, _buyers(spark, row), target, load)
            assert [(r.nom, r.purchase_rows) for r in state.collect()] == [(name, count)]


def test_sales_report_over_several_deliveries(spark, tmp_path):
    purchases = tables.wine_purchases(spark, _base(spark, tmp_path))
    whole = sorted(map(tuple, loading.monthly_sales_of(loading.purchase_reasons(purchases).where("size(reasons) = 0")).collect()))
    late, early = purchases.where("year(dates) >= 2020"), purchases.where("year(dates) < 2020 or dates is null")
    for rows, load in ((late, "late"), (early, "early"), (late, "late")):
        report = loading.load_and_report_sales(spark, rows, str(tmp_path / "sales"), load)
    assert sorted(map(tuple, report.collect())) == whole and whole
