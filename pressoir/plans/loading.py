"""Loading the wide wine tables into maintained tables: normalised tables, checked purchases,
a current buyers table and a month-partitioned purchase table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressoir.plans import wine_lab
from pressoir.session import run_dir
from pressoir.sources import tables, writes

NORMALISED = [
    ("producers", wine_lab.producers, "production"),
    ("wines", wine_lab.wines, "production"),
    ("harvests", wine_lab.harvests, "production"),
    ("sold_wines", wine_lab.sold_wines, "purchases"),
    ("buyers", wine_lab.buyers, "purchases"),
    ("purchase_lines", wine_lab.purchase_lines, "purchases"),
]


def write_normalised(spark: SparkSession, base: str, database: str) -> DataFrame:
    """Write the six normalised tables into ``database``, each replacing an earlier version,
    and return ``(table_name, row_count)`` read back from the written tables."""
    sources = {"production": tables.wine_production(spark, base),
               "purchases": tables.wine_purchases(spark, base)}
    counts = []
    for name, build, src in NORMALISED:
        written = writes.replace_table(build(sources[src]), f"`{database}`.`{name}`")
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def normalize_wine_database(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Split both wide tables into the six normalised tables of a database, ``pressoir_wine`` by
    default, which is created if it does not exist."""
    if database is None:
        database = "pressoir_wine"
        writes.create_database(spark, database, f"{run_dir(spark, 'wine-database')}/{database}.db")
    return write_normalised(spark, base, database)


# ---------------------------------------------------------------------------------------------
# Checked purchases

DATE_FROM, DATE_TO = "2016-01-01", "2025-12-31"


def purchase_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons``: the codes of every rule a purchase row breaks, in rule order."""
    d = F.col("dates")
    rules = [
        F.when(F.col("nb").isNull(), F.lit("missing_buyer")),
        F.when(F.col("nv").isNull(), F.lit("missing_wine")),
        F.when(d.isNull(), F.lit("missing_date")),
        F.when((d < F.lit(DATE_FROM).cast("date")) | (d > F.lit(DATE_TO).cast("date")),
               F.lit("date_out_of_range")),
        F.when(F.col("qte").isNull(), F.lit("missing_quantity")),
        F.when(F.col("qte") <= 0, F.lit("bad_quantity")),
    ]
    return df.withColumn("reasons", F.filter(F.array(*rules), lambda r: r.isNotNull()))


def write_checked(purchases: DataFrame, path: str) -> None:
    """Write passing rows unchanged to ``path/clean`` and failing ones, with reasons, to
    ``path/quarantine``."""
    checked = purchase_reasons(purchases)
    checked.where(F.size("reasons") == 0).drop("reasons").write.parquet(f"{path}/clean")
    checked.where(F.size("reasons") > 0).write.parquet(f"{path}/quarantine")


def validate_purchases(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Write passing rows to a clean table and failing rows, with reasons, to a quarantine
    table; return the quarantined rows read back."""
    out = output or f"{run_dir(spark, 'purchase-checks')}/purchases"
    write_checked(tables.wine_purchases(spark, base), out)
    return spark.read.parquet(f"{out}/quarantine")


VALIDATE_PURCHASES_SQL = """
SELECT *, list_filter([
    CASE WHEN nb IS NULL THEN 'missing_buyer' END,
    CASE WHEN nv IS NULL THEN 'missing_wine' END,
    CASE WHEN dates IS NULL THEN 'missing_date' END,
    CASE WHEN dates < DATE '2016-01-01' OR dates > DATE '2025-12-31' THEN 'date_out_of_range' END,
    CASE WHEN qte IS NULL THEN 'missing_quantity' END,
    CASE WHEN qte <= 0 THEN 'bad_quantity' END], lambda r: r IS NOT NULL) AS reasons
FROM wine_purchases
WHERE nb IS NULL OR nv IS NULL OR dates IS NULL OR dates < DATE '2016-01-01'
   OR dates > DATE '2025-12-31' OR qte IS NULL OR qte <= 0
"""

# ---------------------------------------------------------------------------------------------
# Current buyers, merged batch by batch

BUYER_STATE = T.StructType([
    T.StructField("nb", T.LongType()), T.StructField("nom", T.StringType()),
    T.StructField("prenom", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("last_purchase_date", T.DateType()), T.StructField("purchase_rows", T.LongType()),
])


def merge_buyers(states: DataFrame) -> DataFrame:
    """Merge buyer states: the latest date's attributes win (ties by the greatest names and type,
    NULL lowest), dates take the maximum, row counts add up."""
    order = F.struct("last_purchase_date", "nom", "prenom", "type")
    return states.groupBy("nb").agg(
        F.max_by(F.struct("nom", "prenom", "type"), order).alias("a"),
        F.max("last_purchase_date").alias("last_purchase_date"),
        F.sum("purchase_rows").alias("purchase_rows")).select(
        "nb", "a.nom", "a.prenom", "a.type", "last_purchase_date", "purchase_rows")


def upsert_buyers_table(spark: SparkSession, purchases: DataFrame, table_dir: str, load: str = "all",
                        stop_after: int | None = None) -> DataFrame:
    """Merge purchase rows into the buyers table at ``table_dir``, one calendar year per batch.

    ``load`` names the delivery that the rows belong to.  Each batch is summarised per buyer and
    kept under its delivery and year, and the table is the merge of all summaries, so deliveries
    may come in any order.  A batch that comes again unchanged is skipped; one whose rows have
    changed replaces its own earlier summary.
    """
    rows = purchases.where(F.col("nb").isNotNull() & F.col("dates").isNotNull()).select(
        "nb", "nom", "prenom", "type", F.col("dates").alias("last_purchase_date"),
        F.lit(1).cast("long").alias("purchase_rows"), F.year("dates").alias("year"))
    log, applied = f"{table_dir}/_loads", 0
    path = lambda batch, content: f"{table_dir}/summaries/{batch}/{content}"
    for year, content in sorted(writes.checksums(rows, "year").items()):
        batch = f"{load}-{year}"
        if writes.logged(spark, log).get(batch) == content:
            continue
        if stop_after is not None and applied >= stop_after:
            break
        merge_buyers(rows.where(F.col("year") == year)).write.mode("overwrite").parquet(path(batch, content))
        writes.log(spark, log, batch, content)
        applied += 1
    parts = [path(*entry) for entry in writes.logged(spark, log).items()]
    if not parts:
        return spark.createDataFrame([], BUYER_STATE)
    table = f"{table_dir}/buyers-{uuid.uuid4().hex[:12]}"
    merge_buyers(spark.read.schema(BUYER_STATE).parquet(*parts)).write.parquet(table)
    return spark.read.schema(BUYER_STATE).parquet(table)


def upsert_buyers(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """The current buyers table after merging every dated purchase row."""
    target = table_dir or run_dir(spark, "buyers")
    return upsert_buyers_table(spark, tables.wine_purchases(spark, base), target)


UPSERT_BUYERS_SQL = """
SELECT nb, nom, prenom, type, last_purchase_date, purchase_rows FROM (
  SELECT nb, nom, prenom, type,
         max(dates) OVER (PARTITION BY nb) AS last_purchase_date,
         count(*) OVER (PARTITION BY nb) AS purchase_rows,
         row_number() OVER (PARTITION BY nb ORDER BY dates DESC, nom DESC NULLS LAST,
                            prenom DESC NULLS LAST, type DESC NULLS LAST) AS k
  FROM wine_purchases WHERE nb IS NOT NULL AND dates IS NOT NULL)
WHERE k = 1
"""

# ---------------------------------------------------------------------------------------------
# Month-by-month append

PURCHASE_TABLE = T.StructType([
    T.StructField("nb", T.LongType()), T.StructField("nv", T.LongType()),
    T.StructField("dates", T.DateType()), T.StructField("lieu", T.StringType()),
    T.StructField("qte", T.LongType()),
])


def append_purchase_months(spark: SparkSession, purchases: DataFrame, table_dir: str,
                           months_per_job: int = 1, stop_after: int | None = None) -> DataFrame:
    """Create the typed purchase table if absent and load it month by month (restartable)."""
    rows = purchases.where(F.col("nb").isNotNull() & F.col("nv").isNotNull()
                           & F.col("dates").isNotNull()).select(*PURCHASE_TABLE.fieldNames())
    data = f"{table_dir}/data"
    if not writes.path_exists(spark, data):
        empty = spark.createDataFrame([], PURCHASE_TABLE).withColumn(
            "purchase_month", F.lit(None).cast("date"))
        empty.write.partitionBy("purchase_month").parquet(data)
    writes.append_by_month(rows, "dates", data, f"{table_dir}/_months", months_per_job, stop_after)
    return read_purchase_table(spark, table_dir)


def read_purchase_table(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = T.StructType(PURCHASE_TABLE.fields + [T.StructField("purchase_month", T.DateType())])
    return writes.read_or_empty(spark, f"{table_dir}/data", schema).select(*schema.fieldNames())


def append_purchase_batches(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """The purchase table after loading every dated purchase row, one month per batch."""
    target = table_dir or run_dir(spark, "purchase-months")
    return append_purchase_months(spark, tables.wine_purchases(spark, base), target)


APPEND_PURCHASE_BATCHES_SQL = """
SELECT nb, nv, dates, lieu, qte, CAST(date_trunc('month', dates) AS DATE) AS purchase_month
FROM wine_purchases WHERE nb IS NOT NULL AND nv IS NOT NULL AND dates IS NOT NULL
"""

# ---------------------------------------------------------------------------------------------
# Monthly sales from checked purchases


def monthly_sales_of(purchases: DataFrame) -> DataFrame:
    """Purchase lines, bottles, buyers and first-time buyers per month; repeated rows are one line."""
    lines = purchases.select("nb", "nv", "dates", "lieu", "qte").distinct()
    month = F.trunc("dates", "month").alias("month")
    active = lines.groupBy("nb", month).agg(F.count(F.lit(1)).alias("lines"), F.sum("qte").alias("bottles"))
    first = active.groupBy("nb").agg(F.min("month").alias("month"))
    counted = active.select("month", "lines", "bottles", F.lit(1).alias("buyers"), F.lit(0).alias("new_buyers"))
    new = first.select("month", F.lit(0).alias("lines"), F.lit(0).alias("bottles"), F.lit(0).alias("buyers"),
                       F.lit(1).alias("new_buyers"))
    return counted.unionByName(new).groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("lines", "bottles", "buyers", "new_buyers")])


def load_and_report_sales(spark: SparkSession, purchases: DataFrame, folder: str, load: str = "all") -> DataFrame:
    """Check a delivery of purchase rows, add the clean ones to the table in ``folder`` and write
    the monthly report over all deliveries, which takes the place of the earlier one.

    ``load`` names the delivery.  One that comes again replaces itself, and deliveries may come in
    any order.
    """
    log, version = f"{folder}/_log", uuid.uuid4().hex
    write_checked(purchases, f"{folder}/loads/{version}")
    writes.log(spark, log, f"load-{load}", version)
    clean = [f"{folder}/loads/{v}/clean" for name, v in writes.logged(spark, log).items() if name.startswith("load-")]
    monthly_sales_of(spark.read.schema(purchases.schema).parquet(*clean)).write.parquet(f"{folder}/reports/{version}")
    writes.log(spark, log, "report", version)
    return spark.read.parquet(f"{folder}/reports/{version}")


def monthly_sales_report(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The monthly sales report after loading every purchase row that passes the checks."""
    return load_and_report_sales(spark, tables.wine_purchases(spark, base), folder or run_dir(spark, "monthly-sales"))


MONTHLY_SALES_REPORT_SQL = """
WITH l AS (SELECT DISTINCT nb, nv, dates, lieu, qte, CAST(date_trunc('month', dates) AS DATE) AS month
           FROM wine_purchases WHERE nb IS NOT NULL AND nv IS NOT NULL AND qte > 0
             AND dates BETWEEN DATE '2016-01-01' AND DATE '2025-12-31'),
     f AS (SELECT nb, min(month) AS first_month FROM l GROUP BY nb)
SELECT month, count(*) AS lines, CAST(sum(qte) AS BIGINT) AS bottles, count(DISTINCT nb) AS buyers,
       count(DISTINCT CASE WHEN first_month = month THEN nb END) AS new_buyers
FROM l JOIN f USING (nb) GROUP BY month
"""
