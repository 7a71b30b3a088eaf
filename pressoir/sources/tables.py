"""Typed scans of the stored input tables.

Every table is one parquet dataset ``<base>/<name>.parquet``.  Scans only name the table;
column pruning and filter push-down happen in the parquet reader once a job selects and
filters, so jobs should select the columns they need right after the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a parquet dataset (a file or a folder of part files)."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the stored table ``name`` from the folder ``base``."""
    return scan_parquet(spark, table_path(base, name))


def read_spread(spark: SparkSession, base: str, name: str, cols: list[str] | None = None) -> DataFrame:
    """Read a table for CPU-heavy per-row work (parsing, tokenising): projected to ``cols`` and
    spread over the partitions that the session asks for (``operators.parallel``)."""
    from pressoir.operators.parallel import spread
    df = read_table(spark, base, name)
    return spread(df.select(*cols) if cols else df)


WINE_PRODUCTION_COLUMNS = ["nv", "cru", "degre", "mill", "qte", "np", "nom", "prenom", "region"]
WINE_PURCHASES_COLUMNS = [
    "nv", "cru", "degre", "mill", "dates", "lieu", "qte", "nb", "nom", "prenom", "type", "region",
]


def wine_production(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "wine_production").select(*WINE_PRODUCTION_COLUMNS)


def wine_purchases(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "wine_purchases").select(*WINE_PURCHASES_COLUMNS)
