"""Compare a job's rows with DuckDB running a SQL statement over the same parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows(collected) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in collected), key=repr)


def duckdb_rows(folder: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute("SET memory_limit='8GB'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return rows(con.execute(sql).fetchall())


def same_rows(df, folder: str, sql: str) -> tuple[bool, list, list]:
    got = rows(df.collect())
    exp = duckdb_rows(folder, sql)
    return got == exp, got, exp
