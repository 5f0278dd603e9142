"""Comparing a job's result with SQL stating the expected result, run by DuckDB over the same tables.

The SQL of a job states what it returns; DuckDB runs
it over the same Parquet files, registered as views under their table names.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(sql: str, folder: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def multiset(rows, columns: list[str] | None = None, names: list[str] | None = None) -> Counter:
    if columns is not None and names is not None:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df: DataFrame, sql: str, folder: str, tables: list[str]) -> tuple[Counter, Counter]:
    """``(only_in_job, only_in_sql)``; both empty when the results agree."""
    names, expected = duckdb_rows(sql, folder, tables)
    got = multiset([tuple(r) for r in df.collect()])
    want = multiset(expected, df.columns, names)
    return got - want, want - got
