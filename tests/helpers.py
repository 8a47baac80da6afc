"""Comparison helpers: run DuckDB SQL over a folder of tables and compare
rows order-insensitively, doubles rounded to 6 places."""

from __future__ import annotations

import math
import os

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return rows([tuple(r[i] for i in idx) for r in cur.fetchall()])


def spark_rows(df):
    return rows([tuple(r) for r in df.collect()])
