"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("trending_raw", "genre_raw", "movie_catalog", "api_pages")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:26]
    return v


def rows_of_spark(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def rows_of_sql(data_dir: str, sql: str, cols):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    res = con.sql(sql)
    names = res.columns
    out = []
    for r in res.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c]) for c in cols))
    return sorted(out, key=repr)
