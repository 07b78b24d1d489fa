"""Helpers that compare a Spark DataFrame with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb

TABLES = ("playback_records", "catalog_records", "dump_lines", "view_requests")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _norm_json(v):
    if isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def rows_of_spark(df, json_cols=()):
    cols = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(_norm_json(r[c]) if c in json_cols else _norm(r[c]) for c in cols))
    return cols, Counter(out)


def rows_of_duck(con, sql, cols, json_cols=()):
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    index = [names.index(c) for c in cols]
    out = []
    for r in data:
        out.append(tuple(_norm_json(r[i]) if c in json_cols else _norm(r[i]) for c, i in zip(cols, index)))
    return Counter(out)


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5):
    extra = spark_rows - duck_rows
    missing = duck_rows - spark_rows
    return list(extra.elements())[:limit], list(missing.elements())[:limit], sum(extra.values()), sum(missing.values())
