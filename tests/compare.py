"""Order-insensitive comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duckdb_result(sql: str, data_dir: str, tables: list[str] | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = tables or sorted(f[:-8] for f in os.listdir(data_dir) if f.endswith(".parquet"))
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, list):
        return tuple(map(_norm, v))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, sql: str, data_dir: str) -> list[str]:
    """Differences between the Spark DataFrame and the SQL result (empty when equal)."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_result(sql, data_dir)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    a, b = normalized(s_rows), normalized(d_rows)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    sa, sb = set(a), set(b)
    only_a, only_b = [r for r in a if r not in sb], [r for r in b if r not in sa]
    if only_a or only_b:
        problems.append(f"{len(only_a)} rows only in spark, e.g. {only_a[:3]}")
        problems.append(f"{len(only_b)} rows only in sql, e.g. {only_b[:3]}")
    elif a != b:
        problems.append("same distinct rows, different multiplicities")
    return problems
