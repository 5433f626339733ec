"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("click_log", "unlabelled_log", "log_lines", "deliveries", "log_schema", "train_runs")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, digits: int) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, con, sql: str, digits: int = 6) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows with the same column names."""
    got_cols = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = rows_of(res.fetchall(), digits)
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        return False, f"columns differ: {got_cols} vs {want_cols}"
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    for a, b in zip(got, want):
        if a != b:
            return False, f"first difference: {a} vs {b}"
    return True, f"{len(got)} rows equal"
