"""Helpers comparing a Spark query's rows with its DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

INPUT_TABLES = ("cdr_lines", "offer_catalogue", "error_codes", "cause_classes", "incidents", "alert_index", "alert_batch")


def duckdb_rows(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def canonical(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False):
        rows.append(tuple(_norm(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def mismatches(spark_df: pd.DataFrame, duck_df: pd.DataFrame, tol: float = 1e-6) -> list[str]:
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in duck_df.columns]
    if missing:
        return [f"columns missing in SQL: {missing}"]
    a, b = canonical(spark_df, cols), canonical(duck_df, cols)
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)} sql {len(b)}"]
    bad = []
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                if abs(x - y) > tol * max(1.0, abs(x)):
                    bad.append(f"{c}: {x} != {y} in {ra}")
            elif isinstance(y, float) and isinstance(x, int):
                if abs(x - y) > tol:
                    bad.append(f"{c}: {x} != {y}")
            elif x != y:
                bad.append(f"{c}: {x!r} != {y!r} in {ra[:4]}")
        if len(bad) > 5:
            break
    return bad
