"""Helpers to compare a Spark job's result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

PLANT_TABLES = ("assets", "asset_links", "channels", "telemetry", "ttf_records", "prod_shifts", "stoppages",
                "unit_counts")


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    # any session zone must do: the statements work on UTC wall-clock timestamps
    con.execute(f"SET TimeZone = '{os.environ.get('SQL_CHECK_TIMEZONE', 'UTC')}'")
    for t in PLANT_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) == 1):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows(df: pd.DataFrame, columns, key) -> list[tuple]:
    df = df[list(columns)]
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    idx = [list(columns).index(k) for k in key]
    return sorted(out, key=lambda r: tuple((r[i] is None, r[i] if r[i] is not None else 0) for i in idx))


def same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def mismatches(spark_df: pd.DataFrame, sql_df: pd.DataFrame, key) -> list[str]:
    """Differences between two results, matched row by row after sorting by ``key``."""
    cols = list(spark_df.columns)
    a, b = rows(spark_df, cols, key), rows(sql_df, cols, key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if not same(x, y):
                problems.append(f"{c}: {x!r} != {y!r} in {ra[:3]}")
                break
        if len(problems) > 10:
            break
    return problems
