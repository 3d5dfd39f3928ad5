"""Helpers to compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

INPUT_TABLES = ("users", "sessions", "flights", "hotels", "session_exclusions")


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _canon(v):
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else (x if x is not None else 0)) for x in row)


def canonical_rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_canon(v) for v in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(rows, key=_sort_key)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def differences(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-7) -> list[str]:
    """Column, row-count and value differences between two results, rows unordered."""
    if list(got.columns) != list(want.columns):
        return [f"columns {list(got.columns)} vs {list(want.columns)}"]
    if len(got) != len(want):
        return [f"rows {len(got)} vs {len(want)}"]
    out = []
    for a, b in zip(canonical_rows(got), canonical_rows(want)):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            out.append(f"{a} vs {b}")
    return out[:5]
