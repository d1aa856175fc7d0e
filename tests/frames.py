"""Compare a Spark result with an expected pandas frame, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

RAW_TABLES = ("customers", "customer_groups", "airplanes", "airplane_models", "trips",
              "bookings", "booking_sheet_rows", "airplane_model_json")


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw table."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 4)) if isinstance(v, float) else repr(v))
                 for v in row)


def _close(a, b, rel=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b and a.time() == dt.time(0)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns=None, rel=1e-6):
    """Multiset equality of rows, floats compared with a relative tolerance."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a_sorted = sorted(actual, key=_key)
    e_sorted = sorted(expected, key=_key)
    bad = []
    for ra, re_ in zip(a_sorted, e_sorted):
        if not _close(ra, re_, rel):
            bad.append((ra, re_))
            if len(bad) >= 5:
                break
    if bad:
        detail = "\n".join(f"  got      {a}\n  expected {e}" for a, e in bad)
        raise AssertionError(f"rows differ (columns {columns}):\n{detail}")


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())


def duckdb_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rows_of(rel.fetchall())
