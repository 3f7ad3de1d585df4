"""Runs reference SQL in DuckDB and compares its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("trip_records", "trip_messages", "trip_export_lines", "vehicle_trips")


def duck_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return pd.DataFrame.from_records(rel.fetchall(), columns=rel.columns)


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((0, "") if x is None else (1, repr(x)) for x in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, label: str = "") -> None:
    got = pd.DataFrame.from_records([tuple(r) for r in spark_df.collect()], columns=spark_df.columns)
    assert list(got.columns) == list(expected.columns), f"{label}: columns {list(got.columns)} != {list(expected.columns)}"
    g, e = _rows(got), _rows(expected)
    assert len(g) == len(e), f"{label}: {len(g)} rows != expected {len(e)}"
    for i, (x, y) in enumerate(zip(g, e)):
        if not all(_close(a, b, rel) for a, b in zip(x, y)):
            raise AssertionError(f"{label}: row {i} differs\n got      {x}\n expected {y}")
