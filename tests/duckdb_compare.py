"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Both sides are brought to pandas and compared as multisets of rows: columns by name,
timestamps as UTC instants, doubles within a relative tolerance.
"""

from __future__ import annotations

import datetime
import decimal
import math

import numpy as np

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("bronze_klines", "kline_pages", "trades", "markets", "events")


def duckdb_result(data_dir: str, sql: str, tables=TABLES) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for t in tables:
            con.execute(
                f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir.rstrip('/')}/{t}.parquet')"
            )
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    """A plain Python value: None for every kind of NULL, int microseconds for instants."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (str, bytes)):
        return v
    if isinstance(v, (pd.Timestamp, datetime.datetime, np.datetime64)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return int(ts.value // 1000)
    if isinstance(v, datetime.date):
        return int(pd.Timestamp(v).value // 1000)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _rows(df: pd.DataFrame, cols) -> list:
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, type(x).__name__, round(x, 3) if isinstance(x, float) else x) for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def compare(spark_df: DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Differences between a Spark result and an expected frame; empty when they agree."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(expected.columns)}")
        common = [c for c in got.columns if c in set(expected.columns)]
    else:
        common = list(got.columns)
    if len(got) != len(expected):
        problems.append(f"row counts differ: {len(got)} vs {len(expected)}")
        return problems
    a = sorted(_rows(got, common), key=_key)
    b = sorted(_rows(expected, common), key=_key)
    bad = 0
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: {ra} vs {rb}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
