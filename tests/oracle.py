"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "census_people", "column_catalog", "question_log", "score_log", "batch_losses",
    "legacy_survey", "customer",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (TypeError, ValueError):
            return v.isoformat()
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple, np.ndarray)) and pd.isna(x) and not (isinstance(x, float) and math.isnan(x))) else x) for x in rec))
    return out


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
    return a == b


def assert_same(spark_df, con, sql: str, tol: float = 1e-6) -> None:
    got = spark_df.toPandas()
    exp = con.execute(sql).df()
    cols = list(got.columns)
    assert sorted(cols) == sorted(exp.columns), (cols, list(exp.columns))
    g = sorted(rows_of(got, cols), key=repr)
    e = sorted(rows_of(exp, cols), key=repr)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} duckdb {len(e)}"
    bad = [(x, y) for x, y in zip(g, e) if not all(_close(a, b, tol) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
