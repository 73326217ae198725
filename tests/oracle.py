"""Compare a Spark result with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

TABLES = ["candles", "csv_drops", "api_pages", "watchlist", "signals", "meta_scores", "trades"]


def data_root() -> str:
    """The folder that holds the sample tables; without it the test is skipped."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype("int64")
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_datetime64().astype("datetime64[us]").astype("int64")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def assert_same(spark_df, con, sql: str, keys: list[str] | None = None, rel=1e-7, abs_=1e-9):
    """Rows must match as multisets (after sorting by ``keys`` or by all columns)."""
    left = spark_df.toPandas()
    right = con.execute(sql).fetchdf()
    cols = list(left.columns)
    assert sorted(cols) == sorted(right.columns), (cols, list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    lrows, rrows = _rows(left, cols), _rows(right, cols)
    order = [cols.index(k) for k in keys] if keys else list(range(len(cols)))

    def sk(r):
        return _key([r[i] for i in order]) + _key(r)

    lrows.sort(key=sk)
    rrows.sort(key=sk)
    bad = [(a, b) for a, b in zip(lrows, rrows) if not _close(a, b, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
