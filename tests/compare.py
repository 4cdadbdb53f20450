"""Row-set comparison of a Spark result with a DuckDB result."""

import datetime

import duckdb
import numpy as np
import pandas as pd

TABLES = ["watch_log", "click_log", "programs", "subscribers", "genre_overrides"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        sample = out[c].dropna()
        if out[c].dtype == object and len(sample) and isinstance(sample.iloc[0], (datetime.date, datetime.datetime)):
            out[c] = pd.to_datetime(out[c])
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None else str(v))
    return out.sort_values(list(out.columns), na_position="first").reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    a, e = _norm(actual), _norm(expected)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            assert np.allclose(xv, yv, equal_nan=True, rtol=tol, atol=tol), c
        else:
            xs = x.map(lambda v: None if pd.isna(v) else str(v)).tolist()
            ys = y.map(lambda v: None if pd.isna(v) else str(v)).tolist()
            assert xs == ys, c
