"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime

import duckdb
import numpy as np
import pandas as pd

TABLES = ["readings", "feed_rows", "stored_aggregates", "stored_regression", "check_log", "stations"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if s.dtype == object and any(isinstance(v, datetime.date) for v in s.dropna().head(5)):
            s = out[c] = pd.to_datetime(s)
        if s.dtype == object and any(isinstance(v, (list, np.ndarray)) for v in s.dropna().head(5)):
            s = out[c] = s.map(lambda v: tuple(v))
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
        elif pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_float_dtype(s):
            out[c] = s.astype("Int64")
    return out


def assert_same_rows(spark_df: pd.DataFrame, ref_df: pd.DataFrame, columns: list[str] | None = None,
                     rel: float = 1e-9, abs_: float = 1e-6) -> None:
    columns = columns or list(ref_df.columns)
    a = _normalise(spark_df[columns])
    b = _normalise(ref_df[columns])
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    keys = [c for c in columns if not pd.api.types.is_float_dtype(a[c])]
    floats = [c for c in columns if c not in keys]
    sort_cols = keys + floats
    a = a.sort_values(sort_cols, na_position="first").reset_index(drop=True)
    b = b.sort_values(sort_cols, na_position="first").reset_index(drop=True)
    for c in keys:
        left, right = a[c].astype(object).where(a[c].notna(), None), b[c].astype(object).where(b[c].notna(), None)
        bad = [(i, x, y) for i, (x, y) in enumerate(zip(left, right)) if x != y]
        assert not bad, f"column {c} differs, first: {bad[:3]}"
    for c in floats:
        x, y = a[c].to_numpy(dtype=float), b[c].to_numpy(dtype=float)
        ok = np.isclose(x, y, rtol=rel, atol=abs_, equal_nan=True)
        assert ok.all(), f"column {c} differs at rows {np.where(~ok)[0][:5]}: {x[~ok][:5]} vs {y[~ok][:5]}"
