"""Comparison helpers: DuckDB views over a table folder, and bag-equality of results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import Row


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def _canon(v):
    if isinstance(v, Row):
        return _canon(v.asDict())
    if isinstance(v, dict):
        return {k: _canon(x) for k, x in v.items()}
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_canon(x) for x in v]
    if isinstance(v, float) and v != v:
        return None
    return v


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    import datetime
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if str(s.dtype).startswith("datetime64"):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(
                lambda v: isinstance(v, datetime.date) and not isinstance(v, datetime.datetime)).any():
            df[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object:
            df[c] = s.map(lambda v: repr(_canon(v))
                          if isinstance(v, (bytes, bytearray, list, tuple, dict, Row)) or hasattr(v, "tolist")
                          else v)
    return df


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Equal as bags of rows, with the same column names in the same order."""
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    g, x = _normalise(got), _normalise(expected)
    cols = list(g.columns)
    g = g.sort_values(cols, na_position="first").reset_index(drop=True)
    x = x.sort_values(cols, na_position="first").reset_index(drop=True)
    pd.testing.assert_frame_equal(g, x, check_dtype=False, rtol=rtol)
