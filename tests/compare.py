"""Comparing Spark results with DuckDB statements over the stored tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from pickwise.schemas import SOURCES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per stored table of ``root``."""
    con = duckdb.connect()
    for name in SOURCES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(df: pd.DataFrame, digits: int) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_float_dtype(out[c]):
            out[c] = out[c].round(digits)
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: _freeze(v, digits))
    out = out.astype(object).where(out.notna(), None)
    return out.sort_values(list(out.columns), key=lambda s: s.map(_sort_key)).reset_index(drop=True)


def _freeze(v, digits):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, dict):
        return tuple((k, _freeze(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return _freeze(v.asDict(), digits)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(_freeze(x, digits) for x in list(v))
    return v


def _sort_key(v):
    return (v is None, str(type(v)), v if v is not None and not isinstance(v, tuple) else str(v))


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 6) -> None:
    """The Spark result equals ``expected`` as a multiset of rows, doubles rounded."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = _normal(got, digits), _normal(expected, digits)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    mismatch = [(a, b) for a, b in zip(g.itertuples(index=False), e.itertuples(index=False)) if tuple(a) != tuple(b)]
    assert not mismatch, f"{len(mismatch)} rows differ, first: {mismatch[:3]}"
