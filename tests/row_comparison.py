"""Compares Spark results with reference frames, row by row and without regard to order."""

from __future__ import annotations

import datetime
import decimal

import numpy as np
import pandas as pd


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, datetime.date)).any():
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, decimal.Decimal)).any():
            out[c] = s.map(lambda v: None if v is None else float(v)).astype("float64")
        if pd.api.types.is_float_dtype(out[c]):
            out[c] = out[c].astype("float64").round(6)
        elif pd.api.types.is_integer_dtype(out[c]) or pd.api.types.is_bool_dtype(out[c]):
            out[c] = out[c].astype("object").where(out[c].notna(), None)
    return out


def sort_rows(df: pd.DataFrame) -> pd.DataFrame:
    keys = df.astype(str)
    order = np.lexsort([keys[c].to_numpy() for c in reversed(df.columns)]) if len(df.columns) else []
    return df.iloc[order].reset_index(drop=True)


def assert_same_rows(spark_df, reference: pd.DataFrame, float_cols_atol: float = 1e-6) -> None:
    """Compares a Spark result with a reference frame as multisets of rows, column names included."""
    got = _normalize(spark_df.toPandas())
    exp = _normalize(reference)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    got, exp = sort_rows(got), sort_rows(exp)
    pd.testing.assert_frame_equal(got, exp, check_dtype=False, atol=float_cols_atol, check_exact=False)
