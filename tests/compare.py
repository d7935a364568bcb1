"""Comparing query results as unordered tables, with float tolerance and NaN equal to NaN."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def from_arrow(table) -> pd.DataFrame:
    """An object-typed frame from an Arrow table: nulls stay None and NaN stays NaN."""
    return pd.DataFrame(table.to_pylist(), columns=table.column_names, dtype=object)


def normal(value):
    """A comparable, hashable form of one cell."""
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, np.generic) and not isinstance(value, np.datetime64):
        value = value.item()
    if isinstance(value, float):
        return ("nan",) if math.isnan(value) else value
    if isinstance(value, (pd.Timestamp, dt.datetime, np.datetime64)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(normal(v) for v in value.values())
    return value


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(normal(v) for v in rec) for rec in df[columns].itertuples(index=False)]


def close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str]) -> None:
    """Both frames hold the same rows (matched on ``key``), values equal up to float tolerance."""
    columns = list(expected.columns)
    assert list(actual.columns) == columns, (list(actual.columns), columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    order = key + [c for c in columns if c not in key]
    a_rows = {r[: len(key)]: r for r in rows(actual, order)}
    e_rows = {r[: len(key)]: r for r in rows(expected, order)}
    assert len(a_rows) == len(actual), "key is not unique in the actual rows"
    missing = set(e_rows) - set(a_rows)
    extra = set(a_rows) - set(e_rows)
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])
    bad = [(a_rows[k], e_rows[k]) for k in e_rows if not close(a_rows[k], e_rows[k])]
    assert not bad, bad[:3]
