"""Order-insensitive comparison of a Spark result with expected rows."""

from __future__ import annotations

import math

import pandas as pd


def _norm(value):
    if value is None:
        return None
    if not isinstance(value, (str, bytes, list, tuple, dict)) and pd.isna(value):
        return None
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo else value
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return pd.Timestamp(value).tz_localize(None) if getattr(value, "tzinfo", None) \
            else pd.Timestamp(value)
    return value


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0)
                                            for v in r))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame,
                     columns: list[str] | None = None) -> None:
    columns = columns or list(expected.columns)
    assert list(actual.columns) == list(expected.columns) or set(columns) <= set(actual.columns), \
        (list(actual.columns), list(expected.columns))
    got, want = _rows(actual, columns), _rows(expected, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(x, y) for x, y in zip(g, w)), f"{g} != {w}"
