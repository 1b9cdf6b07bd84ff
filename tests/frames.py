"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import numpy as np
import pandas as pd

REL_TOL = 1e-9
ABS_TOL = 1e-12


def _cell(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (np.floating,)):
        return None if np.isnan(value) else float(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_cell(v) for v in value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(_cell(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def _sort_key(row: tuple):
    def part(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6e}" if math.isfinite(v) else str(v))
        return (1, str(v))

    return tuple(part(v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (
            isinstance(a, tuple)
            and isinstance(b, tuple)
            and len(a) == len(b)
            and all(_close(x, y) for x, y in zip(a, b))
        )
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        if isinstance(a, float) or isinstance(b, float):
            if math.isinf(a) or math.isinf(b):
                return a == b
            return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, label: str = "") -> None:
    assert list(actual.columns) == list(expected.columns), (label, list(actual.columns), list(expected.columns))
    got, want = sorted(rows_of(actual), key=_sort_key), sorted(rows_of(expected), key=_sort_key)
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert all(_close(x, y) for x, y in zip(g, w)), f"{label}: row {i} differs:\n got  {g}\n want {w}"
