"""Row-set comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math

import numpy as np


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, np.floating):
        return float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 5)) if isinstance(v, float) else (1, str(v)) for v in row
    )


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def differences(spark_rows, duck_rows):
    """Pairs of rows that differ after sorting both sides; empty when the sets agree."""
    left = sorted((tuple(normalise(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(normalise(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(left) != len(right):
        return [("row count", len(left), len(right))]
    return [(a, b) for a, b in zip(left, right) if not all(_same(x, y) for x, y in zip(a, b))]
