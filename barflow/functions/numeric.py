"""Numeric column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round the way NumPy does: half to even on the scaled double.

    ``round(x, d)`` in Spark rounds half up on the decimal value and
    ``bround`` rounds half to even on the decimal value; both differ from
    ``rint(x * 10^d) / 10^d`` on ties such as 1.015 or 0.545.  Adding 0.0
    turns a negative zero into zero.  NULL stays NULL.
    """
    scale = float(10**digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that comparisons and aggregates skip it."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def whole_number(c: Column | str) -> Column:
    """A double truncated toward zero as a bigint; NULL for NULL or NaN."""
    c = col_of(c)
    return F.when(~F.isnan(c), c.cast("bigint"))


def ratio_minus_one(num: Column | str, den: Column | str) -> Column:
    """``num / den - 1``, NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(col_of(num), col_of(den)) - F.lit(1.0)
