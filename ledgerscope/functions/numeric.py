"""Numeric column expressions with exactly specified rounding."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def rint_round(col: Column, digits: int = 2) -> Column:
    """Round half to even on the binary value: ``rint(x * 10^d) / 10^d``.

    Spark's ``round`` rounds half up on the decimal representation and
    ``bround`` converts to decimal first; only this form matches the common
    array-library rounding on every tie of a two-decimal grid.
    """
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` in double precision, null for a zero denominator."""
    num = numerator.cast("double")
    den = denominator.cast("double")
    return F.when(den != 0, num / den)


def numpy_lerp(a: Column, b: Column, t: Column) -> Column:
    """Linear interpolation between ``a`` and ``b`` written as the common
    array-library form: ``a + (b - a) * t`` below the midpoint and
    ``b - (b - a) * (1 - t)`` from it, which is exact at both ends."""
    diff = b - a
    return F.when(t >= 0.5, b - diff * (F.lit(1.0) - t)).otherwise(a + diff * t)


def null_safe_equal_all(left, right, columns) -> Column:
    """Conjunction of null-safe equalities over ``columns`` of two DataFrames."""
    return reduce(lambda acc, c: acc & left[c].eqNullSafe(right[c]),
                  columns[1:], left[columns[0]].eqNullSafe(right[columns[0]]))
