"""Printed labels for chart cells."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _label_udf(digits: int):
    spec = f"{{:.{digits}f}}"

    @F.pandas_udf("string")
    def label(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if pd.isna(v) else spec.format(v))

    return label


def fixed_decimal_label(col: Column, digits: int = 5) -> Column:
    """Fixed-notation text with ``digits`` decimals, correctly rounded from the
    binary double (ties of the exact binary value go to even).

    The JVM formatter rounds the shortest decimal representation half up, so a
    value such as 1.015625 would print one unit too high. Labels are only made
    for the handful of cells of a small matrix, so an Arrow-batched pandas UDF
    costs nothing here and keeps the rounding exact.
    """
    return _label_udf(digits)(col.cast("double"))
