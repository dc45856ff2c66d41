"""Row filters of the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELIVERED = "Entregado"


def filter_state(df: DataFrame, state: str = DELIVERED, column: str = "project_state") -> DataFrame:
    """Rows whose project state equals ``state`` exactly (case and spaces count)."""
    return df.where(F.col(column) == F.lit(state))


def known_year(column: str = "year") -> Column:
    return F.col(column).isNotNull() & (F.col(column) != 0)


def filter_known_year(df: DataFrame, column: str = "year") -> DataFrame:
    """Rejects rows with a null year or the unknown year 0."""
    return df.where(known_year(column))


def filter_month_range(df: DataFrame, first: int, last: int, column: str = "month") -> DataFrame:
    """Months in the inclusive range ``first..last``; ``first > last`` keeps nothing."""
    return df.where(F.col(column).between(F.lit(first), F.lit(last)))
