"""Cleaning the wide table into the analysis table.

The cleaning is, in order: keep the analysis columns, remove repeated rows,
drop rows with a missing value, drop rows holding the placeholder ``N/A`` in a
text column, then derive the margin percentage.

Because the last three steps are row-wise filters, the distinct rows that pass
them are the same whichever comes first. ``clean_table`` therefore filters
before it deduplicates, so the deduplicating shuffle only moves rows that
survive; ``cleaning_stage_counts`` still reports every stage in the stated
order from one aggregation.

Hardly any of the wide rows repeat, so equal rows are brought together before they
are grouped. Grouping first, where the rows happen to lie, would hold nearly all
rows of a task in memory and leave as many to shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerscope.functions.numeric import rint_round, safe_ratio

ANALYSIS_COLUMNS = (
    "payment_amount",
    "customer_name",
    "customer_segment",
    "project_name",
    "project_state",
    "project_profit_margin",
    "year",
    "month",
    "month_name",
)
PLACEHOLDER = "N/A"
PERCENTAGE = "profit_margin_percentage"


def present(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """``columns`` that ``df`` has, in the given order (absent ones are skipped)."""
    have = set(df.columns)
    return [c for c in columns if c in have]


def select_columns(df: DataFrame, columns: Sequence[str] = ANALYSIS_COLUMNS) -> DataFrame:
    return df.select(*present(df, columns))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drops every column of the given names; absent names are ignored."""
    return df.drop(*names)


def equal_rows_together(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``df`` shuffled so that rows equal in ``columns`` (default: all) lie in one
    partition (nulls compare equal)."""
    return df.repartition(*(columns or df.columns))


def deduplicate(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row for each combination of ``columns`` (default: all; nulls compare equal)."""
    columns = list(columns or df.columns)
    return equal_rows_together(df, columns).dropDuplicates(columns)


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def any_null(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True when any of ``columns`` is null (or NaN for floating columns)."""
    columns = list(columns or df.columns)
    checks = []
    for f in df.schema.fields:
        if f.name in columns:
            c = F.col(f.name)
            if f.dataType.typeName() in ("double", "float"):
                checks.append(c.isNull() | F.isnan(c))
            else:
                checks.append(c.isNull())
    return reduce(lambda a, b: a | b, checks, F.lit(False))


def any_placeholder(df: DataFrame, tokens: Sequence[str] = (PLACEHOLDER,),
                    columns: Sequence[str] | None = None) -> Column:
    """True when a text column equals a placeholder exactly (whole cell, case-sensitive)."""
    names = [c for c in text_columns(df) if columns is None or c in columns]
    checks = [F.col(c).isin(list(tokens)) for c in names]
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in checks], F.lit(False))


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drops rows with a null (or NaN) in any of ``columns`` (default: all)."""
    return df.where(~any_null(df, columns))


def sentinel_to_null(df: DataFrame, tokens: Sequence[str] = (PLACEHOLDER,)) -> DataFrame:
    """Turns text cells equal to a placeholder into nulls."""
    names = set(text_columns(df))
    return df.select(*[F.when(~F.col(c).isin(list(tokens)), F.col(c)).alias(c) if c in names
                       else F.col(c) for c in df.columns])


def drop_placeholders(df: DataFrame, tokens: Sequence[str] = (PLACEHOLDER,)) -> DataFrame:
    return df.where(~any_placeholder(df, tokens))


def margin_percentage(margin: str = "project_profit_margin", amount: str = "payment_amount",
                      digits: int = 2) -> Column:
    """``margin / amount * 100`` in double, rounded half to even at ``digits``;
    null when the amount is zero."""
    return rint_round(safe_ratio(F.col(margin), F.col(amount)) * F.lit(100.0), digits)


def add_margin_percentage(df: DataFrame, out: str = PERCENTAGE, **kwargs) -> DataFrame:
    return df.withColumn(out, margin_percentage(**kwargs))


def clean_table(star: DataFrame, columns: Sequence[str] = ANALYSIS_COLUMNS,
                tokens: Sequence[str] = (PLACEHOLDER,)) -> DataFrame:
    """The clean analysis table: analysis columns of the wide table without
    repeated rows, missing values or placeholders, plus the margin percentage."""
    kept = select_columns(star, columns)
    passing = kept.where(~any_null(kept) & ~any_placeholder(kept, tokens))
    return add_margin_percentage(deduplicate(passing))


STAGES = ("star_join", "deduplicated", "without_nulls", "clean")


def cleaning_stage_counts(star: DataFrame, columns: Sequence[str] = ANALYSIS_COLUMNS,
                          tokens: Sequence[str] = (PLACEHOLDER,)) -> DataFrame:
    """Row counts after each cleaning stage, from one shuffle.

    The wide rows are grouped by the analysis columns; each distinct row then
    counts once for the later stages and its multiplicity counts for the first.
    """
    kept = equal_rows_together(select_columns(star, columns))
    groups = kept.groupBy(*kept.columns).agg(F.count(F.lit(1)).alias("_rows"))
    no_null = ~any_null(kept)
    clean = no_null & ~any_placeholder(kept, tokens)
    totals = groups.agg(
        F.sum("_rows").alias("star_join"),
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(no_null).alias("without_nulls"),
        F.count_if(clean).alias("clean"),
    )
    stack = ", ".join(f"{i + 1}, '{s}', coalesce({s}, 0L)" for i, s in enumerate(STAGES))
    return totals.selectExpr(f"stack({len(STAGES)}, {stack}) as (stage_order, stage, row_count)")


def duplicate_rows(star: DataFrame, columns: Sequence[str] = ANALYSIS_COLUMNS) -> DataFrame:
    """Analysis-column combinations found on more than one wide row, with their count."""
    kept = equal_rows_together(select_columns(star, columns))
    return (kept.groupBy(*kept.columns).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def missing_value_profile(star: DataFrame, columns: Sequence[str] = ANALYSIS_COLUMNS,
                          tokens: Sequence[str] = (PLACEHOLDER,)) -> DataFrame:
    """Per column: rows, null cells and exact-placeholder cells, in one pass."""
    kept = select_columns(star, columns)
    texts = set(text_columns(kept))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(kept.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        placeholder = F.count_if(F.col(c).isin(list(tokens))) if c in texts else F.lit(0).cast("bigint")
        aggs.append(placeholder.alias(f"_p{i}"))
    totals = kept.agg(*aggs)
    rows = ", ".join(f"'{c}', _rows, _n{i}, _p{i}" for i, c in enumerate(kept.columns))
    return totals.selectExpr(
        f"stack({len(kept.columns)}, {rows}) as (column_name, row_count, null_count, placeholder_count)")


def quarantine_reason(df: DataFrame, columns: Sequence[str] = ANALYSIS_COLUMNS,
                      tokens: Sequence[str] = (PLACEHOLDER,)) -> Column:
    """'missing_value', 'placeholder' or null (passes) for each row of ``df``."""
    kept = present(df, columns)
    missing = any_null(df.select(*kept))
    placeholder = any_placeholder(df.select(*kept), tokens)
    return F.when(missing, F.lit("missing_value")).when(placeholder, F.lit("placeholder"))
