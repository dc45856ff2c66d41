"""Small per-group parameter tables, computed once and attached to rows.

Fit-then-apply operators (fences, bounds, scaler, bin edges, bandwidths)
reduce the data to one row per group and then apply that row to every data
row. ``fit`` runs the reduction once. ``attach`` applies it: a single global
row becomes literals in the projection, keyed rows are joined on null-safe keys.
"""

from __future__ import annotations

from collections.abc import Sequence

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from ledgerscope.sources.tables import materialize


def _sql_literal(value, dtype: DataType) -> str:
    """``value`` as a Spark SQL expression of type ``dtype``."""
    type_name = dtype.simpleString()
    if value is None:
        return f"CAST(NULL AS {type_name})"
    if isinstance(dtype, StringType):
        return f"CAST(X'{value.encode('utf-8').hex()}' AS STRING)"
    if isinstance(dtype, (DoubleType, FloatType)):
        text = "NaN" if math.isnan(value) else ("Infinity" if value > 0 else "-Infinity") \
            if math.isinf(value) else repr(float(value))
        return f"CAST('{text}' AS {type_name})"
    if isinstance(dtype, BooleanType):
        return "TRUE" if value else "FALSE"
    return f"CAST('{value}' AS {type_name})"


_SIMPLE = (StringType, DoubleType, FloatType, BooleanType, LongType, IntegerType, ShortType,
           ByteType, DecimalType, DateType, TimestampType, TimestampNTZType)


def literal_table(spark, rows, schema) -> DataFrame:
    """A small table of literal rows, planned as a local relation of known size
    (so joins broadcast it) and built with one SQL statement; callers keep it
    to a bounded number of rows."""
    fields = schema.fields
    names = ", ".join(f"`{f.name}`" for f in fields)
    if not rows:
        cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
        return spark.sql(f"SELECT {cols} WHERE FALSE")
    if all(isinstance(f.dataType, _SIMPLE) for f in fields):
        values = ", ".join("(" + ", ".join(_sql_literal(row[i], f.dataType) for i, f in enumerate(fields)) + ")"
                           for row in rows)
        return F.broadcast(spark.sql(f"SELECT * FROM VALUES {values} AS t({names})"))
    structs = [F.struct(*[F.lit(row[i]).cast(f.dataType).alias(f.name) for i, f in enumerate(fields)])
               for row in rows]
    return F.broadcast(spark.range(1).select(F.inline(F.array(*structs))))


def fit(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Evaluate a parameter table once, before another pass reads the data.

    Without grouping keys it has one row at most, which becomes literals. With
    keys it is written to the shared folder, and the planner chooses how to
    join it."""
    if keys:
        return materialize(df, "parameters")
    return literal_table(df.sparkSession, df.collect(), df.schema)


def as_literals(params: DataFrame) -> list:
    """The columns of a one-row table as typed literal columns."""
    row = params.first()
    return [F.lit(row and row[f.name]).cast(f.dataType).alias(f.name) for f in params.schema.fields]


def attach(df: DataFrame, params: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row of ``df`` with its group's parameters (inner on the keys)."""
    keys = list(keys)
    if not keys:
        return df.select("*", *as_literals(params))
    renamed = params.select(*[F.col(k).alias(f"_key_{k}") for k in keys],
                            *[F.col(c) for c in params.columns if c not in keys])
    joined = df.join(renamed, [df[k].eqNullSafe(renamed[f"_key_{k}"]) for k in keys], "inner")
    return joined.drop(*[f"_key_{k}" for k in keys])


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str],
                defaults: dict | None = None) -> DataFrame:
    """Left join of two per-group tables on null-safe keys, filling defaults."""
    keys = list(keys)
    defaults = defaults or {}
    if keys:
        r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                         *[c for c in right.columns if c not in keys])
        joined = left.join(r, [left[k].eqNullSafe(F.col(f"_r_{k}")) for k in keys], "left")
        joined = joined.drop(*[f"_r_{k}" for k in keys])
    else:
        joined = left.select("*", *as_literals(right))
    return joined.select(*[F.coalesce(F.col(c), defaults[c]).alias(c) if c in defaults
                           else F.col(c) for c in joined.columns])
