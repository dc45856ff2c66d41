"""Point sets behind scatter, joint and pair plots, and the heatmap cells.

Point sets have one row per input row (pair points one per row and column
pair); they stay distributed and are written out, never gathered. Thinning
for display is a separate, explicit sampling step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


from ledgerscope.functions.formatting import fixed_decimal_label


def scatter_points(df: DataFrame, x: str, y: str) -> DataFrame:
    """``x, y`` as double for every row where both are non-null."""
    return (df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))


def labelled_points(df: DataFrame, x: str, y: str, hue: str) -> DataFrame:
    """``hue, x, y`` for every row where ``x`` and ``y`` are non-null."""
    return (df.select(F.col(hue), F.col(x).cast("double").alias("x"),
                      F.col(y).cast("double").alias("y"))
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))


def pair_points(df: DataFrame, columns: Sequence[str], hue: str) -> DataFrame:
    """Lower triangle of a pair plot: for every column pair ``j < i``, rows
    ``x_var = columns[j], y_var = columns[i], hue, x, y`` where both values are
    non-null. One generator expands each row in place, without a join."""
    pairs = [F.struct(F.lit(columns[j]).alias("x_var"), F.lit(columns[i]).alias("y_var"),
                      F.col(columns[j]).cast("double").alias("x"),
                      F.col(columns[i]).cast("double").alias("y"))
             for i in range(len(columns)) for j in range(i)]
    expanded = df.select(F.col(hue), F.inline(F.array(*pairs)))
    return (expanded.where(F.col("x").isNotNull() & F.col("y").isNotNull())
            .select("x_var", "y_var", hue, "x", "y"))


def sample_points(df: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (Bernoulli sampling)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def heatmap_cells(matrix: DataFrame, digits: int = 5, order: Sequence[str] | None = None) -> DataFrame:
    """``row_var, col_var, value, label`` with the value printed in fixed
    notation, correctly rounded from the binary double; rows follow ``order``
    when given."""
    value = F.col("value").cast("double")
    out = matrix.select("row_var", "col_var", value.alias("value"), fixed_decimal_label(value, digits).alias("label"))
    if order:
        pos = lambda c: F.array_position(F.array(*[F.lit(v) for v in order]), F.col(c))
        out = out.orderBy(pos("row_var"), pos("col_var"))
    return out
