"""Summary statistics, fences, box statistics, winsorization, covariance,
standardization and regression, each as grouped aggregations.

All operators take column names and optional grouping ``keys`` and know
nothing about payments. Exact order statistics come from
``ledgerscope.operators.ranks``; everything else is one ``agg`` whose partial
aggregation runs before the shuffle, so a hot group costs no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from ledgerscope.operators.params import attach, fit, join_groups, literal_table
from ledgerscope.operators.ranks import (
    DEFAULT_ACCURACY,
    RankTarget,
    approx_quantiles,
    exact_quantiles,
    select_ranks,
)

SUMMARY_COLUMNS = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")


def long_values(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (),
                name: str = "variable", value: str = "value") -> DataFrame:
    """One row per input row and column: ``keys, variable, value`` (as double)."""
    return df.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        list(keys), list(columns), name, value)


def _variable_order(columns: Sequence[str]):
    return F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("variable"))


def describe(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (),
             approximate: bool = False, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """count, mean, std (sample), min, p25, p50, p75, max per variable.

    Statistics skip nulls; quartiles interpolate at ``p (count - 1)``. With
    ``approximate`` the quartiles come from one sketch pass instead (input
    values within rank error ``count / accuracy``). Without keys there is one
    row per column, all statistics null for a column without values.
    """
    keys = list(keys)
    long = long_values(df, columns, keys)
    extra = [F.avg("_v").alias("mean"), F.stddev_samp("_v").alias("std"),
             F.min("_v").alias("min"), F.max("_v").alias("max")]
    quant = approx_quantiles if approximate else exact_quantiles
    stats = quant(long, "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"],
                  keys + ["variable"], extra, accuracy)
    stats = stats.select(*keys, "variable", F.col("n").alias("count"), "mean", "std", "min",
                         "p25", "p50", "p75", "max")
    if not keys:
        names = literal_table(df.sparkSession, [(c,) for c in columns],
                              StructType([StructField("variable", StringType())]))
        stats = names.join(stats, "variable", "left").select(
            "variable", F.coalesce("count", F.lit(0)).alias("count"), *SUMMARY_COLUMNS[1:])
    return stats.orderBy(*keys, _variable_order(columns))


def iqr_fences(df: DataFrame, column: str, keys: Sequence[str] = (), k: float = 1.5,
               approximate: bool = False, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``n, q1, q3, iqr, lower_fence, upper_fence`` per group (nulls when n is 0)."""
    quant = approx_quantiles if approximate else exact_quantiles
    q = quant(df, column, [0.25, 0.75], ["q1", "q3"], keys, accuracy=accuracy)
    iqr = F.col("q3") - F.col("q1")
    return q.select(*keys, "n", "q1", "q3", iqr.alias("iqr"),
                        (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
                        (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"))


def outside_fences(column: str):
    v = F.col(column)
    return (v < F.col("lower_fence")) | (v > F.col("upper_fence"))


def iqr_outliers(df: DataFrame, column: str, fences: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` strictly outside the fences (a value on a fence is not an outlier)."""
    params = fences.select(*keys, "lower_fence", "upper_fence")
    return attach(df, params, keys).where(outside_fences(column)).drop("lower_fence", "upper_fence")


def outlier_counts(df: DataFrame, column: str, keys: Sequence[str] = (), k: float = 1.5,
                   approximate: bool = False, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Fences plus ``outlier_count``, the exact number of values strictly outside them."""
    keys = list(keys)
    fences = iqr_fences(df, column, keys, k, approximate, accuracy)
    rows = attach(df.select(*keys, F.col(column).cast("double").alias("_v")),
                  fences.select(*keys, "lower_fence", "upper_fence"), keys)
    counted = fit((rows.groupBy(*keys) if keys else rows.groupBy()).agg(
        F.count_if(outside_fences("_v")).alias("outlier_count")), keys)
    return join_groups(fences, counted, keys, {"outlier_count": F.lit(0).cast("bigint")})


def box_stats(df: DataFrame, column: str, keys: Sequence[str] = (), whis: float = 1.5,
              accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Box-plot statistics per group: ``n, q1, median, q3, whisker_low,
    whisker_high, flier_count``.

    Whiskers are the most extreme values within the fences
    ``q1 - whis * iqr`` and ``q3 + whis * iqr``, falling back to the quartile
    when that value lies inside the box; fliers are values strictly outside.
    """
    keys = list(keys)
    q = exact_quantiles(df, column, [0.25, 0.5, 0.75], ["q1", "median", "q3"], keys,
                        accuracy=accuracy)
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*keys, (F.col("q1") - F.lit(whis) * iqr).alias("lower_fence"),
                      (F.col("q3") + F.lit(whis) * iqr).alias("upper_fence"))
    rows = attach(df.select(*keys, F.col(column).cast("double").alias("_v"))
                  .where(F.col("_v").isNotNull() & ~F.isnan("_v")), fences, keys)
    v = F.col("_v")
    whiskers = fit((rows.groupBy(*keys) if keys else rows.groupBy()).agg(
        F.min(F.when(v >= F.col("lower_fence"), v)).alias("_wl"),
        F.max(F.when(v <= F.col("upper_fence"), v)).alias("_wh"),
        F.count_if(outside_fences("_v")).alias("flier_count"),
    ), keys)
    joined = join_groups(q, whiskers, keys, {"flier_count": F.lit(0).cast("bigint")})
    low = F.when(F.col("_wl") > F.col("q1"), F.col("q1")).otherwise(F.col("_wl"))
    high = F.when(F.col("_wh") < F.col("q3"), F.col("q3")).otherwise(F.col("_wh"))
    return joined.select(*keys, "n", "q1", "median", "q3", low.alias("whisker_low"),
                         high.alias("whisker_high"), "flier_count")


def winsor_bounds(df: DataFrame, column: str, limits: tuple[float, float] = (0.05, 0.05),
                  keys: Sequence[str] = (), accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Order-statistic bounds: with ``k = floor(limit * n)``, the values at
    one-based ranks ``k_low + 1`` and ``n - k_high`` (ties counted separately).
    Below ``1 / limit`` values the bounds are the minimum and maximum."""
    return select_ranks(df, column, winsor_targets(limits), keys, accuracy=accuracy)


def winsor_targets(limits: tuple[float, float] = (0.05, 0.05)) -> list[RankTarget]:
    """Rank targets ``winsor_low`` and ``winsor_high`` for ``select_ranks``."""
    low, high = limits
    return [
        RankTarget("winsor_low", low,
                   lambda n: F.floor(n.cast("double") * F.lit(low)).cast("long") + F.lit(1)),
        RankTarget("winsor_high", 1.0 - high,
                   lambda n: n - F.floor(n.cast("double") * F.lit(high)).cast("long")),
    ]


def clamp(column: str, low: str = "winsor_low", high: str = "winsor_high"):
    v = F.col(column)
    return F.when(v < F.col(low), F.col(low)).when(v > F.col(high), F.col(high)).otherwise(v)


def winsorize(df: DataFrame, column: str, limits: tuple[float, float] = (0.05, 0.05),
              keys: Sequence[str] = (), bounds: DataFrame | None = None,
              accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``df`` with ``column`` clamped to its winsorization bounds; nulls stay
    null, the row count and every other column are unchanged."""
    keys = list(keys)
    if bounds is None:
        bounds = winsor_bounds(df, column, limits, keys, accuracy)
    rows = attach(df, bounds.select(*keys, "winsor_low", "winsor_high"), keys)
    return rows.select(*[clamp(c).cast("double").alias(c) if c == column else F.col(c)
                         for c in df.columns])


def complete_rows(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Rows where every one of ``columns`` is non-null, those columns as double."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return df.where(cond).select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])


def _pairs(columns):
    return [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]


def covariance_matrix(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (),
                      standardized: bool = False) -> DataFrame:
    """Sample covariance of every ordered column pair over complete rows:
    ``keys, row_var, col_var, n, value`` (null when n < 2).

    With ``standardized`` the columns are first scaled by their population
    deviation (1 for a constant column), which makes ``value`` the correlation
    times ``n / (n - 1)``; the scaling is folded into one aggregation as
    ``covar_samp(x, y) / (sd_x * sd_y)``.
    """
    keys = list(keys)
    data = complete_rows(df, columns, keys)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.covar_samp(columns[i], columns[j]).alias(f"_cov{i}_{j}") for i, j in _pairs(columns)]
    if standardized:
        aggs += [F.stddev_pop(c).alias(f"_sd{i}") for i, c in enumerate(columns)]
    stats = fit((data.groupBy(*keys) if keys else data.groupBy()).agg(*aggs), keys)

    def scale(i):
        sd = F.col(f"_sd{i}")
        return F.when(sd == 0, F.lit(1.0)).otherwise(sd)

    cells = []
    for a, row_var in enumerate(columns):
        for b, col_var in enumerate(columns):
            i, j = min(a, b), max(a, b)
            value = F.col(f"_cov{i}_{j}")
            if standardized:
                value = value / (scale(a) * scale(b))
            cells.append(F.struct(F.lit(row_var).alias("row_var"), F.lit(col_var).alias("col_var"),
                                  F.when(F.col("n") >= 2, value).alias("value")))
    return stats.select(*keys, "n", F.inline(F.array(*cells))).select(
        *keys, "row_var", "col_var", "n", "value")


def scaler_parameters(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``variable, n, mean, scale`` over complete rows; scale is the population
    deviation, or 1 when it is 0 (null mean and scale without rows)."""
    data = complete_rows(df, columns)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(columns):
        aggs += [F.avg(c).alias(f"_m{i}"), F.stddev_pop(c).alias(f"_s{i}")]
    stats = fit(data.agg(*aggs))
    rows = []
    for i, c in enumerate(columns):
        sd = F.col(f"_s{i}")
        rows.append(F.struct(F.lit(c).alias("variable"), F.col("n").alias("n"),
                             F.col(f"_m{i}").alias("mean"),
                             F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias("scale")))
    return stats.select(F.inline(F.array(*rows)))


def standardize(df: DataFrame, columns: Sequence[str], params: DataFrame,
                prefix: str = "z_") -> DataFrame:
    """Complete rows with each column and its z-score ``(x - mean) / scale``,
    using ``params`` as returned by ``scaler_parameters``."""
    wide = params.agg(*[F.max(F.when(F.col("variable") == c, F.col(name))).alias(f"_{name}{i}")
                        for i, c in enumerate(columns) for name in ("mean", "scale")])
    rows = attach(complete_rows(df, columns), fit(wide), [])
    zs = [((F.col(c) - F.col(f"_mean{i}")) / F.col(f"_scale{i}")).alias(prefix + c)
          for i, c in enumerate(columns)]
    return rows.select(*columns, *zs)


def mahalanobis(df: DataFrame, columns: Sequence[str], out: str = "distance") -> DataFrame:
    """Complete rows of ``df`` with their distance from the mean of ``columns`` in
    units of the sample covariance: ``sqrt((x - m)' S^-1 (x - m))``.

    Null in every row if the covariance has no inverse. Columns are scaled to unit
    deviation first, so their units do not matter to that decision."""
    size = len(columns)
    stats = complete_rows(df, columns).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.covar_samp(columns[i], columns[j]).alias(f"c{i}_{j}") for i, j in _pairs(columns)]).first()
    complete = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
    no_distance = complete.withColumn(out, F.lit(None).cast("double"))
    if stats["n"] <= size or any(stats[f"c{i}_{i}"] <= 0 for i in range(size)):
        return no_distance
    deviation = [stats[f"c{i}_{i}"] ** 0.5 for i in range(size)]
    correlation = np.array([[stats[f"c{min(i, j)}_{max(i, j)}"] / (deviation[i] * deviation[j])
                             for j in range(size)] for i in range(size)])
    if np.linalg.matrix_rank(correlation, tol=1e-10, hermitian=True) < size:
        return no_distance
    # Uncorrelated scores of unit variance; the distance is their length.
    whitening = np.linalg.inv(np.linalg.cholesky(correlation))
    z = [(F.col(c).cast("double") - stats[f"m{i}"]) / deviation[i] for i, c in enumerate(columns)]
    scores = [reduce(lambda a, b: a + b, [z[j] * float(whitening[i, j]) for j in range(i + 1)])
              for i in range(size)]
    return complete.withColumn(out, F.sqrt(reduce(lambda a, b: a + b, [s * s for s in scores])))


def linear_fit(df: DataFrame, x: str, y: str, keys: Sequence[str] = ()) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per group over complete rows:
    ``n, slope, intercept, r2``; null slope and intercept when n < 2 or x is
    constant, null r2 also when y is constant."""
    keys = list(keys)
    data = complete_rows(df, [x, y], keys)
    stats = fit((data.groupBy(*keys) if keys else data.groupBy()).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
        F.var_samp(x).alias("_vx"), F.var_samp(y).alias("_vy"), F.covar_samp(x, y).alias("_cxy")), keys)
    ok = (F.col("n") >= 2) & (F.col("_vx") != 0)
    slope = F.when(ok, F.col("_cxy") / F.col("_vx"))
    intercept = F.when(ok, F.col("_my") - slope * F.col("_mx"))
    r2 = F.when(ok & (F.col("_vy") != 0),
                (F.col("_cxy") * F.col("_cxy")) / (F.col("_vx") * F.col("_vy")))
    return stats.select(*keys, "n", slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"))
