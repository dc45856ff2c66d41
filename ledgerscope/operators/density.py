"""Gaussian kernel density curves per variable and hue group.

For a group of ``n_g`` values out of ``N`` values of the variable (all groups):
bandwidth ``h = sd_g * n_g^(-1/5)`` (Scott, 1992); a grid of ``gridsize``
points from ``min - cut h`` to ``max + cut h``; and
``density(x) = sum_u exp(-((x - u) / h)^2 / 2) / (N h sqrt(2 pi))``, so all
groups of a variable together integrate to about 1. Groups with fewer than two
values or zero variance have no curve (but count towards ``N``).

Cost control, exact path: values are first reduced to ``(value, weight)``
pairs, and each pair only visits grid points within ``39 h``; beyond that the
kernel underflows to exactly 0.0 in double precision, so the sums are
unchanged while a heavy-tailed variable touches a few grid points per value
instead of all of them.

Approximate path: values are linearly binned onto a fine grid of spacing
``delta`` before the kernel sums. The binning error is at most
``delta^2 / (8 h^2)`` of the kernel height per value, and the largest density
of a curve is at least its mass over the grid width, so choosing
``delta = h * min(0.05, 0.5 * sqrt(0.2 h / (hi - lo)))`` keeps every density
within a quarter of 1% of the curve's maximum. The work no longer grows with
the row count, only with the number of occupied bins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.operators.params import attach, fit
from ledgerscope.operators.stats import long_values

UNDERFLOW_REACH = 39.0


def curve_parameters(long: DataFrame, hue: str, gridsize: int = 200, cut: float = 3.0) -> DataFrame:
    """Per ``(variable, hue)`` with a curve: ``_n, _total, _h, _lo, _hi, _step``."""
    stats = long.groupBy("variable", hue).agg(
        F.count("value").alias("_n"), F.stddev_samp("value").alias("_sd"),
        F.min("value").alias("_min"), F.max("value").alias("_max"))
    stats = stats.withColumn("_total", F.sum("_n").over(Window.partitionBy("variable")))
    h = F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    params = (stats.where((F.col("_n") >= 2) & (F.col("_sd") > 0))
              .withColumn("_h", h)
              .withColumn("_lo", F.col("_min") - F.lit(cut) * F.col("_h"))
              .withColumn("_hi", F.col("_max") + F.lit(cut) * F.col("_h")))
    return fit(params.withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(gridsize - 1)).select(
        "variable", hue, "_n", "_total", "_h", "_lo", "_hi", "_step"), ["variable", hue])


def _grid_x(i, gridsize):
    return F.when(i == F.lit(gridsize - 1), F.col("_hi")).otherwise(F.col("_lo") + i * F.col("_step"))


def _kernel_sums(points: DataFrame, params: DataFrame, hue: str, gridsize: int) -> DataFrame:
    """Density on every grid point from ``(variable, hue, _u, _w)`` weighted points."""
    rows = attach(points, params, ["variable", hue])
    reach = F.lit(UNDERFLOW_REACH) * F.col("_h")
    first = F.greatest(F.lit(0), F.ceil((F.col("_u") - reach - F.col("_lo")) / F.col("_step")).cast("int"))
    last = F.least(F.lit(gridsize - 1),
                   F.floor((F.col("_u") + reach - F.col("_lo")) / F.col("_step")).cast("int"))
    near = rows.where(first <= last).select(
        "variable", hue, "_u", "_w", "_h", "_lo", "_hi", "_step",
        F.explode(F.sequence(first, last)).alias("grid_index"))
    z = (_grid_x(F.col("grid_index"), gridsize) - F.col("_u")) / F.col("_h")
    sums = near.groupBy("variable", hue, "grid_index").agg(
        F.sum(F.col("_w") * F.exp(F.lit(-0.5) * z * z)).alias("_s"))
    grid = params.select("variable", hue, "_total", "_h", "_lo", "_hi", "_step",
                         F.explode(F.sequence(F.lit(0), F.lit(gridsize - 1))).alias("grid_index"))
    s = sums.select(F.col("variable").alias("_sv"), F.col(hue).alias("_sh"),
                    F.col("grid_index").alias("_si"), "_s")
    joined = grid.join(s, [grid["variable"] == s["_sv"], grid[hue].eqNullSafe(s["_sh"]),
                           grid["grid_index"] == s["_si"]], "left")
    norm = F.col("_total").cast("double") * F.col("_h") * F.lit(math.sqrt(2.0 * math.pi))
    return joined.select(
        "variable", hue, F.col("grid_index").cast("int").alias("grid_index"),
        _grid_x(F.col("grid_index"), gridsize).alias("x"),
        (F.coalesce(F.col("_s"), F.lit(0.0)) / norm).alias("density"))


def kde_curves(df: DataFrame, columns: Sequence[str], hue: str, gridsize: int = 200,
               cut: float = 3.0, approximate: bool = False) -> DataFrame:
    """``variable, <hue>, grid_index, x, density`` for every curve."""
    long = long_values(df, columns, [hue]).where(F.col("value").isNotNull() & ~F.isnan("value"))
    params = curve_parameters(long, hue, gridsize, cut)
    if not approximate:
        points = long.groupBy("variable", hue, F.col("value").alias("_u")).agg(
            F.count(F.lit(1)).cast("double").alias("_w"))
        return _kernel_sums(points, params, hue, gridsize)
    delta_rel = F.least(F.lit(0.05), F.lit(0.5) * F.sqrt(
        F.lit(0.2) * F.col("_h") / (F.col("_hi") - F.col("_lo"))))
    binning = params.select("variable", hue, "_lo", (F.col("_h") * delta_rel).alias("_delta"))
    rows = attach(long, binning, ["variable", hue])
    t = (F.col("value") - F.col("_lo")) / F.col("_delta")
    j = F.floor(t).cast("long")
    frac = t - j
    spread = rows.select("variable", hue, "_lo", "_delta", F.inline(F.array(
        F.struct(j.alias("_j"), (F.lit(1.0) - frac).alias("_w")),
        F.struct((j + F.lit(1)).alias("_j"), frac.alias("_w")))))
    binned = spread.groupBy("variable", hue, "_j").agg(
        F.sum("_w").alias("_w"), F.max("_lo").alias("_lo"), F.max("_delta").alias("_delta"))
    points = binned.select("variable", hue, (F.col("_lo") + F.col("_j") * F.col("_delta")).alias("_u"),
                           "_w")
    return _kernel_sums(points, params, hue, gridsize)
