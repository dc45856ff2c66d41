"""Equal-width histograms with an automatically chosen bin count.

The bin width is the smaller of the Sturges (1926) width
``(max - min) / (log2(n) + 1)`` and the Freedman-Diaconis (1981) width
``2 iqr n^(-1/3)``, Sturges alone when the interquartile range is 0; there
are ``ceil((max - min) / width)`` bins with edges ``min + i (max - min) / bins``
(the last edge is the maximum), each closed on the left and the last on both
sides. A constant column gets one bin of width 1 around its value.

Only per-group parameters leave the executors; every value is binned where it
is stored and counted with partial aggregation, and empty bins come from
exploding the bin range of each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.params import attach

BIN_CHUNK = 4096
from ledgerscope.operators.ranks import (
    DEFAULT_ACCURACY,
    approx_quantiles,
    exact_quantiles,
)


def bin_parameters(df: DataFrame, column: str, keys: Sequence[str] = (),
                   approximate: bool = False, accuracy: int = DEFAULT_ACCURACY,
                   bins: int | None = None) -> DataFrame:
    """Per group: ``n, _a`` (min), ``_b`` (max), ``_nbins`` and ``_step``;
    ``bins`` fixes the bin count instead of choosing it."""
    keys = list(keys)
    quant = approx_quantiles if approximate else exact_quantiles
    q = quant(df, column, [0.25, 0.75], ["_q1", "_q3"], keys,
              [F.min("_v").alias("_a"), F.max("_v").alias("_b")], accuracy)
    a, b, n = F.col("_a"), F.col("_b"), F.col("n").cast("double")
    sturges = (b - a) / (F.log2(n) + F.lit(1.0))
    fd = F.lit(2.0) * (F.col("_q3") - F.col("_q1")) * F.pow(n, F.lit(-1.0 / 3.0))
    width = F.when(fd > 0, F.least(fd, sturges)).otherwise(sturges)
    chosen = F.lit(bins) if bins else F.ceil((b - a) / width)
    nbins = F.when(a == b, F.lit(1)).otherwise(chosen).cast("int")
    return (q.where(F.col("n") > 0)
            .select(*keys, "n", "_a", "_b", nbins.alias("_nbins"))
            .withColumn("_step", (F.col("_b") - F.col("_a")) / F.col("_nbins")))


def _lower(i):
    return F.when(F.col("_a") == F.col("_b"), F.col("_a") - F.lit(0.5)).otherwise(
        F.col("_a") + i * F.col("_step"))


def _upper(i):
    return (F.when(F.col("_a") == F.col("_b"), F.col("_a") + F.lit(0.5))
            .when(i + F.lit(1) >= F.col("_nbins"), F.col("_b"))
            .otherwise(F.col("_a") + (i + F.lit(1)) * F.col("_step")))


def bin_index(value: str):
    """Bin of ``value`` given the group's ``_a, _b, _nbins, _step`` columns.

    The first guess scales the offset from the minimum; it is then moved by one
    bin if floating point put it on the wrong side of an edge, so that the
    count follows the edges exactly.
    """
    v = F.col(value)
    a, b, nb = F.col("_a"), F.col("_b"), F.col("_nbins")
    guess = F.least(F.floor((v - a) / (b - a) * nb).cast("int"), nb - F.lit(1))
    adjusted = (F.when(v < _lower(guess), guess - F.lit(1))
                .when((v >= _upper(guess)) & (guess < nb - F.lit(1)), guess + F.lit(1))
                .otherwise(guess))
    return F.when(a == b, F.lit(0)).otherwise(adjusted)


def bin_grid(params: DataFrame, keys: Sequence[str], chunk: int = BIN_CHUNK) -> DataFrame:
    """Every bin index ``0 .. _nbins - 1`` of every group, generated in chunks.

    The automatic rule can ask for very many bins on a heavy-tailed column, so
    bins are not exploded from one array in one task: each group first yields
    one row per chunk of ``chunk`` bins, the chunks are spread over the
    cluster, and each task expands its own chunks.
    """
    chunks = params.select(
        *keys, "_a", "_b", "_nbins", "_step",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_nbins") - F.lit(1)) / F.lit(chunk)).cast("int")))
        .alias("_chunk"))
    first = F.col("_chunk") * F.lit(chunk)
    last = F.least(first + F.lit(chunk - 1), F.col("_nbins") - F.lit(1))
    spread = chunks.repartition("_chunk", *keys)
    return spread.select(*keys, "_a", "_b", "_nbins", "_step",
                         F.explode(F.sequence(first, last)).alias("bin"))


def histogram(df: DataFrame, column: str, keys: Sequence[str] = (), approximate: bool = False,
              accuracy: int = DEFAULT_ACCURACY, bins: int | None = None) -> DataFrame:
    """``keys, bin, lower, upper, count`` per group over the non-null values,
    empty bins included; a group's counts sum to its number of values.

    With ``approximate`` the interquartile range that sets the bin count comes
    from an approximate sketch; bins and counts are still exact for that count.
    """
    keys = list(keys)
    params = bin_parameters(df, column, keys, approximate, accuracy, bins)
    values = df.select(*keys, F.col(column).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    binned = attach(values, params, keys).select(*keys, bin_index("_v").alias("bin"))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bin_grid(params, keys)
    renamed = counts.select(*[F.col(k).alias(f"_c_{k}") for k in keys],
                            F.col("bin").alias("_c_bin"), "count")
    cond = [grid[k].eqNullSafe(F.col(f"_c_{k}")) for k in keys] + [grid["bin"] == F.col("_c_bin")]
    joined = grid.join(renamed, cond, "left")
    i = F.col("bin")
    return joined.select(*keys, i.cast("int").alias("bin"), _lower(i).alias("lower"),
                         _upper(i).alias("upper"),
                         F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
