"""Exact order statistics without gathering a group's values in one place.

Spark's exact ``percentile`` merges every distinct value of a group into one
buffer in one task, and a global ``row_number`` runs in one task; neither
survives a table of billions of rows or a group holding a third of them.
``select_ranks`` finds the values at given one-based ranks (ties counted
separately) per group in two distributed passes:

1. **Bracket.** One aggregation per group computes the row count, any extra
   statistics the caller asks for, and an approximate quantile sketch
   (``percentile_approx``, rank error at most ``n / accuracy``, merged
   map-side). For each target it reads a value just below and just above the
   target rank, so the exact value lies in ``[lo, hi]``. Groups smaller than
   ``accuracy`` use an unbounded bracket, which is exact and small.
2. **Count and compact.** Each row is replaced by its own value if it falls in
   a bracket and by nothing otherwise; one aggregation grouped by that cell
   counts, per group, the rows of each in-bracket value and, for the rows
   outside every bracket, how many lie below each bracket. The compact table
   holds at most about ``8 n / accuracy`` distinct values per target (fewer
   with repeated values), however skewed the groups are.

A window over the compact table then accumulates counts in value order, and the
target value is the first value whose cumulative count reaches the rank. A
guard raises an error if a bracket ever misses its target, so a result is
never silently wrong.

When a group is so large that its brackets would still hold more than
``max_bracket`` rows (continuous values at around 10^12 rows), refinement
passes narrow them first, until they fit or hold equal values: each counts the
rows below and inside every bracket and sketches the inside values, shrinking
the bracket a few hundred times, so the ordered part stays bounded however
large the table grows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.numeric import numpy_lerp
from ledgerscope.operators.params import attach, fit, join_groups

DEFAULT_ACCURACY = 10_000
# Largest number of rows a bracket may hold before it is narrowed further.
DEFAULT_MAX_BRACKET = 2_000_000
REFINE_GRID = 1000


@dataclass(frozen=True)
class RankTarget:
    """A one-based rank to select: ``rank(n)`` must lie within 2 of ``prob * n``."""

    name: str
    prob: float
    rank: Callable[[Column], Column]


def _values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Keys and the value as double in ``_v``; NaN becomes null so every
    statistic skips it. Rows with a null value are kept so that a group whose
    values are all null still appears (with ``n`` = 0)."""
    v = F.col(value).cast("double")
    return df.select(*[F.col(k) for k in keys], F.when(~F.isnan(v), v).alias("_v"))


def _largest(params: DataFrame, column: str) -> float:
    """Largest value of ``column`` in a fitted parameter table."""
    return params.agg(F.max(column)).first()[0] or 0


def _refine(data: DataFrame, params: DataFrame, probs: list[float], targets: Sequence[RankTarget],
            keys: list[str], extra_names: list[str], accuracy: int) -> DataFrame:
    """One refinement pass: per group and bracket, count the rows below and
    inside the bracket and sketch the inside values at ``REFINE_GRID + 1``
    evenly spaced points; the new bracket is the pair of sketch points around
    the targets' relative position, widened by the sketch's rank error. New
    bounds are computed in the aggregation's own projection, so only scalars
    are collected. Adds ``_inside``, the largest new bracket's row estimate."""
    grid = [j / REFINE_GRID for j in range(REFINE_GRID + 1)]
    bounds = [f"_{side}{i}" for i in range(len(probs)) for side in ("lo", "hi")]
    rows = attach(data.where(F.col("_v").isNotNull()), params.select(*keys, "_n", *bounds), keys)
    v = F.col("_v")
    aggs = [F.max("_n").alias("_n")]
    for i in range(len(probs)):
        inside = v.between(F.col(f"_lo{i}"), F.col(f"_hi{i}"))
        aggs += [F.count_if(v < F.col(f"_lo{i}")).alias(f"_rb{i}"),
                 F.count_if(inside).alias(f"_ri{i}"),
                 F.percentile_approx(F.when(inside, v), grid, accuracy).alias(f"_rs{i}"),
                 F.max(F.col(f"_lo{i}")).alias(f"_lo{i}"), F.max(F.col(f"_hi{i}")).alias(f"_hi{i}")]
    stats = (rows.groupBy(*keys) if keys else rows.groupBy()).agg(*aggs)
    margin = 4.0 / accuracy + 1.0 / REFINE_GRID
    cols, sizes = [], []
    for i, p in enumerate(probs):
        ranks = [t.rank(F.col("_n")) for t in targets if t.prob == p]
        lowest = F.least(*ranks) if len(ranks) > 1 else ranks[0]
        highest = F.greatest(*ranks) if len(ranks) > 1 else ranks[0]
        inside = F.col(f"_ri{i}").cast("double")
        first = (lowest - F.col(f"_rb{i}")).cast("double") / inside
        last = (highest - F.col(f"_rb{i}")).cast("double") / inside
        lo_at = F.greatest(F.lit(0), F.floor((first - F.lit(margin)) * REFINE_GRID).cast("int"))
        hi_at = F.least(F.lit(REFINE_GRID), F.ceil((last + F.lit(margin)) * REFINE_GRID).cast("int"))
        usable = F.col(f"_ri{i}") >= F.lit(accuracy)
        cols += [F.when(usable, F.element_at(f"_rs{i}", lo_at + 1)).otherwise(F.col(f"_lo{i}")).alias(f"_lo{i}"),
                 F.when(usable, F.element_at(f"_rs{i}", hi_at + 1)).otherwise(F.col(f"_hi{i}")).alias(f"_hi{i}")]
        # Equal values are one row to order, however many there are.
        sizes.append(F.when(F.element_at(f"_rs{i}", lo_at + 1) == F.element_at(f"_rs{i}", hi_at + 1), F.lit(0.0))
                     .when(usable, inside * F.lit(2 * margin + 2.0 / REFINE_GRID)).otherwise(inside))
    refined = stats.select(*keys, *cols, F.greatest(*sizes, F.lit(0.0)).alias("_inside"))
    kept = params.select(*keys, "_n", *extra_names)
    return fit(join_groups(kept, refined, keys), keys)


def select_ranks(df: DataFrame, value: str, targets: Sequence[RankTarget],
                 keys: Sequence[str] = (), extra_aggs: Sequence[Column] = (),
                 accuracy: int = DEFAULT_ACCURACY, max_bracket: int = DEFAULT_MAX_BRACKET) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-null values), the ``extra_aggs``
    (computed over the non-null values, which are in column ``_v``) and one
    column per target holding the value at its rank (null when the rank is
    outside ``1..n``).

    ``df`` is read twice, so pass a stored table rather than a long lineage.
    The result is small (one row per group) and already evaluated. Without
    keys it is exactly one row, also for empty input.
    """
    keys = list(keys)
    data = _values(df, keys, value)
    probs = sorted({t.prob for t in targets})
    margin = 4.0 / accuracy
    sketch_probs = []
    for p in probs:
        sketch_probs += [max(0.0, p - margin), min(1.0, p + margin)]

    # Pass 1: counts, caller statistics and the approximate brackets.
    grouped = data.groupBy(*keys) if keys else data.groupBy()
    sketch = grouped.agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", sketch_probs, accuracy).alias("_pa"),
        *extra_aggs,
    )
    exact_small = F.col("_n") < F.lit(accuracy)
    bracket_cols = []
    for i in range(len(probs)):
        lo = F.when(exact_small, F.lit(float("-inf"))).otherwise(F.col("_pa")[2 * i])
        hi = F.when(exact_small, F.lit(float("inf"))).otherwise(F.col("_pa")[2 * i + 1])
        bracket_cols += [lo.alias(f"_lo{i}"), hi.alias(f"_hi{i}")]
    extra_names = [c for c in sketch.columns if c not in keys + ["_n", "_pa"]]
    params = fit(sketch.select(*keys, "_n", *extra_names, *bracket_cols), keys)
    bracket_names = [f"_{side}{i}" for i in range(len(probs)) for side in ("lo", "hi")]
    largest = _largest(params, "_n")
    held = 8.0 * largest / accuracy if largest >= accuracy else 0.0
    while held > max_bracket:
        refined = _refine(data, params, probs, targets, keys, extra_names, accuracy)
        params, before, held = refined.drop("_inside"), held, _largest(refined, "_inside")
        if held >= before:  # as narrow as the sketch can make them
            break
    brackets = params.select(*keys, "_n", *bracket_names)

    # Pass 2: exact counts of in-bracket values and of out-of-bracket rows below each bracket.
    rows = attach(data.where(F.col("_v").isNotNull()), brackets.drop("_n"), keys)
    inside = F.lit(False)
    for i in range(len(probs)):
        inside = inside | F.col("_v").between(F.col(f"_lo{i}"), F.col(f"_hi{i}"))
    compact = rows.groupBy(*keys, F.when(inside, F.col("_v")).alias("_cell")).agg(
        F.count(F.lit(1)).alias("_c"),
        *[F.count_if(F.col("_v") < F.col(f"_lo{i}")).alias(f"_below{i}") for i in range(len(probs))],
    )
    # One window per group: cumulative in-bracket counts in value order, and the
    # out-of-bracket counts below each bracket (carried by the row whose cell is null).
    order = Window.partitionBy(*keys).orderBy("_cell") if keys else Window.orderBy("_cell")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cells = compact.select(
        *keys, "_cell", "_c",
        F.sum(F.when(F.col("_cell").isNotNull(), F.col("_c"))).over(running).alias("_cum"),
        *[F.max(F.when(F.col("_cell").isNull(), F.col(f"_below{i}"))).over(whole).alias(f"_below{i}")
          for i in range(len(probs))],
    ).where(F.col("_cell").isNotNull())
    located = attach(cells, brackets, keys)

    picks = []
    for t in targets:
        i = probs.index(t.prob)
        rank = t.rank(F.col("_n"))
        in_bracket = F.col("_cell").between(F.col(f"_lo{i}"), F.col(f"_hi{i}"))
        upto = F.coalesce(F.col(f"_below{i}"), F.lit(0)) + F.col("_cum")
        picks.append(F.min(F.when(in_bracket & (upto >= rank), F.col("_cell"))).alias(t.name))
        # Guards: the bracket must start at or below the rank and reach it.
        picks.append(F.min(F.when(in_bracket, upto - F.col("_c"))).alias(f"_start_{t.name}"))
        picks.append(F.max(F.when(in_bracket, upto)).alias(f"_end_{t.name}"))
    chosen = fit((located.groupBy(*keys) if keys else located.groupBy()).agg(*picks), keys)
    result = join_groups(params, chosen, keys)

    out = [F.col(k) for k in keys] + [F.col("_n").alias("n")] + [F.col(c) for c in extra_names]
    for t in targets:
        rank = t.rank(F.col("_n"))
        valid = (rank >= 1) & (rank <= F.col("_n"))
        missed = (F.col(f"_start_{t.name}") >= rank) | (F.col(f"_end_{t.name}") < rank) | \
            F.col(t.name).isNull()
        checked = F.when(~valid, F.lit(None).cast("double")).when(
            missed, F.raise_error(F.lit(f"rank bracket missed its target for {t.name}"))
        ).otherwise(F.col(t.name))
        out.append(checked.cast("double").alias(t.name))
    return result.select(*out)


def interpolation_targets(probs: Sequence[float], prefix: str = "q") -> list[RankTarget]:
    """The two ranks around the zero-based position ``p (n - 1)`` for each ``p``."""
    targets = []
    for j, p in enumerate(probs):
        pos = lambda n, p=p: F.lit(p) * (n - F.lit(1)).cast("double")
        targets.append(RankTarget(f"_{prefix}{j}_lo", p,
                                  lambda n, pos=pos: F.floor(pos(n)).cast("long") + F.lit(1)))
        targets.append(RankTarget(f"_{prefix}{j}_hi", p,
                                  lambda n, pos=pos: F.ceil(pos(n)).cast("long") + F.lit(1)))
    return targets


def interpolated(n: Column, p: float, lo: Column, hi: Column) -> Column:
    """Quantile ``p`` by linear interpolation between the values at the two ranks."""
    pos = F.lit(p) * (n - F.lit(1)).cast("double")
    frac = pos - F.floor(pos)
    return F.when(lo.isNotNull(), numpy_lerp(lo, hi, frac))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                    keys: Sequence[str] = (), extra_aggs: Sequence[Column] = (),
                    accuracy: int = DEFAULT_ACCURACY,
                    max_bracket: int = DEFAULT_MAX_BRACKET) -> DataFrame:
    """Quantiles interpolated linearly at zero-based position ``p (n - 1)``
    (for 1, 2, 3, 4 the quartiles are 1.75, 2.5, 3.25), per group.

    Returns ``keys``, ``n``, the extra aggregates and one column per name.
    """
    targets = interpolation_targets(probs)
    ranked = select_ranks(df, value, targets, keys, extra_aggs, accuracy, max_bracket)
    drop = [t.name for t in targets]
    cols = [F.col(c) for c in ranked.columns if c not in drop]
    for j, (p, name) in enumerate(zip(probs, names)):
        cols.append(interpolated(F.col("n"), p, F.col(f"_q{j}_lo"), F.col(f"_q{j}_hi")).alias(name))
    return ranked.select(*cols)


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                     keys: Sequence[str] = (), extra_aggs: Sequence[Column] = (),
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Quantiles from one sketch pass: each is an input value whose rank is
    within ``n / accuracy`` of ``p n`` (``percentile_approx``)."""
    keys = list(keys)
    data = _values(df, keys, value)
    grouped = data.groupBy(*keys) if keys else data.groupBy()
    sketch = grouped.agg(F.count("_v").alias("n"),
                         F.percentile_approx("_v", list(probs), accuracy).alias("_pa"),
                         *extra_aggs)
    cols = [F.col(c) for c in sketch.columns if c != "_pa"]
    cols += [F.col("_pa")[i].alias(name) for i, name in enumerate(names)]
    return fit(sketch.select(*cols), keys)
