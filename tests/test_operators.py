"""Small operator cases: rounding, labels, histogram edges, cleaning details,
winsorization properties, density against a direct sum."""

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerscope.functions.formatting import fixed_decimal_label
from ledgerscope.functions.numeric import rint_round
from ledgerscope.operators.cleaning import (
    clean_table,
    cleaning_stage_counts,
    deduplicate,
    drop_placeholders,
    duplicate_rows,
    sentinel_to_null,
)
from ledgerscope.operators.density import kde_curves
from ledgerscope.operators.histogram import histogram
from ledgerscope.operators.stats import box_stats, covariance_matrix, mahalanobis, winsorize
from pyspark.sql import functions as F


def test_rounding_is_half_even_on_the_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (1.015,), (2.5,), (None,)], "x double")
    got = [r.y for r in df.select(rint_round(F.col("x"), 2).alias("y")).collect()]
    assert got == [0.12, 0.55, 1.01, 2.5, None]


def test_labels_are_correctly_rounded(spark):
    df = spark.createDataFrame([(1.015625,), (1.25,), (-0.662014,), (None,)], "x double")
    got = [r.l for r in df.select(fixed_decimal_label(F.col("x"), 5).alias("l")).collect()]
    assert got == ["1.01562", "1.25000", "-0.66201", None]


def test_histogram_edges_follow_floating_point(spark):
    xs = [i / 10 for i in range(11)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = histogram(df, "x", bins=10).orderBy("bin").collect()
    assert [r["count"] for r in rows] == list(np.histogram(xs, bins=10)[0])
    assert [r["count"] for r in rows] == [1, 1, 2, 0, 1, 2, 1, 0, 1, 2]


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = histogram(df, "x").collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in rows] == [(0, 2.5, 3.5, 2)]


def test_auto_bins_match_numpy_rule(spark):
    rng = np.random.default_rng(3)
    xs = np.round(rng.lognormal(3, 1, 500), 2)
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    rows = histogram(df, "x").orderBy("bin").collect()
    q1, q3 = np.percentile(xs, [25, 75])
    width = min(2 * (q3 - q1) * len(xs) ** (-1 / 3), np.ptp(xs) / (np.log2(len(xs)) + 1))
    nbins = int(np.ceil(np.ptp(xs) / width))
    counts, _ = np.histogram(xs, bins=nbins, range=(xs.min(), xs.max()))
    assert [r["count"] for r in rows] == list(counts)


def test_placeholders_match_whole_cells_only(spark):
    # Made-up segment values, one exact placeholder and two near misses.
    df = spark.createDataFrame([("N/A",), ("n/a",), ("N/A ",), ("retail",)], "segment string")
    assert drop_placeholders(df).count() == 3
    assert [r.segment for r in sentinel_to_null(df).collect()] == [None, "n/a", "N/A ", "retail"]


def test_zero_amount_gives_null_percentage(spark):
    wide = spark.createDataFrame([(0.0, 10.0)], "payment_amount double, project_profit_margin double")
    wide = wide.selectExpr("CAST(payment_amount AS DECIMAL(18,2)) payment_amount",
                           "CAST(project_profit_margin AS DECIMAL(18,2)) project_profit_margin")
    row = clean_table(wide, ["payment_amount", "project_profit_margin"]).first()
    assert row.profit_margin_percentage is None


def test_winsorize_keeps_rows_nulls_and_is_idempotent(spark):
    xs = [float(i) for i in range(1, 41)] + [None]
    df = spark.createDataFrame([(x, i) for i, x in enumerate(xs)], "v double, id int")
    once = winsorize(df, "v")
    twice = winsorize(once, "v")
    a = sorted((r.id, r.v) for r in once.collect())
    assert len(a) == 41 and (40, None) in a
    assert sorted(r.v for r in once.collect() if r.v is not None)[:4] == [3.0, 3.0, 3.0, 4.0]
    assert a == sorted((r.id, r.v) for r in twice.collect())


def test_constant_column_covariance_and_box(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (4.0, 5.0)], "a double, c double")
    cells = {(r.row_var, r.col_var): r.value for r in
             covariance_matrix(df, ["a", "c"], standardized=True).collect()}
    assert cells[("a", "c")] == 0.0 and cells[("c", "c")] == 0.0
    assert cells[("a", "a")] == pytest.approx(1.5)
    one = spark.createDataFrame([(1.0, 2.0)], "a double, c double")
    assert all(r.value is None for r in covariance_matrix(one, ["a", "c"]).collect())
    box = box_stats(df, "c").first()
    assert (box.q1, box.whisker_low, box.whisker_high, box.flier_count) == (5.0, 5.0, 5.0, 0)


def test_density_matches_direct_sum(spark):
    rng = np.random.default_rng(11)
    xs = np.round(rng.normal(50, 10, 300), 1)
    hue = np.where(np.arange(300) < 200, "a", "b")
    df = spark.createDataFrame([(str(h), float(x)) for h, x in zip(hue, xs)], "h string, x double")
    exact = {(r.h, r.grid_index): (r.x, r.density) for r in kde_curves(df, ["x"], "h").collect()}
    approx = {(r.h, r.grid_index): r.density for r in kde_curves(df, ["x"], "h", approximate=True).collect()}
    for g in ("a", "b"):
        data = xs[hue == g]
        h = data.std(ddof=1) * len(data) ** -0.2
        grid = np.linspace(data.min() - 3 * h, data.max() + 3 * h, 200)
        dens = np.exp(-0.5 * ((grid[:, None] - data[None, :]) / h) ** 2).sum(1) / (len(xs) * h * math.sqrt(2 * math.pi))
        got = np.array([exact[(g, i)][1] for i in range(200)])
        assert got == pytest.approx(dens, rel=1e-9, abs=1e-15)
        approx_curve = np.array([approx[(g, i)] for i in range(200)])
        assert np.max(np.abs(approx_curve - dens)) <= 0.01 * dens.max()


def test_quartiles_of_many_groups(spark):
    from ledgerscope.operators.ranks import exact_quantiles
    values = np.random.default_rng(3).normal(size=(3000, 4))
    df = spark.createDataFrame([(g, float(v)) for g, row in enumerate(values) for v in row], "g long, v double")
    got = {r.g: r.m for r in exact_quantiles(df, "v", [0.25], ["m"], keys=["g"]).collect()}
    assert [got[g] for g in range(3000)] == pytest.approx(list(np.percentile(values, 25, axis=1)), rel=1e-12)


def test_literal_tables_round_trip_values(spark):
    from decimal import Decimal
    from ledgerscope.operators.params import literal_table
    schema = "s string, d double, m decimal(18,2), n bigint, b boolean"
    # Made-up values that need escaping or special spelling.
    rows = [("it's \\ é", float("-inf"), Decimal("12.30"), 7, True), (None, 0.1, None, None, None)]
    df = literal_table(spark, rows, spark.createDataFrame([], schema).schema)
    assert [tuple(r) for r in df.collect()] == rows


def test_bin_grid_is_complete_across_chunks(spark):
    from ledgerscope.operators.histogram import bin_grid
    params = spark.createDataFrame([("a", 0.0, 1.0, 10, 0.1), ("b", 0.0, 1.0, 1, 1.0)],
                                   "g string, _a double, _b double, _nbins int, _step double")
    got = sorted((r.g, r.bin) for r in bin_grid(params, ["g"], chunk=3).collect())
    assert got == [("a", i) for i in range(10)] + [("b", 0)]


def _numpy_auto_histogram(xs):
    xs = np.asarray(xs, dtype=float)
    a, b = xs.min(), xs.max()
    if a == b:
        return [len(xs)]
    q1, q3 = np.percentile(xs, [25, 75])
    sturges = (b - a) / (np.log2(len(xs)) + 1)
    fd = 2 * (q3 - q1) * len(xs) ** (-1 / 3)
    width = min(fd, sturges) if fd > 0 else sturges
    return list(np.histogram(xs, bins=int(np.ceil((b - a) / width)), range=(a, b))[0])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=st.lists(st.one_of(st.integers(-20, 20).map(float),
                             st.floats(-1e4, 1e4, allow_nan=False).map(lambda v: round(v, 2))),
                   min_size=1, max_size=200))
def test_auto_histogram_matches_numpy(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = histogram(df, "x").orderBy("bin").collect()
    counts = [r["count"] for r in rows]
    assert sum(counts) == len(xs)
    assert counts == _numpy_auto_histogram(xs)


def test_distance_from_the_bulk_matches_the_matrix_formula(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 3)) @ np.array([[3.0, 1, 0], [0, 2, 500], [0, 0, 1]]) + [10, -4, 1e6]
    df = spark.createDataFrame([tuple(map(float, row)) for row in x], "a double, b double, c double")
    rows = mahalanobis(df, ["a", "b", "c"]).collect()
    centred = np.array([row[:3] for row in rows]) - x.mean(axis=0)
    expected = np.sqrt(np.einsum("ij,jk,ik->i", centred, np.linalg.inv(np.cov(x.T)), centred))
    assert [row.distance for row in rows] == pytest.approx(expected)
    assert sum(row.distance ** 2 for row in rows) == pytest.approx(3 * 199)


def test_distance_is_null_without_an_inverse(spark):
    rows = [(float(i), float(i * i), float(3 * i + i * i)) for i in range(20)]
    for data in (rows, rows[:3], [(1.0, b, c * b) for _, b, c in rows]):
        df = spark.createDataFrame(data, "a double, b double, c double")
        got = mahalanobis(df, ["a", "b", "c"]).collect()
        assert len(got) == len(data) and all(row.distance is None for row in got)
    assert mahalanobis(df.limit(0), ["a", "b", "c"]).collect() == []


def grouped_before_shuffle(df):
    """Whether rows are grouped before the shuffle that brings equal ones together."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Aggregate" in plan.rsplit("Exchange hashpartitioning", 1)[1]


def test_stage_counts_bring_equal_rows_together_first(spark):
    rows = [("a", 1), ("a", 1), (None, 1), (None, 1), ("N/A", 2), ("b", 3)]
    counts = cleaning_stage_counts(spark.createDataFrame(rows, "name string, n int"), ["name", "n"])
    assert [r.row_count for r in counts.orderBy("stage_order").collect()] == [6, 4, 3, 2]
    assert not grouped_before_shuffle(counts)


def test_duplicate_rows_bring_equal_rows_together_first(spark):
    found = duplicate_rows(spark.createDataFrame([("a", 1), ("a", 1), (None, 1), (None, 1), ("b", 3)], "name string, n int"), ["name", "n"])
    assert sorted(map(str, found.collect())) == ["Row(name='a', n=1, occurrences=2)", "Row(name=None, n=1, occurrences=2)"]
    assert not grouped_before_shuffle(found)


def test_deduplicating_brings_equal_rows_together_first(spark):
    once = deduplicate(spark.createDataFrame([("a", 1), ("a", 1), (None, 1), (None, 1), ("b", 3)], "name string, n int"))
    assert sorted(map(str, once.collect())) == ["Row(name='a', n=1)", "Row(name='b', n=3)", "Row(name=None, n=1)"]
    assert not grouped_before_shuffle(once)


def test_deduplicating_by_some_columns_leaves_the_others_as_they_are(spark):
    once = deduplicate(spark.createDataFrame([("a", -0.0), ("a", -0.0), (None, 1.5), (None, 1.5)], "name string, x double"), ["name"])
    assert sorted(map(str, once.collect())) == ["Row(name='a', x=-0.0)", "Row(name=None, x=1.5)"]
    assert not grouped_before_shuffle(once)
