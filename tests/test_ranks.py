"""Exact rank selection against NumPy, on the small-group path and, with a
tiny sketch accuracy, on the bracketed path used for large groups."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerscope.operators.ranks import exact_quantiles
from ledgerscope.operators.stats import winsor_bounds

values = st.lists(st.one_of(st.integers(-50, 50).map(float),
                            st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)),
                  min_size=1, max_size=300)


def _df(spark, xs, groups=None):
    if groups is None:
        return spark.createDataFrame([(x,) for x in xs], "v double")
    return spark.createDataFrame(list(zip(groups, xs)), "g string, v double")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=values, accuracy=st.sampled_from([8, 50, 10_000]))
def test_quartiles_match_numpy(spark, xs, accuracy):
    row = exact_quantiles(_df(spark, xs), "v", [0.25, 0.5, 0.75], ["q1", "q2", "q3"],
                          accuracy=accuracy).first()
    expected = np.percentile(np.array(xs), [25, 50, 75])
    assert row.n == len(xs)
    assert [row.q1, row.q2, row.q3] == pytest.approx(list(expected), rel=1e-12, abs=1e-9)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=values, accuracy=st.sampled_from([8, 10_000]))
def test_winsor_bounds_are_order_statistics(spark, xs, accuracy):
    row = winsor_bounds(_df(spark, xs), "v", accuracy=accuracy).first()
    s = sorted(xs)
    k = len(xs) // 20
    assert (row.winsor_low, row.winsor_high) == (s[k], s[len(xs) - k - 1])


def test_grouped_quantiles_with_hot_group(spark):
    rng = np.random.default_rng(7)
    hot = rng.integers(0, 40, 3000).astype(float)      # one group holds most rows, many ties
    cold = rng.normal(0, 1, 40)
    groups = ["hot"] * len(hot) + ["cold"] * len(cold) + [None] * 3
    xs = [float(x) for x in hot] + [float(x) for x in cold] + [1.0, 2.0, 3.0]
    out = {r.g: r for r in exact_quantiles(_df(spark, xs, groups), "v", [0.1, 0.5, 0.9],
                                           ["a", "b", "c"], keys=["g"], accuracy=64).collect()}
    for name, data in (("hot", hot), ("cold", cold), (None, np.array([1.0, 2.0, 3.0]))):
        assert [out[name].a, out[name].b, out[name].c] == pytest.approx(
            list(np.percentile(data, [10, 50, 90])), rel=1e-12)


def test_known_small_cases(spark):
    row = exact_quantiles(_df(spark, [1.0, 2.0, 3.0, 4.0]), "v", [0.25, 0.5, 0.75], ["a", "b", "c"]).first()
    assert (row.a, row.b, row.c) == (1.75, 2.5, 3.25)
    for n, bounds in ((19, (1, 19)), (20, (2, 19)), (40, (3, 38))):
        row = winsor_bounds(_df(spark, [float(i) for i in range(1, n + 1)]), "v").first()
        assert (row.winsor_low, row.winsor_high) == bounds


def test_empty_and_null_input(spark):
    empty = spark.createDataFrame([], "v double")
    row = exact_quantiles(empty, "v", [0.5], ["m"]).first()
    assert row.n == 0 and row.m is None
    nulls = spark.createDataFrame([(None,), (5.0,)], "v double")
    row = exact_quantiles(nulls, "v", [0.5], ["m"]).first()
    assert (row.n, row.m) == (1, 5.0)


@pytest.mark.parametrize("seed", [1, 2])
def test_refined_brackets_stay_exact(spark, seed):
    rng = np.random.default_rng(seed)
    xs = list(rng.normal(0, 1, 3000)) + [float(x) for x in rng.integers(0, 5, 500)]
    groups = ["a"] * 2000 + ["b"] * 1500
    df = _df(spark, [float(x) for x in xs], groups)
    out = {r.g: r for r in exact_quantiles(df, "v", [0.05, 0.5, 0.95], ["a", "b", "c"], keys=["g"],
                                           accuracy=100, max_bracket=10).collect()}
    data = np.array(xs)
    for name, part in (("a", data[:2000]), ("b", data[2000:])):
        assert [out[name].a, out[name].b, out[name].c] == pytest.approx(
            list(np.percentile(part, [5, 50, 95])), rel=1e-12)
    row = winsor_bounds(_df(spark, [float(x) for x in xs]), "v", accuracy=100).first()
    s = sorted(xs)
    k = len(xs) // 20
    assert (row.winsor_low, row.winsor_high) == (s[k], s[len(xs) - k - 1])


def test_statistics_do_not_depend_on_partitioning(spark):
    from ledgerscope.operators.histogram import histogram
    from ledgerscope.operators.stats import box_stats, describe
    rng = np.random.default_rng(5)
    rows = [(str(g), float(x)) for g, x in zip(rng.integers(0, 3, 2000), np.round(rng.lognormal(2, 1, 2000), 2))]
    base = spark.createDataFrame(rows, "g string, v double")
    results = []
    for df in (base.coalesce(1), base.repartition(7), base.repartition(3, "g")):
        results.append((
            sorted(tuple(r) for r in describe(df, ["v"], keys=["g"], accuracy=50).collect()),
            sorted(tuple(r) for r in box_stats(df, "v", keys=["g"], accuracy=50).collect()),
            sorted(tuple(r) for r in histogram(df, "v").collect()),
        ))
    for other in results[1:]:
        for a, b in zip(results[0], other):
            assert len(a) == len(b)
            for ra, rb in zip(a, b):
                for x, y in zip(ra, rb):
                    assert x == pytest.approx(y, rel=1e-12) if isinstance(x, float) else x == y
