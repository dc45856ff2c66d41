"""Queries without an exact result, checked against brute force on the data:
rank-error bounds of the sketches, density error, sample size, export counts."""

import math

import numpy as np
import pytest

from ledgerscope.operators.cleaning import PERCENTAGE
from ledgerscope.plans import analysis, charts, snapshot
from tests.support import sf_dir

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def pct(spark):
    clean = analysis.clean_payments_table(spark, sf_dir(FOLDER))
    return np.sort(np.array([r[0] for r in clean.select(PERCENTAGE).collect() if r[0] is not None]))


def within_rank(values, v, target, tol):
    """True when v is an input value whose rank interval lies within tol of target."""
    below = np.searchsorted(values, v, side="left")
    upto = np.searchsorted(values, v, side="right")
    return upto > below and below - tol <= target <= upto + tol


def test_approx_quartiles_meet_rank_bound(spark, pct):
    row = analysis.approx_margin_percentage_quartiles(spark, sf_dir(FOLDER)).first()
    n = len(pct)
    assert row.n == n
    for p, v in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
        assert within_rank(pct, v, p * n, 0.001 * n)


def test_approx_outlier_count_is_exact_for_its_fences(spark, pct):
    row = analysis.approx_outlier_count(spark, sf_dir(FOLDER)).first()
    n = len(pct)
    assert within_rank(pct, row.q1, 0.25 * n, 0.001 * n) and within_rank(pct, row.q3, 0.75 * n, 0.001 * n)
    iqr = row.q3 - row.q1
    assert row.lower_fence == pytest.approx(row.q1 - 1.5 * iqr, rel=1e-9)
    assert row.outlier_count == int(((pct < row.lower_fence) | (pct > row.upper_fence)).sum())


def test_approx_winsorization_bounds(spark, pct):
    row = analysis.approx_winsorization_bounds(spark, sf_dir(FOLDER)).first()
    n = len(pct)
    k = n // 20
    tol = 0.001 * n
    for v, rank in ((row.low_bound, k + 1), (row.high_bound, n - k)):
        below = np.searchsorted(pct, v, side="left")
        upto = np.searchsorted(pct, v, side="right")
        assert upto > below and below + 1 - tol <= rank <= upto + tol
    assert row.clamped_rows == int(((pct < row.low_bound) | (pct > row.high_bound)).sum())


def test_approx_summary(spark):
    exact = {r.variable: r for r in analysis.eda_summary(spark, sf_dir(FOLDER)).collect()}
    approx = {r.variable: r for r in analysis.approx_eda_summary(spark, sf_dir(FOLDER)).collect()}
    clean = analysis.clean_payments_table(spark, sf_dir(FOLDER))
    for name in analysis.NUMERIC_COLUMNS:
        a, e = approx[name], exact[name]
        for stat in ("count", "mean", "std", "min", "max"):
            assert a[stat] == pytest.approx(e[stat], rel=1e-9)
        values = np.sort(np.array([float(r[0]) for r in clean.select(name).collect() if r[0] is not None]))
        for p, stat in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert within_rank(values, a[stat], p * len(values), 0.001 * len(values))


def test_approx_histogram_counts_are_exact_for_its_bins(spark):
    rows = charts.approx_amount_histogram(spark, sf_dir(FOLDER)).orderBy("bin").collect()
    clean = analysis.clean_payments_table(spark, sf_dir(FOLDER))
    xs = np.array([float(r[0]) for r in clean.select("payment_amount").collect() if r[0] is not None])
    edges = [r.lower for r in rows] + [rows[-1].upper]
    counts, _ = np.histogram(xs, bins=np.array(edges))
    assert [r["count"] for r in rows] == list(counts)
    assert sum(r["count"] for r in rows) == len(xs)


def test_approx_density_within_one_percent_of_curve_maximum(spark):
    exact = {(r.variable, r.project_state, r.grid_index): (r.x, r.density)
             for r in charts.joint_plot_margins(spark, sf_dir(FOLDER)).collect()}
    approx = {(r.variable, r.project_state, r.grid_index): (r.x, r.density)
              for r in charts.approx_marginal_density(spark, sf_dir(FOLDER)).collect()}
    assert exact.keys() == approx.keys()
    peaks = {}
    for (v, s, _), (_, d) in exact.items():
        peaks[(v, s)] = max(peaks.get((v, s), 0.0), d)
    for key, (x, d) in exact.items():
        ax, ad = approx[key]
        assert ax == pytest.approx(x, rel=1e-9, abs=1e-9)
        assert abs(ad - d) <= 0.01 * peaks[key[:2]]


def test_scatter_sample_size_and_membership(spark):
    full = charts.winsorized_scatter(spark, sf_dir(FOLDER))
    n = full.count()
    sample = charts.scatter_sample(spark, sf_dir(FOLDER), seed=5)
    m = sample.count()
    assert abs(m - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99) + 1
    assert sample.subtract(full).count() == 0


def test_chart_export_reports_each_chart(spark):
    folder = sf_dir("sf0.001")
    written = {r.chart: r.rows_written for r in snapshot.chart_data_export(spark, folder).collect()}
    assert written["histogram_payment_amount"] == charts.payment_amount_histogram(spark, folder).count()
    assert written["pair_plot_points"] == charts.pair_plot_points(spark, folder).count()
    assert written["covariance_heatmap"] == 9 and written["boxplot_margin_percentage"] == 1
    assert set(written) == set(snapshot.CHARTS)
