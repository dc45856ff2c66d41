"""Expected values on the thirteen-payment warehouse (see tests/golden.py)."""

import tempfile
from decimal import Decimal

import pytest

from ledgerscope.plans import analysis, charts, reports
from tests.golden import write_golden


@pytest.fixture(scope="module")
def golden(spark):
    return write_golden(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_star_join_keeps_unpaid_customers(spark, golden):
    wide = reports.star_join_wide(spark, golden)
    assert wide.count() == 14
    unpaid = wide.where("payment_key IS NULL").collect()
    assert [r.dim_customer_key for r in unpaid] == [4]


def test_projects_per_year_counts_payment_rows(spark, golden):
    rows = [tuple(r) for r in reports.projects_per_year(spark, golden).collect()]
    assert rows == [(2022, 4), (2023, 4)]


def test_margin_by_month(spark, golden):
    rows = [tuple(r) for r in reports.margin_by_month_range(spark, golden, 1, 6).collect()]
    assert rows == [(1, "January", Decimal("1600.00")), (3, "March", Decimal("1000.00")), (6, "June", None)]
    rows = [tuple(r) for r in reports.margin_by_month_range(spark, golden, 0, 6).collect()]
    assert rows[0] == (0, "N/A", Decimal("200.00"))
    assert reports.margin_by_month_range(spark, golden, 6, 1).count() == 0


def test_cleaning_stages(spark, golden):
    counts = [r.row_count for r in analysis.cleaning_stage_counts(spark, golden).orderBy("stage_order").collect()]
    assert counts == [14, 13, 7, 5]
    clean = analysis.clean_payments_table(spark, golden)
    got = sorted(r.profit_margin_percentage for r in clean.collect())
    assert got == [20.0, 25.0, 25.0, 30.0, 300.0]


def test_summary(spark, golden):
    rows = {r.variable: r for r in analysis.eda_summary(spark, golden).collect()}
    amount = rows["payment_amount"]
    assert (amount["count"], amount.mean, amount["min"], amount.p25, amount.p50, amount.p75, amount["max"]) == \
        (5, 980.0, 100.0, 800.0, 1000.0, 1000.0, 2000.0)
    assert amount.std == pytest.approx(679.70582, abs=1e-5)
    pct = rows["profit_margin_percentage"]
    assert (pct.p25, pct.p50, pct.p75) == (25.0, 25.0, 30.0)
    assert pct.std == pytest.approx(123.03455, abs=1e-5)


def test_fences_box_and_outliers(spark, golden):
    f = analysis.margin_percentage_fences(spark, golden).first()
    assert (f.lower_fence, f.upper_fence) == (17.5, 37.5)
    box = charts.percentage_box(analysis.clean_payments_table(spark, golden)).first()
    assert (box.whisker_low, box.whisker_high, box.flier_count) == (20.0, 30.0, 1)
    out = analysis.margin_percentage_outliers(spark, golden).collect()
    assert [r.profit_margin_percentage for r in out] == [300.0]


def test_winsorization_and_covariance(spark, golden):
    clean = analysis.clean_payments_table(spark, golden)
    same = analysis.winsorized(clean)
    assert sorted(r.profit_margin_percentage for r in same.collect()) == [20.0, 25.0, 25.0, 30.0, 300.0]
    clamped = analysis.winsorized(clean, (0.2, 0.2))
    assert sorted(r.profit_margin_percentage for r in clamped.collect()) == [25.0, 25.0, 25.0, 30.0, 30.0]
    cells = {(r.row_var, r.col_var): r.value for r in analysis.standardized_covariance(spark, golden).collect()}
    assert cells[("payment_amount", "payment_amount")] == pytest.approx(1.25)
    assert cells[("payment_amount", "project_profit_margin")] == pytest.approx(0.82586, abs=1e-5)
    assert cells[("payment_amount", "profit_margin_percentage")] == pytest.approx(-0.90431, abs=1e-5)
    assert cells[("project_profit_margin", "profit_margin_percentage")] == pytest.approx(0.01037, abs=1e-5)
    z = sorted(r.z_payment_amount for r in analysis.standardized_payments(spark, golden).collect())
    assert z == pytest.approx(sorted([0.03290, -0.29608, 1.67778, 0.03290, -1.44749]), abs=1e-5)


def test_amount_histogram(spark, golden):
    rows = charts.amount_histogram(analysis.clean_payments_table(spark, golden)).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 0, 0, 1, 2, 0, 0, 0, 1]
    assert rows[0].lower == 100.0 and rows[-1].upper == 2000.0


def test_joint_margins(spark, golden):
    clean = analysis.clean_payments_table(spark, golden)
    curves = charts.joint_margins(analysis.winsorized(clean)).where("variable = 'payment_amount'").collect()
    by_state = {}
    for r in curves:
        by_state.setdefault(r.project_state, []).append((r.grid_index, r.x, r.density))
    delivered = sorted(by_state["Entregado"])
    assert delivered[0][1] == pytest.approx(-748.27185, abs=1e-4)
    assert delivered[-1][1] == pytest.approx(3548.27185, abs=1e-4)
    area = sum((b[1] - a[1]) * (a[2] + b[2]) / 2 for a, b in zip(delivered, delivered[1:]))
    assert area == pytest.approx(0.59939, abs=1e-4)
    running = sorted(by_state["En proceso"])
    assert running[0][1] == pytest.approx(-1562.04496, abs=1e-4)
