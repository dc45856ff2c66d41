"""Plan shape: filters and projections reach the scan, no Cartesian products,
no Python in the statistics plans, the customer join is not a full outer join."""

from ledgerscope.operators.cleaning import PERCENTAGE
from ledgerscope.operators.stats import box_stats
from ledgerscope.plans import analysis, reports
from tests.support import sf_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_pushes_filters_and_prunes_columns(spark):
    plan = reports.projects_per_year(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "FullOuter" not in plan
    physical = _plan(reports.projects_per_year(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(project_state), EqualTo(project_state,Entregado)" in physical
    assert "CartesianProduct" not in physical
    scan = [line for line in physical.splitlines() if "fact_payment" in line and "ReadSchema" in line]
    assert scan and "source_key" not in scan[0]


def test_statistics_plans_stay_in_the_jvm(spark):
    clean = analysis.staged_clean(spark, sf_dir("sf0.001"))
    stats = box_stats(clean, PERCENTAGE)
    for df in (stats, analysis.winsorized(clean)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan
