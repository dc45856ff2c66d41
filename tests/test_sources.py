"""Declared-schema reads, versioned publishing and JSON payloads."""

import json
import tempfile

import pytest

from ledgerscope.plans import analysis, charts, reports
from ledgerscope.plans import snapshot as snapshots
from ledgerscope.sources.schemas import DIM_PROJECT
from ledgerscope.sources.tables import Publication, publish_and_read
from ledgerscope.sources.warehouse import SchemaMismatch, read_table, scan_warehouse
from tests.support import sf_dir


def test_read_fails_on_missing_column_or_wrong_type(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    projects = spark.read.parquet(f"{sf_dir('sf0.001')}/dim_project.parquet")
    projects.drop("project_state").write.parquet(f"{folder}/missing.parquet")
    projects.withColumn("project_key", projects.project_key.cast("string")).write.parquet(
        f"{folder}/retyped.parquet")
    with pytest.raises(SchemaMismatch, match="missing column project_state"):
        read_table(spark, f"{folder}/missing.parquet", DIM_PROJECT)
    with pytest.raises(SchemaMismatch, match="project_key is string"):
        read_table(spark, f"{folder}/retyped.parquet", DIM_PROJECT)


def test_a_name_holds_only_the_latest_table(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    publish_and_read(spark.createDataFrame([(1,), (2,)], "x int"), root, "t")
    stopped = Publication(spark, f"{root}/t")
    stopped.write(spark.createDataFrame([(9,)], "x int"))  # and never finished
    assert sorted(r.x for r in spark.read.parquet(f"{root}/t").collect()) == [1, 2]
    publish_and_read(spark.createDataFrame([(3,)], "x int"), root, "t")
    assert spark.read.parquet(f"{root}/t").collect() == [(3,)]


def test_reports_run_on_source_column_names(spark):
    folder = sf_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    special = {"source_key": "_Source Key", "source_customer_key": "_SourceCustomerKey", "date_key": "Date Key",
               "first_date_of_quarter": "First Date Of Quater"}
    sources = {}
    for name in ("fact_payment", "dim_customer", "dim_project", "dim_date"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        sources[name] = f"{out}/{name}"
        table.toDF(*(special.get(c, c.replace("_", " ")) for c in table.columns)).write.parquet(sources[name])
    warehouse = scan_warehouse(spark, sources)
    assert reports.yearly_projects(warehouse).collect() == reports.projects_per_year(spark, folder).collect()
    assert reports.monthly_margins(warehouse, 1, 12).collect() == reports.margin_by_month(spark, folder).collect()
    spark.read.parquet(sources["dim_project"]).drop("project state").write.parquet(f"{out}/partial")
    with pytest.raises(SchemaMismatch, match="missing column project_state"):
        scan_warehouse(spark, {**sources, "dim_project": f"{out}/partial"})


def test_monthly_payload_of_any_range(spark):
    folder = sf_dir("sf0.001")
    answers = {(r.first_month, r.last_month): json.loads(r.payload)["margins"]
               for r in reports.margin_by_month_range_payload(spark, folder).collect()}
    assert answers[9, 3] == [] and len(answers[5, 5]) == 1
    assert answers[1, 12] == json.loads(reports.margin_by_month_payload(spark, folder).first().payload)["margins"]


def test_charts_follow_the_snapshot_they_are_given(spark):
    source, snapshot = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for name in ("dim_customer", "dim_project", "dim_date"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    facts = spark.read.parquet(f"{sf_dir('sf0.001')}/fact_payment.parquet")
    facts.where("payment_key % 2 = 0").write.parquet(f"{source}/fact_payment.parquet")
    kept = snapshots.analysis_snapshot(spark, source, f"{snapshot}/analysis").first().clean_rows
    facts.where("payment_key % 2 = 1").write.mode("append").parquet(f"{source}/fact_payment.parquet")
    box = charts.margin_percentage_box(spark, source, f"{snapshot}/a", f"{snapshot}/analysis").first()
    grown = charts.margin_percentage_box(spark, source, f"{snapshot}/b").first()
    assert box.n <= kept < grown.n


def test_promised_rows_of_an_empty_warehouse(spark):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("fact_payment", "dim_customer", "dim_project", "dim_date"):
        table = spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet")
        table.where(f"'{name}' <> 'fact_payment'").write.parquet(f"{source}/{name}.parquet")
    boxes = charts.winsorization_box_comparison(spark, source, f"{source}/charts").collect()
    counts = analysis.outlier_counts_by_column(spark, source).collect()
    assert [r.n for r in boxes] == [0] * 2 and [r.n for r in counts] == [0] * 5


def test_yearly_payload(spark):
    doc = json.loads(reports.projects_per_year_payload(spark, sf_dir("sf0.001")).first().payload)
    rows = [tuple(r) for r in reports.projects_per_year(spark, sf_dir("sf0.001")).collect()]
    assert doc == {"project": [{"Anio": y, "CantidadProyectos": c} for y, c in rows]}


def test_monthly_payload_keeps_nulls_and_order(spark):
    doc = json.loads(reports.margin_by_month_payload(spark, sf_dir("sf0.001")).first().payload)
    rows = reports.margin_by_month(spark, sf_dir("sf0.001")).collect()
    assert [m["Mes"] for m in doc["margins"]] == [r.month_name for r in rows]
    assert [m["MargenGanancia"] for m in doc["margins"]] == pytest.approx(
        [float(r.profit_margin) for r in rows])
    empty = reports.monthly_payload(spark.createDataFrame(
        [], "month int, month_name string, profit_margin decimal(28,2)")).first().payload
    assert json.loads(empty) == {"margins": []}


def test_summary_payload_is_split_oriented(spark):
    folder = sf_dir("sf0.001")
    doc = json.loads(analysis.eda_summary_payload(spark, folder).first().payload)
    assert doc["index"] == ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]
    assert doc["columns"] == list(analysis.NUMERIC_COLUMNS)
    summary = {r.variable: r for r in analysis.eda_summary(spark, folder).collect()}
    for i, stat in enumerate(["count", "mean", "std", "min", "p25", "p50", "p75", "max"]):
        assert doc["data"][i] == pytest.approx([summary[c][stat] for c in doc["columns"]], rel=1e-9)
