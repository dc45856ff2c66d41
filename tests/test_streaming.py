"""Streams over a fact table split into several files, one file per batch,
compared with the batch jobs; a second run must add nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerscope.plans import analysis, audits, reports
from ledgerscope.sources import parts
from ledgerscope.streaming import jobs
from tests.support import assert_same_rows, sf_dir
from tests.test_operators import grouped_before_shuffle


@pytest.fixture(scope="module")
def split_warehouse(spark):
    """sf0.001 with the fact table stored as five files."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = sf_dir("sf0.001")
    for name in ("dim_customer", "dim_project", "dim_date", "etl_lineage"):
        os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    fact = spark.read.parquet(f"{source}/fact_payment.parquet")
    fact.repartition(5).write.parquet(f"{folder}/fact_payment.parquet")
    return folder


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("stream, batch", [
    (jobs.projects_per_year_stream, reports.projects_per_year),
    (jobs.margin_by_month_stream, reports.margin_by_month),
    (jobs.customer_payment_totals_stream,
     lambda s, d: reports.customer_payment_totals(s, d).where("payment_count > 0")),
    (jobs.orphan_key_audit_stream, audits.orphan_key_audit),
    (jobs.clean_payments_stream, analysis.clean_payments_table),
    (jobs.payment_quarantine_stream,
     lambda s, d: analysis.quarantine(reports.star(s, d)).where("payment_key IS NOT NULL")),
])
def test_stream_equals_batch_and_restart_adds_nothing(spark, split_warehouse, stream, batch):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = _rows(stream(spark, split_warehouse, output_dir=out, max_files_per_trigger=1))
    expected = _rows(batch(spark, split_warehouse))
    assert_same_rows(first, expected)
    again = _rows(stream(spark, split_warehouse, output_dir=out, max_files_per_trigger=1))
    assert_same_rows(again, expected)


def test_clean_rows_of_all_batches_are_brought_together_before_deduplicating(spark, split_warehouse):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert not grouped_before_shuffle(jobs.clean_payments_stream(spark, split_warehouse, output_dir=out))


@pytest.mark.parametrize("files_at_once", [None, 2, 1])
def test_daily_totals_and_late_payments_hold_every_payment(spark, split_warehouse, files_at_once):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def run():
        daily, late = jobs.daily_payments(spark, split_warehouse, out, max_files_per_trigger=files_at_once)
        return sorted(tuple(r) for r in daily.collect()), late.count()

    daily, late = run()
    placed = spark.read.parquet(f"{split_warehouse}/fact_payment.parquet").join(
        spark.read.parquet(f"{split_warehouse}/dim_date.parquet").where("full_date is not null"),
        F.col("payment_date_key") == F.col("date_key")).join(
        spark.read.parquet(f"{split_warehouse}/etl_lineage.parquet").select("lineage_key"), "lineage_key").count()
    assert sum(row[1] for row in daily) + late == placed
    assert len({row[0] for row in daily}) == len(daily) and {row[3] for row in daily} >= {True}
    assert run() == (daily, late)  # a restart adds nothing


STREAMS = [jobs.projects_per_year_stream, jobs.customer_payment_totals_stream, jobs.clean_payments_stream,
           jobs.silent_customers_stream]


@pytest.mark.parametrize("stream", STREAMS)
def test_folded_parts_hold_every_batch_once_also_after_a_stop(spark, split_warehouse, stream, monkeypatch):
    expected = _rows(stream(spark, split_warehouse, output_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp")))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    monkeypatch.setattr(parts, "FOLD", 2)
    store = parts._store

    def stop_while_folding(df, folder, part):
        if "-" in part:
            raise RuntimeError("stopped")
        store(df, folder, part)

    monkeypatch.setattr(parts, "_store", stop_while_folding)
    with pytest.raises(Exception, match="stopped"):
        stream(spark, split_warehouse, output_dir=out, max_files_per_trigger=1)
    monkeypatch.setattr(parts, "_store", store)
    assert_same_rows(_rows(stream(spark, split_warehouse, output_dir=out, max_files_per_trigger=1)), expected)


def test_few_parts_are_read_however_many_batches_there_were():
    names = []
    for batch in range(1_000):
        names.append(parts._name(batch, batch))
        width = parts.FOLD
        while (batch + 1) % width == 0:
            names.append(parts._name(batch + 1 - width, batch))
            width *= parts.FOLD
        assert len(parts.widest_parts(names)) <= 45
    assert parts.widest_parts(names, before=17) == [parts._name(0, 15), parts._name(16, 16)]


def test_customers_are_reported_when_they_fall_silent_and_when_they_pay_again(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = sf_dir("sf0.001")
    a, b = spark.read.parquet(f"{source}/dim_customer.parquet").where("customer_key > 0").groupBy(
        "source_customer_key").agg(F.min("customer_key")).limit(2).collect()
    for name in ("dim_customer", "dim_date"):
        os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    fact = spark.read.parquet(f"{source}/fact_payment.parquet").limit(1)

    def pay(customer, day):
        fact.withColumns({"customer_key": F.lit(customer[1]).cast("long"), "payment_date_key": F.lit(day).cast("long")}).write.mode(
            "append").parquet(f"{folder}/fact_payment.parquet")
        silent, reports_ = jobs.silence_reports(spark, folder, f"{folder}/out")
        return [r.source_customer_key for r in silent.collect()], [(r.source_customer_key, r.silent) for r in reports_.orderBy("batch").collect()]

    assert pay(a, 20200101) == ([], [])
    # The first customer has no new payment, but the other's shows how much time has passed.
    assert pay(b, 20210101) == ([a[0]], [(a[0], True)])
    # A payment that arrives late ends the silence.
    assert pay(a, 20201201) == ([], [(a[0], True), (a[0], False)])
