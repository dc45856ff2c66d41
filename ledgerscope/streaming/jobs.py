"""Incremental versions of the reports and validations over a payment stream.

The fact table is read as a stream of its files. Each batch is reduced the way
the batch jobs reduce the whole table, with adaptive execution, and stored as
the batch's part of a table of partial results. The current result combines the
parts, and older parts are combined as the stream goes on, so that their number
stays small. A batch that is processed again after a stop finds its part stored
and adds nothing.

Progress lives in a checkpoint folder per job and source. Each job runs until
the available files are consumed and returns the current result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators.cleaning import ANALYSIS_COLUMNS, deduplicate
from ledgerscope.operators.filters import known_year
from ledgerscope.operators.joins import payments_star
from ledgerscope.operators.params import as_literals
from ledgerscope.plans import analysis, audits, reports
from ledgerscope.session import output_root
from ledgerscope.sources.parts import add_batch, read_parts
from ledgerscope.sources.schemas import FACT_PAYMENT
from ledgerscope.sources.warehouse import load_table, load_warehouse, stream_table, table_path

LATENESS_DAYS = 2
SILENT_DAYS = 180


def job_dir(spark: SparkSession, name: str, source_dir: str, output_dir: str | None) -> str:
    """Folder of one streaming job over one source; a restart resumes from it."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_dir or output_root(spark) + '/streams'}/{name}/{tag}"


Combine = Callable[[DataFrame], DataFrame]


def sums_by(*keys: str) -> Combine:
    """Combines parts by adding up all columns but the keys."""
    def combine(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*keys).agg(*[F.sum(field.name).cast(field.dataType).alias(field.name)
                                          for field in parts.schema if field.name not in keys])
    return combine


def latest_by(*keys: str) -> Combine:
    """Combines parts by the greatest value of every column but the keys."""
    def combine(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*keys).agg(*[F.max(name).alias(name) for name in parts.columns if name not in keys])
    return combine


def all_rows(parts: DataFrame) -> DataFrame:
    return parts


def run_batches(spark: SparkSession, source_dir: str, folder: str, max_files_per_trigger: int | None,
                reduce: Callable[[DataFrame, int], dict[str, DataFrame]], combine: dict[str, Combine]) -> dict[str, DataFrame]:
    """Reduce every new batch of payments to parts of the tables that ``combine``
    names, and return these tables, each with its parts combined."""
    def store(batch: DataFrame, batch_id: int) -> None:
        # Streams plan without adaptive execution unless told otherwise.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        for name, part in reduce(batch, batch_id).items():
            add_batch(part, f"{folder}/{name}", batch_id, combine[name])

    payments = stream_table(spark, table_path(source_dir, "fact_payment"), FACT_PAYMENT, max_files_per_trigger)
    (payments.writeStream.foreachBatch(store).option("checkpointLocation", f"{folder}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    nothing = reduce(spark.createDataFrame([], FACT_PAYMENT), 0)
    return {name: combine[name](read_parts(spark, f"{folder}/{name}", like)) for name, like in nothing.items()}


def _partial_result(spark, source_dir, output_dir, name, max_files, reduce: Callable[[DataFrame], DataFrame],
                    combine: Combine) -> DataFrame:
    folder = job_dir(spark, name, source_dir, output_dir)
    return run_batches(spark, source_dir, folder, max_files, lambda batch, _: {"parts": reduce(batch)},
                       {"parts": combine})["parts"]


def projects_per_year_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The yearly delivered-projects report kept current from the payment stream."""
    warehouse = load_warehouse(spark, source_dir)
    parts = _partial_result(
        spark, source_dir, output_dir, "yearly_projects", max_files_per_trigger,
        lambda batch: reports.star_report(replace(warehouse, fact=batch), ["year"], known_year()),
        sums_by("year"))
    return parts.select("year", F.col("payment_count").alias("project_count")).orderBy("year")


def monthly_margins_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """``month, month_name, profit_margin, payment_count`` of delivered projects,
    kept current from the stream. Payments count whenever they arrive, however
    late, so the order of the files does not matter."""
    warehouse = load_warehouse(spark, source_dir)
    parts = _partial_result(
        spark, source_dir, output_dir, "monthly_margins", max_files_per_trigger,
        lambda batch: reports.star_report(replace(warehouse, fact=batch), ["month", "month_name"],
                                          F.col("month").between(1, 12)),
        sums_by("month", "month_name"))
    return parts.select("month", "month_name", "profit_margin", "payment_count").orderBy("month")


def margin_by_month_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The monthly delivered-projects margin report kept current from the stream."""
    return monthly_margins_stream(spark, source_dir, output_dir, max_files_per_trigger).drop("payment_count")


def customer_payment_totals_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-customer payment counts and amounts kept current from the stream."""
    paid = _partial_result(spark, source_dir, output_dir, "customer_payment_totals", max_files_per_trigger,
                           reports.paid_by_customer, sums_by("customer_key"))
    return reports.expand_customer_totals(paid, load_table(spark, source_dir, "dim_customer"), with_unpaid=False)


def orphan_key_audit_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Referential checks of arriving payments, kept current."""
    counts = _partial_result(spark, source_dir, output_dir, "orphan_key_audit", max_files_per_trigger,
                             audits.key_counts, sums_by("fk_column", "key"))
    return audits.audit_foreign_keys(counts, audits.dimension_keys(audits.load_dimensions(spark, source_dir)))


def _wide(spark: SparkSession, source_dir: str) -> Callable[[DataFrame], DataFrame]:
    """Joins payments to the dimensions."""
    dimensions = [load_table(spark, source_dir, name) for name in ("dim_customer", "dim_project", "dim_date")]
    return lambda payments: payments_star(payments, *dimensions)


def clean_payments_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The clean table built incrementally, deduplicated across the whole stream.

    The stored parts hold each batch's distinct clean rows and are the memory
    for the deduplication, so it covers all batches, also after a restart."""
    wide = _wide(spark, source_dir)
    return _partial_result(spark, source_dir, output_dir, "clean_payments", max_files_per_trigger,
                           lambda batch: analysis.clean(wide(batch)), lambda parts: deduplicate(parts, ANALYSIS_COLUMNS))


def payment_quarantine_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving payments that cleaning would discard, with their reason."""
    wide = _wide(spark, source_dir)
    return _partial_result(spark, source_dir, output_dir, "payment_quarantine", max_files_per_trigger,
                           lambda batch: analysis.quarantine(wide(batch)), all_rows)


def daily_payments(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                   lateness_days: int = LATENESS_DAYS,
                   max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Daily totals and late payments, which together hold every placed payment.

    A payment is placed on its payment date (from the calendar) and arrives
    when its load started (from the load log); payments without either are not
    placed. A day closes ``lateness_days`` after it, by the latest load that
    earlier batches held. A payment goes to the late table if its day was
    closed when it was loaded or when its batch came, and otherwise counts in
    the total of its day. A payment dated in the future closes nothing.

    The totals have a row per day, with ``closed`` telling whether it can still
    change.
    """
    folder = job_dir(spark, "daily_payments", source_dir, output_dir)
    dates = load_table(spark, source_dir, "dim_date").select("date_key", F.col("full_date").alias("payment_date"))
    loads = load_table(spark, source_dir, "etl_lineage").select("lineage_key", "load_started")
    clock_like = spark.createDataFrame([], "load_started timestamp_ntz")

    def last_closed(before: int | None = None):
        clock = read_parts(spark, f"{folder}/clock", clock_like, before)
        return clock.agg(F.date_sub(F.to_date(F.max("load_started")), lateness_days + 1)).first()[0]

    def reduce(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        placed = (batch.join(dates, F.col("payment_date_key") == F.col("date_key")).join(loads, "lineage_key")
                  .where("payment_date is not null and load_started is not null")
                  .withColumn("lag_days", F.datediff(F.to_date("load_started"), "payment_date")))
        late = (F.col("lag_days") > lateness_days) | F.coalesce(
            F.col("payment_date") <= F.lit(last_closed(batch_id)), F.lit(False))
        totals = placed.where(~late).groupBy("payment_date").agg(
            F.count("*").alias("payment_count"), F.sum("payment_amount").alias("amount_total"))
        return {
            "daily_totals": totals,
            "late_payments": placed.where(late).select(
                "payment_key", "payment_date", "load_started", "lag_days", "payment_amount"),
            "clock": placed.agg(F.max("load_started").alias("load_started")),
        }

    tables = run_batches(spark, source_dir, folder, max_files_per_trigger, reduce, {
        "daily_totals": sums_by("payment_date"), "late_payments": all_rows, "clock": latest_by()})
    closed = F.coalesce(F.col("payment_date") <= F.lit(last_closed()), F.lit(False))
    totals = tables["daily_totals"].withColumn("closed", closed)
    return totals, tables["late_payments"]


def daily_payments_watermarked_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                                      lateness_days: int = LATENESS_DAYS,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The daily totals of ``daily_payments``."""
    return daily_payments(spark, source_dir, output_dir, lateness_days, max_files_per_trigger)[0]


def silent_customers(last_payments: DataFrame, days: int = SILENT_DAYS) -> DataFrame:
    """``source_customer_key, last_payment_date, silent_days`` of customers whose last
    payment lies more than ``days`` before the latest of all."""
    latest = last_payments.agg(F.max("last_payment_date").alias("latest"))
    silent = last_payments.select("*", *as_literals(latest)).withColumn("silent_days", F.datediff("latest", "last_payment_date"))
    return silent.where(F.col("silent_days") > days).drop("latest")


def silence_reports(spark: SparkSession, source_dir: str, output_dir: str | None = None, days: int = SILENT_DAYS,
                    max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The customers silent at present, and the report that each batch gave rise to.

    What is kept of a customer is the date of the last payment. Each batch moves
    the latest date of all on, so customers without new payments fall silent too. The
    reports have ``source_customer_key, last_payment_date, silent, batch`` whenever a
    customer fell silent or, through a payment that came in later, is silent no more.
    """
    folder = job_dir(spark, "silent_customers", source_dir, output_dir)
    customers = load_table(spark, source_dir, "dim_customer").select("customer_key", "source_customer_key").distinct()
    dates = load_table(spark, source_dir, "dim_date").select("date_key", "full_date").where("full_date is not null")
    latest = latest_by("source_customer_key")

    def reduce(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        by_key = batch.join(dates, F.col("payment_date_key") == F.col("date_key")).groupBy("customer_key").agg(
            F.max("full_date").alias("last_payment_date"))
        new = latest(by_key.join(customers, "customer_key").drop("customer_key"))
        known = latest(read_parts(spark, f"{folder}/last_payments", new, batch_id))
        before = silent_customers(known, days).select("source_customer_key", F.lit(True).alias("was_silent"))
        now = latest(known.unionByName(new))
        after = silent_customers(now, days).select("source_customer_key", F.lit(True).alias("silent"))
        changed = now.join(before, "source_customer_key", "left").join(after, "source_customer_key", "left").select(
            "source_customer_key", "last_payment_date", F.coalesce("silent", F.lit(False)).alias("silent"),
            F.coalesce("was_silent", F.lit(False)).alias("was_silent"), F.lit(batch_id).cast("long").alias("batch"))
        return {"reports": changed.where("silent != was_silent").drop("was_silent"), "last_payments": new}

    tables = run_batches(spark, source_dir, folder, max_files_per_trigger, reduce,
                         {"reports": all_rows, "last_payments": latest})
    return silent_customers(tables["last_payments"], days), tables["reports"]


def silent_customers_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Customers who have paid nothing for 180 days, kept current from the stream."""
    return silence_reports(spark, source_dir, output_dir, max_files_per_trigger=max_files_per_trigger)[0]
