"""Business reports over the star join.

Each report has a ``DataFrame -> DataFrame`` form over the wide table (so it
runs on any star, batch or stream) and a job form ``(spark, source_dir)``.

Semantics kept on purpose: the yearly report counts payment rows, not
distinct projects (a project paid three times counts three times, repeated
loads count again); the monthly report adds a project's whole margin once per
payment row and pools all years; project state is compared exactly.
"""

from __future__ import annotations

import functools
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators.filters import (
    DELIVERED,
    filter_known_year,
    known_year,
    filter_month_range,
    filter_state,
)
from ledgerscope.operators.joins import dimension_columns, warehouse_star
from ledgerscope.operators.params import fit
from ledgerscope.sources.payloads import records_json
from ledgerscope.sources.warehouse import Warehouse, load_table, load_warehouse


def star(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide table of the warehouse in ``source_dir``."""
    return warehouse_star(load_warehouse(spark, source_dir))


# -- DataFrame forms ---------------------------------------------------------

def delivered_per_year(wide: DataFrame, state: str = DELIVERED) -> DataFrame:
    """``year, project_count``: payment rows of projects in ``state`` per known year."""
    rows = filter_known_year(filter_state(wide, state))
    return (rows.groupBy("year").agg(F.count("dim_project_key").alias("project_count"))
            .orderBy("year"))


def delivered_margin_by_month(wide: DataFrame, first: int = 1, last: int = 12,
                              state: str = DELIVERED) -> DataFrame:
    """``month, month_name, profit_margin``: exact decimal margin sum per
    calendar month in ``first..last``, all years pooled."""
    rows = filter_month_range(filter_state(wide, state), first, last)
    return (rows.groupBy("month", "month_name")
            .agg(F.sum("project_profit_margin").alias("profit_margin"))
            .orderBy("month"))


def delivered_per_year_month(wide: DataFrame, state: str = DELIVERED) -> DataFrame:
    rows = filter_known_year(filter_state(wide, state))
    return (rows.groupBy("year", "month").agg(F.count("dim_project_key").alias("payment_count"))
            .orderBy("year", "month"))


def delivered_margin_by_year_month(wide: DataFrame, state: str = DELIVERED) -> DataFrame:
    rows = filter_known_year(filter_state(wide, state))
    return (rows.groupBy("year", "month", "month_name")
            .agg(F.sum("project_profit_margin").alias("profit_margin"))
            .orderBy("year", "month"))


def payments_per_year_and_state(wide: DataFrame) -> DataFrame:
    rows = filter_known_year(wide)
    return (rows.groupBy("year", "project_state")
            .agg(F.count("dim_project_key").alias("project_count"))
            .orderBy("year", "project_state"))


def yearly_payload(report: DataFrame) -> DataFrame:
    return records_json(report, "project",
                        {"Anio": "year", "CantidadProyectos": "project_count"}, ["year"])


def monthly_payload(report: DataFrame) -> DataFrame:
    return records_json(report, "margins",
                        {"Mes": "month_name", "MargenGanancia": "profit_margin"}, ["month"])


def paid_by_customer(fact: DataFrame) -> DataFrame:
    """Payment rows and amount per fact customer key (null keys form one group)."""
    return fact.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("payment_amount").alias("_amount"))


def customer_multiplicity(customers: DataFrame) -> DataFrame:
    """How many dimension rows carry each customer key."""
    return (customers.where(F.col("customer_key").isNotNull())
            .groupBy(F.col("customer_key").alias("_dim_key")).agg(F.count(F.lit(1)).alias("_m")))


def expand_customer_totals(paid: DataFrame, customers: DataFrame, with_unpaid: bool = True) -> DataFrame:
    """Per-key totals of the customer-preserving join from per-key payment totals."""
    listed = customer_multiplicity(customers)
    joined = paid.join(listed, paid["customer_key"] == listed["_dim_key"],
                       "full" if with_unpaid else "left")
    m = F.coalesce(F.col("_m"), F.lit(1))
    return joined.select(
        F.coalesce(F.col("customer_key"), F.col("_dim_key")).alias("customer_key"),
        F.when(F.col("_rows").isNotNull(), F.col("_rows") * m).otherwise(F.lit(0))
        .cast("bigint").alias("payment_count"),
        (F.col("_amount") * m).cast("decimal(28,2)").alias("amount_total"),
        F.col("_m").isNotNull().alias("in_dimension"),
    )


def customer_totals(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Payments and amount per customer key of the customer-preserving join.

    Equivalent to grouping the full outer join of payments and customers by
    the customer key, computed without joining payment rows: payments are
    first reduced to one row per key (partial aggregation absorbs a hot
    customer), the dimension to its row multiplicity per key, and the two
    small tables are joined. A key listed ``m`` times in the dimension
    multiplies its payments by ``m``.
    """
    return expand_customer_totals(paid_by_customer(fact), customers)


def unpaid_customers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer versions that no payment refers to, one row per key."""
    paid = fact.select(F.col("customer_key").alias("_paid")).where(F.col("_paid").isNotNull()).distinct()
    unpaid = customers.join(paid, customers["customer_key"] == paid["_paid"], "left_anti")
    return (unpaid.select("customer_key", "source_customer_key", "customer_name", "customer_segment")
            .dropDuplicates(["customer_key"]))


def payment_margin_pairs(fact: DataFrame, projects: DataFrame) -> DataFrame:
    """Each payment's amount beside its project's margin (left join, no filtering)."""
    dims = dimension_columns(projects.select("project_key", "project_profit_margin"),
                             "project", "project_key")
    joined = fact.join(dims, fact["project_key"] == dims["dim_project_key"], "left")
    return joined.select("payment_amount", "project_profit_margin")


def star_report(warehouse, calendar: list[str], date_filter: Column,
                state: str | None = DELIVERED, by_state: bool = False,
                flags: dict[str, Column] | None = None) -> DataFrame:
    """A report over the wide table's payment rows, planned for very large facts.

    Equal to filtering ``star_join`` (calendar attributes by ``date_filter``,
    project state by ``state``) and grouping by ``calendar`` (plus the project
    state when ``by_state``, plus ``flags``, named expressions over a payment and
    its calendar day). ``payment_count`` counts the rows with a matched project,
    ``profit_margin`` is their exact margin sum, one addend per row.

    Instead of joining every payment to the customer and project dimensions,
    payments placed on the calendar (a broadcast of the fixed-size calendar)
    are first reduced to row counts per customer key, project key and
    calendar attributes, with partial aggregation before the shuffle. Only
    those counts meet the projects, and the customer dimension enters as the
    number of rows per customer key, applied to per-customer totals: a
    customer holding a third of all payments is then a few rows per period.
    Customers without payments never reach these reports, because the filters
    reject their null calendar and project attributes.
    """
    fact, customers, projects, dates = (warehouse.fact, warehouse.customers,
                                        warehouse.projects, warehouse.dates)
    placed = (fact.join(dates.select("date_key", *calendar), F.col("payment_date_key") == F.col("date_key"))
              .where(date_filter)
              .select("customer_key", "project_key", *calendar,
                      *[flag.alias(name) for name, flag in (flags or {}).items()]))
    period = [*calendar, *(flags or {})]
    reduced = placed.groupBy("customer_key", "project_key", *period).agg(F.count(F.lit(1)).alias("_rows"))
    dims = projects.select(F.col("project_key").alias("_pk"), "project_state", "project_profit_margin")
    if state is not None:
        dims = dims.where(F.col("project_state") == F.lit(state))
    joined = reduced.join(dims, F.col("project_key") == F.col("_pk"), "inner" if state is not None else "left")
    matched = F.col("_pk").isNotNull()
    group = ["customer_key", *period] + (["project_state"] if by_state else [])
    per_customer = joined.groupBy(*group).agg(
        F.sum(F.when(matched, F.col("_rows")).otherwise(F.lit(0))).alias("_count"),
        F.sum(F.col("project_profit_margin") * F.col("_rows")).alias("_margin"),
        F.sum(F.when(F.col("project_profit_margin").isNotNull(), F.col("_rows"))).alias("_margin_rows"))
    listed = customer_multiplicity(customers)
    weighted = per_customer.join(listed, F.col("customer_key") == F.col("_dim_key"), "left")
    m = F.coalesce(F.col("_m"), F.lit(1))
    final = weighted.groupBy(*group[1:]).agg(
        F.sum(F.col("_count") * m).cast("bigint").alias("_count"),
        F.sum(F.col("_margin") * m).alias("_margin"),
        F.sum(F.col("_margin_rows")).alias("_margin_rows"))
    return final.select(
        *group[1:], F.col("_count").alias("payment_count"),
        F.when(F.col("_margin_rows") > 0, F.col("_margin")).cast("decimal(28,2)").alias("profit_margin"))


def _calendar_range(first: int, last: int) -> Column:
    return F.col("month").between(F.lit(first), F.lit(last))


# -- jobs --------------------------------------------------------------------

def yearly_projects(warehouse: Warehouse) -> DataFrame:
    """``year, project_count``: payment rows of delivered projects, ascending by year."""
    report = star_report(warehouse, ["year"], known_year())
    return report.select("year", F.col("payment_count").alias("project_count")).orderBy("year")


def monthly_margins(warehouse: Warehouse, first: int, last: int) -> DataFrame:
    """``month, month_name, profit_margin`` of delivered projects in a month range."""
    report = star_report(warehouse, ["month", "month_name"], _calendar_range(first, last))
    return report.select("month", "month_name", "profit_margin").orderBy("month")


def both_reports(warehouse: Warehouse) -> DataFrame:
    """The yearly and the monthly report as ``report, period, period_name, value``."""
    yearly = yearly_projects(warehouse).select(
        F.lit("projects_per_year").alias("report"), F.col("year").alias("period"),
        F.lit(None).cast("string").alias("period_name"), F.col("project_count").cast("decimal(28,2)").alias("value"))
    monthly = monthly_margins(warehouse, 1, 12).select(
        F.lit("margin_by_month").alias("report"), F.col("month").alias("period"),
        F.col("month_name").alias("period_name"), F.col("profit_margin").alias("value"))
    return yearly.unionByName(monthly)


def projects_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment rows of delivered projects per payment year, ascending."""
    return yearly_projects(load_warehouse(spark, source_dir))


def projects_per_year_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """The yearly report as one JSON document under the key ``project``."""
    return yearly_payload(projects_per_year(spark, source_dir))


def margin_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered-project margin per calendar month 1..12, years pooled."""
    return margin_by_month_range(spark, source_dir, 1, 12)


def margin_by_month_range(spark: SparkSession, source_dir: str, first: int = 0,
                          last: int = 6) -> DataFrame:
    """The monthly report for an inclusive month range; month 0 is the
    unknown-date member and forms its own group."""
    return monthly_margins(load_warehouse(spark, source_dir), first, last)


def margin_by_month_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly report as one JSON document under the key ``margins``."""
    return monthly_payload(margin_by_month(spark, source_dir))


def margin_by_month_range_payload(spark: SparkSession, source_dir: str,
                                  ranges=((0, 6), (1, 12), (5, 5), (9, 3))) -> DataFrame:
    """The monthly response for each inclusive month range that a caller asks for:
    ``first_month, last_month, payload``. A range without months gives an empty list."""
    margins = margin_by_month_range(spark, source_dir, min(a for a, _ in ranges), max(b for _, b in ranges))
    margins = fit(margins, ["month"])
    answers = [monthly_payload(margins.where(F.col("month").between(first, last))).select(
        F.lit(first).alias("first_month"), F.lit(last).alias("last_month"), "payload") for first, last in ranges]
    return functools.reduce(DataFrame.unionByName, answers)


def customer_totals_by_source_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments and amount per source customer, all its versions together.

    Payments of no listed customer form the row with a null key. Repeated
    dimension rows multiply payments, as in the other reports."""
    paid = paid_by_customer(load_table(spark, source_dir, "fact_payment"))
    versions = load_table(spark, source_dir, "dim_customer").groupBy(
        F.col("customer_key").alias("_dim_key"), "source_customer_key").agg(F.count(F.lit(1)).alias("_m"))
    joined = paid.join(versions, F.col("customer_key") == F.col("_dim_key"), "full")
    m = F.coalesce("_m", F.lit(1))
    return joined.groupBy("source_customer_key").agg(
        F.count_distinct("_dim_key").alias("version_count"),
        F.coalesce(F.sum(F.col("_rows") * m), F.lit(0)).alias("payment_count"),
        F.sum(F.col("_amount") * m).cast("decimal(28,2)").alias("amount_total"))


def delivered_payments_by_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The yearly report split by month, years not pooled."""
    report = star_report(load_warehouse(spark, source_dir), ["year", "month"], known_year())
    return report.select("year", "month", "payment_count").orderBy("year", "month")


def margin_by_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly margin per year and month, without the unknown year."""
    report = star_report(load_warehouse(spark, source_dir), ["year", "month", "month_name"], known_year())
    return report.select("year", "month", "month_name", "profit_margin") \
        .orderBy("year", "month")


def month_close_restatement(spark: SparkSession, source_dir: str, close_days: int = 2) -> DataFrame:
    """How far late loads have moved each month's delivered margin since it closed.

    A month closes ``close_days`` after its last day. Beside the present figures
    stand those over only the payments loaded until then, found through the load
    log; a payment whose load is not in the log counts as loaded later."""
    warehouse = load_warehouse(spark, source_dir, with_lineage=True)
    loads = warehouse.lineage.select("lineage_key", F.to_date("load_started").alias("loaded_on"))
    fact = warehouse.fact.join(loads, "lineage_key", "left")
    month_end = F.when(F.col("month").between(1, 12), F.last_day(F.make_date("year", "month", F.lit(1))))
    in_time = F.coalesce(F.col("loaded_on") <= F.date_add(month_end, close_days), F.lit(False))
    report = star_report(replace(warehouse, fact=fact), ["year", "month", "month_name"], known_year(),
                         flags={"in_time": in_time})
    return report.groupBy("year", "month", "month_name").agg(
        F.coalesce(F.sum(F.when(F.col("in_time"), F.col("payment_count"))), F.lit(0)).alias("payments_at_close"),
        F.sum(F.when(F.col("in_time"), F.col("profit_margin"))).cast("decimal(28,2)").alias("margin_at_close"),
        F.sum("payment_count").alias("payment_count"),
        F.sum("profit_margin").cast("decimal(28,2)").alias("profit_margin")).orderBy("year", "month")


def payments_per_year_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment rows per payment year and project state as stored (null is a state)."""
    report = star_report(load_warehouse(spark, source_dir), ["year"], known_year(),
                         state=None, by_state=True)
    return report.select("year", "project_state", F.col("payment_count").alias("project_count")) \
        .orderBy("year", "project_state")


def payment_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount and project margin of every payment."""
    return payment_margin_pairs(load_table(spark, source_dir, "fact_payment"),
                                load_table(spark, source_dir, "dim_project"))


def customer_payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments and amount per customer key, unknown and unpaid customers included."""
    return customer_totals(load_table(spark, source_dir, "fact_payment"),
                           load_table(spark, source_dir, "dim_customer"))


def customers_without_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer versions no payment refers to."""
    return unpaid_customers(load_table(spark, source_dir, "fact_payment"),
                            load_table(spark, source_dir, "dim_customer"))


def star_join_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide analysis table."""
    return star(spark, source_dir)
