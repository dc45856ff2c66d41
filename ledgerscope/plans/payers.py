"""Who pays and when: payers of any period, retention, concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.operators.params import as_literals
from ledgerscope.operators.running import with_running_totals
from ledgerscope.plans.reconciliation import latest_loads
from ledgerscope.session import output_root
from ledgerscope.sources.tables import publish_and_read
from ledgerscope.sources.warehouse import load_table, load_warehouse

# Registers of a distinct-count sketch, as a power of two: a standard error of 0.8 %
# at 16 kB a month.
SKETCH_BITS = 14


def dated_payers(fact: DataFrame, customers: DataFrame, dates: DataFrame) -> DataFrame:
    """``source_customer_key, month`` for every payment that has both, repeats of a
    customer and day left out. A month is given as its first day."""
    paid = fact.select("customer_key", "payment_date_key").distinct()
    sources = customers.select("customer_key", "source_customer_key").distinct()
    months = dates.select("date_key", F.trunc("full_date", "month").alias("month")).where("month is not null")
    return (paid.join(months, F.col("payment_date_key") == F.col("date_key")).join(sources, "customer_key")
            .select("source_customer_key", "month"))


def monthly_sketches(payers: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``month, payers``: one mergeable distinct-count sketch per month with payments."""
    return payers.groupBy("month").agg(F.hll_sketch_agg("source_customer_key", bits).alias("payers"))


def payers_of_periods(sketches: DataFrame) -> DataFrame:
    """``first_month, last_month, payers`` for every range of months between the first and last sketch.

    There is one sketch a month, so the ranges are few however many payments there are."""
    span = sketches.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    months = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("last_month"), "first")
    ranges = months.select("last_month", F.explode(F.sequence("first", "last_month", F.expr("interval 1 month"))).alias("first_month"))
    reaching = ranges.join(sketches, F.col("last_month") == F.col("month"), "left")
    union = F.expr("hll_union_agg(payers) over (partition by first_month order by last_month)")
    return reaching.select("first_month", "last_month", union.alias("union")).select(
        "first_month", "last_month", F.coalesce(F.hll_sketch_estimate("union"), F.lit(0)).alias("payers"))


def payers_in_any_period(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """How many different customers paid in any range of months.

    Publishes a small summary of each month's payers and answers every range from
    these alone, so a new month only needs its own payments read."""
    warehouse = load_warehouse(spark, source_dir)
    sketches = monthly_sketches(dated_payers(warehouse.fact, warehouse.customers, warehouse.dates))
    return payers_of_periods(publish_and_read(sketches, output_dir or output_root(spark) + "/payers", "monthly_payers"))


def retention(payers: DataFrame) -> DataFrame:
    """``start_month, months_later, customers, payers, share``: of the customers whose first
    payment was in a month, how many pay again so many months later.

    A customer has no more months than the calendar, so all months of one customer
    are taken together. Every start month has rows up to the last month of all."""
    months = payers.groupBy("source_customer_key").agg(F.collect_set("month").alias("months"))
    later = months.select(F.array_min("months").alias("start_month"), F.explode("months").alias("month"))
    counted = later.groupBy("start_month", F.months_between("month", "start_month").cast("int").alias("months_later")).agg(
        F.count("*").alias("payers"))
    starts = counted.where("months_later = 0").select("start_month", F.col("payers").alias("customers"))
    last = payers.agg(F.max("month").alias("last_month"))
    grid = starts.select("*", *as_literals(last)).select("start_month", "customers", F.explode(F.sequence(
        F.lit(0), F.months_between("last_month", "start_month").cast("int"))).alias("months_later"))
    paid = F.coalesce("payers", F.lit(0))
    return grid.join(counted, ["start_month", "months_later"], "left").select(
        "start_month", "months_later", "customers", paid.alias("payers"), (paid / F.col("customers")).alias("share"))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the customers who first paid in a month, the share who pay again in each later month."""
    warehouse = load_warehouse(spark, source_dir)
    return retention(dated_payers(warehouse.fact, warehouse.customers, warehouse.dates))


def concentration(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Every source customer's total, rank and the cumulative share down to it.

    Payments of no listed customer count as one with a null key; customers without
    any amount are left out."""
    sources = customers.select("customer_key", "source_customer_key").distinct()
    paid = payments.groupBy("customer_key").agg(F.sum("payment_amount").alias("paid")).where("paid is not null")
    totals = paid.join(sources, "customer_key", "left").groupBy("source_customer_key").agg(
        F.sum("paid").cast("decimal(28,2)").alias("amount_total"))
    ranked = with_running_totals(
        totals, [F.col("amount_total").desc(), F.col("source_customer_key").asc_nulls_last()], "amount_total",
        place="customer_rank", running="cumulative_amount", total="all_amounts")
    share = F.when(F.col("all_amounts") != 0, F.col("cumulative_amount").cast("double") / F.col("all_amounts").cast("double"))
    return ranked.select("source_customer_key", "amount_total", "customer_rank", "cumulative_amount", share.alias("cumulative_share"))


def customer_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of all money paid comes from the largest customers."""
    return concentration(latest_loads(load_table(spark, source_dir, "fact_payment")),
                         load_table(spark, source_dir, "dim_customer"))


def last_known_payments(payments: DataFrame) -> DataFrame:
    """For each load and customer, the payments in it and the latest one known before.

    ``payments`` has ``lineage_key, source_customer_key, payment_key, payment_date,
    payment_amount``; loads with smaller keys came earlier, and rows with one payment
    key are one payment. Each load of a customer is first reduced to its latest
    payment, so even the largest customer has no more rows than there were loads.
    """
    latest = F.max(F.when(F.col("payment_date").isNotNull(), F.struct("payment_date", "payment_key", "payment_amount")))
    loads = payments.groupBy("source_customer_key", "lineage_key").agg(
        F.count_distinct("payment_key").alias("payment_count"), latest.alias("latest"))
    earlier = Window.partitionBy("source_customer_key").orderBy("lineage_key").rowsBetween(Window.unboundedPreceding, -1)
    return loads.withColumn("last", F.max("latest").over(earlier)).select(
        "lineage_key", "source_customer_key", "payment_count", F.col("last.payment_key").alias("last_payment_key"),
        F.col("last.payment_date").alias("last_payment_date"), F.col("last.payment_amount").alias("last_payment_amount"))


def last_payment_before_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each load and customer, the customer's latest payment known from earlier
    loads, so that returning customers stand out as seen then."""
    warehouse = load_warehouse(spark, source_dir)
    sources = warehouse.customers.select("customer_key", "source_customer_key").distinct()
    days = warehouse.dates.select(F.col("date_key").alias("payment_date_key"), F.col("full_date").alias("payment_date"))
    return last_known_payments(warehouse.fact.join(sources, "customer_key").join(days, "payment_date_key", "left"))
