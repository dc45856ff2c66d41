"""What a month's margin will come to once its late payments are loaded."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.operators.filters import known_year
from ledgerscope.operators.params import as_literals
from ledgerscope.plans.reports import star_report
from ledgerscope.sources.tables import materialize
from ledgerscope.sources.warehouse import Warehouse, load_warehouse


def expected_margins(warehouse: Warehouse) -> DataFrame:
    """``year, month, margin_so_far, expected_margin`` of delivered projects per payment month.

    The last month with loads is still open and left out. Months grow as payments for
    them are loaded late. How much a month of some age grows in its next month is
    taken from all older months together; a young month is expected to grow likewise
    until it is as old as the oldest.

    Payments are summed by month and month of loading first. What follows works on
    this table, whose size depends on the calendar alone.
    """
    loads = warehouse.lineage.select("lineage_key", F.trunc("load_started", "month").alias("load_month"))
    fact = warehouse.fact.join(loads, "lineage_key")
    sums = materialize(star_report(replace(warehouse, fact=fact), ["year", "month"], known_year(),
                                   flags={"load_month": F.col("load_month")}), "margins-by-load-month")
    closing = sums.agg(F.add_months(F.max("load_month"), -1).alias("closing"))
    start = F.make_date("year", "month", F.lit(1))
    closed = sums.select("*", start.alias("start"), *as_literals(closing)).where("load_month <= closing and start <= closing")
    delay = F.greatest(F.months_between("load_month", "start").cast("int"), F.lit(0))
    added = closed.groupBy("year", "month", delay.alias("delay")).agg(F.sum("profit_margin").alias("margin"))
    ages = closed.select("year", "month", F.months_between("closing", "start").cast("int").alias("age")).distinct()

    by_delay = Window.partitionBy("year", "month").orderBy("delay")
    known = ages.withColumn("delay", F.explode(F.sequence(F.lit(0), "age"))).join(added, ["year", "month", "delay"], "left")
    grown = known.select("year", "month", "age", "delay", F.coalesce(F.sum("margin").over(by_delay), F.lit(0)).alias("margin"))
    steps = grown.withColumn("next", F.lead("margin").over(by_delay)).where("next is not null").groupBy("delay").agg(
        F.sum("margin").cast("double").alias("before"), F.sum("next").cast("double").alias("after"))
    growth = F.when(F.col("before") == 0, 1.0).otherwise(F.col("after") / F.col("before"))
    # A row for each age in months, so one task takes them all.
    oldest_first = Window.partitionBy(F.lit(0)).orderBy(F.col("delay").desc())
    still_to_come = steps.select(F.col("delay").alias("age"), F.product(growth).over(oldest_first).alias("factor"))
    so_far = F.col("margin").cast("decimal(28,2)")
    return grown.where("delay = age").join(still_to_come, "age", "left").select(
        "year", "month", so_far.alias("margin_so_far"),
        (so_far.cast("double") * F.coalesce("factor", F.lit(1.0))).alias("expected_margin"))


def expected_late_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's margin of delivered projects as loaded so far, and as expected in the end."""
    return expected_margins(load_warehouse(spark, source_dir, with_lineage=True))
