"""Payments by period, project state and customer segment with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.sources.warehouse import Warehouse, load_warehouse

LEVELS = ("year", "month", "project_state", "customer_segment")


def subtotals(warehouse: Warehouse) -> DataFrame:
    """``level``, the columns of ``LEVELS``, ``payment_count, amount_total, profit_margin``
    for every subset of these columns.

    ``level`` names the columns of the subset, which tells a null in the data from a
    column that is summed over. Payments are reduced to one row per combination of
    keys, then of the four columns; only this small table is summed up 16 ways.
    """
    keys = ("customer_key", "project_key", "payment_date_key")
    paid = warehouse.fact.groupBy(*keys).agg(F.count("*").alias("rows"), F.sum("payment_amount").alias("amount"))
    joined = (paid.join(warehouse.customers.select("customer_key", "customer_segment"), "customer_key", "left")
              .join(warehouse.projects.select("project_key", "project_state", "project_profit_margin"), "project_key", "left")
              .join(warehouse.dates.select(F.col("date_key").alias("payment_date_key"), "year", "month"), "payment_date_key", "left"))
    finest = joined.groupBy(*LEVELS).agg(
        F.sum("rows").alias("rows"), F.sum("amount").alias("amount"),
        F.sum(F.col("project_profit_margin") * F.col("rows")).alias("margin"))
    level = F.concat_ws(",", *[F.when(F.grouping(name) == 0, name) for name in LEVELS])
    return finest.cube(*LEVELS).agg(
        level.alias("level"), F.sum("rows").alias("payment_count"),
        F.sum("amount").cast("decimal(28,2)").alias("amount_total"),
        F.sum("margin").cast("decimal(28,2)").alias("profit_margin"),
    ).select("level", *LEVELS, "payment_count", "amount_total", "profit_margin")


def payment_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, amount and margin that reports can be drilled into, from the grand total down."""
    return subtotals(load_warehouse(spark, source_dir))
