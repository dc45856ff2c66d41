"""How far a month's margin depends on which payments happened to come in."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators.filters import filter_month_range, filter_state
from ledgerscope.plans.reports import customer_multiplicity, monthly_margins
from ledgerscope.sources.warehouse import Warehouse, load_warehouse

RESAMPLES = 4096
INTERVAL = (0.025, 0.975)

# Payments whose margins differ by less than this share are drawn together.
ALIKE = 0.001
DRAWN_AT_ONCE = 256


def payment_weights(warehouse: Warehouse, first: int = 1, last: int = 12) -> DataFrame:
    """``month, payment_key, margin``: what each payment adds to the monthly report of
    delivered projects, all its joined rows together."""
    projects = filter_state(warehouse.projects).select("project_key", "project_profit_margin")
    months = filter_month_range(warehouse.dates, first, last).select(F.col("date_key").alias("payment_date_key"), "month")
    listed = customer_multiplicity(warehouse.customers).withColumnRenamed("_dim_key", "customer_key")
    rows = (warehouse.fact.select("payment_key", "customer_key", "project_key", "payment_date_key")
            .join(months, "payment_date_key").join(projects, "project_key").join(listed, "customer_key", "left"))
    margin = F.coalesce("project_profit_margin", F.lit(0)) * F.coalesce("_m", F.lit(1))
    return rows.groupBy("month", "payment_key").agg(F.sum(margin).alias("margin"))


def resampled_bounds(weights: DataFrame, resamples: int = RESAMPLES, interval: tuple[float, float] = INTERVAL) -> DataFrame:
    """``month, lower_bound, upper_bound`` of the month's sum if every payment came
    ``k`` times, ``k`` drawn from the Poisson distribution with mean 1.

    The draws of ``n`` payments with one margin add up to one draw with mean ``n``.
    Margins within ``ALIKE`` of each other take their mean, so a month has some ten
    thousand kinds of payments at most, however many it has. Draws depend on nothing
    but these kinds, which makes the bounds the same in every run.
    """
    size = F.floor(F.log(F.abs("margin").cast("double")) / ALIKE)
    kinds = weights.where("margin != 0").groupBy("month", F.signum("margin").alias("sign"), size.alias("size")).agg(
        F.count("*").alias("payments"), F.sum("margin").cast("double").alias("total"))

    def bounds(month: pd.DataFrame) -> pd.DataFrame:
        month = month.sort_values(["sign", "size"])
        means, counts = (month["total"] / month["payments"]).to_numpy(), month["payments"].to_numpy()
        draws, sums = np.random.default_rng(int(month["month"].iloc[0])), np.zeros(resamples)
        for start in range(0, len(means), DRAWN_AT_ONCE):
            part = slice(start, start + DRAWN_AT_ONCE)
            sums += means[part] @ draws.poisson(counts[part, None], (len(counts[part]), resamples))
        lower, upper = np.quantile(sums, interval, method="inverted_cdf")
        return pd.DataFrame({"month": month["month"].iloc[:1], "lower_bound": lower, "upper_bound": upper})

    return kinds.groupBy("month").applyInPandas(bounds, "month int, lower_bound double, upper_bound double")


def margin_confidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly margins of delivered projects, each with a 95 percent interval from
    resampling its payments; without a margin there are no bounds."""
    warehouse = load_warehouse(spark, source_dir)
    bounds = resampled_bounds(payment_weights(warehouse))

    def known(bound: str):
        # All margins may be 0, which leaves nothing to draw.
        return F.when(F.col("profit_margin").isNotNull(), F.coalesce(bound, F.lit(0.0))).alias(bound)

    return monthly_margins(warehouse, 1, 12).join(bounds, "month", "left").select(
        "month", "month_name", "profit_margin", known("lower_bound"), known("upper_bound"))
