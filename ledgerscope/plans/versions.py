"""Versions of customers and projects: new deliveries, and gaps and overlaps in validity."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.session import output_root
from ledgerscope.sources.tables import publish_and_read
from ledgerscope.sources.warehouse import load_table

PROJECT_VALUES = ("project_name", "project_state", "project_profit_margin")


def gaps_and_overlaps(versions: DataFrame, source_key: str) -> DataFrame:
    """``source_key, kind, period_from, period_to`` for every longest period in which no
    version of a source key is valid (``gap``, between others) or several are (``overlap``).

    ``versions`` has the source key, ``valid_from`` and ``valid_to``, null for versions
    that are still valid; those that end before they begin count for nothing. The ends
    of all versions are swept in order, with the number of valid versions after each.
    """
    valid = versions.where("valid_from is not null and (valid_to is null or valid_to > valid_from)")
    ends = valid.select(F.col(source_key).alias("source_key"), F.inline(F.array(
        F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("change"))))).where("at is not null")
    moments = ends.groupBy("source_key", "at").agg(F.sum("change").alias("change"))
    in_order = Window.partitionBy("source_key").orderBy("at")
    counted = moments.select("source_key", "at", F.sum("change").over(in_order).alias("valid"))
    found = counted.select("source_key", "at", F.when(F.col("valid") > 1, "overlap").when(F.col("valid") == 0, "gap")
                           .otherwise("valid").alias("kind"))
    begins = found.withColumn("before", F.lag("kind").over(in_order)).where("before is null or before != kind")
    periods = begins.select("source_key", "kind", F.col("at").alias("period_from"), F.lead("at").over(in_order).alias("period_to"))
    return periods.where("kind = 'overlap' or kind = 'gap' and period_to is not null")


def version_gaps_and_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which a customer or project has no valid version or several, where
    joins by validity find none or must choose."""
    found = []
    for dimension, entity in (("dim_customer", "customer"), ("dim_project", "project")):
        versions = load_table(spark, source_dir, dimension).select(
            f"{entity}_key", f"source_{entity}_key", "valid_from", "valid_to").dropDuplicates([f"{entity}_key"])
        found.append(gaps_and_overlaps(versions, f"source_{entity}_key").select(F.lit(dimension).alias("dimension"), "*"))
    return reduce(DataFrame.unionByName, found)


def with_delivery(dimension: DataFrame, delivery: DataFrame, at: dt.datetime, key: str, source_key: str,
                  values: Sequence[str]) -> DataFrame:
    """``dimension`` after a delivery of current ``values`` per ``source_key``, with what
    happened to each version in ``change``: ``new``, ``closed`` or ``kept``.

    Where a delivered value differs from the open version (the one that begins last,
    then that of greatest ``key``), all open versions end at ``at`` and a new one
    begins. A source key without an open version gets one. Nulls equal nulls. What is
    not delivered stays as it is, and a second application changes nothing.
    """
    versions = dimension.select(key, source_key, *values, "valid_from", "valid_to")
    opened = versions.where("valid_to is null").groupBy(source_key).agg(
        F.max(F.struct("valid_from", key, *values)).alias("open"))
    same = F.col("open").isNotNull() & reduce(
        lambda a, b: a & b, [F.col(f"open.{name}").eqNullSafe(F.col(name)) for name in values])
    changed = delivery.select(source_key, *values).join(opened, source_key, "left").where(~same)
    last_key = versions.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    moment = F.lit(at).cast("timestamp_ntz")
    new = changed.select(
        (F.lit(last_key) + 1 + F.monotonically_increasing_id()).alias(key), source_key, *values,
        moment.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit("new").alias("change"))
    closing = changed.select(source_key, F.lit(True).alias("changed"))
    closed = F.col("valid_to").isNull() & F.col("changed").isNotNull()
    old = versions.join(closing, source_key, "left").select(
        key, source_key, *values, "valid_from", F.when(closed, moment).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(closed, "closed").otherwise("kept").alias("change"))
    return old.unionByName(new)


def deliver_projects(dimension: DataFrame, delivery: DataFrame, at: dt.datetime, output_dir: str | None = None) -> DataFrame:
    """Applies a delivery of projects to the project dimension and publishes the result
    as ``dim_project``, which is the dimension for the next delivery."""
    updated = with_delivery(dimension, delivery, at, "project_key", "source_project_key", PROJECT_VALUES)
    return publish_and_read(updated, output_dir or output_root(dimension.sparkSession) + "/dimensions", "dim_project")
