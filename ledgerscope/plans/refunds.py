"""Which payment a refund most likely gives back."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerscope.plans.reconciliation import latest_loads
from ledgerscope.sources.warehouse import load_warehouse

ORIGIN = ("origin_source_key", "origin_date", "origin_amount")


def refunds_with_origins(payments: DataFrame) -> DataFrame:
    """Every payment below 0 with its origin: of the same customer's payments for the same
    project, dated no later and no smaller, the latest, then that of greatest key.

    ``payments`` has ``source_key, customer, project, payment_date, payment_amount``,
    the first unique. A refund that lacks a value has no origin, which leaves the
    ``origin_`` columns null.

    The payments of a customer and project pass by in order of date. Only those are
    remembered that no later one equals in size, so a search is short and the largest
    group needs little memory.
    """
    refund = F.col("payment_amount") < 0
    complete = F.col("customer").isNotNull() & F.col("project").isNotNull() & F.col("payment_date").isNotNull()
    known = payments.select("source_key", F.col("payment_date").alias("refund_date"),
                            F.col("payment_amount").alias("refund_amount"))
    types = {field.name: field.dataType for field in known.schema}
    no_origin = [F.lit(None).cast(types[column]).alias(name)
                 for name, column in zip(ORIGIN, ("source_key", "refund_date", "refund_amount"))]
    unexplained = payments.where(refund & ~complete).select(
        "source_key", F.col("payment_date").alias("refund_date"), F.col("payment_amount").alias("refund_amount"), *no_origin)
    ordered = (payments.where(complete & (F.col("payment_amount") != 0))
               .select("customer", "project", "payment_date", "source_key", "payment_amount")
               .repartition("customer", "project")
               .sortWithinPartitions("customer", "project", "payment_date", refund, "source_key"))
    arrow_schema = to_arrow_schema(unexplained.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = []
        for origin in _origins(rows):
            found.append(origin)
            if len(found) == 10_000:
                yield _batch(found, arrow_schema)
                found = []
        if found:
            yield _batch(found, arrow_schema)

    return ordered.mapInArrow(run, unexplained.schema).unionByName(unexplained)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)


def _origins(rows: Iterator[tuple]) -> Iterator[tuple]:
    """``customer, project, date, key, amount`` in order, payments of a day before its refunds."""
    for _, group in groupby(rows, lambda row: row[:2]):
        # From the latest remembered payment back, amounts grow; kept as negatives, they ascend.
        amounts, paid = [], []
        for _, _, date, key, amount in group:
            if amount > 0:
                while amounts and -amounts[-1] <= amount:
                    amounts.pop()
                    paid.pop()
                amounts.append(-amount)
                paid.append((key, date, amount))
            else:
                # The last one that is at least as large as the refund.
                place = bisect_right(amounts, amount) - 1
                yield key, date, amount, *(paid[place] if place >= 0 else (None, None, None))


def refund_origins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every refund with the payment it most likely gives back, or none that explains it."""
    warehouse = load_warehouse(spark, source_dir)
    days = warehouse.dates.select(F.col("date_key").alias("payment_date_key"), F.col("full_date").alias("payment_date"))
    customers = warehouse.customers.select("customer_key", F.col("source_customer_key").alias("customer")).distinct()
    projects = warehouse.projects.select("project_key", F.col("source_project_key").alias("project")).distinct()
    payments = latest_loads(warehouse.fact).select("source_key", "customer_key", "project_key", "payment_date_key", "payment_amount")
    return refunds_with_origins(payments.join(days, "payment_date_key", "left").join(customers, "customer_key", "left")
                                .join(projects, "project_key", "left"))
