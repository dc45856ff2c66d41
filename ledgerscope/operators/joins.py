"""Star join of payments to customer, project and calendar dimensions.

Join strategy at scale:

* The customer join must keep payments without a customer *and* customers
  without payments (a full outer join). Spark cannot broadcast either side of
  a full outer join, and adaptive execution does not split skewed partitions
  of one, so a customer holding a large share of payments would land in one
  task. It is therefore written as ``payments LEFT JOIN customers`` (which can
  be broadcast when the dimension is small, and whose skewed partitions
  adaptive execution splits otherwise) ``UNION ALL`` the customers whose key
  no payment carries (an anti join against the payments' distinct keys, which
  are reduced map-side before the shuffle). The result is the full outer join
  row for row.
* The project and calendar joins are left joins keyed on the payment's
  foreign keys; the planner broadcasts the calendar (a fixed-size table) and
  any dimension whose files are below the broadcast threshold, and otherwise
  sort-merge joins with skew splitting.
* When a report filters on project or calendar attributes, Catalyst prunes the
  customers-only branch and the unused columns on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension_columns(dim: DataFrame, entity: str, key: str) -> DataFrame:
    """Rename a dimension's columns for the wide table.

    The key becomes ``dim_<key>``; columns that do not already name the entity
    get the prefix ``<entity>_`` (``valid_from`` -> ``customer_valid_from``).
    """
    cols = []
    for name in dim.columns:
        if name == key:
            new = f"dim_{key}"
        elif entity in name:
            new = name
        else:
            new = f"{entity}_{name}"
        cols.append(F.col(name).alias(new))
    return dim.select(*cols)


def fact_columns(fact: DataFrame) -> DataFrame:
    """The fact keeps its names except ``lineage_key`` -> ``payment_lineage_key``."""
    return fact.withColumnRenamed("lineage_key", "payment_lineage_key")


def unpaid_rows(payments: DataFrame, customers: DataFrame, fact_key: str = "customer_key",
                dim_key: str = "dim_customer_key") -> DataFrame:
    """The (renamed) customer rows whose key no payment carries."""
    paid_keys = (payments.select(F.col(fact_key).alias("_paid_key"))
                 .where(F.col("_paid_key").isNotNull()).distinct())
    return customers.join(paid_keys, customers[dim_key] == paid_keys["_paid_key"], "left_anti")


def join_projects(df: DataFrame, projects: DataFrame, fact_key: str = "project_key",
                  dim_key: str = "dim_project_key") -> DataFrame:
    """Left join adding project attributes; unmatched rows keep null project columns."""
    return df.join(projects, df[fact_key] == projects[dim_key], "left")


def join_dates(df: DataFrame, dates: DataFrame, fact_key: str = "payment_date_key",
               dim_key: str = "date_key") -> DataFrame:
    """Left join on differently named keys, adding calendar attributes."""
    return df.join(dates, df[fact_key] == dates[dim_key], "left")


def payments_star(fact: DataFrame, customers: DataFrame, projects: DataFrame,
                  dates: DataFrame) -> DataFrame:
    """The payment rows of the wide table: every payment with its customer,
    project and calendar attributes (left joins, so a payment stream can be
    joined to static dimensions)."""
    renamed = dimension_columns(customers, "customer", "customer_key")
    wide = fact_columns(fact).join(renamed, F.col("customer_key") == F.col("dim_customer_key"), "left")
    wide = join_projects(wide, dimension_columns(projects, "project", "project_key"))
    return join_dates(wide, dates)


def star_join(fact: DataFrame, customers: DataFrame, projects: DataFrame,
              dates: DataFrame) -> DataFrame:
    """The wide table: every payment with its customer, project and calendar
    attributes, keeping orphan payments and customers who never paid.

    A dimension key present on several rows multiplies the payment row;
    repeated fact rows stay repeated.
    """
    wide = payments_star(fact, customers, projects, dates)
    unpaid = unpaid_rows(fact, dimension_columns(customers, "customer", "customer_key"))
    # Added last: they have no project or date to look up.
    return wide.unionByName(unpaid, allowMissingColumns=True)


def valid_versions(needed: DataFrame, dim: DataFrame, key: str, source_key: str, date: str) -> DataFrame:
    """The dimension version valid on a date, whichever version was referred to.

    ``needed`` has distinct pairs of a version's ``key`` and a ``date``. Each is
    answered from all versions with the same ``source_key``: of those that begin
    on or before the date and end after its first moment, the one that begins
    last, then that of greatest key. Pairs without any are left out. Returns
    ``key, date, version``, the last a struct of the version's columns.
    """
    versions = dim.distinct()
    sources = versions.select(key, F.col(source_key).alias("_source")).distinct()
    rest = [c for c in dim.columns if c not in ("valid_from", key)]
    valid = (F.to_date("valid_from") <= F.col(date)) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col(date).cast("timestamp_ntz")))
    # Structs compare field by field.
    candidates = versions.select(F.col(source_key).alias("_source"), "valid_from", "valid_to",
                                 F.struct("valid_from", key, *rest).alias("version"))
    return (needed.join(sources, key).join(candidates, "_source").where(valid)
            .groupBy(key, date).agg(F.max("version").alias("version")))


def warehouse_star(warehouse) -> DataFrame:
    """``star_join`` over a loaded ``Warehouse``."""
    return star_join(warehouse.fact, warehouse.customers, warehouse.projects, warehouse.dates)
