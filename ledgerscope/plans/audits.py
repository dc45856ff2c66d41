"""Data-quality audits of the warehouse: foreign keys, key uniqueness, late loads.

Each audit first reduces the fact table to one row per distinct key value
(partial aggregation absorbs the unknown member and any hot key before the
shuffle), then compares those small tables with the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from ledgerscope.operators.params import literal_table
from ledgerscope.session import output_root
from ledgerscope.sources.tables import publish_and_read
from ledgerscope.sources.warehouse import load_table

UNKNOWN_MEMBER = 0

# Fact foreign keys and the dimension key each refers to.
REFERENCES = (
    ("customer_key", "dim_customer", "customer_key"),
    ("project_key", "dim_project", "project_key"),
    ("payment_date_key", "dim_date", "date_key"),
)

# Tables whose first column is their key.
KEYED_TABLES = (
    ("dim_customer", "customer_key"),
    ("dim_project", "project_key"),
    ("dim_date", "date_key"),
    ("etl_lineage", "lineage_key"),
)


def key_counts(fact: DataFrame) -> DataFrame:
    """``fk_column, key, rows`` for every foreign key value of the fact."""
    stacked = fact.select(F.inline(F.array(*[
        F.struct(F.lit(fk).alias("fk_column"), F.col(fk).cast("long").alias("key"))
        for fk, _, _ in REFERENCES])))
    return stacked.groupBy("fk_column", "key").agg(F.count(F.lit(1)).alias("rows"))


def dimension_keys(dims: dict[str, DataFrame]) -> DataFrame:
    """``fk_column, key`` for every distinct key each dimension holds."""
    parts = [dims[table].select(F.lit(fk).alias("fk_column"), F.col(key).cast("long").alias("key"))
             .where(F.col("key").isNotNull()).distinct()
             for fk, table, key in REFERENCES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def audit_foreign_keys(counts: DataFrame, known: DataFrame) -> DataFrame:
    """Per reference: fact rows, null, unknown-member and orphan rows, orphan keys."""
    known = known.withColumn("_known", F.lit(True))
    joined = counts.join(known, ["fk_column", "key"], "left")
    orphan = F.col("key").isNotNull() & F.col("_known").isNull()
    audit = joined.groupBy("fk_column").agg(
        F.sum("rows").alias("fact_rows"),
        F.sum(F.when(F.col("key").isNull(), F.col("rows")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(F.col("key") == UNKNOWN_MEMBER, F.col("rows")).otherwise(0)).alias("unknown_member_rows"),
        F.sum(F.when(orphan, F.col("rows")).otherwise(0)).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
    )
    names = literal_table(counts.sparkSession, [(fk,) for fk, _, _ in REFERENCES],
                          StructType([StructField("fk_column", StringType())]))
    out = names.join(audit, "fk_column", "left")
    return out.select("fk_column", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in ("fact_rows", "null_rows", "unknown_member_rows",
                                               "orphan_rows", "orphan_keys")])


def load_dimensions(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {table: load_table(spark, source_dir, table) for _, table, _ in REFERENCES}


def orphan_key_audit(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Null, unknown-member and dangling references of the fact's three foreign
    keys; published next to the reports so a load can be rejected."""
    fact = load_table(spark, source_dir, "fact_payment")
    audit = audit_foreign_keys(key_counts(fact), dimension_keys(load_dimensions(spark, source_dir)))
    return publish_and_read(audit, output_dir or output_root(spark) + "/audits", "orphan_key_audit")


def key_uniqueness(df: DataFrame, table_name: str, key: str) -> DataFrame:
    counts = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint")
        .alias("null_keys"),
        F.count("_k").alias("distinct_keys"),
        F.count_if(F.col("_k").isNotNull() & (F.col("_rows") > 1)).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("_k").isNotNull(), F.col("_rows") - 1)), F.lit(0)).cast("bigint")
        .alias("surplus_rows"),
    )


def dimension_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key uniqueness of the dimensions and the load log (a repeated dimension
    key multiplies report rows)."""
    parts = [key_uniqueness(load_table(spark, source_dir, table), table, key)
             for table, key in KEYED_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def late_payments(fact: DataFrame, dates: DataFrame, lineage: DataFrame, min_lag_days: int = 2) -> DataFrame:
    """Payments loaded more than ``min_lag_days`` calendar days after their date,
    one row per payment key."""
    rows = (fact.select("payment_key", "payment_date_key", "lineage_key")
            .join(lineage.select("lineage_key", "load_started"), "lineage_key")
            .join(dates.select("date_key", "full_date"),
                  F.col("payment_date_key") == F.col("date_key")))
    lag = F.datediff(F.to_date("load_started"), F.col("full_date"))
    late = rows.where(F.col("full_date").isNotNull() & F.col("load_started").isNotNull()).select(
        "payment_key", F.col("full_date").alias("payment_date"), "load_started",
        lag.cast("int").alias("lag_days")).where(F.col("lag_days") > min_lag_days)
    return late.dropDuplicates(["payment_key"])


def late_arriving_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments found, through the load log, to have been loaded late."""
    return late_payments(load_table(spark, source_dir, "fact_payment"),
                         load_table(spark, source_dir, "dim_date"),
                         load_table(spark, source_dir, "etl_lineage"))


def failed_load_rows(fact: DataFrame, lineage: DataFrame) -> DataFrame:
    """Per load run recorded as failed: the fact rows and amount it left behind."""
    failed = lineage.where(~F.col("was_successful")).select(
        "lineage_key", "table_name", "load_started", "cutoff_time")
    counts = fact.groupBy("lineage_key").agg(F.count(F.lit(1)).alias("fact_rows"),
                                             F.sum("payment_amount").cast("decimal(28,2)")
                                             .alias("amount_total"))
    return failed.join(counts, "lineage_key").select(
        "lineage_key", "table_name", "load_started", "cutoff_time", "fact_rows", "amount_total")


def failed_load_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments written by load runs that the load log marks as failed, per run,
    so they can be reviewed or removed before reporting."""
    return failed_load_rows(load_table(spark, source_dir, "fact_payment"),
                            load_table(spark, source_dir, "etl_lineage"))
