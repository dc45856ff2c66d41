"""Declared schemas of the payments warehouse.

Every job reads its inputs against these declarations and fails on a missing
column or a wrong type instead of silently reading nulls.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FACT_PAYMENT = _schema(
    ("payment_key", LongType()),
    ("customer_key", LongType()),
    ("project_key", LongType()),
    ("payment_date_key", LongType()),
    ("payment_amount", MONEY),
    ("lineage_key", LongType()),
    ("source_key", StringType()),
)

DIM_CUSTOMER = _schema(
    ("customer_key", LongType()),
    ("source_customer_key", StringType()),
    ("customer_name", StringType()),
    ("customer_segment", StringType()),
    ("valid_from", TimestampNTZType()),
    ("valid_to", TimestampNTZType()),
    ("lineage_key", LongType()),
)

DIM_PROJECT = _schema(
    ("project_key", LongType()),
    ("source_project_key", StringType()),
    ("project_name", StringType()),
    ("project_state", StringType()),
    ("project_profit_margin", MONEY),
    ("valid_from", TimestampNTZType()),
    ("valid_to", TimestampNTZType()),
    ("lineage_key", LongType()),
)

DIM_DATE = _schema(
    ("date_key", LongType()),
    ("full_date", DateType()),
    ("day_number", IntegerType()),
    ("day_suffix", StringType()),
    ("weekday", IntegerType()),
    ("weekday_name", StringType()),
    ("weekday_name_short", StringType()),
    ("weekday_name_first_letter", StringType()),
    ("day_of_year", IntegerType()),
    ("week_of_month", IntegerType()),
    ("week_of_year", IntegerType()),
    ("month", IntegerType()),
    ("month_name", StringType()),
    ("month_name_short", StringType()),
    ("month_name_first_letter", StringType()),
    ("quarter", IntegerType()),
    ("quarter_name", StringType()),
    ("year", IntegerType()),
    ("mmyyyy", StringType()),
    ("month_year", StringType()),
    ("is_weekend", BooleanType()),
    ("is_holiday", BooleanType()),
    ("holiday_name", StringType()),
    ("special_day", StringType()),
    ("first_date_of_year", DateType()),
    ("last_date_of_year", DateType()),
    ("first_date_of_quarter", DateType()),
    ("last_date_of_quarter", DateType()),
    ("first_date_of_month", DateType()),
    ("last_date_of_month", DateType()),
    ("first_date_of_week", DateType()),
    ("last_date_of_week", DateType()),
)

ETL_LINEAGE = _schema(
    ("lineage_key", LongType()),
    ("table_name", StringType()),
    ("source_system", StringType()),
    ("load_started", TimestampNTZType()),
    ("load_completed", TimestampNTZType()),
    ("was_successful", BooleanType()),
    ("cutoff_time", TimestampNTZType()),
)

WAREHOUSE_SCHEMAS = {
    "fact_payment": FACT_PAYMENT,
    "dim_customer": DIM_CUSTOMER,
    "dim_project": DIM_PROJECT,
    "dim_date": DIM_DATE,
    "etl_lineage": ETL_LINEAGE,
}
