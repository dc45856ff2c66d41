"""Exploratory-analysis jobs: the clean and winsorized tables and their statistics.

The pipeline is star join -> clean table -> margin percentage -> summary,
fences and outliers -> winsorized percentage -> scaler -> standardized
covariance. Each job builds the clean table once and follows the source tables;
with ``snapshot_dir`` it reads the tables that ``analysis_snapshot`` stored there.
Statistics are evaluated when the job is called (they are small), row-level
results stay lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators.cleaning import (
    ANALYSIS_COLUMNS,
    PERCENTAGE,
    clean_table,
    cleaning_stage_counts as stage_counts,
    duplicate_rows,
    missing_value_profile as value_profile,
    quarantine_reason,
)
from ledgerscope.operators.params import attach, fit, join_groups, literal_table
from ledgerscope.operators.ranks import (
    approx_quantiles,
    interpolated,
    interpolation_targets,
    select_ranks,
)
from ledgerscope.operators.stats import (
    covariance_matrix,
    describe,
    iqr_fences,
    iqr_outliers,
    linear_fit,
    mahalanobis,
    outlier_counts,
    outside_fences,
    scaler_parameters as fit_scaler,
    standardize,
    winsor_targets,
    winsorize,
)
from ledgerscope.plans.reports import star
from ledgerscope.session import output_root
from ledgerscope.sources.payloads import split_json
from ledgerscope.sources.tables import materialize, publish_and_read

NUMERIC_COLUMNS = ("payment_amount", "project_profit_margin", "year", "month", PERCENTAGE)
SCALED_COLUMNS = ("payment_amount", "project_profit_margin", PERCENTAGE)
HUE = "project_state"
WINSOR_LIMITS = (0.05, 0.05)
SUMMARY_INDEX = {"count": "count", "mean": "mean", "std": "std", "min": "min",
                 "25%": "p25", "50%": "p50", "75%": "p75", "max": "max"}


def analysis_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or output_root(spark) + "/analysis"


# -- DataFrame forms ---------------------------------------------------------

def clean(wide: DataFrame) -> DataFrame:
    """The clean analysis table of a wide table."""
    return clean_table(wide, ANALYSIS_COLUMNS)


def winsorized(clean_df: DataFrame, limits=WINSOR_LIMITS) -> DataFrame:
    """The clean table with the margin percentage clamped at both tails."""
    return winsorize(clean_df, PERCENTAGE, limits)


def quarantine(wide: DataFrame) -> DataFrame:
    """Wide rows that cleaning discards, with the reason."""
    reason = quarantine_reason(wide, ANALYSIS_COLUMNS)
    customer = F.when(F.col("payment_key").isNull(), F.col("dim_customer_key")).otherwise(
        F.col("customer_key"))
    return (wide.select("payment_key", customer.alias("customer_key"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def every_row(stats: DataFrame, column: str, values, counts) -> DataFrame:
    """One row per value of ``column``, with zero ``counts`` where ``stats`` has none."""
    names = literal_table(stats.sparkSession, [(v,) for v in values], stats.select(column).schema)
    return names.join(stats, column, "left").fillna(0, counts).select(stats.columns)


def summary_payload(summary: DataFrame) -> DataFrame:
    return split_json(summary, "variable", NUMERIC_COLUMNS, SUMMARY_INDEX)


def percentage_fences(clean_df: DataFrame) -> DataFrame:
    return iqr_fences(clean_df, PERCENTAGE)


def snapshot_scalars(clean_df: DataFrame) -> DataFrame:
    """Row count, fences, outlier count and winsorization bounds of the clean
    table. The quartiles and the winsorization ranks are selected together, so
    the table is read three times in all (sketch, exact count, outliers)."""
    targets = interpolation_targets([0.25, 0.75]) + winsor_targets(WINSOR_LIMITS)
    ranked = select_ranks(clean_df, PERCENTAGE, targets,
                          extra_aggs=[F.count(F.lit(1)).alias("clean_rows")])
    q1 = interpolated(F.col("n"), 0.25, F.col("_q0_lo"), F.col("_q0_hi"))
    q3 = interpolated(F.col("n"), 0.75, F.col("_q1_lo"), F.col("_q1_hi"))
    iqr = F.col("q3") - F.col("q1")
    fences = (ranked.select("clean_rows", q1.alias("q1"), q3.alias("q3"), "winsor_low", "winsor_high")
              .select("*", (F.col("q1") - F.lit(1.5) * iqr).alias("lower_fence"),
                      (F.col("q3") + F.lit(1.5) * iqr).alias("upper_fence")))
    rows = attach(clean_df.select(F.col(PERCENTAGE).alias("_v")), fences.select("lower_fence", "upper_fence"), [])
    counted = fit(rows.agg(F.count_if(outside_fences("_v")).alias("outlier_count")))
    return join_groups(fences, counted, []).select(
        "clean_rows", "q1", "q3", "lower_fence", "upper_fence", "outlier_count", "winsor_low", "winsor_high")


# -- jobs --------------------------------------------------------------------

def clean_payments_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean table, lazily."""
    return clean(star(spark, source_dir))


def staged_clean(spark: SparkSession, source_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """The clean table, stored for the several passes of one job, or that of the
    analysis snapshot in ``snapshot_dir``."""
    if snapshot_dir:
        return spark.read.parquet(f"{snapshot_dir.rstrip('/')}/clean_payments")
    return materialize(clean_payments_table(spark, source_dir), "clean_payments")


def staged_winsorized(spark: SparkSession, source_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """The clean table with the percentage clamped, or that of the snapshot."""
    if snapshot_dir:
        return spark.read.parquet(f"{snapshot_dir.rstrip('/')}/winsorized_payments")
    return winsorized(staged_clean(spark, source_dir))


def clean_payments(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and publish the clean table (a rerun replaces it whole)."""
    return publish_and_read(clean_payments_table(spark, source_dir),
                            analysis_dir(spark, output_dir), "clean_payments")


def winsorized_payments(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and publish the winsorized table."""
    return publish_and_read(staged_winsorized(spark, source_dir),
                            analysis_dir(spark, output_dir), "winsorized_payments")


def cleaning_stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows after each cleaning stage."""
    return stage_counts(star(spark, source_dir), ANALYSIS_COLUMNS)


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Analysis-column combinations carried by several wide rows."""
    return duplicate_rows(star(spark, source_dir), ANALYSIS_COLUMNS)


def missing_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and placeholder cells per analysis column before cleaning."""
    return value_profile(star(spark, source_dir), ANALYSIS_COLUMNS)


def payment_quarantine(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the rows cleaning discards, with their reason, beside the clean table."""
    return publish_and_read(quarantine(star(spark, source_dir)),
                            analysis_dir(spark, output_dir), "payment_quarantine")


def eda_summary(spark: SparkSession, source_dir: str,
                snapshot_dir: str | None = None) -> DataFrame:
    """Summary statistics of every numeric column of the clean table."""
    return describe(staged_clean(spark, source_dir, snapshot_dir), NUMERIC_COLUMNS)


def eda_summary_payload(spark: SparkSession, source_dir: str,
                        snapshot_dir: str | None = None) -> DataFrame:
    """The summary as one JSON document with index, columns and data."""
    return summary_payload(eda_summary(spark, source_dir, snapshot_dir))


def eda_summary_by_state(spark: SparkSession, source_dir: str,
                         snapshot_dir: str | None = None) -> DataFrame:
    """Summary statistics per project state."""
    return describe(staged_clean(spark, source_dir, snapshot_dir), NUMERIC_COLUMNS, keys=[HUE])


def approx_eda_summary(spark: SparkSession, source_dir: str,
                       snapshot_dir: str | None = None) -> DataFrame:
    """Summary statistics with sketch quartiles (one pass fewer)."""
    return describe(staged_clean(spark, source_dir, snapshot_dir), NUMERIC_COLUMNS, approximate=True)


def winsorized_summary(spark: SparkSession, source_dir: str,
                       snapshot_dir: str | None = None) -> DataFrame:
    """Summary statistics after winsorization."""
    return describe(staged_winsorized(spark, source_dir, snapshot_dir), NUMERIC_COLUMNS)


def margin_percentage_fences(spark: SparkSession, source_dir: str,
                             snapshot_dir: str | None = None) -> DataFrame:
    """Quartiles, interquartile range and fences of the margin percentage."""
    return percentage_fences(staged_clean(spark, source_dir, snapshot_dir))


def margin_percentage_outliers(spark: SparkSession, source_dir: str,
                               snapshot_dir: str | None = None) -> DataFrame:
    """Clean rows strictly outside the fences (nothing is removed from the table)."""
    clean_df = staged_clean(spark, source_dir, snapshot_dir)
    return iqr_outliers(clean_df, PERCENTAGE, percentage_fences(clean_df))


def outlier_counts_by_column(spark: SparkSession, source_dir: str,
                             snapshot_dir: str | None = None) -> DataFrame:
    """Fences and outlier counts for every numeric column."""
    clean_df = staged_clean(spark, source_dir, snapshot_dir)
    long = clean_df.select(*[F.col(c).cast("double").alias(c) for c in NUMERIC_COLUMNS]).unpivot(
        [], list(NUMERIC_COLUMNS), "variable", "value")
    counted = outlier_counts(long, "value", keys=["variable"]).select(
        "variable", "n", "q1", "q3", "lower_fence", "upper_fence", "outlier_count")
    return every_row(counted, "variable", NUMERIC_COLUMNS, ["n", "outlier_count"])


def approx_margin_percentage_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles and median from one sketch pass (rank error below 0.1%)."""
    return approx_quantiles(clean_payments_table(spark, source_dir), PERCENTAGE,
                            [0.25, 0.5, 0.75], ["q1", "median", "q3"])


def approx_outlier_count(spark: SparkSession, source_dir: str,
                         snapshot_dir: str | None = None) -> DataFrame:
    """Fences from sketch quartiles and the exact count of values outside them."""
    counted = outlier_counts(staged_clean(spark, source_dir, snapshot_dir), PERCENTAGE, approximate=True)
    return counted.select("n", "q1", "q3", "lower_fence", "upper_fence", "outlier_count")


def approx_winsorization_bounds(spark: SparkSession, source_dir: str,
                                snapshot_dir: str | None = None) -> DataFrame:
    """Winsorization bounds from one sketch pass, and the exact clamped count.

    The sketch probabilities sit just above the lower target rank
    ``floor(n / 20) + 1`` and at the upper one, so the sketch's own rank rule
    (the value at rank ``ceil(p n)``) meets them exactly on small tables.
    """
    clean_df = staged_clean(spark, source_dir, snapshot_dir)
    low, high = WINSOR_LIMITS
    sketch = approx_quantiles(clean_df, PERCENTAGE, [low + 1e-9, 1.0 - high],
                              ["low_bound", "high_bound"],
                              extra_aggs=[F.min("_v").alias("_min"), F.max("_v").alias("_max")])
    small = F.col("n") < F.lit(int(round(1.0 / low)))
    bounds = sketch.select(
        "n",
        F.when(small, F.col("_min")).otherwise(F.col("low_bound")).alias("low_bound"),
        F.when(small, F.col("_max")).otherwise(F.col("high_bound")).alias("high_bound"))
    values = clean_df.select(F.col(PERCENTAGE).alias("_v")).where(F.col("_v").isNotNull())
    clamped = attach(values, bounds, []).agg(
        F.count_if((F.col("_v") < F.col("low_bound")) | (F.col("_v") > F.col("high_bound")))
        .alias("clamped_rows"))
    return join_groups(bounds, clamped, []).select("n", "low_bound", "high_bound", "clamped_rows")


def scaler_parameters(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                      snapshot_dir: str | None = None) -> DataFrame:
    """Fit and publish the standardization parameters of the winsorized table."""
    params = fit_scaler(staged_winsorized(spark, source_dir, snapshot_dir), SCALED_COLUMNS)
    return publish_and_read(params, analysis_dir(spark, output_dir), "scaler_parameters")


def standardized_payments(spark: SparkSession, source_dir: str,
                          snapshot_dir: str | None = None) -> DataFrame:
    """Z-scores of amount, margin and winsorized percentage for complete rows."""
    data = staged_winsorized(spark, source_dir, snapshot_dir)
    return standardize(data, SCALED_COLUMNS, fit_scaler(data, SCALED_COLUMNS))


def standardized_covariance(spark: SparkSession, source_dir: str,
                            snapshot_dir: str | None = None) -> DataFrame:
    """Sample covariance of the standardized columns (correlation x n/(n-1))."""
    matrix = covariance_matrix(staged_winsorized(spark, source_dir, snapshot_dir), SCALED_COLUMNS,
                               standardized=True)
    return matrix.select("row_var", "col_var", "value")


def raw_covariance_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample covariance of the unscaled clean columns."""
    matrix = covariance_matrix(clean_payments_table(spark, source_dir), SCALED_COLUMNS)
    return matrix.select("row_var", "col_var", "value")


def correlation_by_state(spark: SparkSession, source_dir: str,
                         snapshot_dir: str | None = None) -> DataFrame:
    """The standardized covariance per project state (bounds of the whole table)."""
    matrix = covariance_matrix(staged_winsorized(spark, source_dir, snapshot_dir), SCALED_COLUMNS,
                               keys=[HUE], standardized=True)
    return matrix.select(HUE, "row_var", "col_var", "n", "value")


def unusual_payments(spark: SparkSession, source_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Clean payments with their distance from the bulk in amount, margin and
    percentage taken together, for outliers that no single column shows."""
    return mahalanobis(staged_clean(spark, source_dir, snapshot_dir), SCALED_COLUMNS)


def margin_amount_regression(spark: SparkSession, source_dir: str,
                             snapshot_dir: str | None = None) -> DataFrame:
    """Least-squares line of winsorized percentage on amount per project state."""
    return linear_fit(staged_winsorized(spark, source_dir, snapshot_dir), "payment_amount", PERCENTAGE,
                      keys=[HUE])
