"""The data behind every chart, as tables rather than images.

Chart tables derive from the clean table (histogram, box plot), both tables
(before/after winsorization) or the winsorized table (scatter, joint and pair
plots, heatmap). Each chart has a DataFrame form, used by the export job, and
a job form that builds its inputs from a warehouse folder and publishes the
table under the chart's fixed name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators.cleaning import PERCENTAGE
from ledgerscope.operators.density import kde_curves
from ledgerscope.operators.histogram import histogram
from ledgerscope.operators.points import (
    heatmap_cells,
    labelled_points,
    pair_points,
    sample_points,
    scatter_points,
)
from ledgerscope.operators.stats import box_stats, covariance_matrix
from ledgerscope.plans.analysis import (
    HUE,
    NUMERIC_COLUMNS,
    SCALED_COLUMNS,
    every_row,
    staged_clean,
    staged_winsorized,
    winsorized,
)
from ledgerscope.session import output_root
from ledgerscope.sources.tables import publish_and_read

AMOUNT = "payment_amount"
SCATTER_SAMPLE_FRACTION = 0.01


def chart_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or output_root(spark) + "/charts"


def write_chart_data(df: DataFrame, directory: str, name: str) -> DataFrame:
    """Save a chart's data under its fixed name in ``directory``, replacing the
    previous version whole (an interrupted write is never visible), and return
    the table as stored."""
    return publish_and_read(df, directory, name)


# -- DataFrame forms ---------------------------------------------------------

def amount_histogram(clean_df: DataFrame, approximate: bool = False) -> DataFrame:
    return histogram(clean_df, AMOUNT, approximate=approximate)


def percentage_box(clean_df: DataFrame) -> DataFrame:
    return box_stats(clean_df, PERCENTAGE)


def winsorization_comparison(clean_df: DataFrame, winsorized_df: DataFrame) -> DataFrame:
    """Box statistics of the percentage before and after clamping, by ``stage``."""
    before = clean_df.select(F.lit("before").alias("stage"), F.col(PERCENTAGE))
    after = winsorized_df.select(F.lit("after").alias("stage"), F.col(PERCENTAGE))
    stats = box_stats(before.unionByName(after), PERCENTAGE, keys=["stage"])
    stats = stats.select("stage", "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                         "flier_count")
    return every_row(stats, "stage", ("before", "after"), ["n", "flier_count"])


def amount_percentage_scatter(winsorized_df: DataFrame) -> DataFrame:
    return scatter_points(winsorized_df, AMOUNT, PERCENTAGE)


def joint_points(winsorized_df: DataFrame) -> DataFrame:
    return labelled_points(winsorized_df, AMOUNT, PERCENTAGE, HUE)


def joint_margins(winsorized_df: DataFrame, approximate: bool = False) -> DataFrame:
    return kde_curves(winsorized_df, [AMOUNT, PERCENTAGE], HUE, approximate=approximate)


def pair_lower_triangle(winsorized_df: DataFrame) -> DataFrame:
    return pair_points(winsorized_df, NUMERIC_COLUMNS, HUE)


def pair_diagonal(winsorized_df: DataFrame) -> DataFrame:
    return kde_curves(winsorized_df, NUMERIC_COLUMNS, HUE)


def heatmap(winsorized_df: DataFrame) -> DataFrame:
    matrix = covariance_matrix(winsorized_df, SCALED_COLUMNS, standardized=True)
    return heatmap_cells(matrix, 5, SCALED_COLUMNS)


# -- jobs --------------------------------------------------------------------

def _inputs(spark, source_dir, snapshot_dir):
    clean_df = staged_clean(spark, source_dir, snapshot_dir)
    return clean_df, staged_winsorized(spark, source_dir, snapshot_dir) if snapshot_dir else winsorized(clean_df)


def payment_amount_histogram(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                             snapshot_dir: str | None = None) -> DataFrame:
    """Publish the payment amount histogram (automatic equal-width bins)."""
    clean_df = staged_clean(spark, source_dir, snapshot_dir)
    return write_chart_data(amount_histogram(clean_df), chart_dir(spark, output_dir),
                            "histogram_payment_amount")


def margin_percentage_histogram(spark: SparkSession, source_dir: str,
                                snapshot_dir: str | None = None) -> DataFrame:
    """Histogram of the margin percentage with the same bin rule."""
    return histogram(staged_clean(spark, source_dir, snapshot_dir), PERCENTAGE)


def histogram_by_state(spark: SparkSession, source_dir: str,
                       snapshot_dir: str | None = None) -> DataFrame:
    """Payment amount histogram per project state, each with its own bins."""
    return histogram(staged_clean(spark, source_dir, snapshot_dir), AMOUNT, keys=[HUE])


def approx_amount_histogram(spark: SparkSession, source_dir: str,
                            snapshot_dir: str | None = None) -> DataFrame:
    """Amount histogram whose bin count uses a sketch interquartile range."""
    return amount_histogram(staged_clean(spark, source_dir, snapshot_dir), approximate=True)


def margin_percentage_box(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                          snapshot_dir: str | None = None) -> DataFrame:
    """Publish the box plot statistics of the margin percentage."""
    clean_df = staged_clean(spark, source_dir, snapshot_dir)
    return write_chart_data(percentage_box(clean_df), chart_dir(spark, output_dir),
                            "boxplot_margin_percentage")


def box_stats_by_state(spark: SparkSession, source_dir: str,
                       snapshot_dir: str | None = None) -> DataFrame:
    """Box plot statistics of the percentage per project state."""
    stats = box_stats(staged_clean(spark, source_dir, snapshot_dir), PERCENTAGE, keys=[HUE])
    return stats.where(F.col("n") > 0)


def winsorization_box_comparison(spark: SparkSession, source_dir: str,
                                 output_dir: str | None = None,
                                 snapshot_dir: str | None = None) -> DataFrame:
    """Publish the before/after winsorization box statistics."""
    clean_df, winsorized_df = _inputs(spark, source_dir, snapshot_dir)
    return write_chart_data(winsorization_comparison(clean_df, winsorized_df),
                            chart_dir(spark, output_dir), "boxplots_before_winsorization")


def winsorized_scatter(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                       snapshot_dir: str | None = None) -> DataFrame:
    """Publish amount against winsorized percentage, one point per row."""
    winsorized_df = staged_winsorized(spark, source_dir, snapshot_dir)
    return write_chart_data(amount_percentage_scatter(winsorized_df), chart_dir(spark, output_dir),
                            "scatter_plot")


def scatter_sample(spark: SparkSession, source_dir: str, fraction: float = SCATTER_SAMPLE_FRACTION,
                   seed: int | None = None,
                   snapshot_dir: str | None = None) -> DataFrame:
    """About one percent of the scatter points, each kept independently."""
    winsorized_df = staged_winsorized(spark, source_dir, snapshot_dir)
    return sample_points(amount_percentage_scatter(winsorized_df), fraction, seed)


def joint_plot_points(spark: SparkSession, source_dir: str,
                      snapshot_dir: str | None = None) -> DataFrame:
    """Scatter points labelled by project state."""
    winsorized_df = staged_winsorized(spark, source_dir, snapshot_dir)
    return joint_points(winsorized_df)


def joint_plot_margins(spark: SparkSession, source_dir: str,
                       snapshot_dir: str | None = None) -> DataFrame:
    """Kernel density margins of amount and winsorized percentage per state."""
    winsorized_df = staged_winsorized(spark, source_dir, snapshot_dir)
    return joint_margins(winsorized_df)


def approx_marginal_density(spark: SparkSession, source_dir: str,
                            snapshot_dir: str | None = None) -> DataFrame:
    """The joint plot margins from binned values (bounded error, bounded work)."""
    winsorized_df = staged_winsorized(spark, source_dir, snapshot_dir)
    return joint_margins(winsorized_df, approximate=True)


def pair_plot_points(spark: SparkSession, source_dir: str,
                     snapshot_dir: str | None = None) -> DataFrame:
    """Every pair of numeric winsorized columns as labelled points."""
    winsorized_df = staged_winsorized(spark, source_dir, snapshot_dir)
    return pair_lower_triangle(winsorized_df)


def pair_plot_diagonal(spark: SparkSession, source_dir: str,
                       snapshot_dir: str | None = None) -> DataFrame:
    """Kernel density per numeric winsorized column and state."""
    winsorized_df = staged_winsorized(spark, source_dir, snapshot_dir)
    return pair_diagonal(winsorized_df)


def covariance_heatmap(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                       snapshot_dir: str | None = None) -> DataFrame:
    """Publish the nine heatmap cells with five-decimal labels."""
    winsorized_df = staged_winsorized(spark, source_dir, snapshot_dir)
    return write_chart_data(heatmap(winsorized_df), chart_dir(spark, output_dir), "covariance_heatmap")
