"""Start-up analysis snapshot and the export of every chart table.

Both jobs write the clean and winsorized tables once and derive everything
else from those files: later passes read compressed columns instead of
re-running the star join and deduplication, and the result survives the loss
of any executor. All tables of one run are committed together, so readers
never see a mix of runs.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.plans import charts
from ledgerscope.plans.analysis import (
    clean_payments_table,
    snapshot_scalars,
    staged_clean,
    staged_winsorized,
    winsorized,
)
from ledgerscope.session import output_root
from ledgerscope.sources.tables import Publication

# Chart table names and how each is derived from (clean, winsorized).
CHARTS = {
    "histogram_payment_amount": lambda c, w: charts.amount_histogram(c),
    "boxplot_margin_percentage": lambda c, w: charts.percentage_box(c),
    "boxplots_before_winsorization": lambda c, w: charts.winsorization_comparison(c, w),
    "scatter_plot": lambda c, w: charts.amount_percentage_scatter(w),
    "joint_plot_points": lambda c, w: charts.joint_points(w),
    "joint_plot_margins": lambda c, w: charts.joint_margins(w),
    "pair_plot_points": lambda c, w: charts.pair_lower_triangle(w),
    "pair_plot_diagonal": lambda c, w: charts.pair_diagonal(w),
    "covariance_heatmap": lambda c, w: charts.heatmap(w),
}


def analysis_snapshot(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the clean and winsorized tables and the fitted scalars in one folder,
    which replaces the previous one as a whole; returns the scalars row.

    Chart and summary jobs that are given this folder as ``snapshot_dir`` read
    these tables, whatever becomes of the sources."""
    snapshot = Publication(spark, output_dir or output_root(spark) + "/snapshot")
    clean_df = snapshot.write(clean_payments_table(spark, source_dir), "clean_payments")
    snapshot.write(winsorized(clean_df), "winsorized_payments")
    snapshot.write(snapshot_scalars(clean_df), "fitted_scalars")
    snapshot.finish()
    return spark.read.parquet(f"{snapshot.folder}/fitted_scalars")


def chart_data_export(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                      snapshot_dir: str | None = None) -> DataFrame:
    """Write every chart table under its fixed name in one folder, which replaces
    the previous one as a whole, and report ``chart, rows_written``."""
    export = Publication(spark, output_dir or output_root(spark) + "/chart_export")
    clean_df = staged_clean(spark, source_dir, snapshot_dir)
    winsorized_df = staged_winsorized(spark, source_dir, snapshot_dir) if snapshot_dir else winsorized(clean_df)
    for name, build in CHARTS.items():
        export.write(build(clean_df, winsorized_df), name)
    export.finish()
    counts = [spark.read.parquet(f"{export.folder}/{name}").agg(
        F.lit(name).alias("chart"), F.count(F.lit(1)).alias("rows_written")) for name in CHARTS]
    return functools.reduce(DataFrame.unionByName, counts)
