"""Spark-native reporting and exploratory analysis over a payments star schema.

The package joins payment facts to customer, project and calendar dimensions,
produces the business reports (delivered projects per year, margin per month),
cleans the wide table, and computes exact and approximate statistics and the
tables behind every chart, all as distributed DataFrame plans.

Layout:

* ``sources``    reading the warehouse with declared schemas, publishing tables,
                 JSON payloads.
* ``functions``  column-level helpers (rounding, label formatting).
* ``operators``  reusable ``DataFrame -> DataFrame`` operators (joins, cleaning,
                 rank selection, statistics, chart data).
* ``plans``      the jobs: each takes ``(spark, source_dir)`` and returns a
                 DataFrame.
* ``streaming``  incremental versions of the reports and validations.
"""

__version__ = "0.1.0"
