"""JSON response documents built on the executors with ``to_json``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def records_json(df: DataFrame, envelope: str, fields: dict[str, str | Column],
                 order_by: Sequence[str]) -> DataFrame:
    """One row, one column ``payload``: ``{envelope: [{field: value, ...}, ...]}``.

    ``fields`` maps response names to columns of ``df``; records follow
    ``order_by`` ascending. Meant for report-sized results (one record per
    year or month): the records of the document are gathered into one row.
    """
    keys = [F.col(c).alias(f"_k{i}") for i, c in enumerate(order_by)]
    record = F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k)
                        for k, v in fields.items()])
    rows = df.select(F.struct(*keys, record.alias("_r")).alias("_e"))
    ordered = F.transform(F.sort_array(F.collect_list("_e")), lambda e: e["_r"])
    return rows.agg(F.to_json(F.struct(ordered.alias(envelope)), JSON_OPTIONS).alias("payload"))


def split_json(summary: DataFrame, variable_col: str, variables: Sequence[str],
               statistics: dict[str, str]) -> DataFrame:
    """One row, one column ``payload`` in the split orientation
    ``{"index": [...], "columns": [...], "data": [[...], ...]}``.

    ``summary`` holds one row per variable; ``statistics`` maps the index
    labels, in order, to its statistic columns. ``data`` holds one array per
    statistic with one value per variable in ``variables`` order.
    """
    pos = F.array_position(F.array(*[F.lit(v) for v in variables]), F.col(variable_col))
    entry = F.struct(pos.alias("_pos"),
                     *[F.col(c).cast("double").alias(f"_s{i}")
                       for i, c in enumerate(statistics.values())])
    gathered = summary.where(pos > 0).agg(F.sort_array(F.collect_list(entry)).alias("_rows"))
    def field(i):
        return lambda e: e[f"_s{i}"]

    data = F.array(*[F.transform("_rows", field(i)) for i in range(len(statistics))])
    doc = F.struct(
        F.array(*[F.lit(k) for k in statistics]).alias("index"),
        F.array(*[F.lit(v) for v in variables]).alias("columns"),
        data.alias("data"),
    )
    return gathered.select(F.to_json(doc, JSON_OPTIONS).alias("payload"))
