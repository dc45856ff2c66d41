"""Tables of partial results that grow by one part per batch of a stream.

Every ``FOLD`` parts are folded into one, every ``FOLD`` of these again, and so on,
so a table of ``n`` batches is read from a number of parts that grows with the
logarithm of ``n``. A folded part lists the batches it covers in its name and
appears only when complete; readers take the widest parts. The narrower ones stay
where they are, for readers that still hold them, until the table's owner clears them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.sources.tables import _move, _path, new_run_id

FOLD = 16


def _name(first: int, last: int) -> str:
    return f"batch={last:012d}" if first == last else f"batch={first:012d}-{last:012d}"


def widest_parts(names: list[str], before: int | None = None) -> list[str]:
    """The fewest parts that cover all batches, or those earlier than ``before``."""
    covered: list[tuple[int, int]] = []
    for name in names:
        if name.startswith("batch="):
            first, _, last = name.removeprefix("batch=").partition("-")
            covered.append((int(first), int(last or first)))
    chosen, end = [], -1
    for first, last in sorted(covered, key=lambda part: (part[0], -part[1])):
        if first > end and (before is None or last < before):
            chosen.append(_name(first, last))
            end = last
    return chosen


def read_parts(spark: SparkSession, folder: str, like: DataFrame, before: int | None = None) -> DataFrame:
    """The content of a table of parts, which has the columns of ``like``; with
    ``before`` only what earlier batches added."""
    hpath, fs = _path(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    paths = [f"{folder}/{name}" for name in widest_parts(names, before)]
    if not paths:
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(*paths)


def add_batch(df: DataFrame, folder: str, batch: int, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Add a batch's part, unless it is there already, and fold parts that are due.

    ``combine`` reduces rows of several parts to rows that mean the same."""
    _store(df, folder, _name(batch, batch))
    width = FOLD
    while (batch + 1) % width == 0:
        first = batch + 1 - width
        parts = [_name(start, start + width // FOLD - 1) for start in range(first, batch + 1, width // FOLD)]
        stored = df.sparkSession.read.schema(df.schema).parquet(*[f"{folder}/{part}" for part in parts])
        _store(combine(stored), folder, _name(first, batch))
        width *= FOLD


def _store(df: DataFrame, folder: str, part: str) -> None:
    spark, target = df.sparkSession, f"{folder}/{part}"
    hpath, fs = _path(spark, target)
    if not fs.exists(hpath):
        new = f"{folder}/_new-{new_run_id()}"
        df.write.parquet(new)
        _move(spark, new, target)
