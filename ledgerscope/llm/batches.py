"""Running a Python function over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

# Rows handed to the row function at once: keeps the Python copies of very long
# texts to a few at a time whatever the size of the Arrow batch.
ROWS_AT_ONCE = 256


def map_rows(df: DataFrame, function: Callable[..., tuple], schema: str) -> DataFrame:
    """One output row per input row: ``function(*values)`` returns its values.

    ``df`` must hold exactly the columns ``function`` takes, in order. The work
    stays in the partitions of ``df``; nothing is shuffled.
    """
    arrow_schema = to_arrow_schema(_schema(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                rows = map(function, *(column.to_pylist() for column in part.columns))
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(columns, arrow_schema)],
                    schema=arrow_schema)

    return df.mapInArrow(run, schema)


def filter_rows(df: DataFrame, columns: list[str], keep: Callable[..., bool]) -> DataFrame:
    """The rows of ``df``, every column unchanged, for which ``keep`` is true.

    ``keep`` is called with the values of ``columns``.
    """
    places = [df.columns.index(name) for name in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                wanted = list(map(keep, *(part.column(i).to_pylist() for i in places)))
                yield part.filter(pa.array(wanted, pa.bool_()))

    return df.mapInArrow(run, df.schema)


def by_size(batch: pa.RecordBatch, bytes_at_once: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``bytes_at_once`` of text in the last column each,
    but for longer texts."""
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False)
    # Rows whose texts end in the same stretch of the batch go together.
    stretch = np.cumsum(sizes, dtype=np.int64) // bytes_at_once
    cuts = [0, *(np.flatnonzero(np.diff(stretch)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def map_texts(df: DataFrame, function: Callable[[pa.RecordBatch], list], schema: str,
              bytes_at_once: int = 2 << 20) -> DataFrame:
    """One output row per input row, worked out for many texts together.

    ``df`` ends with its text column. ``function`` gets rows with about
    ``bytes_at_once`` of text and returns their new columns.
    """
    arrow_schema = to_arrow_schema(_schema(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, bytes_at_once):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(function(part), arrow_schema)],
                    schema=arrow_schema)

    return df.mapInArrow(run, schema)


def _schema(ddl: str) -> StructType:
    return _parse_datatype_string(ddl)
