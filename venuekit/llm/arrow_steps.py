"""Python steps over Arrow batches that keep a task's memory bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from venuekit.session import ship_package

SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``limit`` bytes of ``column``, one row at least.

    A number counts as 1 KB, for what is computed from it.
    """
    values = batch.column(column)
    if pa.types.is_list(values.type):
        sizes = pc.multiply(pc.list_value_length(values), 4)
    elif pa.types.is_primitive(values.type):
        sizes = pa.array(np.full(len(values), 1024))
    else:
        sizes = pc.binary_length(values)
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def with_columns(
    df: DataFrame, source: str, fields: list[StructField], compute: Callable[[pa.Array], list[pa.Array]], limit: int = SLICE_BYTES
) -> DataFrame:
    """Add columns computed from ``source`` in Python, one slice of about ``limit`` bytes at a time.

    An input column that has the name of a new one is replaced.
    """
    ship_package(df.sparkSession)
    added = {f.name for f in fields}
    kept = [f for f in df.schema.fields if f.name not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, source, limit):
                columns = [part.column(f.name) for f in kept] + compute(part.column(source))
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in [*kept, *fields]])

    return df.mapInArrow(run, StructType([*kept, *fields]))
