"""Helpers for operators that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabstat.sources.tables import table_path

# Text bytes handled at a time; keeps a worker's memory apart from one very
# long text within a few hundred MB.
SLICE_BYTES = 4_000_000


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One table of a folder, with the schema it was written with."""
    return spark.read.parquet(table_path(tables, name))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes, or list items, of ``column``."""
    if batch.num_rows == 0:
        return
    length = pc.list_value_length if pa.types.is_list(batch.schema.field(column).type) else pc.binary_length
    size = pc.fill_null(length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column as Python strings, NULL as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def with_columns(
    df: DataFrame,
    text_col: str,
    added: dict[str, T.DataType],
    function: Callable[[], Callable[[pa.RecordBatch], list]],
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns computed from slices of each Arrow batch.

    ``function()`` runs once per task and returns what turns a slice into the
    added columns, in order.  All columns of ``df`` pass through; one that has
    the name of an added column is replaced by it.
    """
    kept = [f for f in df.schema.fields if f.name not in added]
    schema = T.StructType(kept + [T.StructField(name, kind) for name, kind in added.items()])
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = function()
        for batch in batches:
            for part in slices(batch, text_col, limit):
                yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + work(part), names + list(added))

    return df.mapInArrow(run, schema)
