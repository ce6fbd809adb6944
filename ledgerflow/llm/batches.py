"""Run a Python function over documents in Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Rows handled at a time inside a task; bounds the memory of texts turned into Python objects.
ROWS = 500
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Send texts to Python 4 MB at a time, unless the session has a setting of its own.

    Both sides of the transfer hold a batch in memory outside the JVM heap, for every core.
    """
    if BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES, "4m")


def release_memory() -> None:
    """Give freed memory back to the system.

    Spark uses a Python worker for many tasks, also of other stages, and allocators keep what
    one task needed at its peak.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def map_batches(
    df: DataFrame, function: Callable[[dict[str, list]], dict[str, Iterable]], schema: str, rows: int = ROWS
) -> DataFrame:
    """``function`` gets the columns of up to ``rows`` rows as lists and returns columns named in ``schema``.

    The rows stay in the partitions they are in, and a lost task is simply run again.
    """
    use_small_batches(df.sparkSession)
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                out = function({name: part.column(i).to_pylist() for i, name in enumerate(part.schema.names)})
                yield pa.RecordBatch.from_arrays([_array(out[n], types[n]) for n in names], names=names)
        release_memory()

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    types = {field.name: field.type for field in to_arrow_schema(StructType.fromDDL(schema))}
    return df.mapInArrow(run, schema)


def _array(values, kind: pa.DataType) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values, type=kind)


def id_list(rows: list[np.ndarray | None], kind: pa.DataType) -> pa.Array:
    """Number arrays as an Arrow list column, without making Python objects of them."""
    full = [np.zeros(0, kind.to_pandas_dtype()) if row is None else row for row in rows]
    ends = pa.array(np.cumsum([0, *map(len, full)]), pa.int32())
    values = pa.array(np.concatenate([np.zeros(0, kind.to_pandas_dtype()), *full]), kind)
    return pa.ListArray.from_arrays(ends, values, mask=pa.array([row is None for row in rows], pa.bool_()))
