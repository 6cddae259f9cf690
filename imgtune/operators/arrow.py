"""Running NumPy per-batch work inside Spark tasks through ``mapInArrow``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from imgtune.session import session_setting, ship_package

# Columns computed by a batch function: name -> pyarrow array of the batch length.
BatchFn = Callable[[pa.RecordBatch], dict]


CHUNK_ROWS = 256


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark hand ``CHUNK_ROWS`` rows at once to Python in jobs that run meanwhile.

    By default it hands over up to 10,000, which for tensors fills every worker's
    memory the more, the more rows a partition has.
    """
    return session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", CHUNK_ROWS)


def map_batches(df: DataFrame, fn: BatchFn, new_fields: list[T.StructField],
                drop: tuple[str, ...] = (), chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Append columns computed by ``fn`` from each Arrow batch; keep the others.

    The work stays in the partition it runs in: no shuffle, no collect. Each
    incoming Arrow batch is handled in slices of ``chunk_rows`` rows, and a
    result batch is yielded per slice, so memory stays bounded by the slice
    even when an output (a decoded image, a tensor) is far larger than its
    input.
    """
    ship_package(df.sparkSession)
    keep = [f for f in df.schema.fields if f.name not in drop]
    out_schema = T.StructType(keep + list(new_fields))
    keep_names = [f.name for f in keep]
    new_names = [f.name for f in new_fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, chunk_rows):
                batch = whole.slice(start, chunk_rows)
                computed = fn(batch)
                arrays = [batch.column(batch.schema.get_field_index(n)) for n in keep_names]
                arrays += [computed[n] for n in new_names]
                yield pa.RecordBatch.from_arrays(arrays, names=keep_names + new_names)

    return df.mapInArrow(run, out_schema)


def list_array(rows: list, value_type: pa.DataType) -> pa.Array:
    """A list<value_type> Arrow array from per-row NumPy vectors (``None`` = null)."""
    lengths = np.array([0 if r is None else len(r) for r in rows], dtype=np.int64)
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    parts = [np.asarray(r) for r in rows if r is not None and len(r)]
    np_type = value_type.to_pandas_dtype()
    flat = np.concatenate(parts).astype(np_type) if parts else np.zeros(0, dtype=np_type)
    mask = np.array([r is None for r in rows], dtype=bool)
    values = pa.array(flat, type=value_type)
    if mask.any():
        return pa.ListArray.from_arrays(pa.array(offsets), values, mask=pa.array(mask))
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def fixed_rows(column: pa.Array, width: int, dtype=np.float64) -> np.ndarray:
    """A list column whose rows all hold ``width`` values, as an (n, width) matrix."""
    col = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = col.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    if flat.size != len(col) * width:
        raise ValueError(f"expected {width} values per row")
    return flat.reshape(len(col), width)


def matrix_list_array(mat: np.ndarray, value_type: pa.DataType) -> pa.Array:
    """A list<value_type> Arrow array with one row per matrix row."""
    n, k = mat.shape
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * k)
    flat = np.ascontiguousarray(mat).reshape(-1).astype(value_type.to_pandas_dtype(), copy=False)
    return pa.ListArray.from_arrays(offsets, pa.array(flat, type=value_type))
