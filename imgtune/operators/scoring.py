"""Scoring image tensors with a model: class log-probabilities or inner features.

The model is broadcast once per job and applied inside ``mapInArrow`` in
micro-batches, so scoring is a narrow stage: no shuffle, and per-task memory
bounded by the micro-batch, whatever the partition size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from imgtune.operators.arrow import fixed_rows, map_batches, matrix_list_array
from imgtune.operators.network import Network

#: Pixels per channel that go through the network at once: 64 images of 32x32, or one of 224x224.
MICRO_BATCH_PIXELS = 1 << 16


def _forward(network: Network, params: dict, x: np.ndarray, until: str | None = None) -> pa.Array:
    """The output of layer ``until`` (by default the last) per row of ``x``, a few images at a time."""
    rows = max(1, MICRO_BATCH_PIXELS // network.side ** 2)
    parts = []
    for start in range(0, len(x), rows):
        chunk = x[start:start + rows].reshape(-1, network.channels, network.side, network.side)
        y, _ = network.forward(params, chunk, until=until)
        parts.append(y.reshape(len(chunk), -1))
    if not parts:
        return pa.array([], type=pa.list_(pa.float64()))
    return matrix_list_array(np.concatenate(parts), pa.float64())


def apply_network(df: DataFrame, network: Network, params: dict, values: str = "values",
                  until: str | None = None, output: str = "log_probs",
                  drop_values: bool = True) -> DataFrame:
    """Append ``output``: the network's last layer, or layer ``until``, per row.

    ``values`` holds each image as C*side*side floats in (channel, row,
    column) order. The result is an array<double>; dropout is off.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(params)
    width = network.channels * network.side * network.side

    def compute(batch: pa.RecordBatch) -> dict:
        x = fixed_rows(batch.column(batch.schema.get_field_index(values)), width)
        return {output: _forward(network, shared.value, x, until)}

    field = T.StructField(output, T.ArrayType(T.DoubleType()))
    drop = (values, "shape") if drop_values else ()
    drop = tuple(c for c in drop if c in df.columns)
    return map_batches(df, compute, [field], drop=drop)


def apply_networks(df: DataFrame, network: Network, models: list, outputs: list[str],
                   values: str = "values", drop_values: bool = True) -> DataFrame:
    """Score every row with several models in one pass; one array<double> column per model.

    ``models`` are weight dicts of the same network and ``outputs`` their
    column names. The rows are read and converted once for all models.
    """
    if len(models) != len(outputs):
        raise ValueError("one output column per model")
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(models)
    width = network.channels * network.side * network.side

    def compute(batch: pa.RecordBatch) -> dict:
        x = fixed_rows(batch.column(batch.schema.get_field_index(values)), width)
        return {name: _forward(network, params, x) for name, params in zip(outputs, shared.value)}

    fields = [T.StructField(name, T.ArrayType(T.DoubleType())) for name in outputs]
    drop = (values, "shape") if drop_values else ()
    drop = tuple(c for c in drop if c in df.columns)
    return map_batches(df, compute, fields, drop=drop)
