"""The network: its layer list, weight tables and whole forward and backward passes.

A network is the ordered layer list of a ``net_layers`` table. For fine-tuning
on ``class_num`` classes its last linear layer is replaced by a fresh layer of
``class_num`` units (``fc8_caltech256``) and its softmax by a log-softmax
named ``loss``.

Weights live in tables with one row per output unit of each convolution and
linear layer: layer, unit, shape (of the whole layer), weight (the unit's
values in (input channel, kernel row, kernel column) order) and bias. On
executors a model is a dict of NumPy arrays, shipped as a broadcast variable.
Its size is fixed by the layer list, never by the data, and is checked
before it is collected.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from imgtune.functions import layers as L

LAST_LAYER = "fc8_caltech256"
LOSS_LAYER = "loss"
PARAM_KINDS = ("convolution", "linear")

# Largest model, in parameters, that jobs collect and broadcast: 2^28 floats
# (1 GiB as float32). The full-size VGG16 has 135,313,473.
MAX_PARAMS = 1 << 28


@dataclass(frozen=True)
class Layer:
    name: str
    kind: str
    n_in: int | None = None
    n_out: int | None = None
    kernel: int | None = None
    stride: int | None = None
    pad: int | None = None
    rate: float | None = None
    side: int | None = None


@dataclass(frozen=True)
class Network:
    layers: tuple[Layer, ...]
    channels: int
    side: int

    @property
    def param_layers(self) -> list[Layer]:
        return [lay for lay in self.layers if lay.kind in PARAM_KINDS]

    def shapes(self) -> dict[str, tuple[int, ...]]:
        out = {}
        for lay in self.param_layers:
            if lay.kind == "convolution":
                out[lay.name] = (lay.n_out, lay.n_in, lay.kernel, lay.kernel)
            else:
                out[lay.name] = (lay.n_out, lay.n_in)
        return out

    def units(self) -> dict[str, int]:
        return {lay.name: lay.n_out for lay in self.param_layers}

    def n_units(self) -> int:
        return sum(self.units().values())

    def n_params(self) -> int:
        return sum(int(np.prod(s)) + s[0] for s in self.shapes().values())

    def output_size(self) -> int:
        return self.param_layers[-1].n_out

    def layer(self, name: str) -> Layer:
        for lay in self.layers:
            if lay.name == name:
                return lay
        raise KeyError(f"no layer named {name!r}")

    # ------------------------------------------------------------ passes

    def forward(self, params: dict, x: np.ndarray, until: str | None = None,
                train: bool = False, dropout_seeds: np.ndarray | None = None,
                keep_cache: bool = False):
        """Run the layers on a (N, C, H, W) batch; returns (output, cache)."""
        cache = []
        if until is not None:
            self.layer(until)
        for index, lay in enumerate(self.layers):
            if lay.kind == "input":
                continue
            entry = None
            if lay.kind == "convolution":
                w, b = params[lay.name]
                y, cols = L.conv_forward(x, w, b, lay.stride or 1, lay.pad or 0)
                entry = (x.shape, cols)
            elif lay.kind == "relu":
                y = np.maximum(x, 0.0)
                entry = x > 0
            elif lay.kind == "max_pool":
                y, arg = L.pool_forward(x, lay.kernel, lay.stride)
                entry = (x.shape, arg)
            elif lay.kind == "flatten":
                y = x.reshape(x.shape[0], -1)
                entry = x.shape
            elif lay.kind == "linear":
                w, b = params[lay.name]
                y = L.linear_forward(x, w, b)
                entry = x
            elif lay.kind == "dropout":
                if train and lay.rate:
                    mask = dropout_mask(dropout_seeds, index, x.shape[1:], lay.rate)
                    y = x * mask
                    entry = mask
                else:
                    y = x
            elif lay.kind in ("log_softmax", "softmax"):
                y = L.log_softmax(x)
                entry = y
            else:
                raise ValueError(f"unknown layer kind {lay.kind!r}")
            if keep_cache:
                cache.append((lay, entry))
            x = y
            if until is not None and lay.name == until:
                break
        return x, cache

    def backward(self, params: dict, cache: list, dout: np.ndarray) -> dict:
        """Gradients of every parameter layer, summed over the batch rows."""
        grads = {}
        first = next(i for i, (lay, _) in enumerate(cache) if lay.kind in PARAM_KINDS)
        for index in range(len(cache) - 1, first - 1, -1):
            lay, entry = cache[index]
            if lay.kind == "convolution":
                x_shape, cols = entry
                w, _ = params[lay.name]
                dout, dw, db = L.conv_backward(dout, cols, x_shape, w, lay.stride or 1, lay.pad or 0,
                                               input_grad=index > first)
                grads[lay.name] = (dw, db)
            elif lay.kind == "relu":
                dout = dout * entry
            elif lay.kind == "max_pool":
                x_shape, arg = entry
                dout = L.pool_backward(dout, arg, x_shape, lay.kernel)
            elif lay.kind == "flatten":
                dout = dout.reshape(entry)
            elif lay.kind == "linear":
                w, _ = params[lay.name]
                dout, dw, db = L.linear_backward(dout, entry, w)
                grads[lay.name] = (dw, db)
            elif lay.kind == "dropout":
                if entry is not None:
                    dout = dout * entry
            elif lay.kind in ("log_softmax", "softmax"):
                dout = L.log_softmax_backward(dout, entry)
        return grads


def dropout_mask(seeds: np.ndarray, layer_index: int, shape, rate: float) -> np.ndarray:
    """Per-row keep masks scaled by 1/(1-rate), seeded by (row seed, layer)."""
    masks = np.empty((len(seeds),) + tuple(shape))
    for i, seed in enumerate(seeds):
        rng = np.random.default_rng([int(seed) & 0xFFFFFFFFFFFFFFFF, layer_index])
        masks[i] = (rng.random(shape) >= rate) / (1.0 - rate)
    return masks


# ---------------------------------------------------------------- layer lists

def network_from_rows(rows: list[dict], class_num: int | None = 257,
                      last_name: str = LAST_LAYER) -> Network:
    """Build a network from ``net_layers`` rows (sorted by position).

    With ``class_num``, the last linear layer becomes ``last_name`` with
    ``class_num`` units and the softmax a log-softmax named ``loss``. Input
    widths of linear layers after the flatten follow from the input side.
    """
    rows = sorted(rows, key=lambda r: r["position"])
    first = rows[0]
    if first["kind"] != "input":
        raise ValueError("the first layer must be the input")
    channels, side = int(first["n_out"] or 3), int(first["side"])
    out = []
    last_linear = max(i for i, r in enumerate(rows) if r["kind"] == "linear")
    shape = (channels, side, side)
    for i, r in enumerate(rows):
        lay = Layer(name=r["layer"], kind=r["kind"], n_in=_int(r.get("n_in")),
                    n_out=_int(r.get("n_out")), kernel=_int(r.get("kernel")),
                    stride=_int(r.get("stride")), pad=_int(r.get("pad")),
                    rate=_float(r.get("rate")), side=_int(r.get("side")))
        if lay.kind == "convolution":
            k, s, p = lay.kernel, lay.stride or 1, lay.pad or 0
            hs = (shape[1] + 2 * p - k) // s + 1
            ws = (shape[2] + 2 * p - k) // s + 1
            lay = replace(lay, n_in=shape[0])
            shape = (lay.n_out, hs, ws)
        elif lay.kind == "max_pool":
            shape = (shape[0], L.pool_output_side(shape[1], lay.kernel, lay.stride),
                     L.pool_output_side(shape[2], lay.kernel, lay.stride))
        elif lay.kind == "flatten":
            shape = (int(np.prod(shape)),)
        elif lay.kind == "linear":
            lay = replace(lay, n_in=shape[0])
            if class_num is not None and i == last_linear:
                lay = replace(lay, name=last_name, n_out=class_num)
            shape = (lay.n_out,)
        elif lay.kind == "softmax" and class_num is not None:
            lay = replace(lay, name=LOSS_LAYER, kind="log_softmax")
        out.append(lay)
    return Network(tuple(out), channels, side)


def load_network(net_layers: DataFrame, class_num: int | None = 257) -> Network:
    """Collect a layer list (a few dozen rows) and build the network."""
    rows = [r.asDict() for r in net_layers.collect()]
    return network_from_rows(rows, class_num)


def _int(v):
    return None if v is None or (isinstance(v, float) and np.isnan(v)) else int(v)


def _float(v):
    return None if v is None or (isinstance(v, float) and np.isnan(v)) else float(v)


# ---------------------------------------------------------------- weight tables

WEIGHT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("unit", T.IntegerType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("weight", T.ArrayType(T.FloatType())),
    T.StructField("bias", T.FloatType()),
])


def expected_units(spark: SparkSession, network: Network) -> DataFrame:
    """(layer, unit) of every output unit of the parameter layers."""
    rows = [(name, n) for name, n in network.units().items()]
    layers = spark.createDataFrame(rows, "layer string, n long")
    units = layers.select("layer", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("unit"))
    return units.select("layer", F.col("unit").cast("int").alias("unit"))


def collect_params(weights: DataFrame, network: Network, dtype=np.float64,
                   max_params: int = MAX_PARAMS) -> dict:
    """Bring a model's weight table to the driver as NumPy arrays.

    The table must hold exactly one row per unit of the network; its size is
    the model's, fixed by the layer list, and is checked against
    ``max_params`` before anything is collected.
    """
    if network.n_params() > max_params:
        raise ValueError(f"model of {network.n_params()} parameters exceeds {max_params}")
    shapes = network.shapes()
    pdf = weights.where(F.col("layer").isin(list(shapes))).select(
        "layer", "unit", "weight", "bias").toPandas()
    params = {}
    for name, shape in shapes.items():
        part = pdf[pdf["layer"] == name].sort_values("unit")
        if len(part) != shape[0] or list(part["unit"]) != list(range(shape[0])):
            raise ValueError(f"layer {name} needs units 0..{shape[0] - 1}, found {len(part)} rows")
        w = np.stack([np.asarray(v, dtype=dtype) for v in part["weight"]])
        if w.shape[1] != int(np.prod(shape[1:])):
            raise ValueError(f"layer {name}: weights of {w.shape[1]} values, expected shape {shape}")
        params[name] = (w.reshape(shape), part["bias"].to_numpy(dtype=dtype))
    return params


def params_to_arrow(params: dict, network: Network) -> pa.Table:
    """A weight table's rows; Arrow keeps float32 arrays whatever the session's conversion settings."""
    layer, unit, shapes, weight, bias = [], [], [], [], []
    for name, shape in network.shapes().items():
        w, b = params[name]
        layer += [name] * shape[0]
        unit += range(shape[0])
        shapes += [list(shape)] * shape[0]
        weight += list(np.asarray(w, dtype=np.float32).reshape(shape[0], -1))
        bias.append(np.asarray(b, dtype=np.float32))
    return pa.table({"layer": pa.array(layer, pa.string()), "unit": pa.array(unit, pa.int32()),
                     "shape": pa.array(shapes, pa.list_(pa.int32())), "weight": pa.array(weight, pa.list_(pa.float32())),
                     "bias": pa.array(np.concatenate(bias), pa.float32())})


def params_to_table(spark: SparkSession, params: dict, network: Network) -> DataFrame:
    """A weight table (one row per unit) from driver-side arrays."""
    return spark.createDataFrame(params_to_arrow(params, network), schema=WEIGHT_SCHEMA)
