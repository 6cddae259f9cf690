"""Decoding image contents into records, resized bytes and float tensors.

One ``mapInArrow`` pass decodes each file's bytes and emits whichever outputs
a job asks for, so an image is decoded once per plan. The pass is narrow: it
runs in the partition that holds the row, with no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from imgtune.functions import codec, pixels
from imgtune.operators.arrow import list_array, map_batches

INFO_FIELDS = [
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("n_channels", T.IntegerType()),
    T.StructField("mode", T.IntegerType()),
]


def decode_images(df: DataFrame, content: str = "content", outputs=("info",),
                  side: int = 32, method: str = "bilinear",
                  mean=pixels.BGR_MEAN, std=pixels.BGR_STD,
                  drop_content: bool = False) -> DataFrame:
    """Decode column ``content`` and append the requested outputs.

    Outputs (any combination):

    * ``info``     -- height, width, n_channels, mode; -1 each when the bytes
      are not a complete image.
    * ``data``     -- the decoded pixels, interleaved B, G, R(, A), rows top to
      bottom; empty when undecodable.
    * ``resized``  -- ``side`` x ``side`` three-channel B, G, R bytes (grey
      repeated, alpha dropped), rescaled with ``method``; null when undecodable.
    * ``tensor``   -- ``shape`` [3, H, W] and ``values``: B, G, R floats 0-255 in
      (channel, row, column) order, no resize; null when undecodable.
    * ``prepared`` -- ``shape`` [3, side, side] and ``values``: the resized image
      as floats with ``mean`` subtracted and divided by ``std`` per channel.
    """
    outputs = tuple(outputs)
    fields: list[T.StructField] = []
    if "info" in outputs:
        fields += INFO_FIELDS
    if "data" in outputs:
        fields.append(T.StructField("data", T.BinaryType()))
    if "resized" in outputs:
        fields.append(T.StructField("resized", T.BinaryType()))
    if "tensor" in outputs and "prepared" in outputs:
        raise ValueError("ask for 'tensor' or 'prepared', not both")
    if "tensor" in outputs or "prepared" in outputs:
        fields.append(T.StructField("shape", T.ArrayType(T.IntegerType())))
        fields.append(T.StructField("values", T.ArrayType(T.FloatType())))
    mean = tuple(float(m) for m in mean)
    std = tuple(float(s) for s in std)

    def compute(batch: pa.RecordBatch) -> dict:
        blobs = batch.column(batch.schema.get_field_index(content)).to_pylist()
        info = {k: [] for k in ("height", "width", "n_channels", "mode")}
        data, resized, shapes, values = [], [], [], []
        for blob in blobs:
            img = codec.decode(blob)
            if img is None:
                for k in info:
                    info[k].append(-1)
                data.append(b"")
                resized.append(None)
                shapes.append(None)
                values.append(None)
                continue
            info["height"].append(img.height)
            info["width"].append(img.width)
            info["n_channels"].append(img.channels)
            info["mode"].append(codec.MODE_BY_CHANNELS[img.channels])
            if "data" in outputs:
                data.append(codec.interleaved_bytes(img))
            if "resized" in outputs or "prepared" in outputs:
                small = pixels.resize(codec.to_bgr(img), side, method)
                if "resized" in outputs:
                    resized.append(np.ascontiguousarray(small).tobytes())
                if "prepared" in outputs:
                    shapes.append(np.array([3, side, side], dtype=np.int32))
                    values.append(pixels.normalize(pixels.to_chw(small), mean, std).reshape(-1))
            if "tensor" in outputs:
                chw = pixels.to_chw(codec.to_bgr(img))
                shapes.append(np.array(chw.shape, dtype=np.int32))
                values.append(chw.reshape(-1))
        out = {}
        if "info" in outputs:
            for k, v in info.items():
                out[k] = pa.array(v, type=pa.int32())
        if "data" in outputs:
            out["data"] = pa.array(data, type=pa.binary())
        if "resized" in outputs:
            out["resized"] = pa.array(resized, type=pa.binary())
        if "tensor" in outputs or "prepared" in outputs:
            out["shape"] = list_array(shapes, pa.int32())
            out["values"] = list_array(values, pa.float32())
        return out

    drop = (content,) if drop_content else ()
    return map_batches(df, compute, fields, drop=drop)


def resize_decoded(images: DataFrame, side: int, method: str = "bilinear") -> DataFrame:
    """Replace ``data`` of decoded images (height, width, n_channels, data) by ``resized``, as :func:`decode_images`."""

    def compute(batch: pa.RecordBatch) -> dict:
        resized = []
        for height, width, channels, data in zip(*(batch.column(c) for c in ("height", "width", "n_channels", "data"))):
            shape = (height.as_py(), width.as_py(), channels.as_py())
            image = codec.Decoded(*shape, np.frombuffer(data.as_buffer(), dtype=np.uint8).reshape(shape))
            resized.append(np.ascontiguousarray(pixels.resize(codec.to_bgr(image), side, method)).tobytes())
        return {"resized": pa.array(resized, pa.binary())}

    return map_batches(images, compute, [T.StructField("resized", T.BinaryType())], drop=("data",))


def resized_to_tensors(images: DataFrame, side: int, mean=pixels.BGR_MEAN, std=pixels.BGR_STD) -> DataFrame:
    """Replace ``resized`` by the network's input ``values``; null stays null."""

    def compute(batch: pa.RecordBatch) -> dict:
        values = []
        for data in batch.column("resized"):
            small = np.frombuffer(data.as_buffer(), dtype=np.uint8).reshape(side, side, 3) if data.is_valid else None
            values.append(None if small is None else pixels.normalize(pixels.to_chw(small), mean, std).reshape(-1))
        return {"values": list_array(values, pa.float32())}

    return map_batches(images, compute, [T.StructField("values", T.ArrayType(T.FloatType()))], drop=("resized",), chunk_rows=32)
