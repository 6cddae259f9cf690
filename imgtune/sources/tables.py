"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema keeps jobs independent of how a writer
encoded the files, and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Files as a recursive binary listing of the landing zone delivers them.
IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

IMAGE_CLASSES = T.StructType([
    T.StructField("label", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("family", T.StringType()),
])

NET_LAYERS = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("layer", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("n_in", T.IntegerType()),
    T.StructField("n_out", T.IntegerType()),
    T.StructField("kernel", T.IntegerType()),
    T.StructField("stride", T.IntegerType()),
    T.StructField("pad", T.IntegerType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("side", T.IntegerType()),
])

WEIGHTS = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("unit", T.IntegerType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("weight", T.ArrayType(T.FloatType())),
    T.StructField("bias", T.FloatType()),
])

SNAPSHOTS = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("iteration", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("unit", T.IntegerType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("weight", T.ArrayType(T.FloatType())),
    T.StructField("bias", T.FloatType()),
])

SNAPSHOT_STATES = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("iteration", T.LongType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("next_batch", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("seed", T.LongType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("learning_rate_decay", T.DoubleType()),
    T.StructField("weight_decay", T.DoubleType()),
    T.StructField("momentum", T.DoubleType()),
    T.StructField("dampening", T.DoubleType()),
    T.StructField("nesterov", T.BooleanType()),
    T.StructField("class_num", T.IntegerType()),
    T.StructField("image_side", T.IntegerType()),
])

TRAIN_SCALARS = T.StructType([
    T.StructField("app_name", T.StringType()),
    T.StructField("phase", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("step", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("wall_time", T.TimestampType()),
])

PARAMETER_SUMMARIES = T.StructType([
    T.StructField("app_name", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("step", T.LongType()),
    T.StructField("layer", T.StringType()),
    T.StructField("param", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
    T.StructField("sum", T.DoubleType()),
    T.StructField("sum_squares", T.DoubleType()),
    T.StructField("buckets", T.ArrayType(T.LongType())),
])

SCHEMAS: dict[str, T.StructType] = {
    "image_files": IMAGE_FILES,
    "jpeg_files": IMAGE_FILES,
    "image_classes": IMAGE_CLASSES,
    "net_layers": NET_LAYERS,
    "pretrained_weights": WEIGHTS,
    "snapshots": SNAPSHOTS,
    "snapshot_states": SNAPSHOT_STATES,
    "train_scalars": TRAIN_SCALARS,
    "parameter_summaries": PARAMETER_SUMMARIES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
