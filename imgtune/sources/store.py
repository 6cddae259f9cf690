"""Keyed Parquet tables that take upserts: the latest row per key wins.

A table is split into hash buckets of its key. An upsert reads only the buckets
its new rows touch, merges them with the new rows (the row greatest in
``order`` wins per key) and writes those buckets anew under an id of its own,
``data/_write=<id>/_bucket=<n>``. Then it appends one commit file that names
the id for these buckets. Readers take each bucket from its latest committed
write, so a write that stops at any point leaves the table as it was, and
running it again completes it. The merge is idempotent: applying the same rows
twice leaves the table's rows unchanged.

Earlier writes stay on disk, as readers may still use them; remove
``_write=...`` folders that no bucket of ``commits`` names last when no job runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imgtune.operators.versions import latest_versions

BUCKET = "_bucket"
WRITE = "_write"
DEFAULT_BUCKETS = 64


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def bucket_of(keys: list[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def upsert_latest(spark: SparkSession, rows: DataFrame, path: str, key, order=(),
                  buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge ``rows`` into the keyed table at ``path``.

    ``order`` names the columns that decide which row of a key is kept (the
    greatest); with no ``order`` the table is a set of distinct rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    carry = [c for c in rows.columns if c not in keys and c not in order]
    incoming = latest_versions(rows, key=keys, order=tuple(order), carry=tuple(carry))
    columns = incoming.columns + [BUCKET]
    incoming = incoming.withColumn(BUCKET, bucket_of(keys, buckets))

    if incoming.isEmpty():
        return
    latest = _latest_writes(spark, path)
    merged, number = incoming, 1
    if latest is not None:
        # Partition pruning reads only the buckets the new rows touch.
        touched = incoming.select(BUCKET).distinct()
        stored = _current_rows(spark, path, latest).select(*columns).join(touched, BUCKET, "left_semi")
        merged = latest_versions(stored.unionByName(incoming).drop(BUCKET), key=keys,
                                 order=tuple(order), carry=tuple(carry))
        merged = merged.withColumn(BUCKET, bucket_of(keys, buckets))
        number = latest.agg(F.max("number")).first()[0] + 1
    write = uuid.uuid4().hex
    _write_buckets(merged.select(*columns), f"{path}/data/{WRITE}={write}")
    _commit(spark, path, write, number)


def _write_buckets(rows: DataFrame, folder: str) -> None:
    # Rebalancing splits buckets that are large and gathers those that are small.
    rows.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(folder)


def _commit(spark: SparkSession, path: str, write: str, number: int) -> None:
    """Make a finished write the current one of its buckets, by one new file."""
    (spark.read.parquet(f"{path}/data/{WRITE}={write}").select(F.col(BUCKET).cast("int")).distinct()
     .withColumns({WRITE: F.lit(write), "number": F.lit(number).cast("long")})
     .coalesce(1).write.mode("append").parquet(f"{path}/commits"))


def _latest_writes(spark: SparkSession, path: str) -> DataFrame | None:
    """Each bucket's latest committed write; None for a table without any."""
    folder = f"{path}/commits"
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        return None
    commits = spark.read.schema(f"{BUCKET} int, {WRITE} string, number long").parquet(folder)
    return commits.groupBy(BUCKET).agg(F.max_by(WRITE, "number").alias(WRITE), F.max("number").alias("number"))


def _current_rows(spark: SparkSession, path: str, latest: DataFrame) -> DataFrame:
    return spark.read.parquet(f"{path}/data").join(latest.drop("number"), [WRITE, BUCKET], "left_semi")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return _current_rows(spark, path, _latest_writes(spark, path)).drop(BUCKET, WRITE)
