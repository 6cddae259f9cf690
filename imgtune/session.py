"""Session helpers: shared scratch folders and shipping the package to workers."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()
_LOCK = threading.Lock()


def build_session(master: str = "local[*]", app_name: str = "imgtune",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder below which jobs cut lineage and keep scratch tables.

    It is the folder the session names (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). Where none is named, a folder below the
    warehouse serves, which all executors share as well.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/imgtune/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a scratch table below the checkpoint folder and read it back.

    The table cuts the lineage: what was computed survives the loss of
    executors, and several later jobs can read it without computing it again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def fresh_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new scratch folder for tables that nothing reads later; what was written there is deleted at the end."""
    folder = scratch_path(spark, name)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Hold a session setting while jobs run, then restore what was there."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def ship_package(spark: SparkSession) -> None:
    """Make ``imgtune`` importable in Python workers started from any folder.

    The package is zipped once per Spark application and added with
    ``addPyFile``, which copies it to every executor.
    """
    sc = spark.sparkContext
    app_id = sc.applicationId
    with _LOCK:
        if app_id in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        target = os.path.join(tempfile.mkdtemp(prefix="imgtune-pyfiles-"), "imgtune.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(folder, name)
                        arc = os.path.relpath(full, os.path.dirname(pkg_dir))
                        zf.write(full, arc)
        sc.addPyFile(target)
        _SHIPPED.add(app_id)
