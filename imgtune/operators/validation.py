"""Validation of landed image files: the clean table and the quarantine.

A file is usable for training and evaluation when, in its latest version,

1. the whole path matches ``.../CCC_dddd.jpg`` (``bad_path`` otherwise),
2. the class CCC lies in 1..257 (``bad_label`` otherwise), and
3. the content is a non-empty, complete image (``undecodable`` otherwise).

The first failing rule names the quarantine reason. If the latest version is
invalid, the path is quarantined even when an older version was valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imgtune.functions.paths import LAST_CLASS, label_from_path, label_in_range
from imgtune.operators.images import decode_images
from imgtune.operators.versions import latest_versions

CLEAN_COLUMNS = ["path", "label", "height", "width", "n_channels", "length", "modification_time"]


def inspect_files(files: DataFrame, class_num: int = LAST_CLASS, outputs=("info",),
                  keep_content: bool = False, with_digest: bool = False,
                  **decode_options) -> DataFrame:
    """Latest version per path with its label, decoded attributes and ``reason``.

    ``reason`` is null for valid files. ``with_digest`` adds ``content_md5``.
    ``outputs`` and ``decode_options`` go
    to :func:`imgtune.operators.images.decode_images`, so a job that needs
    tensors gets them from the same decode that validates the file.
    """
    latest = latest_versions(files.select("path", "modification_time", "length", "content"))
    labelled = latest.withColumn("label", label_from_path(F.col("path"), on_error="null"))
    if with_digest:
        labelled = labelled.withColumn("content_md5", F.md5("content"))
    outputs = tuple(dict.fromkeys(("info",) + tuple(outputs)))
    label_ok = F.coalesce(label_in_range(F.col("label"), class_num), F.lit(False))
    if keep_content:
        decoded = decode_images(labelled, outputs=outputs, **decode_options)
    else:
        # Files already rejected by their path are not decoded.
        to_decode = labelled.withColumn("content", F.when(label_ok, F.col("content")))
        decoded = decode_images(to_decode, outputs=outputs, drop_content=True, **decode_options)
    reason = (F.when(F.col("label").isNull(), F.lit("bad_path"))
              .when(~label_in_range(F.col("label"), class_num), F.lit("bad_label"))
              .when(F.col("height") < 0, F.lit("undecodable")))
    return decoded.withColumn("reason", reason)


def valid_files(files: DataFrame, class_num: int = LAST_CLASS, outputs=("info",),
                keep_content: bool = False, with_digest: bool = False,
                **decode_options) -> DataFrame:
    """Rows of :func:`inspect_files` that pass every rule."""
    inspected = inspect_files(files, class_num, outputs, keep_content, with_digest, **decode_options)
    return inspected.where(F.col("reason").isNull()).drop("reason")


def quarantine(inspected: DataFrame) -> DataFrame:
    """Rejected paths: path, modification_time of the latest version, reason."""
    return inspected.where(F.col("reason").isNotNull()).select("path", "modification_time", "reason")
