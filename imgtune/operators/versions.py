"""Versions of landed files: exact repeats, re-uploads and the latest version.

A landing zone receives the same file more than once: a drop ingested twice
repeats rows exactly, and a re-upload brings the same path with a later
modification time and new bytes. The latest version of a path is the one with
the greatest modification time; between versions tied on time, the greater
content in byte order wins, so the choice never depends on input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(files: DataFrame, key: str = "path",
                    order=("modification_time", "content"),
                    carry=("length",)) -> DataFrame:
    """One row per ``key``: the version greatest in ``order``.

    A single hash-partitioned aggregation: the maximum of a struct compares its
    fields left to right, so (modification_time, content) picks the latest
    version and breaks ties on the bytes. Partial aggregation runs before the
    shuffle, which collapses exact repeats of a drop on the map side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fields = list(order) + [c for c in carry if c not in order]
    if not fields:
        return files.select(*keys).distinct()
    winner = F.max(F.struct(*[F.col(c) for c in fields])).alias("_v")
    return files.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in fields])
