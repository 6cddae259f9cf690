"""The nearest neighbours of every vector of a table, by Euclidean distance.

Comparing all pairs would cost the square of the table. Instead, vectors drawn at
random serve as centres, and each vector belongs to the cell of its nearest centre.
It is compared with the vectors of the ``probes`` cells nearest to it. Dense regions
get more centres, so cells stay about equal in size.

* Equal vectors are searched once. Each keeps only its first few holders, which is
  all that a neighbour list can show, so a vector that a third of the rows share
  costs no more than any other.
* A cell is split into blocks of about ``BLOCK_ROWS`` vectors, and a task holds one
  block at a time.
* With no more cells than probes, the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from imgtune.operators.arrow import fixed_rows, list_array, map_batches
from imgtune.session import ship_package, stored

CELL_ROWS = 4096
PROBES = 16
BLOCK_ROWS = 1 << 14
#: Centres are broadcast, so together they take no more than this.
CENTRE_BYTES = 32 << 20
#: Distances that a task computes at once.
_DISTANCES = 1 << 21

_FOUND = "vector string, found array<struct<distance: double, id: string>>"


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a).sum(axis=1)[:, None] + np.square(b).sum(axis=1) - 2 * a @ b.T


def _distinct_vectors(items: DataFrame, k: int) -> DataFrame:
    """vector (a digest), features and the first k + 1 ids that hold it, in byte order."""
    first = Window.partitionBy("vector").orderBy("id")
    # Spark applies this limit before the shuffle too, so a common vector sends few rows.
    few = items.withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= k + 1)
    return few.groupBy("vector").agg(F.any_value("features").alias("features"),
                                     F.array_sort(F.collect_list("id")).alias("holders"))


def _assign_cells(vectors: DataFrame, cell_rows: int, probes: int) -> DataFrame:
    """Add ``cells``: the numbers of the nearest centres, nearest first."""
    count = vectors.count()
    width = len((vectors.select("features").first() or [[]])[0])
    n_cells = max(1, min(-(-count // cell_rows), CENTRE_BYTES // (8 * max(width, 1))))
    drawn = vectors.orderBy(F.xxhash64("vector"), "vector").limit(n_cells).select("features").collect()
    centres = np.array([r["features"] for r in drawn], dtype=np.float64).reshape(len(drawn), width)
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def nearest(batch: pa.RecordBatch) -> dict:
        x, cells = fixed_rows(batch.column("features"), width), []
        rows = max(1, _DISTANCES // len(shared.value))
        for start in range(0, len(x), rows):
            apart = _squared_distances(x[start:start + rows], shared.value)
            if probes < apart.shape[1]:
                near = np.argpartition(apart, probes - 1, axis=1)[:, :probes]
            else:
                near = np.broadcast_to(np.arange(apart.shape[1]), apart.shape)
            order = np.argsort(np.take_along_axis(apart, near, axis=1), axis=1, kind="stable")
            cells += list(np.take_along_axis(near, order, axis=1))
        return {"cells": list_array(cells, pa.int32())}

    return map_batches(vectors, nearest, [T.StructField("cells", T.ArrayType(T.IntegerType()))])


def _compare(block: list[pa.RecordBatch], queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """For each query the k nearest ids of the block, leaving out the query's own vector."""
    base = pa.Table.from_batches(block).combine_chunks()
    names, holders = base.column("vector").to_pylist(), base.column("holders").to_pylist()
    own = {name: i for i, name in enumerate(names)}
    vectors = fixed_rows(base.column("features"), len(base.column("features")[0]))
    asked, x = queries.column("vector").to_pylist(), fixed_rows(queries.column("features"), vectors.shape[1])
    found, rows = [], max(1, _DISTANCES // len(vectors))
    for start in range(0, len(x), rows):
        apart = _squared_distances(x[start:start + rows], vectors)
        for i, name in enumerate(asked[start:start + rows]):
            if name in own:
                apart[i, own[name]] = np.inf
        near = np.argpartition(apart, k - 1, axis=1)[:, :k] if k < len(vectors) else np.broadcast_to(np.arange(len(vectors)), apart.shape)
        for i, places in enumerate(near):
            others = [p for p in places if names[p] != asked[start + i]]
            exact = np.sqrt(np.square(vectors[others] - x[start + i]).sum(axis=1))
            found.append(sorted((float(d), holder) for d, p in zip(exact, others) for holder in holders[p])[:k])
    pairs = [{"distance": d, "id": holder} for row in found for d, holder in row]
    ends = np.cumsum([0] + [len(row) for row in found]).astype(np.int32)
    kind = pa.struct([("distance", pa.float64()), ("id", pa.string())])
    return pa.RecordBatch.from_arrays([queries.column("vector"), pa.ListArray.from_arrays(pa.array(ends), pa.array(pairs, kind))],
                                      names=["vector", "found"])


def _search_blocks(rows: DataFrame, k: int) -> DataFrame:
    """Compare the queries of every block with its vectors, which come first in the sorted rows."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, block = None, []
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("cell", "block", "asks")])
            edges = np.flatnonzero(np.any(keys[:, 1:] != keys[:, :-1], axis=0)) + 1
            for start, end in zip([0, *edges], [*edges, batch.num_rows]):
                if start == end:
                    continue
                cell, asks = tuple(keys[:2, start]), keys[2, start]
                if cell != current:
                    current, block = cell, []
                part = batch.slice(start, end - start)
                if not asks:
                    # Copied, so that a block doesn't hold on to the whole batches it came in.
                    block.append(part.take(pa.array(np.arange(len(part)))))
                elif block:
                    yield _compare(block, part, k)

    ship_package(rows.sparkSession)
    return rows.mapInArrow(search, _FOUND)


def nearest_neighbours(items: DataFrame, k: int = 5, cell_rows: int = CELL_ROWS, probes: int = PROBES,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """id, rank (from 1), neighbour and distance: the ``k`` nearest other ids of every id.

    ``items`` has unique strings ``id`` and ``features``, equally long arrays of
    finite numbers. Ranks follow the distance, then the neighbour in byte order.
    An id has fewer than ``k`` rows only where too few others exist or were searched.
    """
    text = F.array_join(F.col("features").cast("array<string>"), ",")
    items = stored(items.select("id", F.sha2(text, 256).alias("vector"), F.col("features").cast("array<double>")), "vectors")
    vectors = stored(_assign_cells(stored(_distinct_vectors(items, k), "distinct-vectors"), cell_rows, probes), "cells")
    # One row per centre, so its size is bounded like that of the centres.
    sizes = F.broadcast(vectors.groupBy(F.col("cells")[0].alias("cell"))
                        .agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")))
    base = vectors.withColumn("cell", F.col("cells")[0]).join(sizes, "cell").select(
        "cell", F.pmod(F.xxhash64("vector"), "blocks").cast("int").alias("block"), F.lit(0).alias("asks"),
        "vector", "features", "holders")
    queries = vectors.select(F.explode("cells").alias("cell"), "vector", "features").join(sizes, "cell").select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("asks"),
        "vector", "features", F.lit(None).cast("array<string>").alias("holders"))
    rows = base.unionByName(queries).repartition("cell", "block").sortWithinPartitions("cell", "block", "asks")
    others = _search_blocks(rows, k).groupBy("vector").agg(F.flatten(F.collect_list("found")).alias("found"))
    # Ids with the same vector come first, at distance 0; one more than k, as each id leaves itself out.
    same = F.transform("holders", lambda h: F.struct(F.lit(0.0).alias("distance"), h.alias("id")))
    lists = vectors.join(others, "vector", "left").select("vector", F.slice(F.array_sort(
        F.concat(same, F.coalesce("found", F.array().cast("array<struct<distance: double, id: string>>")))), 1, k + 1).alias("near"))
    own = F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k)
    return (items.select("id", "vector").join(lists, "vector").select("id", F.posexplode(own).alias("place", "n"))
            .select("id", (F.col("place") + 1).alias("rank"), F.col("n.id").alias("neighbour"), F.col("n.distance").alias("distance")))
