"""Model snapshots: catalog, completeness, loading and saving.

A snapshot is (run, iteration). Its weights are rows of kind ``model``, its
optimizer velocity rows of kind ``optim`` (shaped like the weights), and a
commit row in the states table records epoch, position and SGD settings. A
snapshot counts only once its commit row exists, and is *complete* when it
also has model rows for every unit of every parameter layer. Readers ignore
snapshots that are not committed, so a save that dies half-way is invisible.

The snapshot store written by :func:`save_checkpoint` keeps

* ``<store>/weights`` -- partitioned by run, iteration, write_id and kind, and
* ``<store>/commits`` -- one commit row per (run, iteration), naming the
  write_id its weights were written under.

Each save writes its weights under a new write_id before the commit row, so
rewriting an iteration replaces it whole and a reader never mixes two saves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imgtune.operators.network import Network, expected_units
from imgtune.sources.store import path_exists

WEIGHT_COLUMNS = ["layer", "unit", "shape", "weight", "bias"]
STATE_COLUMNS = ["run", "iteration", "epoch", "next_batch", "written_at", "seed", "batch_size",
                 "learning_rate", "learning_rate_decay", "weight_decay", "momentum",
                 "dampening", "nesterov", "class_num", "image_side"]


def dedupe_snapshots(snapshots: DataFrame) -> DataFrame:
    """Rows with the same (run, iteration, kind, layer, unit) are copies: keep one."""
    return snapshots.dropDuplicates(["run", "iteration", "kind", "layer", "unit"])


def commits(states: DataFrame) -> DataFrame:
    """One commit row per (run, iteration); repeated commit rows count once."""
    return states.dropDuplicates(["run", "iteration"])


def unit_coverage(snapshots: DataFrame, network: Network) -> DataFrame:
    """Per (run, iteration): model and optim units present for the network."""
    spark = snapshots.sparkSession
    expected = expected_units(spark, network)
    rows = (dedupe_snapshots(snapshots).select("run", "iteration", "kind", "layer", "unit")
            .join(F.broadcast(expected), ["layer", "unit"], "left_semi"))
    return rows.groupBy("run", "iteration").agg(
        F.count_if(F.col("kind") == "model").alias("model_units"),
        F.count_if(F.col("kind") == "optim").alias("optim_units"))


def snapshot_catalog(snapshots: DataFrame, states: DataFrame, network: Network) -> DataFrame:
    """Every (run, iteration) found in either table, with what was written.

    model_units and optim_units count all rows of each kind; ``complete``
    needs a commit row and model rows for every expected unit.
    """
    n_units = network.n_units()
    written = dedupe_snapshots(snapshots).groupBy("run", "iteration").agg(
        F.count_if(F.col("kind") == "model").alias("model_units"),
        F.count_if(F.col("kind") == "optim").alias("optim_units"))
    covered = unit_coverage(snapshots, network).select(
        "run", "iteration", F.col("model_units").alias("_covered"))
    committed = commits(states).select("run", "iteration", "epoch", F.lit(True).alias("_commit"))
    keys = written.select("run", "iteration").unionByName(committed.select("run", "iteration")).distinct()
    out = (keys.join(written, ["run", "iteration"], "left")
           .join(covered, ["run", "iteration"], "left")
           .join(committed, ["run", "iteration"], "left"))
    is_committed = F.coalesce(F.col("_commit"), F.lit(False))
    return out.select(
        "run", "iteration",
        F.coalesce("model_units", F.lit(0)).cast("long").alias("model_units"),
        F.coalesce("optim_units", F.lit(0)).cast("long").alias("optim_units"),
        is_committed.alias("committed"),
        (is_committed & (F.coalesce("_covered", F.lit(0)) == n_units)).alias("complete"),
        "epoch")


def complete_snapshots(snapshots: DataFrame, states: DataFrame, network: Network) -> DataFrame:
    """Committed snapshots with model rows for every unit, with their commit rows.

    Adds ``has_optim``: optim rows exist for every unit too.
    """
    n_units = network.n_units()
    cover = unit_coverage(snapshots, network)
    return (commits(states).join(cover, ["run", "iteration"])
            .where(F.col("model_units") == n_units)
            .withColumn("has_optim", F.col("optim_units") == n_units)
            .drop("model_units", "optim_units"))


def latest_complete(snapshots: DataFrame, states: DataFrame, network: Network) -> DataFrame:
    """Per run, the complete snapshot with the greatest iteration."""
    done = complete_snapshots(snapshots, states, network)
    best = done.groupBy("run").agg(F.max("iteration").alias("iteration"))
    return done.join(best, ["run", "iteration"])


def resolve_snapshot(snapshots: DataFrame, states: DataFrame, network: Network,
                     run: str, iteration: int | None = None):
    """The commit row of the chosen snapshot of ``run`` as a dict.

    Without ``iteration`` the latest complete one; asking for an incomplete or
    missing iteration is an error.
    """
    done = complete_snapshots(snapshots.where(F.col("run") == run),
                              states.where(F.col("run") == run), network)
    if iteration is None:
        row = done.orderBy(F.col("iteration").desc()).limit(1).collect()
        if not row:
            raise ValueError(f"run {run!r} has no complete snapshot")
    else:
        row = done.where(F.col("iteration") == iteration).collect()
        if not row:
            raise ValueError(f"snapshot ({run!r}, {iteration}) is missing or incomplete")
    return row[0].asDict()


def snapshot_rows(snapshots: DataFrame, run: str, iteration: int, kind: str = "model") -> DataFrame:
    """The weight table of one snapshot (layer, unit, shape, weight, bias)."""
    return (dedupe_snapshots(snapshots.where((F.col("run") == run) & (F.col("iteration") == iteration)
                                             & (F.col("kind") == kind)))
            .select(*WEIGHT_COLUMNS))


def layer_summary(weights: DataFrame, by=()) -> DataFrame:
    """Per layer: units, params (weights plus biases) and the sum of all values."""
    return weights.groupBy(*by, "layer").agg(
        F.count("*").alias("units"),
        F.sum(F.size("weight") + 1).cast("long").alias("params"),
        F.sum(F.aggregate("weight", F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))
              + F.col("bias").cast("double")).alias("value_sum"))


# ---------------------------------------------------------------- snapshot store

COMMIT_SCHEMA = ("run string, iteration long, epoch int, next_batch long, seed long, batch_size int, "
                 "learning_rate double, learning_rate_decay double, weight_decay double, "
                 "momentum double, dampening double, nesterov boolean, class_num int, "
                 "image_side int, write_id string")


def save_snapshots(spark: SparkSession, store: str, weights: DataFrame, commits: list[dict]) -> None:
    """Write several snapshots at once: all weights and velocities, then all commit rows.

    ``weights`` holds run, iteration, kind ('model' or 'optim') and the weight
    columns; ``commits`` one dict of commit fields per (run, iteration). Each
    save gets a new write id, and the newest commit row of an iteration counts,
    so saving an iteration again replaces it whole, a stop at any point leaves
    the earlier save in force, and a reader never mixes two saves.
    """
    ids = {(c["run"], int(c["iteration"])): uuid.uuid4().hex for c in commits}
    id_rows = spark.createDataFrame([(r, i, w) for (r, i), w in ids.items()],
                                    "run string, iteration long, write_id string")
    (weights.select("run", F.col("iteration").cast("long").alias("iteration"), "kind", *WEIGHT_COLUMNS)
     .join(F.broadcast(id_rows), ["run", "iteration"])
     .write.mode("append").partitionBy("run", "iteration", "write_id", "kind")
     .parquet(f"{store}/weights"))
    names = [f.split()[0] for f in COMMIT_SCHEMA.split(", ")]
    rows = []
    for c in commits:
        values = {k: c.get(k) for k in STATE_COLUMNS if k != "written_at"}
        values.update(run=c["run"], iteration=int(c["iteration"]),
                      write_id=ids[(c["run"], int(c["iteration"]))])
        rows.append(tuple(values.get(n) for n in names))
    (spark.createDataFrame(rows, COMMIT_SCHEMA).withColumn("written_at", F.current_timestamp())
     .write.mode("append").partitionBy("run", "iteration").parquet(f"{store}/commits"))


def save_checkpoint(spark: SparkSession, store: str, run: str, iteration: int,
                    model: DataFrame, optim: DataFrame | None, state: dict) -> None:
    """Write one snapshot: weights and velocity first, then the commit row.

    ``state`` holds the commit row's fields (epoch, next_batch, seed, SGD
    settings, ...); run, iteration and written_at are filled in.
    """
    parts = [model.select(*WEIGHT_COLUMNS).withColumn("kind", F.lit("model"))]
    if optim is not None:
        parts.append(optim.select(*WEIGHT_COLUMNS).withColumn("kind", F.lit("optim")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    rows = rows.withColumn("run", F.lit(run)).withColumn("iteration", F.lit(iteration).cast("long"))
    save_snapshots(spark, store, rows, [dict(state, run=run, iteration=int(iteration))])


def read_store(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """(snapshots, states) of a snapshot store, in the tables' own schemas.

    Only rows of the write a commit row names are returned, so half-written
    saves and replaced iterations stay invisible.
    """
    if not path_exists(spark, f"{store}/commits"):
        empty_w = spark.createDataFrame([], "run string, iteration long, kind string, layer string, "
                                            "unit int, shape array<int>, weight array<float>, bias float")
        empty_s = spark.createDataFrame([], ", ".join(
            f"{c} {t}" for c, t in zip(STATE_COLUMNS, [
                "string", "long", "int", "long", "timestamp", "long", "int", "double", "double",
                "double", "double", "double", "boolean", "int", "int"])))
        return empty_w, empty_s
    saves = spark.read.parquet(f"{store}/commits")
    rest = [c for c in saves.columns if c not in ("run", "iteration", "written_at", "write_id")]
    states = (saves.groupBy("run", "iteration")
              .agg(F.max(F.struct("written_at", "write_id", *rest)).alias("newest"))
              .select("run", "iteration", "newest.*"))
    weights = spark.read.parquet(f"{store}/weights")
    snapshots = (weights.join(states.select("run", "iteration", "write_id"),
                              ["run", "iteration", "write_id"], "left_semi")
                 .select("run", F.col("iteration").cast("long").alias("iteration"), "kind",
                         *WEIGHT_COLUMNS))
    return snapshots, states.select(*[F.col(c) for c in STATE_COLUMNS]).withColumn(
        "iteration", F.col("iteration").cast("long"))
