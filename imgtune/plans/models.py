"""Jobs over model tables: snapshots, loading, saving, initialisation, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from imgtune.operators import weights as W
from imgtune.plans.evaluation import DEFAULT_ITERATION, DEFAULT_RUN, network_of
from imgtune.session import scratch_path
from imgtune.sources import checkpoints as ck
from imgtune.sources.runs import read_run, write_run
from imgtune.sources.tables import read_table


def _tables(spark: SparkSession, root: str):
    return read_table(spark, root, "snapshots"), read_table(spark, root, "snapshot_states")


def snapshot_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot of every run: units written, committed, complete, epoch."""
    snapshots, states = _tables(spark, root)
    return ck.snapshot_catalog(snapshots, states, network_of(spark, root))


def latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the latest snapshot complete enough to resume or score from."""
    snapshots, states = _tables(spark, root)
    latest = ck.latest_complete(snapshots, states, network_of(spark, root))
    return latest.select("run", "iteration", "epoch", "written_at", "has_optim")


def load_model(spark: SparkSession, root: str, run: str = DEFAULT_RUN,
               iteration: int | None = None) -> DataFrame:
    """Per parameter layer of the chosen model: units, parameters and value sum.

    Without ``iteration`` the run's latest complete snapshot is loaded.
    """
    snapshots, states = _tables(spark, root)
    network = network_of(spark, root)
    chosen = ck.resolve_snapshot(snapshots, states, network, run, iteration)["iteration"]
    model = ck.snapshot_rows(snapshots, run, chosen)
    return (ck.layer_summary(model)
            .select(F.lit(run).alias("run"), F.lit(chosen).cast("long").alias("iteration"),
                    "layer", "units", "params", "value_sum"))


def save_checkpoint(spark: SparkSession, root: str, store: str | None = None,
                    source=(DEFAULT_RUN, DEFAULT_ITERATION), target_run: str = "resave") -> DataFrame:
    """Save a snapshot's model, optimizer state and commit row again, then read it back.

    The weights and velocity are written before the commit row; the result is
    what a reader of the store sees, per kind and layer.
    """
    store = store or scratch_path(spark, "snapshots")
    snapshots, states = _tables(spark, root)
    run, iteration = source
    state = (ck.commits(states).where((F.col("run") == run) & (F.col("iteration") == iteration))
             .collect())
    if not state:
        raise ValueError(f"snapshot ({run!r}, {iteration}) has no commit row")
    ck.save_checkpoint(spark, store, target_run, iteration,
                       ck.snapshot_rows(snapshots, run, iteration, "model"),
                       ck.snapshot_rows(snapshots, run, iteration, "optim"),
                       state[0].asDict())
    saved, saved_states = ck.read_store(spark, store)
    committed = saved.join(saved_states.select("run", "iteration"), ["run", "iteration"], "left_semi")
    mine = committed.where((F.col("run") == target_run) & (F.col("iteration") == iteration))
    return ck.layer_summary(mine, by=("kind",)).select("kind", "layer", "units", "params", "value_sum")


def init_weights(spark: SparkSession, root: str, class_num: int = 257, seed: int = 123) -> DataFrame:
    """A fresh seeded weight table for the network with ``class_num`` outputs."""
    return W.init_weights(spark, network_of(spark, root, class_num), seed)


def transfer_weights(spark: SparkSession, root: str, class_num: int = 257, seed: int = 123,
                     output_dir: str | None = None) -> DataFrame:
    """Copy pre-trained weights by layer name into a fresh network and report it.

    The new weights are written to ``<output_dir>/weights``, the pre-trained
    layers that found no use to ``<output_dir>/unused_layers`` (both read with
    :func:`imgtune.sources.runs.read_run`).

    One row per target layer: where its weights came from, how many units it
    has, and whether every weight and bias equals the pre-trained one.
    """
    network = network_of(spark, root, class_num)
    fresh = W.init_weights(spark, network, seed)
    pretrained = read_table(spark, root, "pretrained_weights")
    merged, report, unused = W.transfer_weights(fresh, pretrained)
    out = output_dir or scratch_path(spark, "transferred")
    write_run(unused, f"{out}/unused_layers")
    write_run(merged, f"{out}/weights")
    merged = read_run(spark, f"{out}/weights")
    pre = W.dedupe_units(pretrained).select(
        "layer", "unit", F.col("weight").alias("p_weight"), F.col("bias").alias("p_bias"))
    same = (merged.join(pre, ["layer", "unit"], "left")
            .select("layer", (F.coalesce((F.col("weight") == F.col("p_weight")) &
                                         (F.col("bias") == F.col("p_bias")), F.lit(False))).alias("eq")))
    per_layer = same.groupBy("layer").agg(F.count("*").alias("units"),
                                          F.bool_and("eq").alias("equal"))
    return report.join(per_layer, "layer").select("layer", "source", "units", "equal")


def unused_pretrained_layers(spark: SparkSession, root: str, class_num: int = 257) -> DataFrame:
    """Pre-trained layers that no layer of the fine-tuning network takes."""
    network = network_of(spark, root, class_num)
    _, _, unused = W.transfer_weights(W.init_weights(spark, network),
                                      read_table(spark, root, "pretrained_weights"))
    return unused


def parameter_histograms(spark: SparkSession, root: str, bins: int = 30, run: str = DEFAULT_RUN,
                         iteration: int = DEFAULT_ITERATION) -> DataFrame:
    """A 30-bin histogram of every layer's weights and biases in a snapshot."""
    model = ck.snapshot_rows(read_table(spark, root, "snapshots"), run, iteration)
    return W.parameter_histograms(model, bins)


def approx_weight_quantiles(spark: SparkSession, root: str, qs=(0.01, 0.5, 0.99),
                            run: str = DEFAULT_RUN, iteration: int = DEFAULT_ITERATION) -> DataFrame:
    """Approximate 1%, 50% and 99% quantiles of each layer's parameters."""
    model = ck.snapshot_rows(read_table(spark, root, "snapshots"), run, iteration)
    return W.weight_quantiles(model, qs)


def snapshot_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each layer moved between consecutive complete snapshots of a run."""
    snapshots, states = _tables(spark, root)
    network = network_of(spark, root)
    done = ck.complete_snapshots(snapshots, states, network).select("run", "iteration")
    pairs = (done.withColumn("prev_iteration", F.lag("iteration").over(
        Window.partitionBy("run").orderBy("iteration")))
        .where(F.col("prev_iteration").isNotNull()))
    model = ck.dedupe_snapshots(snapshots.where(F.col("kind") == "model"))
    current = model.join(pairs, ["run", "iteration"]).select(
        "run", "iteration", "prev_iteration", "layer", "unit", "weight", "bias")
    previous = model.select("run", F.col("iteration").alias("prev_iteration"), "layer", "unit",
                            "weight", "bias")
    return W.weight_drift(current, previous, on=("run", "prev_iteration", "layer", "unit"),
                          keys=("run", "iteration", "layer", "prev_iteration")).select(
        "run", "iteration", "layer", "prev_iteration", "change", "relative")


# ---------------------------------------------------------------- check SQL
# Plain-SQL statements of the snapshot reports, over the snapshots,
# snapshot_states and net_layers tables, to check the Spark plans.

_EXPECTED_UNITS = """
last_linear AS (SELECT max(position) AS p FROM net_layers WHERE kind = 'linear'),
lay AS (SELECT CASE WHEN position = (SELECT p FROM last_linear) THEN 'fc8_caltech256' ELSE layer END AS layer,
               CASE WHEN position = (SELECT p FROM last_linear) THEN 257 ELSE n_out END AS n
        FROM net_layers WHERE kind IN ('convolution', 'linear')),
expected AS (SELECT layer, CAST(unnest(range(n)) AS INTEGER) AS unit FROM lay),
s AS (SELECT DISTINCT ON (run, iteration, kind, layer, unit) * FROM snapshots),
c AS (SELECT DISTINCT ON (run, iteration) * FROM snapshot_states),
cover AS (SELECT run, iteration,
                 count(*) FILTER (WHERE kind = 'model') AS model_cov,
                 count(*) FILTER (WHERE kind = 'optim') AS optim_cov
          FROM s SEMI JOIN expected USING (layer, unit) GROUP BY run, iteration),
complete AS (SELECT c.*, cover.optim_cov = (SELECT count(*) FROM expected) AS has_optim
             FROM c JOIN cover USING (run, iteration)
             WHERE cover.model_cov = (SELECT count(*) FROM expected))
"""

SNAPSHOT_CATALOG_SQL = "WITH " + _EXPECTED_UNITS + """,
written AS (SELECT run, iteration, count(*) FILTER (WHERE kind = 'model') AS model_units,
                   count(*) FILTER (WHERE kind = 'optim') AS optim_units
            FROM s GROUP BY run, iteration),
keys AS (SELECT run, iteration FROM written UNION SELECT run, iteration FROM c)
SELECT k.run, k.iteration, CAST(coalesce(w.model_units, 0) AS BIGINT) AS model_units,
       CAST(coalesce(w.optim_units, 0) AS BIGINT) AS optim_units,
       c.run IS NOT NULL AS committed,
       (c.run IS NOT NULL AND coalesce(cover.model_cov, 0) = (SELECT count(*) FROM expected)) AS complete,
       c.epoch
FROM keys k LEFT JOIN written w USING (run, iteration) LEFT JOIN c USING (run, iteration)
LEFT JOIN cover USING (run, iteration)
"""

LATEST_SNAPSHOTS_SQL = "WITH " + _EXPECTED_UNITS + """
SELECT run, iteration, epoch, written_at, has_optim FROM complete
WHERE (run, iteration) IN (SELECT (run, max(iteration)) FROM complete GROUP BY run)
"""

LOAD_MODEL_SQL = "WITH " + _EXPECTED_UNITS + """,
chosen AS (SELECT run, max(iteration) AS iteration FROM complete
           WHERE run = '20261104_153012' GROUP BY run)
SELECT s.run, s.iteration, s.layer, CAST(count(*) AS BIGINT) AS units,
       CAST(sum(len(s.weight) + 1) AS BIGINT) AS params,
       sum(list_sum(list_transform(s.weight, lambda x: CAST(x AS DOUBLE))) + CAST(s.bias AS DOUBLE)) AS value_sum
FROM s JOIN chosen USING (run, iteration) WHERE s.kind = 'model'
GROUP BY s.run, s.iteration, s.layer
"""

SAVED_SNAPSHOT_SQL = """
WITH s AS (SELECT DISTINCT ON (run, iteration, kind, layer, unit) * FROM snapshots
           WHERE run = '20261104_153012' AND iteration = 2602)
SELECT kind, layer, CAST(count(*) AS BIGINT) AS units, CAST(sum(len(weight) + 1) AS BIGINT) AS params,
       sum(list_sum(list_transform(weight, lambda x: CAST(x AS DOUBLE))) + CAST(bias AS DOUBLE)) AS value_sum
FROM s GROUP BY kind, layer
"""

PARAMETER_HISTOGRAMS_SQL = """
WITH s AS (SELECT DISTINCT ON (layer, unit) * FROM snapshots
           WHERE run = '20261104_153012' AND iteration = 2602 AND kind = 'model'),
v AS (SELECT layer, CAST(unnest(weight) AS DOUBLE) AS value FROM s
      UNION ALL SELECT layer, CAST(bias AS DOUBLE) FROM s),
r AS (SELECT layer, min(value) AS lo, max(value) AS hi FROM v GROUP BY layer),
b AS (SELECT v.layer, CASE WHEN r.hi = r.lo THEN 1
                           ELSE least(CAST(floor((v.value - r.lo) / (r.hi - r.lo) * 30) AS INTEGER) + 1, 30) END AS bucket
      FROM v JOIN r USING (layer)),
n AS (SELECT layer, bucket, count(*) AS n FROM b GROUP BY layer, bucket),
g AS (SELECT layer, lo, hi, CAST(unnest(range(1, 31)) AS INTEGER) AS bucket FROM r)
SELECT g.layer, g.bucket, g.lo + (g.bucket - 1) * (g.hi - g.lo) / 30 AS lower,
       g.lo + (g.bucket - 1) * (g.hi - g.lo) / 30 + (g.hi - g.lo) / 30 AS upper,
       CAST(coalesce(n.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN n USING (layer, bucket)
"""

SNAPSHOT_DRIFT_SQL = "WITH " + _EXPECTED_UNITS + """,
pairs AS (SELECT run, iteration, lag(iteration) OVER (PARTITION BY run ORDER BY iteration) AS prev_iteration
          FROM complete),
m AS (SELECT run, iteration, layer, unit, weight, bias FROM s WHERE kind = 'model'),
flat AS (SELECT run, iteration, layer, unit, CAST(unnest(weight) AS DOUBLE) AS w,
                unnest(range(len(weight))) AS i FROM m
         UNION ALL SELECT run, iteration, layer, unit, CAST(bias AS DOUBLE), -1 FROM m),
d AS (SELECT p.run, p.iteration, cur.layer, p.prev_iteration,
             sum((cur.w - old.w) * (cur.w - old.w)) AS c2, sum(old.w * old.w) AS s2
      FROM pairs p JOIN flat cur ON cur.run = p.run AND cur.iteration = p.iteration
      JOIN flat old ON old.run = p.run AND old.iteration = p.prev_iteration AND old.layer = cur.layer
                   AND old.unit = cur.unit AND old.i = cur.i
      WHERE p.prev_iteration IS NOT NULL
      GROUP BY p.run, p.iteration, cur.layer, p.prev_iteration)
SELECT run, iteration, layer, prev_iteration, sqrt(c2) AS change, sqrt(c2) / sqrt(s2) AS relative FROM d
"""

TRANSFER_WEIGHTS_SQL = """
WITH last_linear AS (SELECT max(position) AS p FROM net_layers WHERE kind = 'linear'),
lay AS (SELECT CASE WHEN position = (SELECT p FROM last_linear) THEN 'fc8_caltech256' ELSE layer END AS layer,
               CASE WHEN position = (SELECT p FROM last_linear) THEN 257 ELSE n_out END AS n
        FROM net_layers WHERE kind IN ('convolution', 'linear')),
pre AS (SELECT DISTINCT layer FROM pretrained_weights)
SELECT lay.layer, CASE WHEN pre.layer IS NULL THEN 'fresh' ELSE 'pretrained' END AS source,
       CAST(lay.n AS BIGINT) AS units, pre.layer IS NOT NULL AS equal
FROM lay LEFT JOIN pre USING (layer)
"""
