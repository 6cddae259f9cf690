"""Training-log jobs: the scalar log store and reports over it.

Runs log one row per value: app_name, phase ('train' or 'validation'),
attempt (1, then 2 after a restart from a snapshot, ...), tag, step, value,
wall_time. A restarted run logs the steps between its last snapshot and the
crash again under a higher attempt, so a value is *resolved* per (app_name,
phase, tag, step): the highest attempt wins and exact repeats count once.
NaN and infinite values are kept as values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from imgtune.operators.stats import lower_median
from imgtune.session import scratch_path
from imgtune.sources.store import path_exists
from imgtune.sources.tables import read_table

SERIES = ["app_name", "phase", "tag", "step"]
LOG_KEY = ["app_name", "phase", "attempt", "tag", "step"]


def finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def resolve(scalars: DataFrame) -> DataFrame:
    """One value per (app_name, phase, tag, step), from the highest attempt."""
    best = F.max(F.struct("attempt", "value", "wall_time")).alias("_v")
    return scalars.groupBy(*SERIES).agg(best).select(
        *SERIES, F.col("_v.attempt").alias("attempt"), F.col("_v.value").alias("value"),
        F.col("_v.wall_time").alias("wall_time"))


# ---------------------------------------------------------------- the log store

def append_scalars(spark: SparkSession, rows: DataFrame, log_dir: str) -> int:
    """Append logged values to the store at ``log_dir``, each key once.

    The store is partitioned by app_name and phase. Rows whose (app_name,
    phase, attempt, tag, step) is already stored are skipped, so appending
    the same batch again, or replaying a micro-batch, changes nothing. Only
    the partitions the batch touches are read. Returns the rows written.
    """
    fresh = rows.select("app_name", "phase", "attempt", "tag", "step", "value",
                        "wall_time").dropDuplicates(LOG_KEY)
    if path_exists(spark, log_dir):
        # The semi-join on the partition columns lets dynamic partition pruning
        # read only the (app_name, phase) folders this batch touches.
        touched = fresh.select("app_name", "phase").distinct()
        stored = (spark.read.parquet(log_dir).select(*LOG_KEY)
                  .join(touched, ["app_name", "phase"], "left_semi"))
        fresh = fresh.join(stored, LOG_KEY, "left_anti")
    fresh = fresh.persist()
    try:
        n = fresh.count()
        if n:
            (fresh.hint("rebalance", "app_name", "phase").write.mode("append")
             .partitionBy("app_name", "phase").parquet(log_dir))
    finally:
        fresh.unpersist()
    return n


def read_log_store(spark: SparkSession, log_dir: str) -> DataFrame:
    return spark.read.parquet(log_dir)


def write_summaries(spark: SparkSession, root: str, log_dir: str | None = None) -> DataFrame:
    """Record every logged value in the store, then summarise it per run and phase."""
    log_dir = log_dir or scratch_path(spark, "logs")
    append_scalars(spark, read_table(spark, root, "train_scalars"), log_dir)
    store = read_log_store(spark, log_dir)
    return store.groupBy("app_name", "phase").agg(
        F.count("*").alias("rows"), F.count_distinct("attempt").alias("attempts"),
        F.min("step").alias("first_step"), F.max("step").alias("last_step"))


# ---------------------------------------------------------------- reports

def read_scalar(spark: SparkSession, root: str, phase: str | None = None,
                tag: str | None = None) -> DataFrame:
    """Resolved series: one value per (app_name, phase, tag, step), all series by default."""
    scalars = read_table(spark, root, "train_scalars")
    if phase is not None:
        scalars = scalars.where(F.col("phase") == phase)
    if tag is not None:
        scalars = scalars.where(F.col("tag") == tag)
    return resolve(scalars).select("app_name", "phase", "tag", "step", "attempt", "value")


def read_scalar_store(spark: SparkSession, log_dir: str, app_name: str | None = None,
                      phase: str | None = None, tag: str | None = None) -> DataFrame:
    """One resolved series from a log store written by a training job.

    Filters on app_name and phase prune the store's partition folders.
    Returns step, attempt and value per (app_name, phase, tag, step).
    """
    scalars = read_log_store(spark, log_dir)
    for column, value in (("app_name", app_name), ("phase", phase), ("tag", tag)):
        if value is not None:
            scalars = scalars.where(F.col(column) == value)
    return resolve(scalars).select("app_name", "phase", "tag", "step", "attempt", "value")


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per run: restarts, steps, validated epochs, divergences, best accuracy."""
    raw = read_table(spark, root, "train_scalars")
    res = resolve(raw)
    per_run = raw.groupBy("app_name").agg(
        F.max("attempt").alias("attempts"),
        F.max(F.when(F.col("phase") == "train", F.col("step"))).alias("last_step"))
    is_loss = (F.col("phase") == "train") & (F.col("tag") == "Loss")
    is_top1 = (F.col("phase") == "validation") & (F.col("tag") == "Top1Accuracy")
    agg = res.groupBy("app_name").agg(
        F.count_if(is_top1).alias("epochs"),
        F.count_if(is_loss & ~finite(F.col("value"))).alias("nonfinite_losses"),
        F.max(F.when(is_top1 & finite(F.col("value")), F.col("value"))).alias("best_top1"))
    losses = res.where(is_loss).select("app_name", "step", F.col("value").alias("loss"))
    final = (per_run.join(losses, (per_run["app_name"] == losses["app_name"])
                          & (per_run["last_step"] == losses["step"]), "left")
             .select(per_run["app_name"], F.when(finite(F.col("loss")), F.col("loss")).alias("final_loss")))
    out = per_run.join(agg, "app_name", "left").join(final, "app_name", "left")
    top = res.where(is_top1 & finite(F.col("value"))).select(
        "app_name", F.col("step").alias("_s"), F.col("value").alias("_v"))
    best_step = (out.select("app_name", "best_top1").join(top, "app_name")
                 .where(F.col("_v") == F.col("best_top1"))
                 .groupBy("app_name").agg(F.min("_s").alias("best_step")))
    return (out.join(best_step, "app_name", "left")
            .select("app_name", F.col("attempts").cast("int").alias("attempts"), "last_step",
                    F.coalesce("epochs", F.lit(0)).alias("epochs"),
                    F.coalesce("nonfinite_losses", F.lit(0)).alias("nonfinite_losses"),
                    "final_loss", "best_top1", "best_step"))


def validation_curve(spark: SparkSession, root: str) -> DataFrame:
    """Validation loss, top-1 and top-5 per run and validation step, side by side."""
    res = resolve(read_table(spark, root, "train_scalars").where(F.col("phase") == "validation"))

    def pick(tag):
        return F.max(F.when(F.col("tag") == tag, F.col("value")))

    return res.groupBy("app_name", "step").agg(
        pick("Loss").alias("loss"), pick("Top1Accuracy").alias("top1"),
        pick("Top5Accuracy").alias("top5"))


STEP_BUCKET = 1 << 16


def epoch_of_steps(train: DataFrame, validation_steps: DataFrame, width: int = STEP_BUCKET) -> DataFrame:
    """Attach ``epoch``: 1 + the number of the run's validation steps below the step.

    Steps fall into buckets of ``width`` consecutive steps. Each (run, bucket)
    gets the number of the run's validation steps in earlier buckets (a
    window over a run's buckets, a few per run). Inside a bucket, a running
    count over its training rows and validation steps, ordered by step with
    training rows first, adds the validation steps below each training step.
    No run is gathered in one place, however many steps it logged.
    """
    bucket = F.floor(F.col("step") / width)
    v = validation_steps.select("app_name", "step").distinct().withColumn("_b", bucket)
    rows = train.withColumn("_b", bucket)
    per_bucket = v.groupBy("app_name", "_b").agg(F.count("*").alias("_n"))
    buckets = (rows.select("app_name", "_b").unionByName(v.select("app_name", "_b")).distinct()
               .join(per_bucket, ["app_name", "_b"], "left").fillna(0, ["_n"]))
    earlier = Window.partitionBy("app_name").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select("app_name", "_b",
                             F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    marks = v.withColumn("_v", F.lit(1))
    both = rows.withColumn("_v", F.lit(0)).unionByName(marks, allowMissingColumns=True)
    inside = (Window.partitionBy("app_name", "_b").orderBy("step", "_v")
              .rowsBetween(Window.unboundedPreceding, 0))
    counted = both.withColumn("_below", F.sum("_v").over(inside)).where(F.col("_v") == 0)
    return (counted.join(offsets, ["app_name", "_b"])
            .withColumn("epoch", (F.col("_before") + F.col("_below") + 1).cast("int"))
            .drop("_b", "_v", "_below", "_before"))


def epoch_loss_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean training loss and throughput per run and epoch; epochs end at validation steps."""
    res = resolve(read_table(spark, root, "train_scalars"))
    vsteps = res.where(F.col("phase") == "validation").select("app_name", "step").distinct()
    train = res.where(F.col("phase") == "train")
    tagged = epoch_of_steps(train, vsteps)
    is_loss = F.col("tag") == "Loss"
    return tagged.groupBy("app_name", "epoch").agg(
        F.count_if(is_loss).alias("steps"),
        F.avg(F.when(is_loss & finite(F.col("value")), F.col("value"))).alias("mean_loss"),
        F.count_if(is_loss & ~finite(F.col("value"))).alias("nonfinite"),
        F.avg(F.when(F.col("tag") == "Throughput", F.col("value"))).alias("mean_throughput"))


def restart_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per restarted attempt: its first step, steps it redid, and the pause before it."""
    loss = (read_table(spark, root, "train_scalars")
            .where((F.col("phase") == "train") & (F.col("tag") == "Loss"))
            .select("app_name", "attempt", "step", "wall_time").dropDuplicates())
    per = loss.groupBy("app_name", "attempt").agg(
        F.min("step").alias("first_step"), F.min("wall_time").alias("first_time"),
        F.max("wall_time").alias("last_time"))
    before = Window.partitionBy("app_name").orderBy("attempt").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("prior_last", F.max("last_time").over(before))
    first_att = loss.groupBy("app_name", "step").agg(F.min("attempt").alias("_first"))
    replayed = (loss.select("app_name", "attempt", "step").distinct()
                .join(first_att, ["app_name", "step"])
                .groupBy("app_name", "attempt")
                .agg(F.count_if(F.col("_first") < F.col("attempt")).alias("replayed")))
    gap = (F.unix_micros("first_time") - F.unix_micros("prior_last")) / 1e6
    return (per.where(F.col("attempt") >= 2).join(replayed, ["app_name", "attempt"], "left")
            .select("app_name", "attempt", "first_step",
                    F.coalesce("replayed", F.lit(0)).alias("replayed"),
                    gap.cast("double").alias("gap_seconds")))


def throughput_report(spark: SparkSession, root: str) -> DataFrame:
    """Images per second per run and attempt: steps, lower median, min and max."""
    rows = (read_table(spark, root, "train_scalars")
            .where((F.col("phase") == "train") & (F.col("tag") == "Throughput"))
            .dropDuplicates(LOG_KEY)
            .where(finite(F.col("value"))))
    by = ["app_name", "attempt"]
    basic = rows.groupBy(*by).agg(
        F.count_distinct("step").alias("steps"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    med = lower_median(rows, by, "value")
    return basic.join(med, by).select("app_name", "attempt", "steps", "median", "min", "max")


# ---------------------------------------------------------------- check SQL
# The same reports written as plain SQL over the train_scalars table, used to
# check the Spark plans against an independent engine.

RESOLVED_SCALARS_SQL = """
WITH d AS (SELECT DISTINCT * FROM train_scalars),
r AS (SELECT *, row_number() OVER (PARTITION BY app_name, phase, tag, step
                                   ORDER BY attempt DESC) AS rn FROM d)
SELECT app_name, phase, tag, step, attempt, value FROM r WHERE rn = 1
"""

RUN_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM train_scalars),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_name, phase, tag, step
                                                  ORDER BY attempt DESC) AS rn FROM d) WHERE rn = 1),
runs AS (SELECT app_name, max(attempt) AS attempts,
                max(CASE WHEN phase = 'train' THEN step END) AS last_step
         FROM d GROUP BY app_name),
agg AS (SELECT app_name,
          count(*) FILTER (WHERE phase = 'validation' AND tag = 'Top1Accuracy') AS epochs,
          count(*) FILTER (WHERE phase = 'train' AND tag = 'Loss' AND NOT isfinite(value)) AS nonfinite_losses,
          max(value) FILTER (WHERE phase = 'validation' AND tag = 'Top1Accuracy' AND isfinite(value)) AS best_top1
        FROM r GROUP BY app_name)
SELECT runs.app_name, CAST(runs.attempts AS INTEGER) AS attempts, runs.last_step,
       CAST(coalesce(agg.epochs, 0) AS BIGINT) AS epochs,
       CAST(coalesce(agg.nonfinite_losses, 0) AS BIGINT) AS nonfinite_losses,
       (SELECT CASE WHEN isfinite(value) THEN value END FROM r
        WHERE r.app_name = runs.app_name AND phase = 'train' AND tag = 'Loss'
          AND step = runs.last_step) AS final_loss,
       agg.best_top1,
       (SELECT min(step) FROM r WHERE r.app_name = runs.app_name AND phase = 'validation'
          AND tag = 'Top1Accuracy' AND value = agg.best_top1) AS best_step
FROM runs LEFT JOIN agg USING (app_name)
"""

VALIDATION_CURVE_SQL = """
WITH d AS (SELECT DISTINCT * FROM train_scalars WHERE phase = 'validation'),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_name, phase, tag, step
                                                  ORDER BY attempt DESC) AS rn FROM d) WHERE rn = 1)
SELECT app_name, step,
       max(value) FILTER (WHERE tag = 'Loss') AS loss,
       max(value) FILTER (WHERE tag = 'Top1Accuracy') AS top1,
       max(value) FILTER (WHERE tag = 'Top5Accuracy') AS top5
FROM r GROUP BY app_name, step
"""

EPOCH_LOSS_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM train_scalars),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_name, phase, tag, step
                                                  ORDER BY attempt DESC) AS rn FROM d) WHERE rn = 1),
v AS (SELECT DISTINCT app_name, step FROM r WHERE phase = 'validation'),
t AS (SELECT r.*, CAST(1 + (SELECT count(*) FROM v WHERE v.app_name = r.app_name AND v.step < r.step)
                       AS INTEGER) AS epoch
      FROM r WHERE phase = 'train')
SELECT app_name, epoch,
       CAST(count(*) FILTER (WHERE tag = 'Loss') AS BIGINT) AS steps,
       avg(value) FILTER (WHERE tag = 'Loss' AND isfinite(value)) AS mean_loss,
       CAST(count(*) FILTER (WHERE tag = 'Loss' AND NOT isfinite(value)) AS BIGINT) AS nonfinite,
       avg(value) FILTER (WHERE tag = 'Throughput') AS mean_throughput
FROM t GROUP BY app_name, epoch
"""

RESTART_OVERLAP_SQL = """
WITH l AS (SELECT DISTINCT app_name, attempt, step, wall_time FROM train_scalars
           WHERE phase = 'train' AND tag = 'Loss'),
per AS (SELECT app_name, attempt, min(step) AS first_step, min(wall_time) AS first_time,
               max(wall_time) AS last_time FROM l GROUP BY app_name, attempt)
SELECT p.app_name, p.attempt, p.first_step,
       CAST((SELECT count(DISTINCT s.step) FROM l s WHERE s.app_name = p.app_name
             AND s.attempt = p.attempt AND EXISTS (SELECT 1 FROM l o WHERE o.app_name = s.app_name
             AND o.step = s.step AND o.attempt < s.attempt)) AS BIGINT) AS replayed,
       (epoch_us(p.first_time) - (SELECT max(epoch_us(q.last_time)) FROM per q
         WHERE q.app_name = p.app_name AND q.attempt < p.attempt)) / 1e6 AS gap_seconds
FROM per p WHERE p.attempt >= 2
"""

THROUGHPUT_REPORT_SQL = """
WITH t AS (SELECT DISTINCT app_name, attempt, step, value FROM train_scalars
           WHERE phase = 'train' AND tag = 'Throughput' AND isfinite(value)),
o AS (SELECT *, row_number() OVER (PARTITION BY app_name, attempt ORDER BY value) AS rk,
             count(*) OVER (PARTITION BY app_name, attempt) AS n FROM t)
SELECT app_name, attempt, CAST(count(DISTINCT step) AS BIGINT) AS steps,
       max(value) FILTER (WHERE rk = CAST(ceil(n / 2.0) AS BIGINT)) AS median,
       min(value) AS min, max(value) AS max
FROM o GROUP BY app_name, attempt
"""

LOG_STORE_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ON (app_name, phase, attempt, tag, step) * FROM train_scalars)
SELECT app_name, phase, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT attempt) AS BIGINT) AS attempts,
       min(step) AS first_step, max(step) AS last_step
FROM d GROUP BY app_name, phase
"""


def weight_norms_per_step(spark: SparkSession, root: str) -> DataFrame:
    """The L2 norm of each layer's parameters at every logged step, to see layers die or explode.

    Where a restarted run logged a step again, its latest attempt counts.
    """
    rows = read_table(spark, root, "parameter_summaries").select(
        "app_name", "step", "layer", "attempt", "param", "n", "sum_squares").distinct()
    per_attempt = rows.groupBy("app_name", "step", "layer", "attempt").agg(
        F.sum("n").alias("params"), F.sum("sum_squares").alias("squares"))
    return (per_attempt.groupBy("app_name", "step", "layer")
            .agg(F.max(F.struct("attempt", "params", "squares")).alias("last"))
            .select("app_name", "step", "layer", "last.attempt", "last.params", F.sqrt("last.squares").alias("norm")))


WEIGHT_NORMS_SQL = """
WITH latest AS (
  SELECT DISTINCT app_name, step, layer, attempt, param, n, sum_squares FROM parameter_summaries
  QUALIFY attempt = max(attempt) OVER (PARTITION BY app_name, step, layer))
SELECT app_name, step, layer, max(attempt) AS attempt, sum(n)::BIGINT AS params, sqrt(sum(sum_squares)) AS norm
FROM latest GROUP BY app_name, step, layer
"""
