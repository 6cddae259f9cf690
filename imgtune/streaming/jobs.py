"""Structured Streaming jobs: landing-zone ingest and scoring, log ingest and monitors.

Every job reads its table as a file stream, keeps a checkpoint folder so a
stopped stream resumes where it left off, and writes through ``foreachBatch``
with idempotent operations (keyed upserts, anti-joined appends, per-batch
overwrites), so a micro-batch replayed after a failure changes nothing.
Jobs here run with an ``availableNow`` trigger: they process everything that
has landed, in as many micro-batches as the source limits allow, and stop;
a scheduler starts them again.

The current-version table of the landing zone holds one row per path: its
latest version (greatest modification time, ties to the greater content),
with the label, decoded size and quarantine reason (null when valid), and,
for the scoring jobs, the prediction. It is an upsert table
(:mod:`imgtune.sources.store`): a later version replaces an earlier one, an
earlier version arriving late changes nothing, and exact repeats change
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imgtune.functions.ranking import label_rank, label_score, predicted_class
from imgtune.operators.network import Network
from imgtune.operators.scoring import apply_network
from imgtune.operators.validation import CLEAN_COLUMNS, inspect_files
from imgtune.plans.evaluation import (DEFAULT_ITERATION, DEFAULT_RUN, network_of,
                                      prepared_files, score_snapshots, snapshot_params)
from imgtune.plans.logs import append_scalars
from imgtune.session import scratch_path
from imgtune.sources import checkpoints as ck
from imgtune.sources.store import DEFAULT_BUCKETS, is_file, path_exists, read_store, upsert_latest
from imgtune.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of folder ``root`` as a file stream with its declared schema.

    A table stored as a folder streams its files; a single file streams
    through a file-name filter on its folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(stream: DataFrame, process, checkpoint: str, mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(mode).foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- landing zone

def _score_rows(rows: DataFrame, network: Network, params: dict) -> DataFrame:
    """Add predicted, score and rank (of the label) for valid rows; null for the rest."""
    valid = F.col("reason").isNull()
    # Rejected files pass through as blank images, so that every file is decoded once.
    blank = F.array_repeat(F.lit(0.0).cast("float"), network.channels * network.side ** 2)
    scored = apply_network(rows.withColumn("values", F.when(valid, F.col("values")).otherwise(blank)), network, params)
    predicted = predicted_class(F.col("log_probs"))
    return scored.select(
        *[c for c in rows.columns if c not in ("values", "shape")],
        F.when(valid, predicted).alias("predicted"),
        F.when(valid, label_score(F.col("log_probs"), predicted)).alias("score"),
        F.when(valid, label_rank(F.col("log_probs"), F.col("label"))).alias("rank"))


def landing_batch(batch: DataFrame, batch_id: int, out: str, network: Network | None = None,
                  params: dict | None = None, method: str = "bilinear",
                  buckets: int = DEFAULT_BUCKETS) -> None:
    """Validate (and score) one micro-batch of landed files and upsert it by path.

    Rejected latest versions of the batch are written to the quarantine under
    the batch's id, replacing what a replay of the same batch wrote before.
    """
    spark = batch.sparkSession
    if network is None:
        rows = inspect_files(batch, keep_content=True)
    else:
        rows = inspect_files(batch, outputs=("prepared",), keep_content=True,
                             side=network.side, method=method)
        rows = _score_rows(rows, network, params)
    rows = rows.drop("mode").persist()
    try:
        upsert_latest(spark, rows, f"{out}/current", key="path",
                      order=("modification_time", "content"), buckets=buckets)
        (rows.where(F.col("reason").isNotNull()).select("path", "modification_time", "reason")
         .write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}"))
    finally:
        rows.unpersist()


CURRENT_SCHEMA = ("path string, modification_time timestamp, length long, content binary, "
                  "label int, height int, width int, n_channels int, reason string, "
                  "predicted int, score double, rank int")


def current_versions(spark: SparkSession, out: str) -> DataFrame:
    """The current-version table of a landing stream; empty before any file landed."""
    if not path_exists(spark, f"{out}/current/commits"):
        return spark.createDataFrame([], CURRENT_SCHEMA)
    return read_store(spark, f"{out}/current")


def stream_ingest_job(spark: SparkSession, root: str, output_dir: str | None = None,
                      max_files_per_trigger: int | None = None,
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Ingest the landing zone as a stream; returns the clean table (valid latest versions).

    ``buckets`` splits the current-version table by a hash of the path; size
    it to about 1 GB of files per bucket.
    """
    out = output_dir or scratch_path(spark, "stream-ingest")
    files = stream_table(spark, root, "image_files", max_files_per_trigger)
    _run(files, lambda df, bid: landing_batch(df, bid, out, buckets=buckets), f"{out}/checkpoint")
    return current_versions(spark, out).where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def quarantine_of(spark: SparkSession, out: str) -> DataFrame:
    """All rejects appended by the stream, one row per path and batch."""
    if not path_exists(spark, f"{out}/quarantine"):
        return spark.createDataFrame([], "path string, modification_time timestamp, reason string, batch long")
    return spark.read.parquet(f"{out}/quarantine")


def stream_quarantine_report(spark: SparkSession, root: str, output_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Files the streaming ingest rejected, per micro-batch and reason.

    Runs (or continues) the ingest stream, then counts its quarantine: one
    row per (batch, reason) with the files and the newest modification time
    among them, to watch the quality of each drop as it lands.
    """
    out = output_dir or scratch_path(spark, "stream-ingest")
    stream_ingest_job(spark, root, out, max_files_per_trigger)
    if not path_exists(spark, f"{out}/quarantine"):
        return spark.createDataFrame([], "batch long, reason string, files long, newest timestamp")
    return (quarantine_of(spark, out).groupBy(F.col("batch").cast("long").alias("batch"), "reason")
            .agg(F.count("*").alias("files"), F.max("modification_time").alias("newest")))


def stream_score_job(spark: SparkSession, root: str, output_dir: str | None = None,
                     run: str = DEFAULT_RUN, iteration: int | None = None,
                     method: str = "bilinear", max_files_per_trigger: int | None = None,
                     buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Score images as they land; one prediction per path, from its latest valid version."""
    out = output_dir or scratch_path(spark, "stream-score")
    network = network_of(spark, root)
    _, params = snapshot_params(spark, root, network, run, iteration, require_commit=True)
    files = stream_table(spark, root, "image_files", max_files_per_trigger)
    _run(files, lambda df, bid: landing_batch(df, bid, out, network, params, method, buckets),
         f"{out}/checkpoint")
    return (current_versions(spark, out).where(F.col("reason").isNull())
            .select("path", "label", "predicted", "score", "modification_time"))


def stream_running_accuracy(spark: SparkSession, root: str, output_dir: str | None = None,
                            run: str = DEFAULT_RUN, iteration: int = DEFAULT_ITERATION,
                            max_files_per_trigger: int | None = None,
                            buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Top-1 accuracy per month of modification time (UTC) over the latest valid versions."""
    out = output_dir or scratch_path(spark, "stream-accuracy")
    network = network_of(spark, root)
    _, params = snapshot_params(spark, root, network, run, iteration)
    files = stream_table(spark, root, "image_files", max_files_per_trigger)
    _run(files, lambda df, bid: landing_batch(df, bid, out, network, params, "nearest", buckets),
         f"{out}/checkpoint")
    current = current_versions(spark, out).where(F.col("reason").isNull())
    month = F.date_format(F.to_utc_timestamp("modification_time", spark.conf.get(
        "spark.sql.session.timeZone")), "yyyy-MM")
    return (current.groupBy(month.alias("month"))
            .agg(F.count("*").alias("files"), F.count_if(F.col("rank") == 1).alias("top1_correct"))
            .withColumn("top1", F.col("top1_correct") / F.col("files")))


# ---------------------------------------------------------------- training logs

def stream_scalars_ingest(spark: SparkSession, root: str, output_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest training logs into the log store exactly once; summarise the store per series."""
    out = output_dir or scratch_path(spark, "stream-scalars")
    store = f"{out}/logs"
    scalars = stream_table(spark, root, "train_scalars", max_files_per_trigger)
    _run(scalars, lambda df, bid: append_scalars(df.sparkSession, df, store), f"{out}/checkpoint")
    return spark.read.parquet(store).groupBy("app_name", "phase", "tag").agg(
        F.count("*").alias("rows"), F.min("step").alias("min_step"), F.max("step").alias("max_step"))


def stream_loss_monitor(spark: SparkSession, root: str, output_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per run attempt whose training loss turned NaN or infinite.

    A streaming aggregation (state per run attempt, deduplicated bad steps)
    in complete mode; each micro-batch rewrites the small alerts table.
    """
    out = output_dir or scratch_path(spark, "stream-loss-monitor")
    scalars = stream_table(spark, root, "train_scalars", max_files_per_trigger)
    value = F.col("value")
    bad = (scalars.where((F.col("phase") == "train") & (F.col("tag") == "Loss")
                         & (F.isnan(value) | (F.abs(value) == F.lit(float("inf")))))
           .dropDuplicates(["app_name", "attempt", "step"]))
    alerts = bad.groupBy("app_name", "attempt").agg(
        F.min(F.struct("step", "wall_time")).alias("first"), F.count("*").alias("bad_steps"))

    def write(df: DataFrame, batch_id: int) -> None:
        (df.select("app_name", "attempt", F.col("first.step").alias("first_step"),
                   F.col("first.wall_time").alias("first_time"), "bad_steps")
         .write.mode("overwrite").parquet(f"{out}/alerts"))

    _run(alerts, write, f"{out}/checkpoint", mode="complete")
    if not path_exists(spark, f"{out}/alerts"):
        return spark.createDataFrame([], "app_name string, attempt int, first_step long, "
                                         "first_time timestamp, bad_steps long")
    return spark.read.parquet(f"{out}/alerts")


# ---------------------------------------------------------------- snapshots

def stream_evaluate_snapshots(spark: SparkSession, root: str, output_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Evaluate each snapshot once its commit row lands; append to a model-quality table.

    Commit rows already in the table (repeats, replays) are skipped, so every
    committed, complete snapshot is evaluated exactly once. New snapshots share
    a pass over the valid files as long as their weights fit together.
    """
    out = output_dir or scratch_path(spark, "stream-snapshots")
    quality = f"{out}/quality"
    network = network_of(spark, root)
    snapshots = spark.read.schema(SCHEMAS["snapshots"]).parquet(table_path(root, "snapshots"))
    states = stream_table(spark, root, "snapshot_states", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        commits = ck.commits(batch)
        if path_exists(session, quality):
            done = session.read.parquet(quality).select("run", "iteration")
            commits = commits.join(done, ["run", "iteration"], "left_anti")
        complete = ck.complete_snapshots(snapshots, commits, network)
        # New commit rows of one micro-batch: a handful of snapshots.
        todo = complete.select("run", "iteration", "epoch").collect()
        if not todo:
            return
        keys = [snap.asDict() for snap in todo]
        (score_snapshots(prepared_files(session, root, network), network, snapshots, keys)
         .select("run", "iteration", "epoch", "total", "top1", "top5")
         .write.mode("append").parquet(quality))

    _run(states, process, f"{out}/checkpoint")
    if not path_exists(spark, quality):
        return spark.createDataFrame([], "run string, iteration long, epoch int, total long, "
                                         "top1 double, top5 double")
    return spark.read.parquet(quality)


# ---------------------------------------------------------------- check SQL
# What the log streams must end with once every row has arrived, as plain SQL
# over train_scalars.

STREAMED_SCALARS_SQL = """
WITH d AS (SELECT DISTINCT ON (app_name, phase, attempt, tag, step) * FROM train_scalars)
SELECT app_name, phase, tag, CAST(count(*) AS BIGINT) AS rows, min(step) AS min_step,
       max(step) AS max_step
FROM d GROUP BY app_name, phase, tag
"""

LOSS_ALERTS_SQL = """
WITH bad AS (SELECT DISTINCT ON (app_name, attempt, step) app_name, attempt, step, wall_time
             FROM train_scalars
             WHERE phase = 'train' AND tag = 'Loss' AND NOT isfinite(value))
SELECT app_name, attempt, min(step) AS first_step, arg_min(wall_time, step) AS first_time,
       CAST(count(*) AS BIGINT) AS bad_steps
FROM bad GROUP BY app_name, attempt
"""
