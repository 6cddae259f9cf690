"""Scoring and evaluation jobs: a saved model applied to every valid image file.

Valid files are the latest version of each path with a good path, a label in
1..257 and decodable content. Unless a job says otherwise, images enter the
network as *stand-in tensors*: decoded to B, G, R (grey repeated, alpha
dropped), sampled to the input side by nearest neighbour (row floor(y*H/side),
column floor(x*W/side)) and centred by the channel means. The ``*_job``
entries use the full preprocessing instead (bilinear resize).

The plan of every job is: one scan, one shuffle to pick the latest version of
each path, one Python pass that decodes, one that applies the broadcast
model, and built-in aggregations for the metrics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from imgtune.functions.hashing import unit_hash
from imgtune.functions.paths import label_from_path
from imgtune.functions.ranking import label_rank, label_score, predicted_class
from imgtune.operators import metrics
from imgtune.operators.arrow import small_batches
from imgtune.operators.folders import inspect_tree, valid_tensors, write_rejects
from imgtune.operators.images import decode_images
from imgtune.operators.neighbours import nearest_neighbours
from imgtune.operators.network import MAX_PARAMS, Network, collect_params, load_network
from imgtune.operators.scoring import apply_network, apply_networks
from imgtune.operators.validation import valid_files
from imgtune.session import scratch_path, stored
from imgtune.sources import checkpoints as ck
from imgtune.sources.runs import read_run, write_run
from imgtune.sources.tables import read_table

# The fine-tuning run whose snapshots the reports score by default.
DEFAULT_RUN = "20261104_153012"
# Its snapshot at the end of epoch 2.
DEFAULT_ITERATION = 2602
# A second run's snapshot, for comparisons.
OTHER_RUN = "20261109_081544"
OTHER_ITERATION = 1301


def network_of(spark: SparkSession, root: str, class_num: int = 257) -> Network:
    return load_network(read_table(spark, root, "net_layers"), class_num)


def snapshot_params(spark: SparkSession, root: str, network: Network, run: str,
                    iteration: int | None, require_commit: bool = False):
    """NumPy weights of a stored snapshot; ``iteration=None`` takes the latest complete one."""
    snapshots = read_table(spark, root, "snapshots")
    if iteration is None or require_commit:
        states = read_table(spark, root, "snapshot_states")
        iteration = ck.resolve_snapshot(snapshots, states, network, run, iteration)["iteration"]
    return iteration, collect_params(ck.snapshot_rows(snapshots, run, iteration), network)


def prepared_files(spark: SparkSession, root: str, network: Network, method: str = "nearest",
                   extra_columns=()) -> DataFrame:
    """Valid files as (path, label, values) tensors ready for the network."""
    files = read_table(spark, root, "image_files")
    valid = valid_files(files, outputs=("prepared",), side=network.side, method=method)
    return valid.select("path", "label", *extra_columns, "values")


def scored_files(spark: SparkSession, root: str, run: str = DEFAULT_RUN,
                 iteration: int | None = DEFAULT_ITERATION, method: str = "nearest",
                 extra_columns=(), params=None, network: Network | None = None) -> DataFrame:
    """(path, label, log_probs) for every valid file under a stored snapshot."""
    network = network or network_of(spark, root)
    if params is None:
        _, params = snapshot_params(spark, root, network, run, iteration)
    tensors = prepared_files(spark, root, network, method, extra_columns)
    return apply_network(tensors, network, params)


def score_images(spark: SparkSession, root: str, run: str = DEFAULT_RUN,
                 iteration: int = DEFAULT_ITERATION) -> DataFrame:
    """The 257 class log-probabilities of every valid file."""
    return scored_files(spark, root, run, iteration).select("path", "label", "log_probs")


def top_k_accuracy(spark: SparkSession, root: str, ks=(1, 5), run: str = DEFAULT_RUN,
                   iteration: int = DEFAULT_ITERATION) -> DataFrame:
    """Top-1 and top-5 accuracy of the stored snapshot on every valid file."""
    return metrics.top_k_accuracy(scored_files(spark, root, run, iteration), ks)


def evaluate_model(spark: SparkSession, root: str, run: str = DEFAULT_RUN,
                   iteration: int | None = None) -> DataFrame:
    """Whole evaluation: files and the run's latest complete snapshot in, accuracy out."""
    network = network_of(spark, root)
    _, params = snapshot_params(spark, root, network, run, iteration, require_commit=True)
    scored = scored_files(spark, root, params=params, network=network)
    return metrics.top_k_accuracy(scored, (1, 5)).select("metric", "correct", "total", "accuracy")


def evaluate_model_job(spark: SparkSession, root: str, run: str = DEFAULT_RUN,
                       iteration: int | None = None, method: str = "bilinear") -> DataFrame:
    """The evaluation job: full preprocessing (resize, mean subtraction), dropout off.

    The model is read, never written.
    """
    network = network_of(spark, root)
    _, params = snapshot_params(spark, root, network, run, iteration, require_commit=True)
    scored = scored_files(spark, root, method=method, params=params, network=network)
    return metrics.top_k_accuracy(scored, (1, 5)).select("metric", "correct", "total", "accuracy")


def nll_loss(spark: SparkSession, root: str, by=(), run: str = DEFAULT_RUN,
             iteration: int = DEFAULT_ITERATION) -> DataFrame:
    """Mean negative log-likelihood of the label over the scored files."""
    return metrics.nll_loss(scored_files(spark, root, run, iteration), by)


def per_class_accuracy(spark: SparkSession, root: str, run: str = DEFAULT_RUN,
                       iteration: int = DEFAULT_ITERATION) -> DataFrame:
    """Top-1 and top-5 accuracy per class with the class name."""
    ranked = metrics.with_rank(scored_files(spark, root, run, iteration))
    per = ranked.groupBy("label").agg(
        F.count("*").alias("files"),
        F.count_if(F.col("rank") <= 1).alias("top1_correct"),
        F.count_if(F.col("rank") <= 5).alias("top5_correct"))
    names = read_table(spark, root, "image_classes").select(
        F.col("label").cast("int").alias("label"), "name")
    return (per.join(names, "label", "left")
            .select("label", "name", "files", "top1_correct", "top5_correct",
                    (F.col("top1_correct") / F.col("files")).alias("top1"),
                    (F.col("top5_correct") / F.col("files")).alias("top5")))


def confusion_matrix(spark: SparkSession, root: str, run: str = DEFAULT_RUN,
                     iteration: int = DEFAULT_ITERATION) -> DataFrame:
    """Images per (true class, predicted class) pair that occurs."""
    scored = metrics.with_prediction(scored_files(spark, root, run, iteration))
    return scored.groupBy("label", "predicted").agg(F.count("*").alias("images"))


def top5_predictions(spark: SparkSession, root: str, output_dir: str | None = None,
                     run: str = DEFAULT_RUN, iteration: int = DEFAULT_ITERATION) -> DataFrame:
    """Write and return the five best classes per file with their log-probabilities."""
    out = output_dir or scratch_path(spark, "top5-predictions")
    table = metrics.top5_table(scored_files(spark, root, run, iteration))
    write_run(table, out)
    return read_run(spark, out)


def batch_predict_job(spark: SparkSession, root: str, output_dir: str | None = None,
                      run: str = DEFAULT_RUN, iteration: int | None = None,
                      method: str = "bilinear") -> DataFrame:
    """Score every valid file with the run's latest model and write the top-5 table."""
    out = output_dir or scratch_path(spark, "predictions")
    network = network_of(spark, root)
    _, params = snapshot_params(spark, root, network, run, iteration, require_commit=True)
    scored = scored_files(spark, root, method=method, params=params, network=network)
    write_run(metrics.top5_table(scored), out)
    return read_run(spark, out)


def misclassified_images(spark: SparkSession, root: str, run: str = DEFAULT_RUN,
                         iteration: int = DEFAULT_ITERATION) -> DataFrame:
    """Files whose best class is not their label, with both log-probabilities."""
    scored = metrics.with_prediction(scored_files(spark, root, run, iteration))
    return (scored.where(F.col("predicted") != F.col("label"))
            .select("path", "label", "predicted",
                    label_score(F.col("log_probs"), F.col("label")).alias("label_score"),
                    label_score(F.col("log_probs"), F.col("predicted")).alias("predicted_score")))


def accuracy_by_confidence(spark: SparkSession, root: str, run: str = DEFAULT_RUN,
                           iteration: int = DEFAULT_ITERATION) -> DataFrame:
    """How often predictions are right in each tenth of confidence, from 1 (least sure) to 10.

    ``kept_accuracy`` is the accuracy over a band and all above it: what
    remains when less certain images go to a person.
    """
    scored = metrics.with_prediction(scored_files(spark, root, run, iteration))
    confidence = F.least(F.exp(F.array_max("log_probs").cast("double")), F.lit(1.0))
    bands = (scored.select((F.col("predicted") == F.col("label")).alias("right"), confidence.alias("confidence"))
             .groupBy(F.least(F.floor(F.col("confidence") * 10) + 1, F.lit(10)).cast("int").alias("band"))
             .agg(F.count("*").alias("files"), F.count_if("right").alias("correct"),
                  F.avg("confidence").alias("mean_confidence")))
    above = Window.orderBy(F.col("band").desc())  # at most ten rows
    return bands.select("*", (F.col("correct") / F.col("files")).alias("accuracy"),
                        (F.sum("correct").over(above) / F.sum("files").over(above)).alias("kept_accuracy"))


def highest_loss_images(spark: SparkSession, root: str, top: int = 100, run: str = DEFAULT_RUN,
                        iteration: int = DEFAULT_ITERATION) -> DataFrame:
    """The ``top`` files with the highest loss, ranked; ties by path.

    A top-k report: ``limit`` keeps only k rows per partition before the
    final merge, so no full sort or single-partition window is planned.
    """
    scored = scored_files(spark, root, run, iteration).select(
        "path", "label", (-label_score(F.col("log_probs"), F.col("label"))).alias("loss"))
    best = scored.orderBy(F.col("loss").desc(), F.col("path").asc()).limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("loss").desc(), F.col("path").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "path", "label", "loss")


def compare_models(spark: SparkSession, root: str, a=(DEFAULT_RUN, DEFAULT_ITERATION),
                   b=(OTHER_RUN, OTHER_ITERATION)) -> DataFrame:
    """Two snapshots on the same files: who is right, who is wrong, do they agree."""
    network = network_of(spark, root)
    _, params_a = snapshot_params(spark, root, network, a[0], a[1])
    _, params_b = snapshot_params(spark, root, network, b[0], b[1])
    tensors = prepared_files(spark, root, network)
    both = apply_networks(tensors, network, [params_a, params_b], ["lp_a", "lp_b"])
    flags = both.select(
        (predicted_class(F.col("lp_a")) == F.col("label")).alias("ra"),
        (predicted_class(F.col("lp_b")) == F.col("label")).alias("rb"),
        (predicted_class(F.col("lp_a")) == predicted_class(F.col("lp_b"))).alias("same"))
    return flags.agg(
        F.count("*").alias("total"),
        F.count_if("ra").alias("a_right"), F.count_if("rb").alias("b_right"),
        F.count_if(F.col("ra") & F.col("rb")).alias("both_right"),
        F.count_if(F.col("ra") & ~F.col("rb")).alias("only_a"),
        F.count_if(~F.col("ra") & F.col("rb")).alias("only_b"),
        F.count_if(~F.col("ra") & ~F.col("rb")).alias("neither"),
        F.count_if("same").alias("agree"))


def evaluate_by_family(spark: SparkSession, root: str, run: str = DEFAULT_RUN,
                       iteration: int = DEFAULT_ITERATION) -> DataFrame:
    """Top-1 accuracy per coarse class family; classes without one form 'unassigned'."""
    ranked = metrics.with_rank(scored_files(spark, root, run, iteration))
    per_label = ranked.groupBy("label").agg(
        F.count("*").alias("files"), F.count_if(F.col("rank") <= 1).alias("top1_correct"))
    families = read_table(spark, root, "image_classes").select(
        F.col("label").cast("int").alias("label"),
        F.coalesce("family", F.lit("unassigned")).alias("family"))
    joined = per_label.join(families, "label", "left").withColumn(
        "family", F.coalesce("family", F.lit("unassigned")))
    return (joined.groupBy("family").agg(
        F.count_distinct("label").alias("classes"), F.sum("files").alias("files"),
        F.sum("top1_correct").alias("top1_correct"))
        .withColumn("top1", F.col("top1_correct") / F.col("files")))


def approx_top1_estimate(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 123,
                         run: str = DEFAULT_RUN, iteration: int = DEFAULT_ITERATION) -> DataFrame:
    """Top-1 accuracy from a seeded Bernoulli sample, with a 95% normal interval.

    Each file is in the sample with probability ``fraction``, decided by a
    hash of (seed, path), so the same files are sampled on any cluster. The
    filter runs before decoding, so only the sample is decoded and scored.
    """
    network = network_of(spark, root)
    _, params = snapshot_params(spark, root, network, run, iteration)
    files = read_table(spark, root, "image_files").where(
        unit_hash(F.col("path"), seed, "sample") < fraction)
    valid = valid_files(files, outputs=("prepared",), side=network.side, method="nearest")
    scored = apply_network(valid.select("path", "label", "values"), network, params)
    with small_batches(spark):
        counts = stored(metrics.with_rank(scored).agg(
            F.count("*").alias("sampled"), F.count_if(F.col("rank") <= 1).alias("correct")), "sampled")
    est = F.try_divide(F.col("correct"), F.col("sampled"))
    half = 1.96 * F.sqrt(est * (1 - est) / F.col("sampled"))
    return counts.select(
        "sampled", "correct", est.alias("estimate"),
        F.greatest(F.lit(0.0), est - half).alias("low"),
        F.least(F.lit(1.0), est + half).alias("high"))


def extract_features(spark: SparkSession, root: str, until: str = "relu7",
                     run: str = DEFAULT_RUN, iteration: int = DEFAULT_ITERATION) -> DataFrame:
    """The output of an inner layer (by default the 128 features of relu7) per file."""
    network = network_of(spark, root)
    _, params = snapshot_params(spark, root, network, run, iteration)
    tensors = prepared_files(spark, root, network)
    return apply_network(tensors, network, params, until=until, output="features").select(
        "path", "label", "features")


def similar_images(spark: SparkSession, root: str, output_dir: str | None = None, k: int = 5,
                   until: str = "relu7", run: str = DEFAULT_RUN, iteration: int = DEFAULT_ITERATION) -> DataFrame:
    """Write and return the ``k`` files most alike to every valid file in the network's features.

    Serves search by example, and shows on what a prediction may rest. Other
    paths with the same content count as neighbours, at distance 0.
    """
    out = output_dir or scratch_path(spark, "similar-images")
    features = extract_features(spark, root, until, run, iteration)
    near = nearest_neighbours(features.select(F.col("path").alias("id"), "features"), k)
    write_run(near.select(F.col("id").alias("path"), "rank", "neighbour",
                          label_from_path(F.col("neighbour"), "null").alias("neighbour_label"), "distance"), out)
    return read_run(spark, out)


def validate_epochs(spark: SparkSession, root: str, run: str = DEFAULT_RUN,
                    max_params: int = MAX_PARAMS) -> DataFrame:
    """Accuracy and loss of every committed end-of-epoch snapshot of a run.

    Snapshots score the decoded files together, as many in one pass as fit
    ``max_params`` weights.
    """
    network = network_of(spark, root)
    snapshots = read_table(spark, root, "snapshots").where(F.col("run") == run)
    states = ck.commits(read_table(spark, root, "snapshot_states").where(F.col("run") == run))
    done = (ck.complete_snapshots(snapshots, states, network)
            .select("iteration", "epoch").orderBy("iteration").collect())
    if not done:
        return spark.createDataFrame(
            [], "epoch int, iteration long, total long, top1 double, top5 double, loss double")
    keys = [{"run": run, "epoch": r["epoch"], "iteration": r["iteration"]} for r in done]
    return score_snapshots(prepared_files(spark, root, network), network, snapshots, keys, max_params).select(
        "epoch", "iteration", "total", "top1", "top5", "loss")


def score_snapshots(tensors: DataFrame, network: Network, snapshots: DataFrame, keys: list[dict],
                    max_params: int = MAX_PARAMS) -> DataFrame:
    """total, top1, top5 and loss of each snapshot named in ``keys`` (run, iteration, epoch).

    Snapshots share a pass over ``tensors`` while their weights together stay
    within ``max_params``, so any number of them can be scored. Each pass
    stores its metrics before the next one's weights are read.
    """
    together = max(1, max_params // network.n_params())
    parts = []
    for start in range(0, len(keys), together):
        group = keys[start:start + together]
        models = [collect_params(ck.snapshot_rows(snapshots, k["run"], k["iteration"]), network) for k in group]
        names = [f"lp{i}" for i in range(len(group))]
        found = snapshot_metrics(apply_networks(tensors, network, models, names), names, group)
        parts.append(stored(found.withColumns({"iteration": F.col("iteration").cast("long"),
                                               "epoch": F.col("epoch").cast("int")}), "snapshot-metrics"))
    return reduce(DataFrame.unionByName, parts)


def snapshot_metrics(scored: DataFrame, columns: list[str], keys: list[dict]) -> DataFrame:
    """One row per scored column: its key fields, total, top1, top5 and loss.

    ``keys`` holds each column's identifying fields (such as epoch and
    iteration) as a dict. A single aggregation computes every column's metrics.
    """
    aggs = [F.count("*").alias("total")]
    for c in columns:
        rank = label_rank(F.col(c), F.col("label"))
        aggs += [F.avg((rank <= 1).cast("double")).alias(f"{c}_top1"),
                 F.avg((rank <= 5).cast("double")).alias(f"{c}_top5"),
                 F.avg(-label_score(F.col(c), F.col("label"))).alias(f"{c}_loss")]
    stats = scored.agg(*aggs)
    names = list(keys[0])
    rows = F.explode(F.array(*[
        F.struct(*[F.lit(key[n]).alias(n) for n in names],
                 F.col(f"{c}_top1").alias("top1"), F.col(f"{c}_top5").alias("top5"),
                 F.col(f"{c}_loss").alias("loss")) for c, key in zip(columns, keys)]))
    return (stats.select("total", rows.alias("m"))
            .select(*[F.col(f"m.{n}").alias(n) for n in names], "total", "m.top1", "m.top5", "m.loss"))


def evaluate_folder(spark: SparkSession, folder: str, snapshot_store: str, net_layers: str,
                    run: str, iteration: int | None = None, method: str = "bilinear",
                    class_num: int = 257, output_dir: str | None = None) -> DataFrame:
    """The evaluation job over a folder tree of image files, JPEG included, and a snapshot store.

    The model is the given iteration of ``run`` in the store written by a
    training job, or its latest complete snapshot. ``net_layers`` is the path
    of the network's layer table. Returns top-1 and top-5 accuracy and the
    number of files rejected, which are listed in ``<output_dir>/rejects``.
    """
    network = load_network(spark.read.parquet(net_layers), class_num)
    snapshots, states = ck.read_store(spark, snapshot_store)
    chosen = ck.resolve_snapshot(snapshots, states, network, run, iteration)["iteration"]
    params = collect_params(ck.snapshot_rows(snapshots, run, chosen), network)
    inspected = inspect_tree(spark, folder, network, class_num, method)
    rejects = write_rejects(inspected, output_dir or scratch_path(spark, "evaluate-folder"))
    scored = apply_network(valid_tensors(inspected), network, params)
    return metrics.top_k_accuracy(scored, (1, 5)).select(
        "metric", "correct", "total", "accuracy", F.lit(rejects.count()).cast("long").alias("rejected"))


def evaluate_ingested(spark: SparkSession, ingest_dir: str, root: str, run: str = DEFAULT_RUN,
                      iteration: int | None = None, method: str = "bilinear") -> DataFrame:
    """The evaluation job over the clean table an ingest run wrote.

    The ingest has already picked one valid version per path, so scoring is
    a narrow plan: a scan pruned to the clean partition, the decode and the
    network in one stage, and the metric aggregation. Evaluating repeatedly
    at scale this way pays the landing zone's deduplication shuffle once.
    The model comes from the snapshot tables of ``root``.
    """
    network = network_of(spark, root)
    _, params = snapshot_params(spark, root, network, run, iteration, require_commit=True)
    clean = (read_run(spark, f"{ingest_dir}/files").where(F.col("status") == "clean")
             .select("path", "label", "content"))
    tensors = decode_images(clean, outputs=("prepared",), side=network.side, method=method,
                            drop_content=True).select("path", "label", "values")
    scored = apply_network(tensors, network, params)
    return metrics.top_k_accuracy(scored, (1, 5)).select("metric", "correct", "total", "accuracy")
