"""Jobs that reuse a trained network without training it: classifiers on its features, and labels for unlabelled files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imgtune.functions.paths import LAST_CLASS, label_from_path, label_in_range
from imgtune.functions.ranking import label_rank, predicted_class
from imgtune.operators.arrow import small_batches
from imgtune.operators.classifier import PENALTY, LinearClassifier, train_classifier
from imgtune.operators.folders import inspect_folders, valid_tensors, write_rejects
from imgtune.operators.images import decode_images
from imgtune.operators.network import Network, collect_params, load_network
from imgtune.operators.scoring import apply_network
from imgtune.operators.validation import valid_files
from imgtune.operators.versions import latest_versions
from imgtune.plans.evaluation import DEFAULT_ITERATION, DEFAULT_RUN, network_of, snapshot_params
from imgtune.session import scratch_path, stored
from imgtune.sources.tables import read_table

FEATURE_LAYER = "relu7"
FOLDS = 5


def _pretrained(spark: SparkSession, root: str) -> tuple[Network, dict]:
    """The pre-trained network with its own last layer, and its weights."""
    network = load_network(read_table(spark, root, "net_layers"), class_num=None)
    return network, collect_params(read_table(spark, root, "pretrained_weights"), network)


def _accuracy(classified: DataFrame, by: str) -> DataFrame:
    """total, known (files whose label the classifier knows), loss, top1 and top5 per ``by``."""
    rank = label_rank(F.col("probabilities"), F.col("place"))
    ranked = classified.withColumn("rank", F.when(F.col("place").isNotNull(), rank))
    own = F.greatest(F.element_at("probabilities", F.col("place")), F.lit(1e-300))
    return ranked.groupBy(by).agg(
        F.count("*").alias("total"), F.count("place").alias("known"),
        F.avg(F.when(F.col("place").isNotNull(), -F.log(own))).alias("loss"),
        F.count_if(F.col("rank") <= 1).alias("top1"), F.count_if(F.col("rank") <= 5).alias("top5"))


def feature_classifier_job(spark: SparkSession, root: str, output_dir: str | None = None, penalty: float = PENALTY,
                           until: str = FEATURE_LAYER, method: str = "nearest") -> DataFrame:
    """Train a linear classifier on the pre-trained network's features of folder ``train``; accuracy per folder.

    The classifier is saved as ``<output_dir>/classifier`` (see
    :func:`imgtune.operators.classifier.load_classifier`), the rejected files as
    ``<output_dir>/rejects``. Files whose label does not occur in ``train``
    count in ``total`` alone.
    """
    out = output_dir or scratch_path(spark, "feature-classifier")
    folders = ["train", "valid", "test"]
    network, params = _pretrained(spark, root)
    inspected = inspect_folders(read_table(spark, root, "jpeg_files"), folders, network, LAST_CLASS, method=method)
    write_rejects(inspected, out)
    tensors = inspected.where("reason is null").select("folder", "path", "label", "values")
    with small_batches(spark):
        features = stored(apply_network(tensors, network, params, until=until, output="features"), "features")
    classifier = train_classifier(features.where("folder = 'train'"), penalty)
    classifier.save(spark, f"{out}/classifier")
    every = spark.createDataFrame([(f,) for f in folders], "folder string")
    found = _accuracy(classifier.classify(features), "folder")
    counts = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("total", "known", "top1", "top5")}
    return every.join(found, "folder", "left").withColumns(counts).select("folder", "total", "known", "loss", "top1", "top5")


def classify_folder(spark: SparkSession, root: str, classifier: LinearClassifier, folder: str,
                    until: str = FEATURE_LAYER, method: str = "nearest") -> DataFrame:
    """path, label, predicted and confidence of a folder's valid files under a saved classifier."""
    network, params = _pretrained(spark, root)
    inspected = inspect_folders(read_table(spark, root, "jpeg_files"), [folder], network, LAST_CLASS, method=method)
    features = apply_network(valid_tensors(inspected, folder), network, params, until=until, output="features")
    return _predicted(classifier, features).select("path", "label", "predicted", "confidence")


def _predicted(classifier: LinearClassifier, features: DataFrame) -> DataFrame:
    best = predicted_class(F.col("probabilities"))
    return classifier.classify(features).withColumns({
        "predicted": F.element_at(F.lit(classifier.labels or [None]).cast("array<int>"), best),
        "confidence": F.array_max("probabilities")})


def cross_validate_job(spark: SparkSession, root: str, output_dir: str | None = None, penalty: float = PENALTY,
                       until: str = FEATURE_LAYER) -> DataFrame:
    """Predict every valid file with a classifier trained on the other folds.

    A file's fold follows from its content, so copies of an image never help to
    predict each other. The predictions are the table ``<output_dir>/predictions``,
    and ``<output_dir>/accuracy`` has top-1 and top-5 accuracy per fold and, with a
    null fold, overall.
    """
    out = output_dir or scratch_path(spark, "cross-validate")
    network, params = _pretrained(spark, root)
    files = valid_files(read_table(spark, root, "image_files"), outputs=("prepared",), with_digest=True,
                        side=network.side, method="nearest")
    fold = (F.conv(F.substring("content_md5", 1, 8), 16, 10).cast("long") % FOLDS).cast("int")
    tensors = files.select("path", "label", fold.alias("fold"), "values")
    with small_batches(spark):
        features = stored(apply_network(tensors, network, params, until=until, output="features"), "features")
    parts = []
    for i in range(FOLDS):
        classifier = train_classifier(features.where(F.col("fold") != i), penalty)
        parts.append(_predicted(classifier, features.where(F.col("fold") == i)))
    classified = stored(reduce(DataFrame.unionByName, parts).drop("features"), "classified")
    label_prob = F.coalesce(F.element_at("probabilities", F.col("place")), F.lit(0.0))
    classified.select("path", "label", "fold", "predicted", "confidence", label_prob.alias("label_prob")).write.parquet(f"{out}/predictions")
    per_fold = _accuracy(classified, "fold")
    overall = _accuracy(classified.withColumn("fold", F.lit(None).cast("int")), "fold")
    per_fold.unionByName(overall).write.parquet(f"{out}/accuracy")
    return spark.read.parquet(f"{out}/predictions")


def classify_unlabelled_job(spark: SparkSession, root: str, output_dir: str | None = None, run: str = DEFAULT_RUN,
                            iteration: int = DEFAULT_ITERATION) -> DataFrame:
    """Predict the class of complete images whose path carries none, for review and filing.

    Writes the table ``<output_dir>/predictions``. Only these files are decoded;
    what else their paths say is ignored.
    """
    out = output_dir or scratch_path(spark, "classify-unlabelled")
    network = network_of(spark, root)
    _, params = snapshot_params(spark, root, network, run, iteration)
    files = read_table(spark, root, "image_files").select("path", "modification_time", "length", "content")
    labelled = F.coalesce(label_in_range(label_from_path(F.col("path"), on_error="null")), F.lit(False))
    images = decode_images(latest_versions(files.where(~labelled)), outputs=("info", "prepared"), side=network.side,
                           method="nearest", drop_content=True)
    scored = apply_network(images.where("height > 0").select("path", "values"), network, params)
    classes = read_table(spark, root, "image_classes").select(F.col("label").cast("int").alias("predicted"), "folder", "name")
    found = scored.select("path", predicted_class(F.col("log_probs")).alias("predicted"),
                          F.least(F.exp(F.array_max("log_probs")), F.lit(1.0)).alias("confidence"))
    found.join(F.broadcast(classes), "predicted", "left").select("path", "predicted", "confidence", "folder", "name").write.parquet(
        f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")
