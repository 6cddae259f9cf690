"""Metrics on hand-built scored rows, and consistency between the evaluation reports."""

import math

import pytest
from pyspark.sql import functions as F
from imgtune.plans import evaluation
from imgtune.session import stored


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        ("a", 1, [0.0, -1.0, -2.0]),    # right
        ("b", 2, [-1.0, -1.0, -3.0]),   # tie: class 1 wins, label 2 is second
        ("c", 3, [-0.5, -0.7, -0.6]),   # third place... label 3 is second
        ("d", 1, [-3.0, -2.0, -1.0]),   # last
    ]
    return spark.createDataFrame(rows, "path string, label int, log_probs array<double>")


def test_reports_agree(spark, medium):
    top = {r["metric"]: r for r in evaluation.top_k_accuracy(spark, medium).collect()}
    per_class = evaluation.per_class_accuracy(spark, medium).agg(
        F.sum("files"), F.sum("top1_correct"), F.sum("top5_correct")).collect()[0]
    assert tuple(per_class) == (top["top1"]["total"], top["top1"]["correct"], top["top5"]["correct"])
    confusion = evaluation.confusion_matrix(spark, medium)
    assert confusion.agg(F.sum("images")).collect()[0][0] == top["top1"]["total"]
    assert confusion.where("label = predicted").agg(F.sum("images")).collect()[0][0] == top["top1"]["correct"]
    wrong = evaluation.misclassified_images(spark, medium)
    assert wrong.count() == top["top1"]["total"] - top["top1"]["correct"]
    assert wrong.where("predicted_score < label_score").count() == 0
    family = evaluation.evaluate_by_family(spark, medium).agg(F.sum("files"), F.sum("top1_correct")).collect()[0]
    assert tuple(family) == (top["top1"]["total"], top["top1"]["correct"])
    hardest = evaluation.highest_loss_images(spark, medium).collect()
    losses = [r["loss"] for r in hardest]
    assert [r["rank"] for r in hardest] == list(range(1, len(hardest) + 1))
    assert losses == sorted(losses, reverse=True) and len(hardest) == min(100, top["top1"]["total"])
    both = evaluation.compare_models(spark, medium).collect()[0]
    assert both["both_right"] + both["only_a"] + both["only_b"] + both["neither"] == both["total"]
    assert both["a_right"] == top["top1"]["correct"]


def test_sample_estimate_bound(spark, medium):
    top = {r["metric"]: r for r in evaluation.top_k_accuracy(spark, medium).collect()}["top1"]
    est = evaluation.approx_top1_estimate(spark, medium).collect()[0]
    n, p = top["total"], top["accuracy"]
    assert abs(est["sampled"] - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    if est["sampled"]:
        assert abs(est["estimate"] - p) <= 4 * math.sqrt(0.25 / est["sampled"]) + 1 / est["sampled"]


def test_features_are_relu_outputs(spark, small):
    feats = evaluation.extract_features(spark, small).collect()
    assert feats and all(len(r["features"]) == 128 and min(r["features"]) >= 0 for r in feats)


def test_scores_sum_to_one(spark, small):
    for r in evaluation.score_images(spark, small).collect():
        assert len(r["log_probs"]) == 257
        assert sum(math.exp(x) for x in r["log_probs"]) == pytest.approx(1.0, abs=1e-9)


def test_scores_match_a_loop_implementation(spark, small):
    """Rebuild three files' scores from the raw tables with plain loops."""
    import numpy as np

    from imgtune.functions import codec
    from tests.test_network import naive_conv, naive_pool

    layers = sorted((r.asDict() for r in spark.read.parquet(f"{small}/net_layers.parquet").collect()),
                    key=lambda r: r["position"])
    snap = (spark.read.parquet(f"{small}/snapshots.parquet")
            .where("run = '20261104_153012' AND iteration = 2602 AND kind = 'model'")
            .dropDuplicates(["layer", "unit"]).collect())
    weights = {}
    for r in snap:
        weights.setdefault(r["layer"], {})[r["unit"]] = (np.array(r["weight"], dtype=np.float64),
                                                        float(r["bias"]), list(r["shape"]))
    scored = {r["path"]: r["log_probs"] for r in evaluation.score_images(spark, small).collect()}
    files = spark.read.parquet(f"{small}/image_files.parquet").collect()
    latest = {}
    for f in files:
        key = (f["modification_time"], bytes(f["content"]))
        if f["path"] not in latest or key > latest[f["path"]]:
            latest[f["path"]] = key
    checked = 0
    for path in sorted(scored)[:3]:
        img = codec.decode(latest[path][1])
        bgr = img.pixels if img.channels >= 3 else np.repeat(img.pixels, 3, axis=2)
        x = np.zeros((1, 3, 32, 32))
        for c, mean in enumerate((104.0, 117.0, 123.0)):
            for y in range(32):
                for xx in range(32):
                    x[0, c, y, xx] = float(bgr[y * img.height // 32, xx * img.width // 32, c]) - mean
        last_linear = max(r["position"] for r in layers if r["kind"] == "linear")
        for r in layers[1:]:
            name = "fc8_caltech256" if r["position"] == last_linear else r["layer"]
            if r["kind"] == "convolution":
                units = weights[name]
                w = np.stack([units[u][0].reshape(units[u][2][1:]) for u in sorted(units)])
                b = np.array([units[u][1] for u in sorted(units)])
                x = naive_conv(x, w, b, 1, 1)
            elif r["kind"] == "relu":
                x = np.maximum(x, 0)
            elif r["kind"] == "max_pool":
                x = naive_pool(x, 2)
            elif r["kind"] == "flatten":
                x = x.reshape(1, -1)
            elif r["kind"] == "linear":
                units = weights[name]
                x = np.array([[units[u][0] @ x[0] + units[u][1] for u in sorted(units)]])
            elif r["kind"] == "softmax":
                x = x - x.max() - np.log(np.exp(x - x.max()).sum())
        assert np.allclose(x[0], scored[path], atol=1e-9)
        checked += 1
    assert checked == 3


def test_epochs_score_alike_together_and_one_by_one(spark, small):
    together = evaluation.validate_epochs(spark, small).orderBy("iteration").collect()
    alone = evaluation.validate_epochs(spark, small, max_params=1).orderBy("iteration").collect()
    assert together == alone and len(together) > 1
    last = {r["metric"]: r["accuracy"] for r in evaluation.evaluate_model(spark, small).collect()}
    assert {together[-1]["top1"], together[-1]["top5"]} == set(last.values())


def test_a_sample_reaches_python_in_small_batches(spark, small, monkeypatch):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual, held = spark.conf.get(key), []

    def seen(df, name):
        held.append((name, int(spark.conf.get(key))))
        return stored(df, name)

    monkeypatch.setattr(evaluation, "stored", seen)
    found = evaluation.approx_top1_estimate(spark, small, fraction=1.0).collect()[0]
    assert held == [("sampled", 256)] and spark.conf.get(key) == usual
    assert 0 <= found["correct"] <= found["sampled"] and found["sampled"] > 0
