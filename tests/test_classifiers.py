"""Linear classifiers against plain gradient descent, and the jobs around them."""

import hashlib

import numpy as np
import pytest

from imgtune.operators.classifier import load_classifier, train_classifier
from imgtune.operators.validation import inspect_files
from imgtune.plans import classifiers, evaluation
from imgtune.sources.tables import read_table


def probabilities(x, labels, new, penalty=0.05):
    """Class probabilities of ``new`` after many plain Newton-like steps on ``x``."""
    mean, std = x.mean(axis=0), x.std(axis=0)
    scale = np.where(std > 0, 1 / np.where(std > 0, std, 1), 0)
    z, known = (x - mean) * scale, np.unique(labels)
    y = (np.array(labels)[:, None] == known).astype(float)
    w, b = np.zeros((len(known), x.shape[1])), np.zeros(len(known))
    rate = 1 / (0.5 * (1 + np.square(z).sum(axis=1).mean()) + 2 * penalty)
    vw, vb = w, b
    for i in range(6000):
        s = z @ vw.T + vb
        p = np.exp(s - s.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        nw = vw - rate * ((p - y).T @ z / len(x) + 2 * penalty * vw)
        nb = vb - rate * (p - y).mean(axis=0)
        vw, vb = nw + (nw - w) * i / (i + 3), nb + (nb - b) * i / (i + 3)
        w, b = nw, nb
    s = (new - mean) * scale @ w.T + b
    p = np.exp(s - s.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def test_classifier_reaches_the_minimum(spark, scratch):
    rng = np.random.default_rng(3)
    labels = [int(v) for v in rng.choice([2, 5, 9, 200], 60)]
    x = rng.normal(size=(60, 5)) + np.array(labels)[:, None] % 3
    x[:, 4] = 7.0
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in zip(labels, x)], "label int, features array<double>")
    model = train_classifier(rows)
    model.save(spark, scratch)
    new = spark.createDataFrame([(5, [0.1, 1.0, 2.0, -1.0, 9.0]), (6, [0.0] * 5)], "label int, features array<double>")
    want = probabilities(x, labels, np.array([r["features"] for r in new.collect()]))
    for m in (model, load_classifier(spark, scratch)):
        found = m.classify(new).collect()
        np.testing.assert_allclose([r["probabilities"] for r in found], want, atol=1e-3)
        assert [r["place"] for r in found] == [2, None]
    one = train_classifier(rows.where("label = 5")).classify(new).collect()
    assert [(r["probabilities"], r["place"]) for r in one] == [([1.0], 1), ([1.0], None)]
    assert train_classifier(rows.limit(0)).classify(new).where("place is null and probabilities is null").count() == 2


def test_cross_validation_never_sees_the_file(spark, medium, scratch):
    found = {r["path"]: r for r in classifiers.cross_validate_job(spark, medium, scratch).collect()}
    files = {r["path"]: r for r in inspect_files(read_table(spark, medium, "image_files"), keep_content=True).where("reason is null").collect()}
    assert found.keys() == files.keys()
    features = {r["path"]: r["features"] for r in _pretrained_features(spark, medium)}
    for path, r in found.items():
        assert r["fold"] == int(hashlib.md5(files[path]["content"]).hexdigest()[:8], 16) % 5 and r["label"] == files[path]["label"]
        assert r["label_prob"] <= r["confidence"] and (r["label_prob"] == r["confidence"] or r["predicted"] != r["label"])
    train = [p for p in found if found[p]["fold"] != 2]
    tested = [p for p in found if found[p]["fold"] == 2]
    want = probabilities(np.array([features[p] for p in train]), [found[p]["label"] for p in train], np.array([features[p] for p in tested]))
    np.testing.assert_allclose([found[p]["confidence"] for p in tested], want.max(axis=1), rtol=0.05)
    accuracy = {r["fold"]: r for r in spark.read.parquet(f"{scratch}/accuracy").collect()}
    assert accuracy[None]["total"] == len(found) == sum(accuracy[i]["total"] for i in range(5))
    assert accuracy[None]["top1"] == sum(r["predicted"] == r["label"] for r in found.values())


def _pretrained_features(spark, root):
    network, params = classifiers._pretrained(spark, root)
    tensors = evaluation.prepared_files(spark, root, network)
    return classifiers.apply_network(tensors, network, params, until="relu7", output="features").collect()


@pytest.mark.parametrize("folder", ["medium", "small"])
def test_unlabelled_files_get_a_class(spark, request, folder):
    root = request.getfixturevalue(folder)
    found = {r["path"]: r for r in classifiers.classify_unlabelled_job(spark, root).collect()}
    inspected = inspect_files(read_table(spark, root, "image_files"), keep_content=True).where("reason in ('bad_path', 'bad_label') and height > 0")
    assert found.keys() == {r["path"] for r in inspected.collect()}
    names = {r["label"]: (r["folder"], r["name"]) for r in read_table(spark, root, "image_classes").collect()}
    assert all((r["folder"], r["name"]) == names[r["predicted"]] and 0 < r["confidence"] <= 1 for r in found.values())


def test_images_reach_python_in_small_batches(spark, small, monkeypatch):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual, held = spark.conf.get(key), []

    class Seen(Exception):
        pass

    def seen(df, name):
        held.append((name, int(spark.conf.get(key))))
        raise Seen

    monkeypatch.setattr(classifiers, "stored", seen)
    with pytest.raises(Seen):
        classifiers.cross_validate_job(spark, small)
    assert held == [("features", 256)] and spark.conf.get(key) == usual
