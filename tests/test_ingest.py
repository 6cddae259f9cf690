"""Landing-zone rules: labels from paths, latest versions, quarantine, curated merges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from imgtune.functions.paths import label_from_path
from imgtune.operators.validation import inspect_files
from imgtune.operators.versions import latest_versions
from imgtune.sources.tables import IMAGE_FILES
from tests.test_codec import make_png

import numpy as np

PNG = make_png(np.full((2, 2, 3), 7), 2)
PNG2 = make_png(np.full((3, 3, 3), 9), 2)

LABEL_CASES = [
    ("a/001_0001.jpg", 1), ("a/257_0827.jpg", 257), ("a/000_0001.jpg", 0), ("x/y/312_0001.jpg", 312),
    ("001_0001.jpg", None), ("/001_0001.jpg", None), ("a/001_0001.JPG", None),
    ("a/001_0001.jpg.bak", None), ("a/1001_0001.jpg", None), ("a/001_0001.jpg\n", None),
    ("a/001_00001.jpg", None), ("a/001_0001 (1).jpg", None), ("a\nb/001_0001.jpg", 1),
]


def test_label_from_path_cases(spark):
    df = spark.createDataFrame([(p,) for p, _ in LABEL_CASES], "path string")
    got = {r["path"]: r["label"] for r in df.select("path", label_from_path(F.col("path"), "null").alias("label")).collect()}
    assert got == dict(LABEL_CASES)


def test_label_from_path_raises(spark):
    df = spark.createDataFrame([("a/001_0001.JPG",)], "path string")
    with pytest.raises(Exception, match="Could not parse label"):
        df.select(label_from_path(F.col("path"))).collect()


def files(spark, rows):
    t0 = dt.datetime(2026, 5, 1)
    data = [(p, t0 + dt.timedelta(seconds=s), len(c), c) for p, s, c in rows]
    return spark.createDataFrame(data, IMAGE_FILES)


def test_latest_version_rules(spark):
    # Made-up landing rows for the test, broken contents included.
    rows = [
        ("d/001_0001.jpg", 10, PNG), ("d/001_0001.jpg", 10, PNG),        # exact repeat
        ("d/001_0001.jpg", 20, PNG2),                                     # re-upload wins
        ("d/002_0001.jpg", 30, b"\x00\x01"), ("d/002_0001.jpg", 30, b"\x00\x02"),  # tie on time
        ("d/003_0001.jpg", 50, b"junk"), ("d/003_0001.jpg", 40, PNG),      # latest is invalid
    ]
    latest = {r["path"]: r for r in latest_versions(files(spark, rows)).collect()}
    assert bytes(latest["d/001_0001.jpg"]["content"]) == PNG2
    assert bytes(latest["d/002_0001.jpg"]["content"]) == b"\x00\x02"
    reasons = {r["path"]: r["reason"] for r in inspect_files(files(spark, rows)).collect()}
    assert reasons == {"d/001_0001.jpg": None, "d/002_0001.jpg": "undecodable",
                       "d/003_0001.jpg": "undecodable"}


def test_quarantine_reason_order(spark):
    # Made-up landing rows for the test, empty contents included.
    rows = [("d/001_0001.JPG", 1, b""), ("d/000_0001.jpg", 1, b""), ("d/258_0001.jpg", 1, PNG),
            ("d/004_0001.jpg", 1, b""), ("d/005_0001.jpg", 1, PNG)]
    reasons = {r["path"]: r["reason"] for r in inspect_files(files(spark, rows)).collect()}
    assert reasons == {"d/001_0001.JPG": "bad_path", "d/000_0001.jpg": "bad_label",
                       "d/258_0001.jpg": "bad_label", "d/004_0001.jpg": "undecodable",
                       "d/005_0001.jpg": None}


def test_odd_tables_ingest(spark):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    inspected = inspect_files(spark.read.parquet(f"{odd}/image_files.parquet"))
    n_paths = spark.read.parquet(f"{odd}/image_files.parquet").select("path").distinct().count()
    assert inspected.count() == n_paths
    assert inspected.where(F.col("reason").isNull()).where(F.col("height") <= 0).count() == 0


def _write_jpeg(spark, path, w, h, rgb):
    """Write a real JPEG with the JVM's ImageIO (a made-up test image)."""
    jvm = spark.sparkContext._jvm
    image = jvm.java.awt.image.BufferedImage(w, h, jvm.java.awt.image.BufferedImage.TYPE_3BYTE_BGR)
    for y in range(h):
        for x in range(w):
            image.setRGB(x, y, rgb)
    jvm.javax.imageio.ImageIO.write(image, "jpg", jvm.java.io.File(str(path)))
