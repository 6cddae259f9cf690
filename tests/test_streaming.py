"""Streams: several micro-batches, late and out-of-order rows, stop and restart."""

import os

from pyspark.sql import functions as F
from imgtune.plans import evaluation
from imgtune.streaming import jobs


def landing_copy(spark, medium, folder, parts, table="image_files", shuffle_by="length"):
    """Copy a table into ``parts`` files in arbitrary row order, as drops would land."""
    df = spark.read.parquet(f"{medium}/{table}.parquet")
    key = F.pmod(F.xxhash64(F.col(shuffle_by)), F.lit(parts))
    pieces = []
    for i in range(parts):
        path = os.path.join(folder, f"{table}.parquet", f"part={i}")
        df.where(key == i).coalesce(1).write.mode("overwrite").parquet(path)
        pieces.append(path)
    for name in ("net_layers", "snapshots", "snapshot_states", "image_classes"):
        src = f"{medium}/{name}.parquet"
        spark.read.parquet(src).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return pieces


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_running_accuracy_sums_to_evaluation(spark, medium, tmp_path, scratch):
    tables = str(tmp_path / "tables")
    landing_copy(spark, medium, tables, 2)
    months = jobs.stream_running_accuracy(spark, tables, scratch)
    totals = months.agg(F.sum("files"), F.sum("top1_correct")).collect()[0]
    top1 = {r["metric"]: r for r in evaluation.evaluate_model(spark, medium).collect()}["top1"]
    assert (totals[0], totals[1]) == (top1["total"], top1["correct"])


def test_log_streams_exactly_once(spark, medium, tmp_path, scratch):
    tables = str(tmp_path / "tables")
    landing_copy(spark, medium, tables, 3, table="train_scalars", shuffle_by="step")
    first = jobs.stream_scalars_ingest(spark, tables, scratch, max_files_per_trigger=1)
    second = jobs.stream_scalars_ingest(spark, tables, scratch)
    assert sorted(first.collect()) == sorted(second.collect())
    stored = spark.read.parquet(f"{scratch}/logs")
    assert stored.count() == stored.dropDuplicates(["app_name", "phase", "attempt", "tag", "step"]).count()
    alerts = jobs.stream_loss_monitor(spark, tables, scratch + "-alerts", max_files_per_trigger=1)
    assert alerts.count() >= 1


def test_newer_invalid_version_removes_prediction(spark, medium, tmp_path, scratch):
    import datetime as dt

    import numpy as np

    from imgtune.sources.tables import IMAGE_FILES
    from tests.test_codec import make_png
    tables = str(tmp_path / "tables")
    landing_copy(spark, medium, tables, 1)
    target = os.path.join(tables, "image_files.parquet")
    good = make_png(np.full((40, 40, 3), 90), 2)
    t0 = dt.datetime(2026, 11, 1)
    # Made-up drops: a valid file, then a broken re-upload of the same path.
    first = [("x/001_0001.jpg", t0, len(good), good), ("x/002_0001.jpg", t0, len(good), good)]
    spark.createDataFrame(first, IMAGE_FILES).write.parquet(os.path.join(target, "part=extra1"))
    jobs.stream_score_job(spark, tables, scratch)
    later = [("x/001_0001.jpg", t0 + dt.timedelta(hours=1), 4, b"junk"),
             ("x/002_0001.jpg", t0 - dt.timedelta(hours=1), 4, b"late")]  # an older version arriving late
    spark.createDataFrame(later, IMAGE_FILES).write.parquet(os.path.join(target, "part=extra2"))
    final = {r["path"]: r for r in jobs.stream_score_job(spark, tables, scratch).collect()}
    assert "x/001_0001.jpg" not in final
    assert final["x/002_0001.jpg"]["modification_time"] == t0
    quarantined = {r["path"] for r in jobs.quarantine_of(spark, scratch).collect()}
    assert "x/001_0001.jpg" in quarantined


def test_snapshot_stream_evaluates_each_commit_once(spark, medium, tmp_path, scratch):
    tables = str(tmp_path / "tables")
    landing_copy(spark, medium, tables, 2, table="snapshot_states", shuffle_by="iteration")
    landing_copy(spark, medium, tables, 1)
    first = jobs.stream_evaluate_snapshots(spark, tables, scratch, max_files_per_trigger=1)
    again = jobs.stream_evaluate_snapshots(spark, tables, scratch)
    keys = [(r["run"], r["iteration"]) for r in again.collect()]
    assert len(keys) == len(set(keys)) == first.count() == 3
    top1 = {r["metric"]: r for r in evaluation.evaluate_model(spark, medium).collect()}["top1"]
    latest = {(r["run"], r["iteration"]): r for r in again.collect()}[("20261104_153012", 2602)]
    assert latest["total"] == top1["total"] and abs(latest["top1"] - top1["accuracy"]) < 1e-12


def test_streams_over_an_empty_landing_zone(spark, medium, tmp_path, scratch):
    from imgtune.sources.tables import IMAGE_FILES, TRAIN_SCALARS
    tables = tmp_path / "tables"
    for name, schema in (("image_files", IMAGE_FILES), ("train_scalars", TRAIN_SCALARS)):
        spark.createDataFrame([], schema).write.parquet(str(tables / f"{name}.parquet"))
    assert jobs.stream_ingest_job(spark, str(tables), scratch).count() == 0
    assert jobs.stream_quarantine_report(spark, str(tables), scratch).count() == 0
    assert jobs.stream_loss_monitor(spark, str(tables), scratch + "-loss").count() == 0
