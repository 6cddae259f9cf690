"""Training-log reports against plain SQL on DuckDB, and the idempotent log store."""

import pytest
from pyspark.sql import functions as F

from imgtune.plans import logs
from tests.sql_check import assert_same, duck

CASES = [
    ("read_scalar", logs.RESOLVED_SCALARS_SQL),
    ("run_summary", logs.RUN_SUMMARY_SQL),
    ("validation_curve", logs.VALIDATION_CURVE_SQL),
    ("epoch_loss_summary", logs.EPOCH_LOSS_SUMMARY_SQL),
    ("restart_overlap", logs.RESTART_OVERLAP_SQL),
    ("throughput_report", logs.THROUGHPUT_REPORT_SQL),
    ("weight_norms_per_step", logs.WEIGHT_NORMS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, sql, scale):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(getattr(logs, name)(spark, root), duck(root, sql))


def test_log_store_appends_once(spark, medium, scratch):
    rows = spark.read.parquet(f"{medium}/train_scalars.parquet")
    first = logs.append_scalars(spark, rows, scratch)
    again = logs.append_scalars(spark, rows, scratch)
    assert first > 0 and again == 0
    stored = spark.read.parquet(scratch)
    assert stored.count() == rows.dropDuplicates(logs.LOG_KEY).count()
    summary = logs.write_summaries(spark, medium, scratch)
    assert_same(summary, duck(medium, logs.LOG_STORE_SUMMARY_SQL))
    assert stored.select("app_name", "phase").distinct().count() == summary.count()


def test_log_store_split_batches(spark, medium, scratch):
    rows = spark.read.parquet(f"{medium}/train_scalars.parquet")
    # Append in two halves split by step parity, then everything again.
    logs.append_scalars(spark, rows.where(F.col("step") % 2 == 0), scratch)
    logs.append_scalars(spark, rows.where(F.col("step") % 2 == 1), scratch)
    logs.append_scalars(spark, rows, scratch)
    assert spark.read.parquet(scratch).count() == rows.dropDuplicates(logs.LOG_KEY).count()


def test_epochs_across_step_buckets(spark):
    from imgtune.plans.logs import epoch_of_steps
    train = spark.createDataFrame([("a", s) for s in (1, 5, 6, 9, 10, 11, 25, 26, 40)] + [("b", 3)],
                                  "app_name string, step long")
    vals = spark.createDataFrame([("a", 5), ("a", 10), ("a", 12), ("a", 30), ("c", 1)],
                                 "app_name string, step long")
    got = {(r["app_name"], r["step"]): r["epoch"] for r in epoch_of_steps(train, vals, width=4).collect()}
    want = {}
    for app, step in [("a", s) for s in (1, 5, 6, 9, 10, 11, 25, 26, 40)] + [("b", 3)]:
        below = sum(1 for a, v in [("a", 5), ("a", 10), ("a", 12), ("a", 30)] if a == app and v < step)
        want[(app, step)] = below + 1
    assert got == want


def test_read_scalar_store_prunes_and_resolves(spark, medium, scratch):
    rows = spark.read.parquet(f"{medium}/train_scalars.parquet")
    logs.append_scalars(spark, rows, scratch)
    series = logs.read_scalar_store(spark, scratch, "vgg-ft-p000-r1", "train", "Loss")
    plan = series._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(app_name" in plan
    want = logs.read_scalar(spark, medium, "train", "Loss").where("app_name = 'vgg-ft-p000-r1'")

    def rows(df):
        return sorted(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())

    assert rows(series) == rows(want)
