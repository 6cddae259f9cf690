"""Weight tables and the snapshot store."""

import pytest
from pyspark.sql import functions as F
from imgtune.plans import models
from imgtune.plans.evaluation import network_of
from imgtune.sources import checkpoints as ck
from imgtune.sources.store import read_store, upsert_latest


def test_init_weights_deterministic_and_small(spark, small):
    a = models.init_weights(spark, small).orderBy("layer", "unit").collect()
    b = models.init_weights(spark, small).repartition(7).orderBy("layer", "unit").collect()
    assert a == b and len(a) == 777
    per_layer = {}
    for r in a:
        assert all(abs(x) < 1 for x in r["weight"])
        per_layer.setdefault(r["layer"], set()).update(r["weight"])
    assert all(len(v) > 1 for v in per_layer.values())
    c = models.init_weights(spark, small, seed=124).orderBy("layer", "unit").collect()
    assert a != c


def test_snapshot_store_commits_and_replaces(spark, small, scratch):
    snapshots = spark.read.parquet(f"{small}/snapshots.parquet")
    states = spark.read.parquet(f"{small}/snapshot_states.parquet")
    network = network_of(spark, small)
    model = ck.snapshot_rows(snapshots, "20261104_153012", 2602)
    state = ck.commits(states).where("iteration = 2602").collect()[0].asDict()
    # Weights written without a commit row stay invisible.
    (model.withColumn("kind", F.lit("model")).withColumn("run", F.lit("r"))
     .withColumn("iteration", F.lit(5).cast("long")).withColumn("write_id", F.lit("orphan"))
     .write.partitionBy("run", "iteration", "write_id", "kind").parquet(f"{scratch}/weights"))
    ck.save_checkpoint(spark, scratch, "r", 7, model, None, state)
    ck.save_checkpoint(spark, scratch, "r", 7, model, model, state)   # rewrite replaces whole
    saved, saved_states = ck.read_store(spark, scratch)
    catalog = {(r["run"], r["iteration"]): r for r in ck.snapshot_catalog(saved, saved_states, network).collect()}
    assert set(catalog) == {("r", 7)}
    assert catalog[("r", 7)]["model_units"] == 777 and catalog[("r", 7)]["optim_units"] == 777
    assert catalog[("r", 7)]["complete"]


def test_upsert_keeps_latest_and_is_idempotent(spark, scratch):
    rows = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, t int, v string")
    upsert_latest(spark, rows, scratch, "k", ("t",), buckets=4)
    newer = spark.createDataFrame([("a", 3, "z"), ("b", 1, "old")], "k string, t int, v string")
    upsert_latest(spark, newer, scratch, "k", ("t",), buckets=4)
    upsert_latest(spark, newer, scratch, "k", ("t",), buckets=4)
    got = sorted(tuple(r) for r in read_store(spark, scratch).select("k", "t", "v").collect())
    assert got == [("a", 3, "z"), ("b", 2, "y")]
