"""Upserts survive a stop at any point."""

import pytest

from imgtune.sources import store


def rows(spark, first, last, time):
    return spark.range(first, last).selectExpr("id", f"{time} AS time", f"'v{time}' AS value")


def current(spark, path):
    return {r["id"]: r["value"] for r in store.read_store(spark, path).collect()}


@pytest.mark.parametrize("step", ["_write_buckets", "_commit"])
def test_a_stopped_upsert_changes_nothing_and_can_be_repeated(spark, scratch, monkeypatch, step):
    store.upsert_latest(spark, rows(spark, 0, 50, 1), scratch, key="id", order=("time",), buckets=4)
    before = current(spark, scratch)
    assert before == {i: "v1" for i in range(50)}

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(store, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            store.upsert_latest(spark, rows(spark, 40, 60, 2), scratch, key="id", order=("time",), buckets=4)
    assert current(spark, scratch) == before
    for _ in range(2):
        store.upsert_latest(spark, rows(spark, 40, 60, 2), scratch, key="id", order=("time",), buckets=4)
    store.upsert_latest(spark, rows(spark, 55, 56, 1), scratch, key="id", order=("time",), buckets=4)
    assert current(spark, scratch) == {i: "v1" if i < 40 else "v2" for i in range(60)}
