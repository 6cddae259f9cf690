"""Run plain SQL on DuckDB over the same Parquet tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["image_files", "image_classes", "net_layers", "pretrained_weights", "snapshots",
          "snapshot_states", "train_scalars", "parameter_summaries"]


def duck(root: str, sql: str):
    """(column names, rows) of ``sql`` with every table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return repr(tuple(round(x, 6) if isinstance(x, float) else x for x in row))


def assert_same(spark_df, expected, rel: float = 1e-9):
    names, rows = expected
    columns = spark_df.columns
    index = [names.index(c) for c in columns]
    got = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(r[i]) for i in index) for r in rows), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
