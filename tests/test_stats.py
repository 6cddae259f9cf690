"""The exact lower median against a brute-force one, on skewed and tied groups."""

import numpy as np

from imgtune.operators.stats import lower_median


def test_lower_median_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = []
    # One group holds most rows; others are tiny; one is all ties.
    rows += [("hot", float(v)) for v in rng.normal(50, 10, 20000)]
    rows += [("ties", 7.0)] * 501 + [("ties", 8.0)] * 500
    for g in range(30):
        n = int(rng.integers(1, 6))
        rows += [(f"g{g}", float(v)) for v in rng.integers(0, 5, n)]
    df = spark.createDataFrame(rows, "grp string, value double").repartition(7)
    got = {r["grp"]: r["median"] for r in lower_median(df, ["grp"], "value", accuracy=1000).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    want = {g: sorted(vs)[(len(vs) + 1) // 2 - 1] for g, vs in groups.items()}
    assert got == want
