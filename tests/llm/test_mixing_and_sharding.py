"""Mixes reach their targets and rerun alike; shards are exact and hold every row once."""

import zlib
from math import comb

import numpy as np

from imgtune.llm import mixing, sharding


def targets_by_hand(sizes, most=3):
    """Weights 1, 2, 3 by name, null last; full sources stop and the rest share what they leave."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    full, left = {}, sum(sizes.values())
    while True:
        open_weight = sum(w for s, w in weight.items() if s not in full)
        over = [s for s in names if s not in full and left * weight[s] / open_weight > most * sizes[s]]
        if not over:
            return {s: full.get(s, left * weight[s] / open_weight if s not in full else 0) for s in names}
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


def test_targets_with_full_sources(spark):
    sizes = {"a": 1000, "b": 10, "c": 5, "d": 400, None: 20}
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    want = targets_by_hand(sizes)
    assert got.keys() == want.keys()
    np.testing.assert_allclose([got[s] for s in want], [want[s] for s in want])


def test_mix_comes_near_its_targets(docs, rows, no_docs):
    first = mixing.mix_sources(docs).collect()
    assert len(first) == len(rows)
    for source in {r["source"] for r in first}:
        own = [r for r in first if r["source"] == source]
        taken = sum(r["size"] * r["times"] for r in own)
        assert abs(taken - own[0]["target"]) <= 2 * max(r["size"] for r in own)
    assert all(r["times"] <= 3 for r in first)
    assert {(r["doc_id"], r["times"]) for r in first} == {(r["doc_id"], r["times"]) for r in mixing.mix_sources(docs).collect()}
    drawn = mixing.apply_mix(docs)
    assert drawn.columns == docs.columns and drawn.count() == sum(r["times"] for r in first)
    assert mixing.apply_mix(no_docs).count() == 0


def test_communication_matrix_has_exact_sums():
    blocks = [5, 0, 17, 3, 100]
    matrix = sharding.communication_matrix(blocks, 7, seed=1)
    assert matrix.sum(axis=1).tolist() == blocks and matrix.min() >= 0
    assert matrix.sum(axis=0).max() - matrix.sum(axis=0).min() <= 1
    large = sharding.communication_matrix([3 * 10**9, 10**9 + 1], 3, seed=1)
    assert large.sum(axis=1).tolist() == [3 * 10**9, 10**9 + 1] and np.ptp(large.sum(axis=0)) <= 1


def test_draws_follow_the_hypergeometric_law():
    rng = np.random.default_rng(2)
    for good, bad, n in [(6, 9, 5), (1, 30, 12), (40, 2, 41), (7, 0, 3), (0, 7, 3), (0, 0, 0)]:
        drawn = np.bincount([sharding.hypergeometric(rng, good, bad, n) for _ in range(20000)], minlength=n + 1)
        law = [comb(good, k) * comb(bad, n - k) / comb(good + bad, n) for k in range(n + 1)]
        np.testing.assert_allclose(drawn / 20000, law, atol=0.015)
    # Far above a billion rows: mean and spread.
    good, bad, n = 10**12, 3 * 10**12, 10**6
    drawn = [sharding.hypergeometric(rng, good, bad, n) for _ in range(2000)]
    assert abs(np.mean(drawn) - n / 4) < 50 and abs(np.std(drawn) / (n * 3 / 16) ** 0.5 - 1) < 0.1


def test_shards_hold_every_row_once(docs, rows, no_docs):
    repeated = docs.unionByName(docs)
    dealt = sharding.shuffle_into_shards(repeated, shards=5)
    assert dealt.columns == [*docs.columns, "shard", "slot"]
    found = dealt.collect()
    assert sorted(r["doc_id"] for r in found) == sorted(2 * [r[0] for r in rows])
    slots = [sorted(r["slot"] for r in found if r["shard"] == s) for s in range(5)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sharding.shuffle_into_shards(no_docs).count() == 0


def test_more_rows_make_more_blocks(docs, rows):
    found = sharding.shuffle_into_shards(docs, shards=3, blocks=1, block_rows=4).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    counts = np.bincount([r["shard"] for r in found], minlength=3)
    assert np.ptp(counts) <= 1


def test_report_equals_plain_sizes_and_checksums(spark, tmp_path):
    texts = {1: "naïve text", 2: "", 3: None, 4: "same", 5: "same"}
    spark.createDataFrame([(i, t, None, "s") for i, t in texts.items()], "doc_id long, text string, lang string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    for r in sharding.shard_report(spark, str(tmp_path)).collect():
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(data) + 1, zlib.crc32(data), "rows")
