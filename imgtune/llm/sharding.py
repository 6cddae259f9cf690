"""A uniform shuffle into shards of exact sizes.

How many rows go from each block of the input to each shard is drawn from the
multivariate hypergeometric distribution, the law that a full random
permutation would give. Each block is then permuted and cut at those counts,
the pieces are exchanged, and each shard is permuted again. Shard sizes differ
by one row at most, and no task ever holds a shard.

Defined results: any column may be null. Every row takes a place of its own,
repeated rows too.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from imgtune.llm.running import with_running_total
from imgtune.llm.tables import read_text_table
from imgtune.session import stored

#: At least so many blocks are made, and more where they would hold over BLOCK_ROWS rows each.
BLOCKS = 1024
BLOCK_ROWS = 1 << 18


def hypergeometric(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn from good + bad are good, for populations of any size.

    The ratio of neighbouring probabilities is simple, so they follow from each
    other. Those over 40 standard deviations from the likeliest number are too
    small for any random number to hit.
    """
    total = good + bad
    likeliest = (n + 1) * (good + 1) // (total + 2)
    reach = 40 * (1 + int((n * (good / total) * (bad / total)) ** 0.5)) if total else 0
    first, last = max(0, n - bad, likeliest - reach), min(n, good, likeliest + reach)
    k = np.arange(first, last, dtype=np.float64)
    ratios = np.log((good - k) / (k + 1)) + np.log((n - k) / (bad - n + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(ratios)])
    below = np.cumsum(np.exp(logs - logs.max()))
    return first + int(np.searchsorted(below, rng.random() * below[-1], side="right"))


def communication_matrix(blocks: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows sent from each block to each shard; sums over blocks differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(blocks)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(blocks), shards), dtype=np.int64)
    for b, n in enumerate(blocks):
        rest = sum(room)
        for s in range(shards):
            rest -= room[s]
            sent = hypergeometric(rng, room[s], rest, n)
            matrix[b, s] = sent
            room[s] -= sent
            n -= sent
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 5, blocks: int = BLOCKS,
                        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot``, the place in it from 0.

    Columns of these names in ``rows`` are replaced.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))
    packed = stored(packed.withColumn("key", F.xxhash64(F.lit(seed), "row"))
                    .withColumn("order", F.xxhash64(F.lit(seed + 1), "key")), "blocks")
    blocks = max(blocks, -(-packed.count() // block_rows))
    packed = packed.withColumn("block", F.pmod("key", F.lit(blocks)).cast("int"))
    sizes = {r["block"]: r["count"] for r in packed.groupBy("block").count().collect()}
    present = sorted(sizes)
    cuts = np.cumsum(communication_matrix([sizes[b] for b in present], shards, seed), axis=1)
    schema = T.StructType([T.StructField("block", T.IntegerType()), T.StructField("cuts", T.ArrayType(T.LongType()))])
    plan = rows.sparkSession.createDataFrame([(b, c.tolist()) for b, c in zip(present, cuts)], schema)

    placed = packed.withColumn("place", F.row_number().over(Window.partitionBy("block").orderBy("order", "key")))
    # The rows are already sorted into their blocks, so only the plan, which grows with the number of blocks, moves.
    dealt = (placed.join(plan, "block")
             .withColumn("shard", F.size(F.filter("cuts", lambda c: c < F.col("place"))))
             .select("row", "shard", F.xxhash64(F.lit(seed + 2), "key", "place").alias("order")))
    dealt = stored(dealt.withColumn("part", F.shiftright("order", 54)), "exchanged")
    ranked = with_running_total(dealt, F.lit(1), ["shard"], "part", ["order"], "rank")
    return ranked.select("row.*", "shard", (F.col("rank") - 1).alias("slot"))


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it, with its size and checksum."""
    docs = read_text_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
