"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard similarity.

1. Each text becomes its set of word shingles. Texts with the same set form
   one class, and its smallest doc_id stands for it from here on.
2. All signature coordinates come from two permutations: the first spreads the
   shingles over a ring, the second is read from there onward, which is the
   same as shifting it by one place per coordinate.
3. Classes that agree in a band of coordinates share a bucket. In each bucket a
   few members, the centres, are compared with all others by exact Jaccard
   similarity over full sets. Linked classes merge, centres leave the bucket,
   and the next pass takes more centres, until the members of every bucket are
   either merged or all compared. So a bucket of thousands of copies of one
   text costs about one comparison per member, no bucket is capped, and no pair
   that shares a bucket goes undecided.
   Between passes the shingles that no other undecided document holds are
   counted. They bound from above how similar a document can be to any other,
   so near misses of a large group leave it without being compared in pairs.
4. Links give connected components.

With 25 bands of 5 coordinates a pair at similarity 0.85 misses every bucket
with probability 4e-7, at 0.8 with 5e-5.

Defined results: null and empty texts have no shingles and link with nothing.
Rows without an id are returned unlinked and kept. Rows sharing an id count as
one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from imgtune.llm.components import connected_components
from imgtune.llm.tables import map_texts, read_text_table
from imgtune.llm.words import mixed, shingle_sets, split_words
from imgtune.session import stored

BANDS, ROWS = 25, 5
#: Places on the ring over which the first permutation spreads shingles.
RING = 1 << 20
#: Shingles whose coordinates are computed at once.
BLOCK = 4096


class CirculantMinHash:
    """Signatures of shingle sets: coordinate k is the least value of the second
    permutation, shifted by k, over the places the first one gives."""

    def __init__(self, bands: int = BANDS, rows: int = ROWS, seed: int = 7) -> None:
        self.bands, self.rows = bands, rows
        values = np.random.default_rng(seed).permutation(RING).astype(np.uint32)
        ring = np.concatenate([values, values[:bands * rows]])
        self.shifted = np.lib.stride_tricks.sliding_window_view(ring, bands * rows)
        self.places = np.random.default_rng(seed + 1).integers(1, 1 << 62, rows, dtype=np.uint64) * np.uint64(2) + 1
        self.salt = mixed(np.arange(1, bands + 1, dtype=np.uint64))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        at = (shingles >> np.uint64(44)).astype(np.int64)
        least = self.shifted[at[:BLOCK]].min(axis=0)
        for i in range(BLOCK, len(at), BLOCK):
            np.minimum(least, self.shifted[at[i:i + BLOCK]].min(axis=0), out=least)
        return least

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """One 64-bit bucket per band."""
        values = self.signature(shingles).reshape(self.bands, self.rows).astype(np.uint64)
        return mixed((values * self.places).sum(axis=1, dtype=np.uint64) + self.salt)


def _signed(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """doc_id, a hash of the text, n_shingles, a 128-bit digest of the set, and its buckets."""
    made: list[CirculantMinHash] = []

    def sign(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        if not made:
            made.append(CirculantMinHash())
        n, digest, buckets = [], [], []
        for shingles in shingle_sets(split_words(texts), words_per_shingle):
            n.append(len(shingles))
            digest.append(np.array([shingles.sum(dtype=np.uint64), mixed(shingles + np.uint64(n[-1])).sum(dtype=np.uint64)])
                          .tobytes())
            buckets.append(made[0].buckets(shingles).view(np.int64) if n[-1] else None)
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), rows.column("text_hash"), pa.array(n, pa.int64()), pa.array(digest, pa.binary()),
             pa.array(buckets, pa.list_(pa.int64()))], names=["doc_id", "text_hash", "n_shingles", "digest", "buckets"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")), sign,
                     "doc_id long, text_hash long, n_shingles long, digest binary, buckets array<long>")


def _shingles(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """id, shingles: the full sets, as hashes."""

    def sets(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        found = [s.view(np.int64) for s in shingle_sets(split_words(texts), words_per_shingle)]
        return pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found, pa.list_(pa.int64()))],
                                          names=["id", "shingles"])

    return map_texts(docs, sets, "id long, shingles array<long>")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    common = F.size(F.array_intersect("set_a", "set_b"))
    both = (pairs.join(sets.withColumnsRenamed({"id": "a", "shingles": "set_a"}), "a")
            .join(sets.withColumnsRenamed({"id": "b", "shingles": "set_b"}), "b"))
    return both.where(common * 100 >= (F.size("set_a") + F.size("set_b") - common) * percent).select("a", "b")


def _reaches(common: Column, n: Column, other: Column, percent: int) -> Column:
    """Whether sets of sizes ``n`` and ``other`` can be similar enough with ``common`` shingles in both."""
    return common * 100 >= (n + other - common) * percent


def _ids(members: DataFrame) -> DataFrame:
    """The distinct ids, as a table of their own: Spark then knows its size before it plans a join with it,
    and moves the large side of the join only if the ids are too many to broadcast."""
    return stored(members.select("id").distinct(), "ids")


def _undecided(members: DataFrame) -> DataFrame:
    """The members of buckets that still hold several components."""
    several = (members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low <> high").select("bucket"))
    return members.join(several, "bucket", "left_semi")


def _within_reach(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``members`` with ``common``, how many of their shingles other members hold too.

    Those with too few to match anything in their bucket are left out. An id
    with several texts keeps all its shingles as common.
    """
    held = sets.join(_ids(members), "id", "left_semi")
    alone = (held.select("id", F.explode("shingles").alias("shingle"))
             .groupBy("shingle").agg(F.count("*").alias("holders"), F.min("id").alias("id")).where("holders = 1")
             .groupBy("id").agg(F.count("*").alias("alone"))
             .join(held.groupBy("id").count().where("count = 1").select("id"), "id"))
    least = members.groupBy("bucket").agg(F.min("n").alias("least"))
    return (members.drop("common").join(alone, "id", "left").join(least, "bucket")
            .withColumn("common", F.col("n") - F.coalesce("alone", F.lit(0)))
            .where(_reaches(F.col("common"), F.col("n"), F.greatest("least", "common"), percent))
            .drop("alone", "least"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id, kept and text_hash for every row of ``docs`` (doc_id, text).

    Documents are linked when their shingle sets overlap by ``percent`` of
    their union or more; component_id is the smallest doc_id reachable.
    """
    signed = stored(_signed(docs, words_per_shingle), "signatures")
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = stored(usable.groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n"),
        F.first("buckets").alias("buckets")), "classes")

    entries = classes.select("id", "n", F.explode("buckets").alias("bucket"))
    shared = entries.groupBy("bucket").count().where("count > 1")
    members = stored(entries.join(shared, "bucket"), "members")
    # Classes that share the most are nearest to what a large group has in common: they link best, so they go first.
    turns = members.groupBy("id").agg((-F.sum("count")).alias("turn"))
    members = stored(members.drop("count").join(turns, "id").withColumn("common", F.col("n")), "members")
    sets = stored(_shingles(docs.select(F.col("doc_id").cast("long"), "text")
                            .join(_ids(members).withColumnRenamed("id", "doc_id"), "doc_id", "left_semi"),
                            words_per_shingle), "sets")
    components, centres_each, links, compared = None, 1, None, None
    while not members.isEmpty():
        first = Window.partitionBy("bucket").orderBy("turn", "id")
        centres = (members.withColumn("place", F.row_number().over(first)).where(F.col("place") <= centres_each)
                   .select("bucket", F.col("id").alias("centre"), F.col("n").alias("centre_n"),
                           F.col("common").alias("centre_common"), F.col("turn").alias("centre_turn"), *[F.col(c).alias("centre_component")
                                                                 for c in members.columns if c == "component"]))
        centres = stored(centres, "centres")
        near = (members.join(centres, "bucket")
                .where((F.struct("turn", "id") > F.struct("centre_turn", "centre"))
                       & _reaches(F.least("common", "centre_common"), F.col("n"), F.col("centre_n"), percent)))
        if components is not None:
            near = near.where("component <> centre_component")
        pairs = near.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        compared = pairs if compared is None else compared.unionByName(pairs)
        found = stored(_verified(pairs, sets, percent), "near-links")
        links = found if links is None else links.unionByName(found)
        components = connected_components(links)

        last = centres.groupBy("bucket").agg(F.max(F.struct("centre_turn", "centre")).alias("last"))
        rest = (members.select("bucket", "id", "n", "turn").join(last, "bucket")
                .where(F.struct("turn", "id") > F.col("last")).drop("last")
                .join(components.withColumnRenamed("node", "id"), "id", "left")
                .withColumn("component", F.coalesce("component", "id")))
        members = stored(_undecided(stored(rest, "members")), "members")
        if not members.isEmpty():
            members = stored(_undecided(stored(_within_reach(members, sets, percent), "members")), "members")
        centres_each *= 8

    named = classes.select("digest", "id", "copies")
    if components is not None:
        named = named.join(components.withColumnRenamed("node", "id"), "id", "left")
    else:
        named = named.withColumn("component", F.col("id"))
    named = stored(named.where("copies > 1 or component <> id")
                   .select("digest", F.coalesce("component", "id").alias("component")), "near-groups")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (signed.select("doc_id", "text_hash", "n_shingles", "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    component.eqNullSafe(F.col("doc_id")).alias("kept"), "text_hash"))


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns kept.

    Different texts that share an id all stay, as a link doesn't tell which of them is meant.
    """
    marked = near_duplicates(docs, words_per_shingle, percent).where("not kept")
    # A table of their own: while these ids are few enough to broadcast, the texts need not move.
    dropped = stored(marked.groupBy(F.col("doc_id").alias("_id")).agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high"))
                     .where("low = high").select("_id"), "dropped-near-copies")
    return docs.join(dropped, F.col("doc_id").cast("long") == F.col("_id"), "left_anti").select(docs.columns)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, directly or in a chain."""
    return near_duplicates(read_text_table(spark, folder, "documents"), words_per_shingle=3, percent=85).drop("text_hash")
