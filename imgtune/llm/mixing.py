"""Mixing sources to target weights by weighted fair queueing.

Each source's documents are shuffled and queued, again from the start when the
source is to be repeated. A copy finishes at the words its source has sent so
far divided by the source's target, so all sources reach their targets at
virtual time 1. Sorting all copies by finish time interleaves the sources in
proportion at every point of the mix, and the sorted sequence is cut where the
budget is spent.

Defined results: a null text has no words, and documents without words are
never drawn. A null source is a source of its own. Rows that share id and
source are drawn together; rows without an id are told apart by their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from imgtune.llm.running import with_running_total
from imgtune.llm.tables import read_text_table
from imgtune.session import stored

#: Decides the order in which a source's documents are drawn.
SEED = 11
#: A source is repeated at most so often.
MAX_REPEATS = 3
#: Slots per unit of virtual time, and per source's shuffled order, for running totals.
SLOTS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _identity() -> Column:
    return F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text:"), F.md5(F.coalesce("text", F.lit("")))))


def source_targets(sizes: DataFrame, weights: DataFrame | None = None, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """source, source_size and target, from rows of (source, size).

    The targets share the total size by weight. One that would repeat its
    source more than ``max_repeats`` times stops there, and the rest share
    what it leaves. Without ``weights`` (source, weight), sources in order of
    their names, null last, weigh 1, 2, 3, repeating.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
        sources = sources.withColumn("weight", (place - 1) % 3 + 1)
    else:
        given = weights.select(F.col("source").alias("named"), "weight")
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    sources = sources.withColumn("most", F.col("source_size") * max_repeats)

    everything = Window.partitionBy(F.lit(0))
    earlier = everything.orderBy(F.col("most") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything)
    left = total - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    full = sources.withColumn("full", left * F.col("weight") >= F.col("most") * weight_left)
    per_weight = ((total - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(everything))
                  / F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything))
    return full.select("source", "source_size",
                       F.when(F.col("full"), F.col("most")).otherwise(per_weight * F.col("weight"))
                       .cast("double").alias("target"))


def _shuffled(seed: int, identity: Column) -> Column:
    """A document's place in the shuffled order of its source."""
    return F.xxhash64(F.lit(seed), identity)


def mix_order(units: DataFrame, targets: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mix: one row (identity, source, size, pass, shuffled, finish) per copy drawn; it runs by ``finish``.

    ``units`` (identity, source, size) must be a stored table.
    """
    queued = units.where("size > 0").withColumn("shuffled", _shuffled(seed, F.col("identity")))
    queued = queued.withColumn("slot", F.shiftright("shuffled", 52))
    queued = with_running_total(queued, F.col("size"), ["source"], "slot", ["shuffled", "identity"], "sent")
    named = targets.withColumnRenamed("source", "of")
    passes = F.sequence(F.lit(0), F.least(F.lit(max_repeats - 1), F.floor(F.col("target") / F.col("source_size")).cast("int")))
    copies = (queued.join(named, F.col("source").eqNullSafe(F.col("of"))).where("target > 0")
              .withColumn("pass", F.explode(passes))
              .withColumn("finish", (F.col("pass") * F.col("source_size") + F.col("sent")) / F.col("target"))
              .where("finish < 2")
              .select("identity", "source", "size", "pass", "shuffled", "finish", F.floor(F.col("finish") * SLOTS).alias("slot")))
    copies = with_running_total(stored(copies, "copies"), F.col("size"), [], "slot",
                                ["finish", "source", "pass", "identity"], "spent")
    budget = targets.agg(F.sum("source_size").alias("budget"))
    return copies.crossJoin(F.broadcast(budget)).where("spent <= budget").select(
        "identity", "source", "size", "pass", "shuffled", "finish")


def _sizes_and_targets(docs: DataFrame, weights: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    sizes = stored(docs.select("doc_id", "source", _identity().alias("identity"),
                               word_count(F.col("text")).alias("size")), "sizes")
    return sizes, stored(source_targets(sizes, weights), "targets")


def _units(sizes: DataFrame) -> DataFrame:
    """What is drawn together: the rows that share identity and source."""
    return stored(sizes.groupBy("identity", "source").agg(F.sum("size").alias("size")), "units")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """For each row of ``docs``: doc_id, source, identity, size, source_size, target, times drawn."""
    sizes, targets = _sizes_and_targets(docs, weights)
    drawn = (mix_order(_units(sizes), targets).groupBy("identity", "source").agg(F.count("*").alias("times"))
             .withColumnsRenamed({"identity": "drawn", "source": "drawn_from"}))
    named = targets.withColumnRenamed("source", "of")
    return (sizes.join(named, F.col("source").eqNullSafe(F.col("of")), "left")
            .join(drawn, (F.col("identity") == F.col("drawn")) & F.col("source").eqNullSafe(F.col("drawn_from")), "left")
            .select("doc_id", "source", "identity", "size", "source_size", "target",
                    F.coalesce("times", F.lit(0)).alias("times")))


def apply_mix(docs: DataFrame, weights: DataFrame | None = None, seed: int = SEED) -> DataFrame:
    """``docs`` as the mix draws them: each row as often as it is drawn, all columns kept."""
    sizes, targets = _sizes_and_targets(docs, weights)
    # What is drawn of a source is a prefix of its queue. So its last copy tells how often each document is drawn,
    # and only one row per source has to meet the texts.
    last = stored(mix_order(_units(sizes), targets, seed=seed).groupBy(F.col("source").alias("of"))
                  .agg(F.max(F.struct("pass", "shuffled", "identity")).alias("last")), "last-copies")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _identity().alias("identity"),
                       F.col("source").alias("source")).where(word_count(F.col("row.text")) > 0)
    reached = F.struct(_shuffled(seed, F.col("identity")), "identity") <= F.struct("last.shuffled", "last.identity")
    times = F.col("last.pass") + F.when(reached, 1).otherwise(0)
    return (rows.join(last, F.col("source").eqNullSafe(F.col("of"))).withColumn("times", times).where("times > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*"))


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    mixed = mix_sources(read_text_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
