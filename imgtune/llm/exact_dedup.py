"""Exact deduplication of texts with Spark's own functions.

Texts are equal when they are identical after each run of white space becomes
one space. They are grouped by a 128-bit content hash together with the text
itself, so the grouping compares bytes and a hash collision never joins two
different texts. Spark combines copies on the map side, so a text with any
number of copies reaches the shuffle once per task.

Defined results: a null text counts as empty, and empty texts are copies of
each other. Rows without an id never stay when a copy has one. Rows that share
both id and text count as one document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imgtune.llm.tables import read_text_table
from imgtune.session import stored

#: Runs of white space that are not a single space already.
_SPACE_RUN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised_text(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _SPACE_RUN, " ")


def content_hash(text: Column) -> Column:
    """128 bits of content hash."""
    return F.unhex(F.md5(text))


def exact_copies(docs: DataFrame, hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """For each document the one of its copies that stays: the smallest doc_id.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per row
    of ``docs`` (of which only doc_id and text are read).
    """
    texts = (docs.select("doc_id", normalised_text(F.col("text")).alias("body"))
             .withColumn("hash", hashed(F.col("body"))))
    by_text = texts.groupBy("hash", "body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Only hashes with copies or collisions need a lookup; the text itself stays behind here.
    groups = stored(by_text.groupBy("hash")
                    .agg(F.count("*").alias("n_texts"), F.min("keep_id").alias("keep_id"),
                         F.sum("group_size").alias("group_size"))
                    .where("n_texts > 1 or group_size > 1"), "copies")

    keyed = texts.select("doc_id", "hash", F.sha2("body", 256).alias("text_sha256"))
    found = keyed.join(groups, "hash", "left").select(
        "doc_id",
        F.when(F.col("n_texts").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "text_sha256",
        (F.coalesce("n_texts", F.lit(1)) > 1).alias("collided"))
    collisions = groups.where("n_texts > 1").select("hash")
    if not collisions.isEmpty():
        clashing = texts.join(collisions, "hash", "left_semi")
        apart = clashing.groupBy("hash", "body").agg(F.min("doc_id").alias("keep_id"),
                                                     F.count("*").alias("group_size"))
        found = found.where("not collided").unionByName(
            clashing.join(apart, ["hash", "body"])
            .select("doc_id", "keep_id", "group_size", F.sha2("body", 256).alias("text_sha256"),
                    F.lit(True).alias("collided")))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each text, all columns kept."""
    marked = stored(exact_copies(docs).select("doc_id", "kept"), "copy-marks")
    if not marked.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return _first_rows(docs)
    # A table of their own: while these ids are few enough to broadcast, the texts need not move.
    dropped = stored(marked.where("not kept").select("doc_id"), "dropped-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def _first_rows(docs: DataFrame) -> DataFrame:
    """One row of each text where ids are missing or repeat; the smallest id stays."""
    body = normalised_text(F.col("text"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       content_hash(body).alias("hash"), body.alias("body"),
                       F.struct(F.col("doc_id").isNull(), F.col("doc_id")).alias("order"))
    return rows.groupBy("hash", "body").agg(F.min_by("row", "order").alias("row")).select("row.*")


def exact_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and its text's digest."""
    return exact_copies(read_text_table(spark, folder, "documents"))


#: The same result as one statement, for comparison.
EXACT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents)
SELECT doc_id, min(doc_id) OVER (PARTITION BY body) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY body) AS kept, sha256(body) AS text_sha256
FROM texts
"""
