"""From raw documents to token ids for training.

Each stage is a function of (spark, docs, folder) and works on all that the one
before it kept. Its result is written as Parquet and read again, so a stage
that fails can be run anew without the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from imgtune.llm import bpe, exact_dedup, language, mixing, near_dedup
from imgtune.llm.tables import read_text_table
from imgtune.session import stored


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told, with missing languages filled in."""
    return language.keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs, words_per_shingle=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixing.apply_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, bpe.read_vocabulary(spark))


STAGES = [
    ("language", drop_unknown_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_text_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return docs
