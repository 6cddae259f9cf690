"""Reading the text tables, and running NumPy work over their texts in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imgtune.llm.words import text_slices
from imgtune.session import ship_package


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(fold: int) -> Column:
    """One document in five, by a checksum of its id; documents without an id never are."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == fold, F.lit(False))


def map_texts(df: DataFrame, fn: Callable[[pa.RecordBatch, pa.Array], Iterator[pa.RecordBatch] | pa.RecordBatch],
              schema: str, text: str = "text") -> DataFrame:
    """Run ``fn(rows, texts)`` over slices of whole texts, bounded in bytes, where the rows lie.

    ``rows`` holds the slice's other columns, ``texts`` its texts with null as
    empty. ``fn`` returns a record batch with the columns of ``schema``.
    """
    ship_package(df.sparkSession)
    others = [name for name in df.columns if name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.select(others)
            for start, texts in text_slices(batch.column(text)):
                yield fn(rows.slice(start, len(texts)), texts)

    return df.mapInArrow(run, schema)
