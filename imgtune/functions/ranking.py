"""Column expressions over per-row class scores (``log_probs``, class k+1 at index k).

Everything here is a built-in Spark expression, so it runs in the JVM next
to the scan, with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_score(scores: Column, label: Column) -> Column:
    return F.element_at(scores, label)


def label_rank(scores: Column, label: Column, on_nan: str = "raise") -> Column:
    """1 + the number of classes that beat the label.

    A class beats the label when its score is higher, or equal with a lower
    class number. A NaN score fails the query (``on_nan="raise"``) or ranks
    the row last (``on_nan="last"``), as a diverged model's validation needs.
    """
    own = F.element_at(scores, label)
    beaten_by = F.filter(scores, lambda x, i: (x > own) | ((x == own) & (i < label - 1)))
    rank = F.size(beaten_by) + 1
    if on_nan == "raise":
        fallback = F.raise_error(F.lit("NaN class score"))
    elif on_nan == "last":
        fallback = F.size(scores) + 1
    else:
        raise ValueError(f"on_nan must be 'raise' or 'last', not {on_nan!r}")
    return F.when(F.exists(scores, lambda x: F.isnan(x)), fallback).otherwise(rank).cast("int")


def predicted_class(scores: Column) -> Column:
    """The class with the highest score; the lowest class number on ties."""
    return F.array_position(scores, F.array_max(scores)).cast("int")


def top_classes(scores: Column, k: int = 5) -> Column:
    """The k best (class, score) pairs, best first, lower class first on ties.

    Returns an array of structs with fields ``cls`` and ``score``.
    """
    pairs = F.transform(scores, lambda x, i: F.struct((-x).alias("neg"), (i + 1).alias("cls")))
    best = F.slice(F.sort_array(pairs), 1, k)
    return F.transform(best, lambda s: F.struct(s["cls"].cast("int").alias("cls"),
                                                (-s["neg"]).alias("score")))
