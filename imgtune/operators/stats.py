"""Exact order statistics per group without sorting a whole group in one task.

A group may hold a large share of all rows, so an exact median must not
gather a group into one place. :func:`lower_median` first narrows each group
to a thin band of values around the median with ``percentile_approx`` (a
mergeable sketch with map-side partial aggregation), counts the values below
the band, and then ranks only the distinct values inside the band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 100000


def lower_median(df: DataFrame, by, value: str = "value", accuracy: int = ACCURACY) -> DataFrame:
    """Per group: the ceil(n/2)-th smallest ``value`` (exact), as ``median``.

    ``percentile_approx`` has rank error at most n/accuracy, so the band
    between its 0.5 -/+ 2/accuracy quantiles always holds the answer.
    """
    by = list(by)
    margin = 2.0 / accuracy
    bounds = df.groupBy(*by).agg(
        F.count(value).alias("_n"),
        F.percentile_approx(value, [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)],
                            accuracy).alias("_b"))
    bounds = bounds.select(*by, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"),
                           F.ceil(F.col("_n") / 2).alias("_k"))
    tagged = df.join(bounds, by)
    below = tagged.groupBy(*by).agg(F.count_if(F.col(value) < F.col("_lo")).alias("_below"))
    band = (tagged.where((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")))
            .groupBy(*by, value).agg(F.count("*").alias("_c")))
    order = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (band.join(below, by).join(bounds.select(*by, "_k"), by)
              .withColumn("_cum", F.col("_below") + F.sum("_c").over(order)))
    return (ranked.where(F.col("_cum") >= F.col("_k"))
            .groupBy(*by).agg(F.min(value).alias("median")))
