"""Running totals over any number of rows, without a window that holds a whole group.

Rows are cut into slots along their order. A window adds up inside each slot,
and the slots' totals, a small table, give what came before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(rows: DataFrame, value: Column, groups: list[str], slot: str,
                       order: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and with each row, per group.

    ``slot`` must not fall as rows proceed in ``order``, and ``rows`` must be a
    stored table or cheap to compute, since it is read twice. Groups and slots
    compare null-safe.
    """
    keys = [*groups, slot]
    totals = rows.groupBy(*keys).agg(F.sum(value).alias("_own"))
    earlier = (Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))).orderBy(slot).rowsBetween(
        Window.unboundedPreceding, -1)
    before = totals.withColumn("_before", F.coalesce(F.sum("_own").over(earlier), F.lit(0)))
    before = before.select(*[F.col(k).alias(f"_{k}") for k in keys], "_before")
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    match = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    joined = rows.withColumn("_inside", F.sum(value).over(inside)).join(before, match)
    return joined.withColumn(name, F.col("_inside") + F.col("_before")).drop(
        "_inside", "_before", *[f"_{k}" for k in keys])
