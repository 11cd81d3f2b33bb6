"""Running totals over large groups, computed in two levels so that no task holds a whole group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stretch_count(rows: int) -> int:
    """Stretches to cut an order into: about the square root of the rows, so both levels stay small."""
    return max(1, math.isqrt(max(rows, 0)))


def with_running_total(df: DataFrame, group: str, stretch: str, order: list, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the same ``group``.

    Rows are ordered by ``stretch`` (a bounded run of the order) and then by ``order``.  Totals of
    whole stretches are summed first; single rows are then summed within their own stretch.
    """
    per_stretch = df.groupBy(group, stretch).agg(F.sum(value).alias("stretch_total"))
    ahead = Window.partitionBy(group).orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    starts = per_stretch.select(group, stretch, F.coalesce(F.sum("stretch_total").over(ahead), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, stretch).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(starts, [group, stretch]).withColumn(name, F.col("_start") + F.col("_within"))
            .drop("_start", "_within"))
