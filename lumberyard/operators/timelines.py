"""Rows in order of time, where one key may hold a great share of all rows.

The time of each key is cut into slices.  Rows are put in order only within a slice, which
is a task's work; what a slice hands to the next ones is one row, and only those rows are
put in order over the whole time of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _slice(time: str, slice_ms: int) -> Column:
    return F.floor(F.col(time) / slice_ms).cast("long")


def with_last_known(rows: DataFrame, keys: list[str], time: str, value: str, into: str, slice_ms: int) -> DataFrame:
    """``rows`` with the newest non-null ``value`` of the same ``keys`` at or before each row.

    Of each moment there is one row; ``time`` is in milliseconds.  Keys are not null."""
    sliced = rows.withColumn("_slice", _slice(time, slice_ms))
    newest = F.max_by(value, F.when(F.col(value).isNotNull(), F.col(time)))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (sliced.groupBy(*keys, "_slice").agg(newest.alias("_newest"))
              .select(*keys, "_slice", F.last("_newest", ignorenulls=True).over(earlier).alias("_before")))
    so_far = Window.partitionBy(*keys, "_slice").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    return (sliced.withColumn("_inside", F.last(value, ignorenulls=True).over(so_far)).join(before, [*keys, "_slice"])
            .withColumn(into, F.coalesce("_inside", "_before")).drop("_slice", "_inside", "_before"))


def longest_gaps(moments: DataFrame, keys: list[str], time: str, slice_ms: int) -> DataFrame:
    """The longest time between neighbouring ``moments`` of each of the ``keys``: ``gap`` in
    milliseconds and ``since``, its earliest start; null where there is one moment only."""
    def widest(start: Column, end: Column) -> Column:
        return F.max(F.when(start.isNotNull(), F.struct((end - start).alias("gap"), (-start).alias("start"))))

    inside = Window.partitionBy(*keys, "_slice").orderBy("t")
    slices = (moments.select(*keys, F.col(time).alias("t"), _slice(time, slice_ms).alias("_slice"))
              .withColumn("earlier", F.lag("t").over(inside))
              .groupBy(*keys, "_slice").agg(F.min("t").alias("first"), F.max("t").alias("last"),
                                            widest(F.col("earlier"), F.col("t")).alias("inner")))
    between = slices.withColumn("earlier", F.lag("last").over(Window.partitionBy(*keys).orderBy("_slice")))
    widths = between.groupBy(*keys).agg(F.greatest(F.max("inner"), widest(F.col("earlier"), F.col("first"))).alias("w"))
    return widths.select(*keys, F.col("w.gap").alias("gap"), (-F.col("w.start")).alias("since"))
