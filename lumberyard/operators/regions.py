"""Cutting a cell table by row key into regions of like size, for a bulk load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumberyard.operators.cells import CELL
from lumberyard.sources.tables import stored


def key_regions(cells: DataFrame, regions: int = 16) -> DataFrame:
    """Borders of ``regions`` ranges of row keys in byte order, with their exact ``row_keys`` and ``cells``.

    ``cells`` holds each stored version once.  A key is never split, and no region is empty; with
    fewer keys than ``regions`` each key has its own.  A region holds no more than the mean plus
    its largest key.  ``''`` as ``start_key`` or ``end_key`` means no border.

    Keys are put in order in ranges, a task each; only the sums of the ranges meet in one place."""
    counts = (cells.groupBy("row_key").agg(F.count("*").alias("n")).repartitionByRange("row_key")
              .withColumn("part", F.spark_partition_id()))
    counts = stored(counts, "key_counts")
    keys, total = counts.agg(F.count("*"), F.sum("n")).first()
    regions = min(regions, keys)
    # A key with more than an equal share of what the larger ones leave fills a region.  Its weight
    # is cut to that share, since it would fill the next regions as well and leave them empty.
    rest, large = total or 0, 0
    for (n,) in counts.select("n").orderBy(F.desc("n")).limit(regions).collect():
        if n * (regions - large) <= rest:
            break
        rest, large = rest - n, large + 1
    share = rest if large < regions else 1
    weighted = counts.withColumn("weight", F.least(F.col("n") * max(regions - large, 1), F.lit(share)))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (weighted.groupBy("part").agg(F.sum("weight").alias("sum"))
               .select("part", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("offset")))
    inside = Window.partitionBy("part").orderBy("row_key").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("weight").over(inside), F.lit(0))
    placed = weighted.join(F.broadcast(offsets), "part").withColumn("start", start)
    placed = placed.withColumn("region", F.expr(f"start div {max(share, 1)}").cast("int"))
    sizes = placed.groupBy("region").agg(F.min("row_key").alias("first"), F.count("*").alias("row_keys"), F.sum("n").alias("cells"))
    order = Window.orderBy("region")
    return sizes.select("region", F.when(F.col("region") == 0, "").otherwise(F.col("first")).alias("start_key"),
                        F.coalesce(F.lead("first").over(order), F.lit("")).alias("end_key"), "row_keys", "cells")


def write_regions(cells: DataFrame, borders: list[str], path: str) -> None:
    """Write the cells of each region, given by the ascending ``start_key`` of all, to a file of its own.

    A file is ordered by row key, family, qualifier and falling version.  A region is one task,
    which sorts on disk where memory ends; more regions make smaller tasks."""
    starts = F.array(*[F.lit(key) for key in borders])
    region = F.size(F.filter(starts, lambda key: key <= F.col("row_key"))) - 1
    (cells.withColumn("region", region).repartitionById(max(len(borders), 1), F.col("region"))
     .sortWithinPartitions("region", *CELL, F.desc("version")).write.partitionBy("region").parquet(path))
