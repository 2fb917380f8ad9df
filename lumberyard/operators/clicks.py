"""Ad-click analytics over raw ``ts province city user ad`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumberyard.functions.text import split_tokens


def parse_click_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split on single spaces (trailing empty pieces dropped); keep lines with 5+ pieces.

    Tabs are not separators and doubled spaces shift positions, as in the source
    format.  Pieces stay untrimmed text."""
    parts = split_tokens(F.col(line_col), " ")
    return (lines.select(parts.alias("_p"))
            .where(F.size("_p") >= 5)
            .select(F.get("_p", 1).alias("province"), F.get("_p", 2).alias("city"),
                    F.get("_p", 3).alias("user"), F.get("_p", 4).alias("ad")))


def rank_top_ads(counts: DataFrame, n: int = 3) -> DataFrame:
    """Keep the ``n`` most-clicked ads per province (ties: ad ascending).

    The filter sits directly on ``row_number``, so Spark plans a window group limit
    that keeps at most ``n`` rows per province in each task before the shuffle; a
    province holding a large share of the clicks does not funnel its whole ad list
    into one task."""
    w = Window.partitionBy("province").orderBy(F.col("clicks").desc(), F.col("ad").asc())
    return (counts.withColumn("rnk", F.row_number().over(w))
            .where(F.col("rnk") <= n)
            .select("province", "ad", "clicks", F.col("rnk").cast("int").alias("rnk")))


def click_counts(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("province", "ad").agg(F.count(F.lit(1)).alias("clicks"))


def top_ads_per_province(lines: DataFrame, n: int = 3) -> DataFrame:
    return rank_top_ads(click_counts(parse_click_lines(lines)), n)


def province_city_click_counts(lines: DataFrame) -> DataFrame:
    """Clicks and distinct users per (province, city)."""
    return (parse_click_lines(lines)
            .groupBy("province", "city")
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("user").alias("users")))
