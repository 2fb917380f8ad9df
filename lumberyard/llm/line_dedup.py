"""Remove boilerplate lines: lines that many distinct sites carry.

Counting the distinct sites of every line exactly would shuffle each (line, site) pair.
Instead each line hash gets a HyperLogLog sketch of its sites; sketches merge by
aggregation.  Only lines whose estimate is too near the threshold to tell are counted
exactly.  One copy of each removed line stays, in the document with the smallest key,
so no text is lost from the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumberyard.sources.tables import read_table, stored

LINE = ["_hash_a", "_hash_b"]


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hashed(docs: DataFrame, key: str, text: str, *more: Column) -> DataFrame:
    """One row per non-blank line: two hashes (128 bits together) and its position."""
    line = F.trim("_line")
    return (docs.select(F.col(key).alias("_key"), *more, F.posexplode(_lines(F.col(text))).alias("_at", "_line"))
            .where(line != "")
            .select("_key", *[c for c in ("_site",) if more], "_at", F.xxhash64(line).alias("_hash_a"),
                    F.xxhash64(F.lit(1), line).alias("_hash_b")))


def boilerplate_lines(docs: DataFrame, key: str, site: str, text: str = "text", min_sites: int = 10,
                      log_registers: int = 10) -> DataFrame:
    """Hashes of the lines that occur on at least ``min_sites`` distinct sites, with the
    smallest key that has them.

    A sketch of 2 ** ``log_registers`` registers errs by about 1.04 / sqrt(registers);
    estimates within four such errors of the threshold are replaced by exact counts.
    Rows without a site count for no site."""
    lines = _hashed(docs, key, text, F.col(site).cast("string").alias("_site"))
    error = 4 * 1.04 / math.sqrt(2 ** log_registers)
    spread = stored(
        lines.groupBy(*LINE)
        .agg(F.hll_sketch_agg("_site", log_registers).alias("_sketch"), F.min("_key").alias("_first"))
        .select(*LINE, "_first", F.hll_sketch_estimate("_sketch").alias("_sites"))
        .where(F.col("_sites") >= min_sites * (1 - error)), "line_spread")
    sure = F.col("_sites") > min_sites * (1 + error)
    near = spread.where(~sure).select(*LINE, "_first")
    exact = (lines.join(near, LINE).groupBy(*LINE, "_first").agg(F.count_distinct("_site").alias("_sites"))
             .where(F.col("_sites") >= min_sites))
    return spread.where(sure).select(*LINE, "_first").unionAll(exact.select(*LINE, "_first"))


def without_boilerplate(docs: DataFrame, key: str, site: str, text: str = "text", min_sites: int = 10) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and ``removed_lines``, how many.

    All rows stay; a document made of such lines alone keeps an empty text.  Blank
    lines, null and empty texts stay as they are.  Rows that share a key lose the same
    line positions only if they hold the same lines, so ``key`` should be unique;
    documents with a null key keep all lines.  A column already named ``removed_lines``
    is replaced."""
    found = stored(boilerplate_lines(docs, key, site, text, min_sites), "boilerplate")
    cuts = (_hashed(docs, key, text).join(found, LINE).where(F.col("_key") != F.col("_first"))
            .groupBy("_key").agg(F.collect_set("_at").alias("_cut")))
    kept = F.filter(_lines(F.col(text)), lambda line, at: ~F.array_contains("_cut", at))
    return (docs.join(cuts, F.col(key) == F.col("_key"), "left")
            .withColumns({text: F.when(F.col("_cut").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")),
                          "removed_lines": F.coalesce(F.size("_cut"), F.lit(0)).cast("long")})
            .drop("_key", "_cut"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources carry."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return without_boilerplate(docs, "doc_id", "source").select("doc_id", "removed_lines", "text")
