"""Versioned wide-column cells as a DataFrame.

A cell table has columns ``row_key, family, qualifier, version, value``.  A cell is
``(row_key, family, qualifier)``; its highest ``version`` is current.  Rows equal in
all four coordinates are copies of one stored version.

Updates (puts, deletes, copies) return the new table as a DataFrame.  They run as one
window over the cell (one shuffle on the cell key) followed by a collapse of copies on
the full coordinate; because the window's hash partitioning on the cell key already
clusters every coordinate, the collapse needs no second shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = ["row_key", "family", "qualifier"]
COORD = CELL + ["version"]
CELL_COLUMNS = COORD + ["value"]


def rows_to_cells(df: DataFrame, key: Column, family: str, columns: list[str],
                  version: int) -> DataFrame:
    """One cell per non-null column of each row, the value as text."""
    cast = df.select(key.cast("string").alias("row_key"),
                     *[F.col(c).cast("string").alias(c) for c in columns])
    return (cast.unpivot("row_key", columns, "qualifier", "value")
            .where(F.col("value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "qualifier",
                    F.lit(version).cast("bigint").alias("version"), "value"))


def write_cells(cells: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a cell table as Parquet ordered by row key.

    Range partitioning gives each file a disjoint key range and the sort orders the
    row groups, so a key-range scan skips files and row groups by their min/max
    statistics instead of reading the table."""
    (cells.repartitionByRange("row_key")
     .sortWithinPartitions(*COORD)
     .write.mode(mode).parquet(path))


def latest_cells(cells: DataFrame) -> DataFrame:
    """The current version of every cell (its value may be null)."""
    return (cells.groupBy(*CELL)
            .agg(F.max("version").alias("version"), F.max_by("value", "version").alias("value"))
            .select(*CELL_COLUMNS))


def cells_to_rows(cells: DataFrame, family: str, qualifiers: list[str]) -> DataFrame:
    """Current values of the chosen qualifiers pivoted to one row per row key.

    Each output column is a ``max_by(value, version)`` restricted to its qualifier,
    so the whole pivot is one aggregation on ``row_key`` with partial aggregation
    before the shuffle.  Row keys without any chosen cell are absent."""
    chosen = cells.where((F.col("family") == family) & F.col("qualifier").isin(qualifiers))
    return chosen.groupBy("row_key").agg(*[
        F.max_by("value", F.when(F.col("qualifier") == q, F.col("version"))).alias(q)
        for q in qualifiers])


def rowkey_range(cells: DataFrame, start: str, stop: str) -> DataFrame:
    """All stored versions with ``start <= row_key < stop`` (byte order); pushed to the scan."""
    return cells.where((F.col("row_key") >= start) & (F.col("row_key") < stop))


def rowkey_contains(cells: DataFrame, text: str) -> DataFrame:
    """All cells of rows whose key contains ``text`` anywhere."""
    return cells.where(F.col("row_key").contains(text))


def rowkey_matches(cells: DataFrame, pattern: str) -> DataFrame:
    """All cells of rows whose key matches a regex anywhere (not anchored)."""
    return cells.where(F.col("row_key").rlike(pattern))


def newest_versions(cells: DataFrame, chosen: Column, n: int = 4) -> DataFrame:
    """Newest ``n`` distinct versions of every chosen cell, ``rank`` 1 = newest."""
    w = Window.partitionBy(*CELL).orderBy(F.col("version").desc())
    return (cells.where(chosen)
            .withColumn("rank", F.dense_rank().over(w))
            .where(F.col("rank") <= n)
            .dropDuplicates(COORD)
            .select(*CELL_COLUMNS, F.col("rank").cast("int")))


def _apply_puts(cells: DataFrame, make_puts) -> DataFrame:
    """Cells plus puts, a put replacing the stored value at the same coordinate.

    ``make_puts(current_version, current_value)`` returns an array of
    ``struct(family, version, value)`` puts for the row's cell (evaluated on every
    row; rows other than the current version should return an empty array).  Puts
    keep the row key and qualifier of the cell they come from."""
    # Hash-partition on (row_key, qualifier): the window below and the final collapse
    # on the full coordinate are both clustered by it, even for puts that change the
    # family, so the whole update costs one shuffle.
    w = Window.partitionBy("row_key", "qualifier", "family")
    cur = (cells.repartition("row_key", "qualifier").withColumn("_cur_v", F.max("version").over(w))
           .withColumn("_cur_val", F.max_by("value", "version").over(w)))
    mine = F.struct(F.col("family").alias("family"), F.col("version").alias("version"),
                    F.col("value").alias("value"), F.lit(0).alias("prio"))
    puts = F.transform(make_puts(F.col("_cur_v"), F.col("_cur_val")),
                       lambda p: F.struct(p["family"].alias("family"), p["version"].alias("version"),
                                          p["value"].alias("value"), F.lit(1).alias("prio")))
    out = cur.select("row_key", "qualifier", F.inline(F.concat(F.array(mine), puts)))
    return (out.groupBy("row_key", "qualifier", "family", "version")
            .agg(F.max_by("value", "prio").alias("value"))
            .select(*CELL_COLUMNS))


def apply_puts(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """The cell table after a table of puts (cell columns); a put replaces the value
    stored at the same coordinate, and copies collapse."""
    tagged = (cells.select(*CELL_COLUMNS, F.lit(0).alias("_prio"))
              .unionByName(puts.select(*CELL_COLUMNS, F.lit(1).alias("_prio"))))
    return (tagged.groupBy(*COORD).agg(F.max_by("value", "_prio").alias("value"))
            .select(*CELL_COLUMNS))


def delete_newest_of(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """:func:`delete_latest_version` for the cells listed in ``keys`` (cell key columns)."""
    chosen = keys.select(*CELL).distinct().withColumn("_chosen", F.lit(True))
    marked = cells.join(chosen, CELL, "left")
    return delete_latest_version(marked, F.col("_chosen"))


def put_cells(cells: DataFrame, make_puts) -> DataFrame:
    """Apply puts derived from each cell's current version; see :func:`_apply_puts`."""
    return _apply_puts(cells, make_puts)


def delete_latest_version(cells: DataFrame, chosen: Column) -> DataFrame:
    """Drop only the newest version of each chosen cell; copies collapse."""
    w = Window.partitionBy(*CELL)
    return (cells.withColumn("_cur_v", F.max("version").over(w))
            .where(~(F.coalesce(chosen, F.lit(False)) & (F.col("version") == F.col("_cur_v"))))
            .dropDuplicates(COORD)
            .select(*CELL_COLUMNS))


def copy_column(cells: DataFrame, qualifier: str, src_family: str, dst_family: str) -> DataFrame:
    """Copy each row's current ``src_family:qualifier`` value to ``dst_family`` at the
    same version, replacing a destination value stored at that version."""
    def puts(cur_v: Column, cur_val: Column) -> Column:
        is_src = ((F.col("family") == src_family) & (F.col("qualifier") == qualifier)
                  & (F.col("version") == cur_v) & cur_val.isNotNull())
        put = F.struct(F.lit(dst_family).alias("family"), cur_v.alias("version"),
                       cur_val.alias("value"))
        return F.when(is_src, F.array(put)).otherwise(F.array().cast(
            "array<struct<family:string,version:bigint,value:string>>"))
    return _apply_puts(cells, puts)


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()
