"""Relational database tables over JDBC.

Connection settings are arguments; nothing here names a host or a credential.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                properties: dict[str, str] | None = None,
                column_types: str | None = None) -> None:
    """Write ``df`` to ``table``; ``column_types`` sets the database column types."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()


def range_scan(spark: SparkSession, url: str, table: str, column: str, lo: int, hi: int,
               slices: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Rows with ``lo <= column <= hi`` read in ``slices`` parallel slices.

    The partition bounds only split the work; the ``between`` filter (pushed to the
    database) is what bounds the rows."""
    r = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
         .option("partitionColumn", column).option("lowerBound", str(lo))
         .option("upperBound", str(hi + 1)).option("numPartitions", str(slices)))
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r.load().where(F.col(column).between(lo, hi))
