"""Text, JSON-lines and compressed delimited files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per ``\\n``-terminated line of the text files under ``path`` (column ``value``)."""
    return spark.read.option("lineSep", "\n").text(path)


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column text DataFrame as lines; fails if ``path`` already exists."""
    lines.write.mode("errorifexists").option("lineSep", "\n").text(path)


def json_lines_scan(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """JSON-lines files with the schema inferred from the data.

    When ``columns`` is given, the result has exactly those columns in that order;
    a column no file mentions comes back as null text."""
    df = spark.read.json(path)
    if columns is None:
        return df
    present = set(df.columns)
    return df.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c)
                       for c in columns])


# How delimited exports write a null field, and the characters they escape.
NULL_MARKER = "\\N"
ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}


def _escaped(value: Column) -> Column:
    for char, written in ESCAPES.items():
        value = F.replace(value, F.lit(char), F.lit(written))
    return F.coalesce(value, F.lit(NULL_MARKER))


def _unescaped(field: Column) -> Column:
    """The value of a field.  Escaped backslashes are set apart first, so that what
    follows one is not taken for an escape."""
    def restore(part: Column) -> Column:
        for char, written in ESCAPES.items():
            if char != "\\":
                part = F.replace(part, F.lit(written), F.lit(char))
        return part
    parts = F.split(field, r"\\\\")
    return F.when(field != NULL_MARKER, F.array_join(F.transform(parts, restore), "\\"))


def export_tsv_snappy(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with Snappy-compressed tab-separated text, one line per row.

    Tabs, line breaks and backslashes inside values are escaped and null is ``\\N``, so
    every value can be read back as it was."""
    line = F.concat_ws("\t", *[_escaped(F.col(c).cast("string")) for c in df.columns])
    df.select(line.alias("value")).write.mode("overwrite").option("compression", "snappy").text(path)


def reload_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an export written by :func:`export_tsv_snappy` with the given schema."""
    fields = F.split("value", "\t")
    return (spark.read.option("lineSep", "\n").text(path)
            .select(*[_unescaped(fields[i]).cast(f.dataType).alias(f.name)
                      for i, f in enumerate(StructType.fromDDL(schema))]))
