"""Delimited member records (``name,age``) and the member table built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumberyard.functions.text import plain_int, split_tokens


def parse_members(lines: DataFrame, id_col: str = "member_id", line_col: str = "line") -> DataFrame:
    """``name`` exactly as written, ``age`` trimmed and read as an INT (else null)."""
    parts = split_tokens(F.col(line_col), ",")
    return lines.select(F.col(id_col).alias("member_id"),
                        F.get(parts, 0).alias("name"),
                        plain_int(F.get(parts, 1)).alias("age"))


def threshold_filter(df: DataFrame, col: str, bound: int) -> DataFrame:
    """Rows with ``col > bound`` strictly; nulls drop out."""
    return df.where(F.col(col) > bound)


def to_lines(members: DataFrame) -> DataFrame:
    """``name,age`` text with nulls written as ``null``."""
    return members.select(F.concat(F.coalesce("name", F.lit("null")), F.lit(","),
                                   F.coalesce(F.col("age").cast("string"), F.lit("null")))
                          .alias("value"))
