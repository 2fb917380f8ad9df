"""Joining rows to a table of keys when some keys are on a great share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys on more than one in so many rows are frequent, so there are at most so many of them.
SHARE = 1000


def looked_up(rows: DataFrame, table: DataFrame, key: str, uses: str) -> DataFrame:
    """``rows`` joined to the row of ``table`` that has the same ``key``; keys in ``table``
    are unique and ``uses`` tells how many of ``rows`` have each.

    Rows of frequent keys stay where they are and get a broadcast copy of the at most
    ``SHARE`` table rows; all others are joined by a shuffle, in which no key is hot."""
    total = table.agg(F.sum(uses)).first()[0] or 0
    frequent = F.col(uses) * SHARE > total
    hot, cold = table.where(frequent).drop(uses), table.where(~frequent).drop(uses)
    return (rows.join(F.broadcast(hot), key)
            .unionByName(rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(cold, key)))
