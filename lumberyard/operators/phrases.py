"""Frequent phrases, found in memory that does not grow with the number of phrases.

A first pass keeps summaries of bounded size (Misra and Gries): of each batch of phrases
only the most frequent are kept, less the count of the first one left out.  A count in the
sum of all summaries is thus too low by a known share of all phrases at most, which leaves
few candidates and misses none.  A second pass counts the candidates exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumberyard.sources.tables import stored

#: Phrases that a summary keeps, as a multiple of those that can be frequent.
ROOM = 4


def phrases(texts: DataFrame, text: str, size: int) -> DataFrame:
    """Every run of ``size`` words of each text; spaces and tabs separate words."""
    words = F.regexp_extract_all(text, F.lit(r"[^ \t]+"), F.lit(0))
    runs = F.transform(F.sequence(F.lit(1), F.size("w") - size + 1), lambda i: F.array_join(F.slice("w", i, size), " "))
    return (texts.select(words.alias("w")).where(F.size("w") >= size).select(F.explode(runs).alias("phrase")))


def summarised(counts: pd.Series, keep: int) -> pd.Series:
    """The ``keep`` largest counts, less the next one."""
    counts = counts.sort_values(ascending=False)
    return counts if len(counts) <= keep else counts[:keep][counts[:keep] > counts.iloc[keep]] - counts.iloc[keep]


def frequent_phrases(texts: DataFrame, text: str, size: int = 3, one_in: int = 1000) -> DataFrame:
    """Phrases that make up at least one in ``one_in`` of all phrases, with exact counts.

    Null texts and texts of fewer than ``size`` words have no phrases."""
    keep = ROOM * one_in

    def summary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, total = pd.Series(dtype="int64"), 0
        for batch in batches:
            total += len(batch)
            held = summarised(held.add(batch["phrase"].value_counts(), fill_value=0).astype("int64"), keep)
        yield pd.DataFrame({"phrase": [None, *held.index], "n": [total, *held]})

    found = phrases(texts, text, size)
    # The row without a phrase counts all of them.
    estimates = stored(found.mapInPandas(summary, "phrase string, n long").groupBy("phrase").agg(F.sum("n").alias("n")), "phrases")
    total = estimates.where("phrase IS NULL").agg(F.sum("n")).first()[0] or 0
    # An estimate lacks at most total / keep, so fewer than 2 * one_in phrases pass here.
    likely = estimates.where(F.col("phrase").isNotNull() & (F.col("n") >= total / one_in - total / keep)).select("phrase")
    return (found.join(F.broadcast(likely), "phrase", "left_semi").groupBy("phrase").agg(F.count("*").alias("count"))
            .where(F.col("count") * one_in >= total).withColumn("share", F.col("count") / F.lit(total)))
