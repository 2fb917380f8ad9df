"""How far the sources of a corpus differ in their use of words.

Every partition folds whole documents into stripes: a hash table that holds, for each term
of a language, how many documents of each source use it and how often.  A full table is
emitted and a new one begun, so memory does not grow with the corpus.  Stripes are merged
by term.  The merged stripes of frequent terms are dealt to slices, and each slice emits
its share of the divergence between sources and its most telling terms.

All arithmetic is on whole numbers, so results are the same in any order of the work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumberyard.sources.tables import read_table, stored

#: Text that a task folds into one table of stripes.
TABLE_BYTES = 32 * 1024 * 1024
#: Terms times sources of one slice.
SLICE_CELLS = 4_000_000

_letters = bytearray(b" " * 128 + bytes(range(128, 256)))
for _code in range(26):
    _letters[65 + _code] = _letters[97 + _code] = 97 + _code
TERM_BYTES = bytes(_letters)


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, lower-cased, and of non-ASCII characters, of a UTF-8 text."""
    return text.translate(TERM_BYTES).split()


def fold(texts: list[bytes], source: np.ndarray, names: np.ndarray) -> pd.DataFrame:
    """Stripes of the terms of some documents: a row per term and source with its uses, and
    one without a source with the number of documents."""
    found = [terms(text) for text in texts]
    doc = np.repeat(np.arange(len(found)), [len(f) for f in found])
    table = pa.array(list(chain.from_iterable(found)), pa.binary()).dictionary_encode()
    term, known = table.indices.to_numpy().astype(np.int64), max(1, len(table.dictionary))
    docs = np.bincount(np.unique(doc * known + term) % known)
    cells, uses = np.unique(term * len(names) + source[doc], return_counts=True)
    held = table.dictionary.to_numpy(zero_copy_only=False)
    return pd.DataFrame({"term": np.concatenate([held, held[cells // len(names)]]),
                         "source": np.concatenate([np.full(len(held), None), names[cells % len(names)]]),
                         "count": np.concatenate([docs[:len(held)], uses])})


def _stripes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        piece = batch["text"].map(len).cumsum() // TABLE_BYTES
        for (lang, _), own in batch.groupby(["lang", piece]):
            source, names = pd.factorize(own["source"])
            yield fold(own["text"].tolist(), source, names.to_numpy()).assign(lang=lang)


def shares(counts: np.ndarray, total: np.ndarray, kept: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 2) / (total + 2 * kept)), by long division, so that no
    count is too large for 64 bits."""
    rest, whole = counts + 2, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        whole = whole * 1000 + rest // (total + 2 * kept)
        rest %= total + 2 * kept
    return whole + 1


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _slice_divergence(stripes: pd.DataFrame, sources: pd.DataFrame, top: int) -> pd.DataFrame:
    """Divergences that the terms of one slice add, and the slice's best terms."""
    sources = sources.sort_values("source", ignore_index=True)
    lang, names, totals = sources["lang"].iloc[0], sources["source"].to_numpy(), sources["total"].to_numpy()
    kept = int(sources["kept"].iloc[0])
    sums = np.zeros((len(names), len(names)), np.int64)
    found = []
    if len(stripes):
        term = stripes["term"].to_numpy()
        counts = np.zeros((len(term), len(names)), np.int64)
        row = np.repeat(np.arange(len(term)), stripes["sources"].map(len))
        counts[row, np.searchsorted(names, np.concatenate(stripes["sources"].to_numpy()))] = np.concatenate(
            stripes["counts"].to_numpy())
        p = shares(counts, totals, kept)
        whole = shares(counts.sum(axis=1), np.int64(totals.sum()), kept)
        for i in range(len(names)):
            sums[i, i + 1:] = sums[i + 1:, i] = _difference(p[:, i:i + 1], p[:, i + 1:]).sum(axis=0)
            more = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > whole))
            value = _difference(p[more, i], whole[more])
            best = sorted(zip(-value, term[more]))[:top]
            found += [(lang, names[i], "term", item, -value) for value, item in best]
    found += [(lang, a, "pair", b, sums[i, j]) for i, a in enumerate(names) for j, b in enumerate(names) if i != j]
    return pd.DataFrame(found, columns=["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      least_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for each source of
    each language.

    Rows of part ``pair`` give the divergence from every other source of the language;
    those of part ``term`` the ``top`` terms that the source uses more than the language as
    a whole.  Terms count if at least ``least_docs`` documents of the language hold them.
    With smoothed shares p and q in billionths, a term adds (p-q)**2 / (p+q), rounded down.

    Null texts, languages and sources count as empty ones.  A source without terms is
    compared all the same; a language without frequent terms has divergences of 0.  Equal
    values rank by name.  Repeated rows are documents of their own, an empty table gives no
    rows, and other columns do not matter."""
    own = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"),
                      F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
                      F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    folded = own.mapInPandas(_stripes, "term binary, source string, count long, lang string")
    # One shuffle by term serves both groupings.
    merged = (folded.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"))
              .groupBy("lang", "term").agg(
                  F.max(F.when(F.col("source").isNull(), F.col("count"))).alias("docs"),
                  F.collect_list(F.when(F.col("source").isNotNull(), F.struct("source", "count"))).alias("cells"))
              .where(F.col("docs") >= least_docs))
    kept = stored(merged.select("lang", F.col("term").cast("string").alias("term"),
                                F.col("cells.source").alias("sources"), F.col("cells.count").alias("counts")), "stripes")

    totals = (kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("cell"))
              .groupBy("lang", F.col("cell.sources").alias("source")).agg(F.sum("cell.counts").alias("total")))
    groups = stored(own.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                    .join(kept.groupBy("lang").agg(F.count("*").alias("kept")), "lang", "left")
                    .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"),
                            F.coalesce("kept", F.lit(0)).alias("kept")), "sources")
    cells = groups.groupBy("lang").agg((F.count("*") * F.max("kept")).alias("cells")).agg(F.max("cells")).first()[0]
    slices = max(1, math.ceil((cells or 0) / SLICE_CELLS))
    dealt = kept.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int"))
    everywhere = groups.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    found = (dealt.groupBy("lang", "slice").cogroup(everywhere.groupBy("lang", "slice"))
             .applyInPandas(lambda stripes, sources: _slice_divergence(stripes, sources, top),
                            "lang string, source string, part string, item string, value long"))
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = F.expr("row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)")
    return summed.withColumn("rank", ranked).where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of all sources of the documents, with the terms that tell them apart."""
    return source_divergence(read_table(spark, data_dir, "documents"))
