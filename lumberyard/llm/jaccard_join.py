"""Exact self-join of documents by the Jaccard similarity of their word shingles.

Similar documents are partitioned into groups.  A task holds the token-group matrix of one
group: the union of its members' shingles and which member has which.  How much of a
document lies in the union bounds its similarity to every member, so only groups that it
may be similar to are opened and their members compared.

Which groups a document meets follows from a pigeonhole rule.  Two sets that are similar
enough differ in at most k shingles; if all shingles are dealt to k + 1 regions by their
hash, at least one region has the same shingles in both.  A digest of each region is thus a
key that similar documents never fail to share, and long passages that different documents
have in common do not make them meet.

Documents are first compared with one other that they share most regions with.  This
connects most of what is similar, and groups whose members are all connected to a document
already are not opened for it again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumberyard.llm.key_filter import key_filter, may_hold
from lumberyard.llm.lookup import looked_up
from lumberyard.llm.near_dup import shingles
from lumberyard.operators.graph import components
from lumberyard.sources.tables import read_table, stored

#: Shingles in a group, and in the documents that one task compares with it.
GROUP_SHINGLES, QUERY_SHINGLES = 250_000, 2_000_000
#: Least weight of a document, so that short ones do not crowd a group.
LEAST_WEIGHT = 1000
TAG_KEY, SUM_KEY = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=100_000)
def size_classes(size: int, percent: int) -> list[tuple[int, int]]:
    """Classes in which a set of ``size`` may meet a similar one, with their regions.

    Sizes of similar sets lie in one class or in neighbouring ones, so a set takes part in
    its own class and in the one below.  The smaller of two similar sets has a size in the
    class, which bounds in how many elements they differ."""
    found, number, low = [(0, 1)], 0, 1
    while low <= size:
        high = low * 100 // percent
        number += 1
        found = [found[-1], (number, high * (100 - percent) // percent + 1)]
        low = high + 1
    return found


def region_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """One key per class and region of a sorted set of uniform 64-bit hashes.  Sets that
    must be equal to be similar have none."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes, dtype=np.uint64)])
    keys = [np.zeros(0, np.uint64)]
    for number, regions in size_classes(len(hashes), percent):
        if regions > 1:
            place = np.arange(regions, dtype=np.uint64)
            edges = np.append(np.searchsorted(hashes, place * np.uint64(2 ** 64 // regions)), len(hashes))
            keys.append(np.diff(sums[edges]) * SUM_KEY + (place + np.uint64(number << 40)) * TAG_KEY)
    return np.concatenate(keys).view(np.int64)


def linked_members(members: pd.DataFrame, queries: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar documents, one of ``queries`` and one of the group ``members``, with
    one pair for each component (``root``) of members that a query is similar to."""
    sets = [np.frombuffer(s, np.uint64) for s in members["shingles"]]
    sizes, roots, docs = np.array([len(s) for s in sets]), members["root"].to_numpy(), members["doc"].to_numpy()
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    union, starts = np.unique(tokens, return_index=True)
    ends = np.append(starts[1:], len(tokens))
    found = []
    for doc, root, data in zip(queries["doc"], queries["root"], queries["shingles"]):
        own = np.frombuffer(data, np.uint64)
        at = np.minimum(np.searchsorted(union, own), len(union) - 1)
        at = at[union[at] == own]
        if 100 * len(at) < percent * len(own):
            continue
        uses = ends[at] - starts[at]
        cells = np.arange(uses.sum()) + np.repeat(starts[at] - np.cumsum(uses) + uses, uses)
        shared = np.bincount(owner[cells], minlength=len(sets))
        similar = np.flatnonzero((100 * shared >= percent * (len(own) + sizes - shared)) & (roots != root))
        found += [(doc, docs[similar[i]]) for i in np.unique(roots[similar], return_index=True)[1]]
    return found


def _sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc"], batch["text"]):
                hashes = shingles(text or "", size)
                rows.append((doc, len(hashes), hashlib.blake2b(hashes.tobytes(), digest_size=16).digest(),
                             region_keys(hashes, percent)))
            yield pd.DataFrame(rows, columns=["doc", "n_shingles", "same", "regions"])

    return docs.mapInPandas(sketch, "doc long, n_shingles long, same binary, regions array<long>")


def _compared(queries: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between ``queries`` (``group``, ``doc``, ``root``) and the
    members of the ``groups`` they ask for.  The queries of a group are dealt to as many
    tasks as they need."""
    weighed = sets.select("doc", "shingles", F.greatest(F.octet_length("shingles") / 8, F.lit(LEAST_WEIGHT)).alias("weight"))
    asked = queries.join(weighed, "doc")
    large = asked.groupBy("group").agg(F.ceil(F.sum("weight") / QUERY_SHINGLES).alias("parts"))
    asked = (asked.join(large.where("parts > 1"), "group", "left")
             .withColumn("part", F.pmod(F.xxhash64("doc"), F.coalesce("parts", F.lit(1).cast("long")))))
    held = (groups.join(large, "group").join(weighed, "doc")
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))

    def compare(members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = linked_members(members, queries, percent) if len(members) and len(queries) else []
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    columns = ["group", "part", "doc", "root", "shingles"]
    return (held.select(columns).groupBy("group", "part").cogroup(asked.select(columns).groupBy("group", "part"))
            .applyInPandas(compare, "a long, b long"))


def jaccard_components(docs: DataFrame, key: str, text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` (distinct runs of ``size`` words) and
    ``component_id``, the smallest key reachable over links.

    Two documents are linked if the intersection of their sets is at least ``percent`` of
    the union; no link between components is missed.  Words are separated by ASCII white
    space and A-Z are lower-cased.  A text of fewer than ``size`` words is one run; null
    texts and texts without words have none and are linked with nothing.  ``key`` must be a
    whole number; rows that share a key count as one document for links and are all
    returned.  An empty table gives no rows, and other columns do not matter."""
    own = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    sketches = stored(_sketches(own, size, percent), "sketches")

    # Documents with equal sets are one from here on.
    filled = sketches.where("n_shingles > 0").select("doc", "n_shingles", "same")
    classes = filled.groupBy("same").agg(F.min("doc").alias("first"), F.count("*").alias("uses"))
    members = stored(looked_up(filled, classes, "same", "uses").select("doc", "n_shingles", "first")
                     .unionAll(sketches.where("n_shingles = 0").selectExpr("doc", "n_shingles", "doc AS first")), "members")
    firsts = sketches.join(members.where("doc = first AND n_shingles > 0").select("doc").distinct(), "doc", "left_semi")
    hubs = stored(firsts.select("doc", F.explode("regions").alias("region")).groupBy("region")
                  .agg(F.min("doc").alias("hub"), F.max("doc").alias("last")).where("hub < last").select("region", "hub"), "hubs")
    known = key_filter(hubs, "region")

    def shared_regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            region = np.concatenate([*batch["regions"], np.zeros(0, np.int64)])
            doc = np.repeat(batch["doc"].to_numpy(), batch["regions"].map(len))
            kept = may_hold(known.value, region)
            yield pd.DataFrame({"doc": doc[kept], "region": region[kept]})

    met = stored(firsts.select("doc", "regions").mapInPandas(shared_regions, "doc long, region long")
                 .join(hubs, "region"), "met")
    best = (met.groupBy("doc", "hub").agg(F.count("*").alias("n")).groupBy("doc")
            .agg(F.max(F.struct("n", (-F.col("hub")).alias("hub"))).alias("best"))
            .select("doc", (-F.col("best.hub")).alias("hub")))
    best = stored(best, "nearest")

    wanted = key_filter(best.select(F.xxhash64("doc").alias("hash")), "hash")

    def with_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[may_hold(wanted.value, batch["hash"].to_numpy())]
            yield pd.DataFrame({"doc": batch["doc"], "shingles": [shingles(t, size).tobytes() for t in batch["text"]]})

    sets = stored(own.where("text IS NOT NULL").withColumn("hash", F.xxhash64("doc"))
                  .mapInPandas(with_sets, "doc long, shingles binary")
                  .join(best.select("doc"), "doc", "left_semi").dropDuplicates(["doc"]), "sets")

    def rooted(doc: str) -> list[Column]:
        return [F.col(doc).alias("doc"), F.col(doc).alias("root")]

    nearest = _compared(best.where("doc <> hub").select(F.col("hub").alias("group"), *rooted("doc")),
                        best.select(F.col("hub").alias("group"), *rooted("hub")).distinct(), sets, percent)
    linked = components(nearest)
    near = best.join(linked, F.col("doc") == F.col("node"), "left").select("doc", "hub", F.coalesce("root", "doc").alias("root"))

    # Groups hold documents with the same nearest one, connected and other ones apart.
    weight = F.greatest(F.octet_length("shingles") / 8, F.lit(LEAST_WEIGHT))
    families = stored(near.withColumn("apart", F.col("root") == F.col("doc"))
                      .join(sets.select("doc", weight.alias("weight")), "doc"), "families")
    slices = (families.groupBy("hub", "apart").agg(F.ceil(F.sum("weight") / GROUP_SHINGLES).alias("slices"))
              .where("slices > 1"))
    groups = stored(families.join(slices, ["hub", "apart"], "left").select(
        F.xxhash64("hub", "apart", F.pmod(F.xxhash64("doc"), F.coalesce("slices", F.lit(1).cast("long")))).alias("group"),
        "doc", "root"), "groups")

    cells = met.select("region", "doc").join(groups, "doc")
    open_regions = (cells.groupBy("region").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                    .where("low < high").select("region"))
    cells = stored(cells.join(open_regions, "region"), "cells")
    columns = cells.groupBy("region", F.col("group").alias("other")).agg(F.min("root").alias("low"), F.max("root").alias("high"))
    queries = stored(cells.join(columns, "region")
                     .where("group <= other AND NOT (low = root AND high = root)")
                     .select(F.col("other").alias("group"), "doc", "root").distinct(), "queries")
    further = _compared(queries, groups, sets, percent)
    joined = components(further.join(near.select(F.col("doc").alias("a"), F.col("root").alias("x")), "a")
                        .join(near.select(F.col("doc").alias("b"), F.col("root").alias("y")), "b")
                        .select(F.col("x").alias("a"), F.col("y").alias("b")))
    final = (near.join(joined, near["root"] == F.col("node"), "left")
             .select(F.col("doc").alias("first"), F.coalesce(joined["root"], near["root"]).alias("component")))
    return (members.join(final, "first", "left")
            .select(F.col("doc").alias(key), "n_shingles", F.coalesce("component", "first").alias("component_id")))


def document_jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 90 % of their three-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"), "doc_id", size=3, percent=90)
