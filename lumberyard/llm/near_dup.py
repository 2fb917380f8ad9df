"""Near-duplicate documents by b-bit MinHash.

Each document becomes the set of its hashed word shingles and a MinHash signature of
which only the lowest bit of each minimum is kept, packed into a few machine words.
Bands of whole minima generate candidates.  Documents with equal sets are reduced to one
representative first, and candidates are gathered into groups.  Inside a group, two
packed signatures are compared by counting bits: the share of equal bits, corrected for
bits that agree by chance, estimates the similarity.  Only pairs that may reach the
threshold are confirmed on their full sets.

Groups have no size limit.  They are dealt to blocks of like size, every pair of
blocks is compared in a task of its own, and a task returns the links of a spanning
forest rather than all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumberyard.llm.key_filter import key_filter, may_hold
from lumberyard.operators.graph import components
from lumberyard.sources.tables import read_table, stored

HASHES, ROWS = 320, 8
#: Estimates this far below the threshold are not confirmed: seven standard errors.
MARGIN = 0.2
BLOCK_DOCS, BLOCK_SHINGLES = 512, 500_000
COLUMNS = 8192
STEP = 2048

_random = np.random.Generator(np.random.PCG64(20))
BYTE_KEYS = _random.integers(0, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACE_KEYS = _random.integers(0, 2 ** 63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
HASH_KEYS = _random.integers(0, 2 ** 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.zeros(256, bool)
BLANK[[32, *range(9, 14)]] = True


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words.  Words are separated by
    ASCII white space and A-Z are lower-cased.  A shorter text is one run; a text without
    words has none."""
    codes = LOWER[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    inside = ~BLANK[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes))) if starts[0] == 0 else None
    if place is None:
        codes, inside = codes[starts[0]:], inside[starts[0]:]
        starts, ends = starts - starts[0], ends - starts[0]
        place = np.arange(len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))
    keyed = np.where(inside, BYTE_KEYS[codes] * PLACE_KEYS[place & 0xFFFF], np.uint64(0))
    words = _mixed(np.add.reduceat(keyed, starts) + (ends - starts).astype(np.uint64))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, np.uint64(size))
    for i in range(size):
        runs = _mixed(runs * np.uint64(0x9E3779B97F4A7C15) + words[i:len(words) - size + 1 + i])
    return np.unique(runs)


def signature(hashes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Packed lowest bits of the minima, and one key per band of whole minima."""
    minima = np.full(HASHES, 0xFFFFFFFF, np.uint64)
    for start in range(0, len(hashes), STEP):
        part = (hashes[start:start + STEP] * HASH_KEYS[:, None]) >> np.uint64(32)
        np.minimum(minima, part.min(axis=1), out=minima)
    bands = np.arange(HASHES // ROWS, dtype=np.uint64)
    for row in minima.reshape(-1, ROWS).T:
        bands = _mixed(bands * np.uint64(0x9E3779B97F4A7C15) + row)
    return np.packbits((minima & np.uint64(1)).astype(np.uint8)).tobytes(), bands.view(np.int64)


def _sketches(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, value in zip(batch["doc"], batch["text"]):
                hashes = shingles(value or "", size)
                if len(hashes):
                    packed, bands = signature(hashes)
                    rows.append((doc, len(hashes), hashlib.blake2b(hashes.tobytes(), digest_size=16).digest(),
                                 packed, bands))
                else:
                    rows.append((doc, 0, None, None, None))
            yield pd.DataFrame(rows, columns=["doc", "n_shingles", "same", "packed", "bands"])

    return docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).mapInPandas(
        sketch, "doc long, n_shingles long, same binary, packed binary, bands array<long>")


def _forest(found: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what ``found`` (a matrix of left by right documents) connects."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    for i, j in zip(*np.nonzero(found)):
        a, b = int(left[i]), int(right[j])
        if (x := top(a)) != (y := top(b)):
            parent[x] = y
            links.append((a, b))
    return links


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sets, in slices of the shingles."""
    sets = left + right
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    number = np.cumsum(uses > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    sizes = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int((uses > 1).sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        table = np.zeros((len(sets), COLUMNS), np.float32)
        table[owner[a:b], column[a:b] - start] = 1
        sizes += table[:len(left)] @ table[len(left):].T
    return sizes


def link_blocks(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links between two blocks of documents whose sets share ``percent`` of their union."""
    bits = [np.frombuffer(b"".join(side["packed"]), np.uint8).reshape(len(side), -1).view(np.uint64)
            for side in (left, right)]
    unequal = np.array([np.bitwise_count(row ^ bits[1]).sum(axis=1) for row in bits[0]])
    # Two different minima still agree in one bit half of the time.
    likely = 1 - 2 * unequal / HASHES >= percent / 100 - MARGIN
    rows, columns = likely.any(axis=1), likely.any(axis=0)
    if not rows.any():
        return []
    left, right = left[rows], right[columns]
    sets = [[np.frombuffer(s, np.uint64) for s in side["shingles"]] for side in (left, right)]
    shared = _shared(*sets).astype(np.int64)
    sizes = [np.array([len(s) for s in side]) for side in sets]
    union = sizes[0][:, None] + sizes[1][None, :] - shared
    found = (100 * shared >= percent * union) & likely[rows][:, columns]
    return _forest(found, left["doc"].to_numpy(), right["doc"].to_numpy())


def near_duplicates(docs: DataFrame, key: str, text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` (distinct runs of ``size`` words) and
    ``component_id``, the smallest key reachable over links.

    Two documents are linked if the intersection of their sets is at least ``percent`` of
    the union.  Candidates come from bands of minima: a pair right at 80 % is missed with
    a probability of 0.0006, one at 85 % of 0.000003.  Null texts and texts without words
    have no shingles and are linked with nothing.  ``key`` must be a whole number; rows
    that share a key count as one document for links and are all returned."""
    sketches = stored(_sketches(docs, key, text, size), "sketches")
    classes = sketches.where("same IS NOT NULL").groupBy("same").agg(F.min("doc").alias("first"))
    members = stored(sketches.select("doc", "n_shingles", "same").join(classes, "same", "left")
                     .select("doc", "n_shingles", F.coalesce("first", "doc").alias("first")), "classes")
    firsts = members.where("doc = first AND n_shingles > 0").select("doc").distinct()
    banded = sketches.join(firsts, "doc", "left_semi").select("doc", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc").alias("hub"), F.count("*").alias("n")).where("n > 1")
    candidates = banded.join(hubs, "band").where("doc <> hub").select(F.col("doc").alias("a"), F.col("hub").alias("b"))
    groups = components(candidates)

    # Blocks of a group: a hash deals its documents to as many as their number and shingles need.
    weight = F.greatest(F.col("n_shingles"), F.lit(BLOCK_SHINGLES // BLOCK_DOCS))
    grouped = stored(members.where("doc = first").select("doc", weight.alias("weight")).distinct()
                     .join(groups, F.col("doc") == F.col("node")).select("doc", "root", "weight"), "groups")
    large = (grouped.groupBy("root").agg(F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("blocks"))
             .where("blocks > 1"))
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    placed = (grouped.join(large, "root", "left")
              .select("doc", "root", F.pmod(F.xxhash64("doc"), blocks).alias("block"), (blocks - 1).alias("last")))

    # Texts are not moved: where they lie, a filter tells which may have candidates, and only
    # the sets of those are joined.
    wanted = key_filter(grouped.select(F.xxhash64("doc").alias("hash")), "hash")

    def with_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[may_hold(wanted.value, batch["hash"].to_numpy())]
            yield pd.DataFrame({"doc": batch["doc"], "shingles": [shingles(t, size).tobytes() for t in batch["text"]]})

    texts = (docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).where("text IS NOT NULL")
             .withColumn("hash", F.xxhash64("doc")).mapInPandas(with_sets, "doc long, shingles binary"))
    sets = (placed.join(texts, "doc").join(sketches.select("doc", "packed").where("packed IS NOT NULL"), "doc")
            .select("doc", "root", "block", "last", "packed", "shingles"))
    pairs = (sets.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))

    def link(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.drop_duplicates("doc")
        low, high = int(batch["low"].iloc[0]), int(batch["high"].iloc[0])
        left, right = batch[batch["block"] == low], batch[batch["block"] == high]
        found = link_blocks(left, right, percent) if len(left) and len(right) else []
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    links = (pairs.select("root", "low", "high", "doc", "block", "packed", "shingles")
             .groupBy("root", "low", "high").applyInPandas(link, "a long, b long"))
    linked = components(links)
    return (members.join(linked, F.col("first") == F.col("node"), "left")
            .select(F.col("doc").alias(key), "n_shingles", F.coalesce("root", "first").alias("component_id")))


def without_near_duplicates(docs: DataFrame, key: str, text: str = "text", size: int = 5,
                            percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest
    key."""
    extra = (near_duplicates(docs, key, text, size, percent).where(F.col(key) != F.col("component_id"))
             .select(F.col(key).alias("_extra")))
    return docs.join(extra, F.col(key) == F.col("_extra"), "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), "doc_id", size=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
