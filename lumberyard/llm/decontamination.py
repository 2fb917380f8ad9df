"""Find benchmark text inside training documents, to keep test items out of training.

The word windows of all benchmark items form a hash set that is broadcast; documents
are scanned once.  Hashing every window of every document is not needed: any window of
ten words holds a whole run of five words that starts at a multiple of six, so only
those anchors are hashed and looked up.  Each hit is then verified on the actual words
of the windows around the anchor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumberyard.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Benchmarks of more distinct windows are joined by a shuffle instead of being broadcast.
BROADCAST_WINDOWS = 5_000_000


def words(text: Column) -> Column:
    """Words of a text: runs of ASCII letters and digits and of all other non-ASCII
    characters, in their original case.  Null has no words."""
    return F.coalesce(F.array_remove(F.split(text, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _anchor(run: Column) -> Column:
    return F.xxhash64(F.lower(F.array_join(run, " ")))


def _spelled(run: Column) -> Column:
    return F.translate(F.array_join(run, " "), UPPER, LOWER)


def _anchor_shape(window: int) -> tuple[int, int]:
    """Words in an anchor, and the step between anchors, so that every window of the
    given length holds a whole anchor."""
    return (window + 1) // 2, window + 1 - (window + 1) // 2


def benchmark_windows(benchmark: DataFrame, window: int, item: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows (``run``, lower-case, ``size`` words) with the items that hold
    them.  An item shorter than ``window`` is one window; one without words has none."""
    found = benchmark.select(F.col(item).cast("string").alias("item"), words(F.col(text)).alias("w"))
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1))),
                       lambda i: F.slice("w", i, window))
    return (found.where(F.size("w") > 0)
            .select("item", F.least(F.size("w"), F.lit(window)).alias("size"), F.explode(runs).alias("run"))
            .groupBy(_spelled(F.col("run")).alias("spelled"), "size")
            .agg(F.collect_set("item").alias("items"), F.first("run").alias("run")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str, text: str = "text",
                       item: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """One row per document: ``n_words``, the ``hits`` (an array of word positions from 0
    that lie inside a benchmark window) and the sorted ``items`` found.

    Rows of ``docs`` that share a ``key`` are reported together: their words add up and
    their hits are joined.  A null key is a key like any other.  Empty tables, null and
    empty texts give no hits.  The benchmark may have any size."""
    windows = benchmark_windows(benchmark, window, item, item_text)
    counts = {row["size"]: row["count"] for row in windows.groupBy("size").count().collect()}
    small = sum(counts.values()) <= BROADCAST_WINDOWS
    sizes = sorted(counts) or [window]

    anchors, known = [], None
    for size in sizes:
        length, step = _anchor_shape(size)
        # Position -1 stands for the document itself, so that all documents are kept.
        anchors.append(F.when(F.size("w") >= length, F.transform(
            F.sequence(F.lit(0), F.size("w") - length, F.lit(step)),
            lambda i: F.struct(F.lit(size).alias("size"), i.alias("at"),
                                                 _anchor(F.slice("w", i + 1, length)).alias("hash")))))
        part = windows.where(F.col("size") == size).select(
            "size", F.explode(F.transform(F.sequence(F.lit(1), F.lit(step)),
                                          lambda i: _anchor(F.slice("run", i, length)))).alias("hash"))
        known = part if known is None else known.unionAll(part)
    itself = F.array(F.struct(F.lit(0).alias("size"), F.lit(-1).alias("at"), F.lit(0).cast("long").alias("hash")))
    nothing = F.slice(itself, 1, 0)
    known = known.distinct().select(F.col("size").alias("known_size"), F.col("hash").alias("known_hash"))

    exploded = (docs.select(F.col(key).alias("key"), words(F.col(text)).alias("w"))
                .select("key", "w", F.explode(F.concat(itself, *[F.coalesce(a, nothing) for a in anchors])).alias("a")))
    # Around a hit anchor lie the windows whose first anchor it is.
    size, at = F.col("a.size"), F.col("a.at")
    step = size + 1 - F.floor((size + 1) / 2).cast("int")
    first = F.greatest(at - step + 1, F.lit(0))
    last = F.least(at, F.size("w") - size)
    same_anchor = (size == F.col("known_size")) & (F.col("a.hash") == F.col("known_hash"))
    same_window = (F.col("c.spelled") == F.col("_spelled")) & (F.col("size") == F.col("_size"))
    items = windows.select(F.col("spelled").alias("_spelled"), F.col("size").alias("_size"), "items")

    def windows_around(near: Column, offset: Column, last: Column) -> Column:
        return F.transform(F.sequence(first, last), lambda i: F.struct(
            i.alias("at"), _spelled(F.slice(near, i + 1 - offset, size)).alias("spelled")))

    if small:
        scanned = (exploded.join(F.broadcast(known), same_anchor, "left")
                   .where((F.col("a.at") < 0) | F.col("known_hash").isNotNull()))
        around = F.when((at >= 0) & (last >= first), windows_around(F.col("w"), F.lit(0), last))
        candidates = scanned.select("key", size.alias("size"), F.when(at < 0, F.size("w")).alias("n_words"),
                                    F.explode_outer(around).alias("c"))
        verified = (candidates.join(F.broadcast(items), same_window, "left")
                    .where(F.col("n_words").isNotNull() | F.col("items").isNotNull()))
    else:
        # Anchors move with the few words around them; the documents' own rows are not joined.
        scanned = (exploded.where((at >= 0) & (last >= first))
                   .select("key", "a", last.alias("last"), F.slice("w", first + 1, last - first + size).alias("near"))
                   .join(known, same_anchor, "left_semi"))
        hits = (scanned.select("key", size.alias("size"), F.explode(windows_around(F.col("near"), first, F.col("last"))).alias("c"))
                .join(items, same_window))
        whole = exploded.where(at < 0).select("key", size.alias("size"), F.size("w").alias("n_words"))
        verified = hits.unionByName(whole, allowMissingColumns=True)
    span = F.when(F.col("items").isNotNull(), F.struct(F.col("c.at").alias("at"), "size"))
    return (verified.groupBy("key")
            .agg(F.coalesce(F.sum("n_words"), F.lit(0)).alias("n_words"),
                 F.collect_set(span).alias("spans"), F.collect_set("items").alias("found"))
            .select(F.col("key").alias(key), "n_words",
                    F.array_sort(F.array_distinct(F.flatten(F.transform(
                        "spans", lambda s: F.sequence(s["at"], s["at"] + s["size"] - 1))))).alias("hits"),
                    F.array_sort(F.array_distinct(F.flatten("found"))).alias("items")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold any benchmark window."""
    hit = find_contamination(docs, benchmark, key, text).where(F.size("hits") > 0).select(F.col(key).alias("_hit"))
    return docs.join(hit, docs[key].eqNullSafe(F.col("_hit")), "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, with a digest of the items found."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                               key="doc_id")
    n_hit = F.size("hits").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
