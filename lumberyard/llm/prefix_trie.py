"""Trie of the beginnings that conversations share.

A running digest names every beginning of a conversation.  Conversations are first grouped
by whole blocks of turns, through the digest at each block's end, so that equal stretches
meet as one row.  A block without a sibling is shared by the same conversations from end to
end; only where blocks that begin at the same node differ are their single turns grouped.

What lies below a node is added up without walking the trie.  Of the conversations with a
beginning, the one with the smallest key owns it; each conversation thus repeats the words
before the first turn it owns, and each leaf has one owner.  Both are sums over the members
of a node, and hold for its whole subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumberyard.llm.lookup import looked_up
from lumberyard.sources.tables import stored

#: Turns in a block.
BLOCK = 8
#: Keys that are joined to one text before they are digested in order.
PIECE = 4096
WORDS = r"[^\x20\x09-\x0D]+"


def _bytes(first: Column, second: Column) -> Column:
    return F.unhex(F.concat(F.lpad(F.hex(first), 16, "0"), F.lpad(F.hex(second), 16, "0")))


def _blocks(turns: DataFrame, conversations: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Blocks of each conversation; the root counts as a turn without text before the first."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    lines = turns.select(F.col(key).cast("long").alias("conv"), F.lit(1).alias("own"), F.col(turn).alias("turn"),
                         F.md5(F.concat(F.length(said[0]), F.lit(":"), *said)).alias("digest"),
                         F.regexp_count(said[1], F.lit(WORDS)).cast("long").alias("words"))
    roots = conversations.select(F.col(key).cast("long").alias("conv")).distinct().selectExpr(
        "conv", "0 AS own", "NULL AS turn", "'' AS digest", "0L AS words")
    in_order = Window.partitionBy("conv").orderBy("own", "turn", "digest")
    # Digests include the place of a turn, so their running XOR depends on the order.
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    placed = (lines.unionAll(roots).where("conv IS NOT NULL").withColumn("depth", F.row_number().over(in_order).cast("long") - 1)
              .withColumns({"a": F.xxhash64("depth", "digest"), "b": F.xxhash64("digest", "depth")})
              .withColumns({"a_now": F.bit_xor("a").over(so_far), "b_now": F.bit_xor("b").over(so_far),
                            "read": F.sum("words").over(so_far), "total": F.sum("words").over(Window.partitionBy("conv")),
                            "turns": F.count("*").over(Window.partitionBy("conv"))}))
    node = F.struct("depth", _bytes(F.col("a_now"), F.col("b_now")).alias("node"),
                    _bytes(F.col("a_now").bitwiseXOR(F.col("a")), F.col("b_now").bitwiseXOR(F.col("b"))).alias("parent"),
                    (F.col("read") - F.col("words")).alias("before"))
    return (placed.groupBy("conv", F.floor(F.col("depth") / BLOCK).alias("block"), "total", "turns")
            .agg(F.sort_array(F.collect_list(node)).alias("nodes"))
            .select("conv", "total", "nodes", F.element_at("nodes", 1)["parent"].alias("start"),
                    F.element_at("nodes", -1)["node"].alias("end"),
                    (F.element_at("nodes", -1)["depth"] == F.col("turns") - 1).alias("last")))


def _tallied(blocks: DataFrame, by: str) -> DataFrame:
    """Number of conversations, the first of them, and what they repeat and end."""
    return blocks.groupBy(by).agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.sum("repeated").alias("repeated"),
                                  F.sum("leaves").alias("leaves"),
                                  *[F.min(c).alias(c) for c in ("depth", "parent", "before") if c in blocks.columns])


def _by_turn(shapes: DataFrame, tallies: DataFrame) -> DataFrame:
    """Tallies of whole blocks as tallies of the single turns in them."""
    turns = shapes.join(tallies, "end").select("alone", "n", "first", "repeated", "leaves", F.inline("nodes"))
    return turns.where("alone").drop("alone").unionByName(_tallied(turns.where("NOT alone"), "node"))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of all keys that end at a node, from pieces that arrive in order."""
    node, state = None, hashlib.sha256()
    for batch in batches:
        ready = []
        for end, keys in zip(batch["node"], batch["keys"]):
            if end == node:
                state.update(b",")
            else:
                ready.append((node, state.hexdigest()))
                node, state = end, hashlib.sha256()
            state.update(keys.encode())
        yield pd.DataFrame(ready, columns=["node", "ends_sha256"]).dropna()
    yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"]).dropna()


def prefix_trie(turns: DataFrame, conversations: DataFrame, key: str, turn: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``conv_id`` is the smallest key of the conversations that begin so, ``n_convs`` their
    number, ``depth`` the number of turns, ``parent_conv_id`` the ``conv_id`` of the
    beginning one turn shorter.  ``n_children`` counts the ways to go on and ``n_leaves``
    the ends in the subtree.  ``saved_tokens`` are the words in the subtree that need not be
    read again if every shared beginning is read once.  ``ends_sha256`` digests the sorted
    keys of the conversations that end here.

    Turns are equal if role and text are, null being the same as empty.  They are ordered by
    ``turn``, null first, and turns of equal place by their digest.  ``conversations`` lists
    the keys, which are whole numbers; one without turns ends at the root.  Null keys are
    left out, repeated keys count once, repeated turns are turns of their own, and other
    columns do not matter.  Without conversations there are no rows."""
    blocks = stored(_blocks(turns, conversations, key, turn, role, text), "blocks")
    shapes = blocks.groupBy("end").agg(F.min("conv").alias("conv"), F.first("start").alias("start"), F.first("nodes").alias("nodes"))
    only = (shapes.groupBy("start").agg(F.min("end").alias("end"), F.count("*").alias("n")).where("n = 1")
            .select("end", F.lit(True).alias("single")))
    shapes = stored(shapes.join(only, "end", "left").select("end", "conv", "nodes", F.coalesce("single", F.lit(False)).alias("alone")), "shapes")

    def measured(conv: DataFrame, repeated: Column, leaves: Column) -> DataFrame:
        return conv.select("end", F.lit(1).cast("long").alias("n"), F.struct("conv", repeated.alias("repeated")).alias("first"),
                           repeated.alias("repeated"), leaves.alias("leaves"))

    nothing = F.lit(0).cast("long")
    owned = _by_turn(shapes.select("end", "nodes", "alone"), measured(shapes, nothing, nothing))
    children = owned.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    owned = stored(owned.join(children, "node", "left").select(
        "node", F.col("first.conv").alias("conv"), "before", F.coalesce("n_children", nothing).alias("n_children")), "owned")
    owners = owned.groupBy("conv").agg(F.min("before").alias("repeated"), F.max((F.col("n_children") == 0).cast("long")).alias("leaves"))

    members = blocks.join(owners, "conv", "left")
    tallies = _tallied(measured(members, F.coalesce("repeated", "total"), F.coalesce("leaves", nothing)), "end")
    nodes = _by_turn(shapes.select("end", "nodes", "alone"), tallies).join(owned.select("node", "n_children"), "node")
    ends = (blocks.where("last").groupBy(F.col("end").alias("node"), F.floor(F.col("conv") / PIECE).alias("piece"))
            .agg(F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("keys"))
            .repartition("node").sortWithinPartitions("node", "piece").select("node", "keys")
            .mapInPandas(_digests, "node binary, ends_sha256 string"))
    nodes = stored(nodes.join(ends, "node", "left").select(
        "parent", F.col("first.conv").alias("conv_id"), "depth", F.col("n").alias("n_convs"), "n_children",
        F.col("leaves").alias("n_leaves"),
        (F.col("repeated") - F.col("first.repeated") - (F.col("n") - 1) * F.col("before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")), "nodes")
    parents = owned.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"), "n_children")
    parents = parents.withColumnRenamed("n_children", "uses")
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return (looked_up(nodes.where("depth > 0"), parents, "parent", "uses").unionByName(root)
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
