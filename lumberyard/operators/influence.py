"""Weight of each node in a network of weighted links without direction.

A node's score is a small equal share plus what its partners pass on, each in proportion to
the weights of its links.  The scores are found by repeated passing; each round also looks
back at the round before (Chebyshev's method), which needs about a third of the rounds that
plain passing does.  Rounds end once a bound on the remaining error of every single score,
not just of their sum, is within the tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lumberyard.sources.tables import stored


def influence(links: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """``score`` of each ``node`` of ``links`` (``a``, ``b``, positive ``weight``; one row per pair).

    Scores sum to 1 and lie within the relative ``tolerance`` of the exact ones.  ``a`` and ``b``
    have the same type; no node is linked with itself.  Without links there are no scores.

    A round moves one number per link.  What a node receives is added up before the shuffle,
    and a node with very many partners is a skewed key that adaptive joins split."""
    ways = stored(links.select("a", "b", "weight").unionAll(links.select("b", "a", "weight")), "ways")
    strength = ways.groupBy("a").agg(F.sum("weight").alias("strength"))
    count, total = strength.agg(F.count("*"), F.sum("strength")).first()
    if not count:
        return strength.select(F.col("a").alias("node"), F.lit(0.0).alias("score"))
    shares = stored(ways.join(strength.withColumnRenamed("a", "b"), "b")
                    .select("a", "b", (F.col("weight") / F.col("strength")).alias("share")), "shares")
    # Passing alone would leave scores in proportion to strength, which makes them a good start.
    start = F.col("strength") / total
    nodes = strength.select(F.col("a").alias("node"), start.alias("strength"), start.alias("score"), start.alias("before"))
    pull = 1.0
    while True:
        passed = (shares.join(nodes.select(F.col("node").alias("b"), "score"), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.sum(F.col("share") * F.col("score")).alias("passed")))
        reached = nodes.join(passed, "node").withColumn("next", (1 - damping) / count + damping * F.col("passed"))
        seen = Observation()
        reached = stored(reached.observe(seen, F.max(F.abs(F.col("next") - F.col("score")) / F.col("strength")).alias("change"),
                                         F.max(F.col("strength") / F.col("next")).alias("reach")), "scores")
        # Later rounds can add no more than this sum of a geometric series to any score.
        if seen.get["change"] * seen.get["reach"] * damping / (1 - damping) <= tolerance:
            return reached.select("node", F.col("next").alias("score"))
        nodes = reached.select("node", "strength", (F.col("before") + pull * (F.col("next") - F.col("before"))).alias("score"),
                               F.col("score").alias("before"))
        pull = 1 / (1 - damping ** 2 / 2) if pull == 1 else 1 / (1 - damping ** 2 * pull / 4)
