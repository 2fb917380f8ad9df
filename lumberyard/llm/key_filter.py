"""Filter of fixed size that tells where the keys of a set of any size may lie.

Rows without a wanted key can be dropped where they are read, before any shuffle.  The
filter never misses a wanted key; the others that it lets through cost work, not results."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


def key_filter(keys: DataFrame, hashed: str) -> Broadcast:
    """Two megabytes of bits, one set for each value of the whole-number column ``hashed``."""
    bit = F.pmod(hashed, F.lit(BITS))
    cells = (keys.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 32).alias("cell"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 32 AS int)))").alias("bits")).toPandas())
    bits = np.zeros(BITS // 32, np.uint32)
    bits[cells["cell"].astype("int64")] = cells["bits"]
    return keys.sparkSession.sparkContext.broadcast(bits)


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of ``hashes`` may be among the keys of the filter."""
    at = hashes % BITS
    return (bits[at // 32] >> (at % 32).astype(np.uint32)) & np.uint32(1) == 1
