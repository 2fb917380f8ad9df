"""Order in time across slices and batches, against plain loops over made-up moments."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from lumberyard.operators.messages import settled_cells
from lumberyard.operators.timelines import longest_gaps, with_last_known


@pytest.mark.parametrize("slice_ms", [1, 7, 10_000])
def test_last_known_and_gaps_do_not_depend_on_slices(spark, slice_ms):
    rng = random.Random(slice_ms)
    rows = [(key, t, rng.choice([None, None, f"v{t}"])) for key in ("hot", "b") for t in sorted(rng.sample(range(-50, 200), 60))]
    rows.append(("one", 5, None))
    df = spark.createDataFrame(rows, "k string, t long, v string")
    got = {(r["k"], r["t"]): r["known"] for r in with_last_known(df, ["k"], "t", "v", "known", slice_ms).collect()}
    last: dict[str, str | None] = {}
    for key, t, value in rows:
        last[key] = value or last.get(key)
        assert got[key, t] == last[key]
    gaps = {r["k"]: (r["gap"], r["since"]) for r in longest_gaps(df, ["k"], "t", slice_ms).collect()}
    for key in ("hot", "b"):
        times = [t for k, t, _ in rows if k == key]
        widest = max(b - a for a, b in zip(times, times[1:]))
        assert gaps[key] == (widest, next(a for a, b in zip(times, times[1:]) if b - a == widest))
    assert gaps["one"] == (None, None)


def test_the_highest_partition_wins_in_any_order(spark):
    cells = [("r", "cf1", "name", 7, "low", 0), ("r", "cf1", "name", 7, "high", 2), ("r", "cf1", "name", 7, "mid", 1),
             ("r", "cf1", "name", 8, "only", 0)]
    for rows in (cells, cells[::-1], cells * 2):
        df = spark.createDataFrame(rows, "row_key string, family string, qualifier string, version long, value string, partition int")
        assert sorted(r["value"] for r in settled_cells(df).collect()) == ["high", "only"]
