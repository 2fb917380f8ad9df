"""Frequent phrases from small summaries against exact counts of made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd

from lumberyard.operators import phrases


def test_no_frequent_phrase_is_missed_and_counts_are_exact(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdefgh", weights=[9, 7, 5, 1, 1, 1, 1, 1], k=rng.randint(0, 12))) for _ in range(400)]
    texts += [None, "", "a b", " a \t b  a "]
    want: Counter = Counter()
    for text in texts:
        words = (text or "").split()
        want.update(" ".join(words[i:i + 3]) for i in range(len(words) - 2))
    total = sum(want.values())
    df = spark.createDataFrame([(t,) for t in texts], "value string").repartition(5)
    got = {r["phrase"]: (r["count"], r["share"]) for r in phrases.frequent_phrases(df, "value", one_in=30).collect()}
    assert got == {p: (n, n / total) for p, n in want.items() if n * 30 >= total}
    assert not phrases.frequent_phrases(df.limit(0), "value").collect()


def test_a_summary_lacks_at_most_its_share():
    rng = random.Random(2)
    exact, held, keep = Counter(), pd.Series(dtype="int64"), 10
    for _ in range(40):
        batch = Counter(int(rng.paretovariate(0.7)) for _ in range(100))
        exact.update(batch)
        held = phrases.summarised(held.add(pd.Series(batch), fill_value=0).astype("int64"), keep)
        assert len(held) <= keep
        assert all(n - held.get(k, 0) <= sum(exact.values()) / (keep + 1) and held.get(k, 0) <= n for k, n in exact.items())
