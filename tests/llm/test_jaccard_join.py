"""The exact Jaccard join against comparing all pairs.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lumberyard.llm import jaccard_join


def sets_of(texts: list[str | None], size: int) -> list[set]:
    split = [(t or "").lower().split() for t in texts]
    return [{tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set() for w in split]


def all_pairs(texts: list[str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets, root = sets_of(texts, size), list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and root[a] != root[b] and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def made_up_texts() -> list[str | None]:
    """Families of copies with all numbers of edits, and long passages shared by all."""
    rng = random.Random(3)

    def words(n: int) -> list[str]:
        return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]

    texts: list[str | None] = [None, "", " \n", "one", "ONE", "one two", "z " * 9000]
    passage = words(60)
    for length in (4, 12, 20, 35, 120, 400):
        base = words(length)
        for edits in range(0, 24):
            copy = list(base)
            for _ in range(edits * length // 200 + edits % 3):
                copy[rng.randrange(length)] = words(1)[0]
            texts.append(" ".join(copy + (passage if edits % 5 == 0 else [])))
    return texts


@pytest.mark.parametrize("percent", [80, 90])
def test_components_equal_comparing_all_pairs(spark, monkeypatch, percent):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "id long, text string, root int")
    want = all_pairs(texts, 3, percent)
    for limit in (250_000, 2000):  # small limits split families over groups and tasks
        monkeypatch.setattr(jaccard_join, "GROUP_SHINGLES", limit)
        monkeypatch.setattr(jaccard_join, "QUERY_SHINGLES", limit)
        found = jaccard_join.jaccard_components(docs, "id", size=3, percent=percent).collect()
        assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in found} == want
    assert not jaccard_join.jaccard_components(docs.limit(0), "id").collect()


def test_similar_sets_always_share_a_region():
    rng = np.random.default_rng(4)
    for size in [*range(1, 60), 500, 3000]:
        for percent in (80, 90):
            own = np.unique(rng.integers(0, 2 ** 63, size, dtype=np.uint64) * np.uint64(2))
            drop = int(size * (100 - percent) / 100)
            other = own[drop:]  # the smallest set that is still similar
            if drop and 100 * len(other) >= percent * size:
                assert set(jaccard_join.region_keys(own, percent)) & set(jaccard_join.region_keys(other, percent))
