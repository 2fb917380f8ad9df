"""Scores of a small made-up network against the exact solution of its equations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lumberyard.operators.influence import influence


def solution(weights: dict[tuple, int], damping: float = 0.85) -> dict:
    nodes = sorted({n for pair in weights for n in pair})
    place = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (a, b), n in weights.items():
        w[place[a], place[b]] = w[place[b], place[a]] = n
    passed = damping * w / w.sum(axis=0)
    scores = np.linalg.solve(np.eye(len(nodes)) - passed, np.full(len(nodes), (1 - damping) / len(nodes)))
    return dict(zip(nodes, scores))


def test_every_score_is_near_the_exact_one(spark):
    rng = random.Random(3)
    # A hub with every customer, a chain, a pair of its own, and random links.
    weights = {("hub", f"c{i}"): 1 + i % 3 for i in range(60)} | {("alone", "only"): 7}
    weights |= {(f"a{i}", f"c{i + d}"): 1 for i in range(12) for d in (0, 1)}
    weights |= {(f"a{rng.randrange(12)}", f"c{rng.randrange(60)}"): rng.randint(1, 9) for _ in range(40)}
    links = spark.createDataFrame([(a, b, n) for (a, b), n in weights.items()], "a string, b string, weight long")
    got = {r["node"]: r["score"] for r in influence(links).collect()}
    assert got == pytest.approx(solution(weights), rel=1e-3)
    assert sum(got.values()) == pytest.approx(1, abs=1e-9)
