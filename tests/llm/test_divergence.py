"""Source divergence against a plain reading of its definition.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from lumberyard.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows: list[tuple], least: int, top: int) -> set[tuple]:
    holding, uses = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = TERM.findall((text or "").translate(LOWER))
        uses[lang or "", source or ""].update(found)
        holding[lang or ""].update(set(found))
    out = set()
    for lang in holding:
        kept = [t for t, n in holding[lang].items() if n >= least]
        own = {s: c for (l, s), c in uses.items() if l == lang}

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // total for t in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o) for o in own if o != s]
            more = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


def test_divergence_equals_its_definition(spark, monkeypatch):
    rng = random.Random(1)
    vocabulary = ["Apple", "pear", "é́", "漢字", "ÄPFEL", "x", "a_b", "don't", "𝒳y"] + [f"w{chr(97 + i)}" for i in range(12)]
    rows = [(" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))), rng.choice(["en", "de", None]),
             rng.choice(["s1", "s2", "S2", "", None])) for _ in range(150)]
    rows += [(None, "en", "silent"), ("", None, None), ("12 !?", "xx", "only"), ("rare", "xx", "other"), ("long " * 5000, "en", "s1")] * 2
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 AS term", "2 AS count")
    want = expected(rows, 5, 3)
    assert {tuple(r) for r in divergence.source_divergence(docs, least_docs=5, top=3).collect()} == want
    monkeypatch.setattr(divergence, "SLICE_CELLS", 20)
    monkeypatch.setattr(divergence, "TABLE_BYTES", 300)
    assert {tuple(r) for r in divergence.source_divergence(docs, least_docs=5, top=3).collect()} == want
    assert not divergence.source_divergence(docs.limit(0)).collect()
