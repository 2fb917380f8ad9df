"""The trie of shared beginnings against one built in memory.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from lumberyard.llm import prefix_trie


def expected(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(own) - 1) * len(node[-1][1].split() if node else "")
        if node:
            children[node[:-1]].append(node)
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        rows.append((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children[node]),
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_equals_one_built_in_memory(spark, monkeypatch):
    rng = random.Random(2)
    conversations: dict[int, list[tuple]] = {0: [], 3: [], 5: [("user", "a b")] * 60}
    for conv in range(10, 120):
        base = rng.choice(list(conversations.values()))
        conversations[conv] = base[:rng.randint(0, len(base))] + [
            (rng.choice(["user", "bot", ""]), rng.choice(["", "Hi there", "hi there", "one two\tthree"])) for _ in range(rng.randint(0, 12))]
    conversations |= {conv: conversations[20] for conv in range(200, 260)}
    rows = [(conv, None if i == 0 else i, role or None, text or None, "x")
            for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)] + [(None, 1, "user", "lost", "x")]
    turns = spark.createDataFrame(rows, "c long, turn int, role string, text string, depth string")
    keys = spark.createDataFrame([(c,) for c in conversations] * 2 + [(None,)], "c long")
    monkeypatch.setattr(prefix_trie, "PIECE", 7)
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns, keys, "c").collect()), key=str) == expected(conversations)
    assert not prefix_trie.prefix_trie(turns.limit(0), keys.limit(0), "c").collect()
