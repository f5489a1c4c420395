"""The prefix trie of conversations against one held in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tablecheck.llm import prefixes
from tablecheck.llm.double_array import DoubleArray

_random = random.Random(5)

# Made-up conversations: many of equal and of nested turns, a long one, and null texts.
CONVERSATIONS = {i: [("user" if d % 2 else None, _random.choice(["yes", "no", None, "ß"])) for d in range(_random.randrange(5))] for i in range(200)}
CONVERSATIONS |= {500 + i: [("user", "hot"), ("assistant", "same")] for i in range(300)} | {-3: [("user", str(i // 2)) for i in range(300)]}


def _in_memory():
    members, children = defaultdict(list), defaultdict(set)
    said = {c: [(r or "", t or "") for r, t in turns] for c, turns in CONVERSATIONS.items()}
    for c, turns in said.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(turns[d - 1])
    saved, leaves = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:d]] += not children[node]
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(said[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        yield min(own), len(node), parent, len(own), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()


@pytest.mark.parametrize("shard_turns", [prefixes.SHARD_TURNS, 100, 20])
def test_equals_a_trie_in_memory(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefixes, "SHARD_TURNS", shard_turns)
    rows = [(c, d, r, t, "clash") for c, turns in CONVERSATIONS.items() for d, (r, t) in enumerate(turns)] + [(None, 0, "user", "x", "clash")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, key string")
    every = spark.createDataFrame([(c,) for c in CONVERSATIONS], "conv_id bigint")
    found = [tuple(r) for r in prefixes.prefix_nodes(turns, every).collect()]
    assert sorted(found, key=str) == sorted(_in_memory(), key=str)
    assert prefixes.prefix_nodes(turns.limit(0)).count() == 0


def test_double_array_leads_every_sequence_to_its_own_node():
    draw = np.random.default_rng(1)
    sequences = list({tuple(draw.integers(1, 400, draw.integers(0, 6))) for _ in range(3000)})
    trie = DoubleArray(np.array([i for s in sequences for i in s]), np.array([len(s) for s in sequences]))
    nodes = {}
    for depth, active, places in trie.walk():
        for i, node in zip(active, places):
            assert nodes.setdefault(node, sequences[i][:depth]) == sequences[i][:depth]
    assert len(set(nodes.values())) == len(nodes) and len(trie.check) < 4 * len(nodes) + 1000
