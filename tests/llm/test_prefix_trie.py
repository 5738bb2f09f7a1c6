"""The prefix trie against one built node by node; all turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from marlin.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(rows, ids=()):
    said = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(said[c])] for c in {*said, *ids}}
    members, children = defaultdict(list), defaultdict(int)
    for c in sorted(turns):
        for d in range(len(turns[c]) + 1):
            members[tuple(turns[c][:d])].append(c)
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, who in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(who) - 1) * len(path[-1][1].encode()) if path else 0
    nodes = set()
    for path, who in members.items():
        ends = hashlib.sha256(",".join(str(c) for c in who if len(turns[c]) == len(path)).encode()).hexdigest()
        parent = members[path[:-1]][0] if path else None
        nodes.add((who[0], len(path), parent, len(who), children[path], leaves[path], saved[path], ends))
    return nodes


@pytest.fixture(scope="module")
def rows():
    rng, rows = random.Random(3), []
    for conv in range(-20, 160):
        for turn in range(rng.choice([1, 2, 5, 9, 14])):
            rows.append((conv, turn, "ab"[turn % 2], rng.choice(["yes", "yes", "yes", "nö"]), "clash"))
    rows += [(k, turn, "a", "the same for many", None) for k in range(1000, 3100) for turn in range(2)]
    rows += [(500, None, None, None, None), (500, 0, None, "x", None), (501, None, "", "", None), (None, 0, "a", "b", None)]
    return rows + [(502, 1, "a", "twice", None)] * 2 + [(503, 0, "a", "long " * 9000, None)]


@pytest.mark.parametrize("block", [1, 3, 8])
def test_equals_plain_trie(spark, rows, block):
    turns, ids = spark.createDataFrame(rows, SCHEMA).repartition(5), [7, 9000, -500]
    listed = spark.createDataFrame([(i,) for i in [*ids, None]], "conv_id long")
    found = [tuple(r) for r in prefix_trie.conversation_trie(turns, listed, block).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(rows, ids)


def test_without_turns_or_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.conversation_trie(nothing).count() == 0
    (root,) = prefix_trie.conversation_trie(nothing, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert (root.conv_id, root.depth, root.n_convs, root.n_children, root.n_leaves, root.saved_tokens) == (3, 0, 2, 0, 1, 0)
