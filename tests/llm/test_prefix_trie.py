"""The trie of conversation openings against a plain walk over all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from rowform.llm import prefix_trie
from rowform.llm.prefix_trie import conversation_trie

COLUMNS = "conv_id long, turn long, role string, text string, shard string, n long"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        childless = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(path))
        rows.add((
            convs[0], len(path), members[path[:-1]][0] if path else None, len(convs),
            sum(len(p) == len(path) + 1 for p in below), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("segment", [3, 512])
def test_nodes_match_a_plain_walk(spark, monkeypatch, segment):
    monkeypatch.setattr(prefix_trie, "SEGMENT", segment)
    monkeypatch.setattr(prefix_trie, "SHARD_BITS", 3)
    monkeypatch.setattr(prefix_trie, "BLOCK", 2)
    rng = random.Random(2)
    # Made-up turns: few different ones, so that many openings are shared.
    conversations = {i: [(rng.choice("ab"), rng.choice(["", "ü", "yes"])) for _ in range(rng.randint(1, 7))] for i in range(-4, 60)}
    conversations |= {i: conversations[7] for i in range(60, 90)} | {90: []}
    rows = [(c, None if t == 0 else t, r or None, x or None, "s", 1) for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "a", "b", "s", 1)], COLUMNS)
    found = conversation_trie(turns, spark.createDataFrame([(90,), (5,)], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_trie(conversations), key=str)


def test_no_conversations_have_no_nodes_and_repeated_turns_count(spark):
    turns = spark.createDataFrame([(1, 2, "a", "x", "", 0)] * 2, COLUMNS)
    assert conversation_trie(turns.limit(0)).count() == 0
    assert {r["depth"]: r["n_children"] for r in conversation_trie(turns).collect()} == {0: 1, 1: 1, 2: 0}
