"""The trie of conversation openings against one that is built opening by opening."""

from __future__ import annotations

import random

import pytest

from journeylens.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def _expected(rows):
    """Each opening with its figures, found by going through all openings of all conversations."""
    members = {}
    for key, turns in rows:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(key)
    out = []
    for node, keys in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and m != n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        out.append((len(node), min(keys), parent, len(keys), len(children), len(leaves), saved))
    return sorted(out, key=str)


def _made_up_chats(count, seed=3):
    """Invented chats of few different turns, so that many open alike; one is long and comes twice."""
    pick = random.Random(seed)
    chats = [(i, [(pick.choice(["user", "bot"]), "ab"[: pick.randrange(3)]) for _ in range(pick.randrange(6))]) for i in range(count)]
    long = [("user", f"turn {i}") for i in range(150)]
    return chats + [(count, long), (count + 1, long[:120]), (count + 2, long), (7, None), (7, [(None, None), (None, "é")])]


@pytest.mark.parametrize("at_once", [10_000, 9])
def test_nodes_equal_brute_force(spark, at_once):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", at_once)
    try:
        rows = _made_up_chats(250)
        nodes, ends = prefix_trie(spark.createDataFrame([*rows, (None, [("user", "no key")])], SCHEMA))
        found = nodes.drop("path").collect()
        assert sorted(map(tuple, found), key=str) == _expected(rows)
        depth = {r.path: r.depth for r in nodes.collect()}
        assert sorted((r.conv_id, depth[r.path]) for r in ends.collect()) == sorted((key, len(turns or [])) for key, turns in rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_without_conversations_and_without_turns(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == 0
    nodes, _ = prefix_trie(spark.createDataFrame([(4, []), (2, None)], SCHEMA))
    assert [tuple(r)[1:] for r in nodes.collect()] == [(0, 2, None, 2, 0, 1, 0)]
