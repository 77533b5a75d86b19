"""The trie of conversation beginnings against one built in memory."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from campaignlens.llm import prefixes


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = set()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        parents = {other[:-1] for other in below if other}
        saved = sum((len(members[o]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", o[-1][1])) for o in below if o)
        ends = ",".join(str(conv) for conv in sorted(convs) if len(conversations[conv]) == len(node))
        out.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(other) == len(node) + 1 for other in below), sum(other not in parents for other in below), saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("largest", [prefixes.LARGEST_SHARD, 0.2])
def test_against_a_trie_in_memory(spark, monkeypatch, largest):
    monkeypatch.setattr(prefixes, "LARGEST_SHARD", largest)
    draw = random.Random(4)
    # Made-up turns: few distinct ones, so that beginnings are shared.
    said = [("user", "hello there"), ("user", ""), ("bot", "hello there"), ("", "a  b\tc")]
    conversations = {i: draw.choices(said, k=draw.randint(0, 5)) for i in range(120)}
    conversations |= {i: [said[0]] * 3 for i in range(500, 560)} | {900: draw.choices(said, k=400)}
    rows = [(c, i or None, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost")], "conv_id long, turn long, role string, text string")
    turns = turns.withColumns({name: F.lit("x") for name in ("node", "depth", "parent", "words")})
    named = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    found = prefixes.prefix_trie(turns.repartition(4), named)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain_trie(conversations)))


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefixes.prefix_trie(turns).count() == 0


def test_queue_spills():
    draw, queue, want = random.Random(6), prefixes.SpillingQueue(room=50), {}
    for _ in range(3_000):
        key = (draw.randint(0, 200), b"n")
        queue.push(key, (1, 2, key[0]))
        want[key] = want.get(key, 0) + 1
    assert len(queue.files) > 50
    for key in sorted(want):
        assert queue.take(key) == (want[key], 2 * want[key], key[0] * want[key])
    assert queue.take((999, b"n")) == (0, 0, 0)
