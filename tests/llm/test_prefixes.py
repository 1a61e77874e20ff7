"""The trie of conversation beginnings against a plain dictionary of prefixes, on made-up turns."""

import collections
import hashlib
import random

import numpy as np
import pytest

from wreckyard.llm import prefixes

COLUMNS = "conv_id long, turn long, role string, text string, depth int"


def plain_trie(talks):
    members = collections.defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[talks[c][:d]].append(c)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, held in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(held) - 1) * len(node[-1][1].encode()) if node else 0
    ends = {node: ",".join(str(c) for c in held if talks[c] == node) for node, held in members.items()}
    return {
        (held[0], len(node), members[node[:-1]][0] if node else None, len(held), children[node], leaves[node], saved[node], hashlib.sha256(ends[node].encode()).hexdigest())
        for node, held in members.items()
    }


@pytest.mark.parametrize("stretch", [2, 3, 4096])
def test_trie_equals_plain_prefixes(spark, monkeypatch, stretch):
    monkeypatch.setattr(prefixes, "STRETCH", stretch)
    monkeypatch.setattr(prefixes, "SHARD_ROWS", 50)
    monkeypatch.setattr(prefixes, "ID_RANGE", 7)
    draw = random.Random(2)
    rows, talks = [], collections.defaultdict(list)
    for c in range(-3, 60):
        for turn in range(draw.choice([1, 2, 5, 5, 14])):
            rows.append((c * 11, turn if turn else None, draw.choice(["user", None]) if turn > 3 else "user", draw.choice(["é", "no", None]) if turn % 3 else "same", 1))
    rows += rows[:3]
    for r in sorted(rows, key=lambda r: [(x is not None, x or "") if not isinstance(x, int) else (True, x) for x in r[:4]]):
        talks[r[0]].append((r[2] or "", r[3] or ""))
    turns = prefixes.numbered(spark.createDataFrame(rows, COLUMNS))
    bare = spark.createDataFrame([(5000, None, None, None), (None, 1, "user", "left out")], "conv_id long, position long, role string, text string")
    got = [tuple(r) for r in prefixes.prefix_trie(turns.unionByName(bare)).collect()]
    want = plain_trie({c: tuple(t) for c, t in talks.items()} | {5000: ()})
    assert len(got) == len(want)
    assert set(got) == want


def test_no_conversations_give_no_nodes(spark):
    assert prefixes.prefix_trie(prefixes.numbered(spark.createDataFrame([], COLUMNS))).count() == 0


def test_slots_are_minimal_and_verified():
    digests = np.random.default_rng(4).integers(0, 1 << 63, (20_000, 2), dtype=np.uint64)
    table = prefixes.SlotTable(digests[:15_000])
    assert sorted(table.slots(digests[:15_000])) == list(range(15_000))
    assert (table.slots(digests[15_000:]) == -1).all()
    assert list(prefixes.SlotTable(digests[:0]).slots(digests[:2])) == [-1, -1]
