"""The prefix trie against one built in plain Python."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from mlyard.llm import dialogues

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def plain_trie(conversations):
    member, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations:
        path = tuple((r or "", t or "") for r, t in turns or [])
        ends[path].append(conv)
        for d in range(len(path) + 1):
            member[path[:d]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in member:
        children[path[:-1]] += bool(path)
    for path, who in member.items():
        for d in range(len(path) + 1):
            saved[path[:d]] += (len(who) - 1) * len(path[-1][1].split()) if path else 0
            leaves[path[:d]] += not children[path]
    digest = lambda path: hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
    rows = [(min(w), len(p), min(member[p[:-1]]) if p else None, len(w), children[p], leaves[p], saved[p], digest(p)) for p, w in member.items()]
    return sorted(rows, key=repr)


def made_up_chats(seed, n):
    """Chats that often begin alike, made up for the test; a third are one and the same."""
    rnd = random.Random(seed)
    turn = lambda: (rnd.choice(["user", "assistant", None]), rnd.choice(["yes", "no", "a b  c", "", None]))
    same = [turn() for _ in range(4)]
    return [(i * 7 % 1000 - 20, same if i % 3 == 0 else [turn() for _ in range(rnd.randint(0, 6))]) for i in range(n)]


@pytest.mark.parametrize("shard_turns", [15, 200, 1 << 17])
def test_trie_matches_plain_python_for_any_number_of_shards(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(dialogues, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(dialogues, "LISTED", 7)
    chats = made_up_chats(2, 300)
    got = dialogues.prefix_trie(spark.createDataFrame([(*c, "x") for c in chats], SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == plain_trie(chats)


def test_odd_conversations(spark):
    long = [("user", "x " * 100_000), *[("user", "x")] * 400]
    chats = [(1, None), (2, []), (3, long), (3, long), (4, [("us", "erx")])]
    got = dialogues.prefix_trie(spark.createDataFrame([(*c, None) for c in chats], SCHEMA))
    assert sorted(map(tuple, got.collect()), key=repr) == plain_trie(chats)
    assert dialogues.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_closing_parentheses_in_deep_and_flat_sequences():
    deep = np.repeat([True, False], 5000)
    assert dialogues.closing(deep).tolist() == list(range(9999, 4999, -1))
    flat = np.array([True, *[True, False] * 5000, False])
    assert dialogues.closing(flat).tolist() == [10_001, *range(2, 10_001, 2)]
