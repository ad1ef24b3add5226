"""The conversation trie against a plain dictionary of prefixes.  All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from cohortlab.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def trie_by_brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    nodes: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for k in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:k]), []).append(c)
    parents = {p[:-1] for p in nodes if p}
    out = set()
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        ends = sorted(c for c in members if len(conversations[c]) == len(path))
        out.add((
            min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
            sum(len(p) == len(path) + 1 for p in below), sum(p not in parents for p in below),
            sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return out


def made_up(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations from few different turns, so that many begin alike; one in three is a copy of the same one."""
    rnd = random.Random(seed)
    words = ["", "hi", "ça va", "yes 😀", "no"]
    common = [("system", "be kind"), ("user", "hi"), ("assistant", "no")]
    return {
        rnd.randrange(10**6) - 1000: common if rnd.random() < 1 / 3
        else [("user", rnd.choice(words)) for _ in range(rnd.choice([0, 1, 2, 3, 5, 9]))]
        for _ in range(n)
    }


@pytest.mark.parametrize("shard_turns", [16_384, 40, 3])
def test_trie_equals_brute_force(spark, shard_turns):
    conversations = made_up(1, 300)
    rows = [(c, k, r, t, 7) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_trie(turns, ids, shard_turns).collect()]
    assert len(got) == len(set(got)) and set(got) == trie_by_brute_force(conversations)


def test_long_conversation_and_many_ends(spark):
    long = [("user", str(k % 7)) for k in range(3000)]
    conversations = {5: long, 9: long[:2500] + [("user", "other")]}
    rows = [(c, k, r, t, 7) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    short = [(c, 0, "user", "stop", 7) for c in range(10_000, 35_000)]
    got = {(r.conv_id, r.depth): r for r in prefix_trie(spark.createDataFrame(rows + short, SCHEMA)).collect()}
    assert len(got) == 1 + 3000 + 1 + 1
    assert got[5, 0].n_leaves == 3 and got[5, 2500].n_children == 2 and got[5, 1].saved_tokens == 2500
    ends = ",".join(str(c) for c in range(10_000, 35_000))
    assert got[10_000, 1].ends_sha256 == hashlib.sha256(ends.encode()).hexdigest()


def test_odd_rows(spark):
    rows = [
        (1, None, None, "first", 0), (1, 2, "user", None, 0), (1, 1, "user", "x", 0), (1, 1, "user", "x", 0),  # a repeated row
        (2, 3, "", "first", 0), (2, 4, "user", "x", 0), (None, 1, "user", "nobody", 0),
        (3, 1, "a", "b:c", 0), (4, 1, "a:b", "c", 0),  # role and text don't run together
    ]
    want = trie_by_brute_force({
        1: [("", "first"), ("user", "x"), ("user", "x"), ("user", "")], 2: [("", "first"), ("user", "x")],
        3: [("a", "b:c")], 4: [("a:b", "c")],
    })
    assert {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()} == want
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
