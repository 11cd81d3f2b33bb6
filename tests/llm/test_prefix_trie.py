"""Beginnings of conversations against plain sets of all prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carechain.llm import prefix_trie


def _expected(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(int)
    for p in members:
        if p:
            children[p[:-1]] += 1
    out = set()
    for p, ids in members.items():
        below = [q for q in members if q[:len(p)] == p]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].split()) for q in below if q)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(p))
        out.add((min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), children[p], sum(not children[q] for q in below), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def conversations():
    # Made-up turns: few different ones, so that many conversations start alike; a few are long, some empty.
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["a b c", "", "d e", "a bc"]))
    made = {c: [turn() for _ in range(rng.randrange(7))] for c in range(-3, 150)}
    long = [turn() for _ in range(45)]
    return made | {1000 + k: long[:rng.randrange(46)] + [turn()] * (k % 3) for k in range(25)}


@pytest.mark.parametrize("nodes", [100_000, 20])
def test_equal_plain_sets(spark, conversations, nodes, monkeypatch):
    monkeypatch.setattr(prefix_trie, "TRIE_NODES", nodes)
    rows = [(c, k or None, r or None, t or None, c) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 1, "user", "x", 1)], "conv_id long, turn long, role string, text string, node long")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie.conversation_beginnings(table, ids).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == _expected(conversations)


def test_locates_where_paths_part():
    # Paths over two symbols, with the hash of a prefix written out as the prefix itself.
    rng = random.Random(1)
    trie, seen = prefix_trie.ZFastTrie(), []
    for k in range(300):
        turns = "".join(rng.choice("ab") for _ in range(rng.randrange(1, 15)))
        path = b"".join(turns[:d].rjust(prefix_trie.HASH).encode() for d in range(1, len(turns) + 1))
        node, _ = trie.locate(path)
        common = max((len(s) for s in seen if turns.startswith(s)), default=0)
        assert common <= node.depth <= len(turns)
        trie.insert(path, [0] * len(turns), 1, k)
        assert trie.locate(path)[0].depth == len(turns)
        seen.append(turns)
    assert len(list(trie.expanded())) == 1 + len({s[:d] for s in seen for d in range(1, len(s) + 1)})


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.conversation_beginnings(none).isEmpty()
    assert prefix_trie.conversation_beginnings(none, spark.range(2).select(F.col("id").alias("conv_id"))).collect()[0]["n_convs"] == 2
