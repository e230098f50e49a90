"""The trie of conversation openings against a brute-force version."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from grainline.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string, part string"


def brute_openings(conversations):
    """``conversations`` maps ids to lists of ``(role, text)``."""
    members = defaultdict(list)
    for i, said in conversations.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(i)
    children = defaultdict(list)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)

    def below(opening):
        return [opening, *[x for child in children[opening] for x in below(child)]]

    rows = []
    for opening, ids in members.items():
        own = below(opening)
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(opening))))
        rows.append((
            min(ids), len(opening), min(members[opening[:-1]]) if opening else None, len(ids), len(children[opening]),
            sum(not children[x] for x in own), sum((len(members[x]) - 1) * len(x[-1][1]) for x in own if x),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=repr)


def found(spark, conversations, ids=None):
    rows = [(i, k, r, t, "x", None) for i, said in conversations.items() for k, (r, t) in enumerate(said)]
    random.Random(1).shuffle(rows)
    return sorted(map(tuple, prefix_trie.opening_trie(spark, spark.createDataFrame(rows, TURNS), ids).collect()), key=repr)


def invented(seed, n):
    """Conversations made up for the test, many of them with the same opening, some equal, one long."""
    rng = random.Random(seed)
    said = lambda k: ("user" if k % 2 == 0 else "assistant", rng.choice(["", "a", "été", "x" * 40]))
    made = {i: [said(k) for k in range(rng.choice([1, 2, 3, 5]))] for i in range(n)}
    made |= {1000 + i: [("user", "hello"), ("assistant", "hi")] for i in range(n)}
    made[5000] = [said(k) for k in range(900)]
    return made


def test_openings_match_brute_force_whatever_the_ranges(spark):
    conversations = invented(1, 120)
    expected = brute_openings(conversations)
    adaptive = "spark.sql.adaptive.coalescePartitions.enabled"
    for coalesce, partitions in (("true", "8"), ("false", "3"), ("false", "40")):
        spark.conf.set(adaptive, coalesce)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            assert found(spark, conversations) == expected
        finally:
            spark.conf.set(adaptive, "true")
            spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_odd_conversations(spark):
    ids = spark.createDataFrame([(1,), (7,), (None,)], "conv_id long")
    said = {1: [("", "")], 2: [("", ""), ("user", "")], 3: [("user", "a")]}
    assert found(spark, said, ids) == brute_openings(said | {7: []})
    assert found(spark, {}) == []
    assert found(spark, {}, ids) == brute_openings({1: [], 7: []})
    rows = [(1, None, None, "a", "x", "y"), (1, 3, "user", None, "x", "y"), (None, 1, "user", "a", "x", "y"), (2, 0, "", "a", "x", "y")]
    got = prefix_trie.opening_trie(spark, spark.createDataFrame(rows, TURNS)).collect()
    assert sorted(map(tuple, got), key=repr) == brute_openings({1: [("", "a"), ("user", "")], 2: [("", "a")]})


def test_range_minima_match_their_definition():
    import numpy as np

    values = np.random.default_rng(1).integers(0, 5, 37)
    minima = prefix_trie.RangeMinimum(values)
    first, last = np.triu_indices(37)
    assert minima.of(first, last).tolist() == [values[a : b + 1].min() for a, b in zip(first, last)]
    for least in range(6):
        at = np.arange(37)
        right = [next((k for k in range(i, 36) if values[k + 1] < least), 36) for i in at]
        left = [next((k for k in range(i, -1, -1) if values[k] < least), -1) for i in at]
        assert minima.right_extent(at, np.full(37, least)).tolist() == right
        assert minima.left_extent(at, np.full(37, least)).tolist() == left
