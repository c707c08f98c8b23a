"""The tree of shared openings against plain dictionaries. Chat turns are made up."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np

from lodestar.llm import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, conv_id_ string"


def expected(rows, more=()):
    convs = defaultdict(list, {c: [] for c in more})
    for c, turn, role, text, _ in rows:
        if c is not None:
            convs[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in convs.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, path in sorted(paths.items()):
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def subtree(path):
        below = [subtree(c) for c in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    return sorted((m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children[p]), *subtree(p),
                   sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, m in members.items())


def found(df):
    return sorted(map(tuple, df.collect()))


def test_against_dictionaries(spark, monkeypatch):
    """Shared openings, ties, NULLs, empty and long texts, repeated rows, windows over parts of a conversation."""
    monkeypatch.setattr(prefix_tree, "STRETCH", 3)
    rng = random.Random(3)
    rows = []
    for c in [*range(-3, 60), 10**12, 10**12 + 1]:
        path = [rng.choice(["a b", "a", "", None, "ü  x\ty"]) for _ in range(rng.choice([1, 2, 3, 7]))]
        rows += [(c, i or None, rng.choice(["user", None]) if i == 2 else "user", text, "x") for i, text in enumerate(path)]
    rows += [(70, 1, "user", "same", ""), (70, 1, "user", "same", ""), (70, 1, "user", "other", ""), (None, 0, "user", "lost", ""), (71, 0, "user", "w " * 50_000, "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    more = [900, 5, -8]
    assert found(prefix_tree.openings(turns, spark.createDataFrame([(c,) for c in more], "conv_id long"))) == expected(rows, more)


def test_one_conversation_and_none(spark):
    rows = [(4, 1, "user", "hi there", "")]
    assert found(prefix_tree.openings(spark.createDataFrame(rows, SCHEMA))) == expected(rows)
    assert found(prefix_tree.openings(spark.createDataFrame([], SCHEMA))) == []


def test_tour_in_any_layout(spark):
    """A list whose neighbours lie in different tasks."""
    order = np.random.default_rng(2).permutation(500).tolist()
    arcs = spark.createDataFrame(list(zip(order, [*order[1:], -1])), "arc long, following long")
    assert dict(map(tuple, prefix_tree.tour_places(arcs).collect())) == {a: 500 - i for i, a in enumerate(order)}
