"""SimHash groups against all pairs. Texts and fingerprints are made up."""

import random

import numpy as np
import pytest
import xxhash

from lodestar.llm import simhash
from lodestar.llm.components import components


def grouped(values, linked):
    """The least member reachable from each value, by comparing all pairs."""
    root = {v: v for v in values}
    find = lambda v: v if root[v] == v else find(root[v])
    for a in values:
        for b in values:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


def test_fingerprint_by_definition(spark):
    for text in (None, "", " \n", "One", "one TWO", "a b c", "Ä b\x0bc\td a b c é " * 40):
        words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").split(" ") for w in w.split()]
        rows = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        h = [xxhash.xxh64_intdigest(r.encode(), 42) for r in rows]
        bits = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)) if h else 0
        assert simhash.fingerprint_of(text) % 2**64 == bits


@pytest.mark.parametrize("most", [4096, 5])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, most):
    """Also with cells so small that most fingerprints take the finer grid."""
    monkeypatch.setattr(simhash, "MOST_IN_CELL", most)
    rng = random.Random(5)
    prints = {0, 2**64 - 1, 7}
    for _ in range(12):
        x = rng.getrandbits(64)
        for _ in range(25):
            prints.add(x)
            x ^= sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 5))})
    signed = [simhash._signed(x) for x in prints]
    near = lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3
    frame = spark.createDataFrame([(x,) for x in signed], "fp long")
    roots = {r.node: r.root for r in components(simhash.near_links(frame)).collect()}
    assert {x: roots.get(x, x) for x in signed} == grouped(signed, near)


def test_manhattan_is_a_lower_bound():
    x, y = np.random.default_rng(1).integers(0, 2**63, (2, 1000), np.uint64)
    bound = simhash._manhattan(simhash._counts(x), simhash._counts(y))
    assert (bound <= np.bitwise_count(x ^ y)).all() and bound.max() > 5


def test_documents_and_the_one_that_stays(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for i in range(12):
        text = rng.choices(words, k=120)
        rows += [(100 - 5 * i - k, " ".join(text[:60 - k] + text[60:]), "x", "clash") for k in range(3)] + [(i, " ".join(text), "x", None)] * (1 + i % 2)
    rows += [(None, "only here", "x", None), (500, None, "x", None), (501, "", "x", None), (501, "", "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, fp string").repartition(4)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = {r[0]: simhash.fingerprint_of(r[1]) for r in rows if r[0] is not None}
    groups = grouped(sorted(prints), lambda a, b: ((prints[a] ^ prints[b]) % 2**64).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == groups
    assert all(r.fingerprint == f"{simhash.fingerprint_of(t) % 2**64:016x}" for r in got for d, t, *_ in rows if d == r.doc_id)
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, {*groups.values(), None}))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0 and simhash.keep_one(docs.limit(0)).count() == 0


def test_long_paths_have_one_root(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in components(links).collect()}
    assert roots == {i: 0 for i in range(1, 61)} | {101: 100}
