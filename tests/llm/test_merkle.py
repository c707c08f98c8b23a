"""The manifest against a plain recursive version. Documents are made up."""

from hashlib import sha256
from itertools import groupby
from zlib import crc32

import pytest

from pyspark.sql import functions as F

from lodestar.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def row_hash(*values):
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climbs(level):
    """The root over ``level`` and the siblings of each of its nodes."""
    under, siblings = [[i] for i in range(len(level))], [[] for _ in level]
    while len(level) > 1:
        pairs = [range(i, min(i + 2, len(level))) for i in range(0, len(level), 2)]
        for pair in pairs:
            for i in pair:
                for leaf in under[i]:
                    siblings[leaf] += [("L" if j < i else "R", level[j]) for j in pair if j != i] or [("", "")]
        level, under = [hashed(*(level[i] for i in p)) for p in pairs], [sum((under[i] for i in p), []) for p in pairs]
    return level[0], siblings


def folded(node, siblings):
    for side, other in siblings:
        node = hashed(other, node) if side == "L" else hashed(node, other)
    return node


def check(spark, rows, span=merkle.SPAN):
    """Some rows have one character more than recorded."""
    docs = spark.createDataFrame(rows, SCHEMA)
    more = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, 1).otherwise(0)
    return merkle.check_rows(docs, ["doc_id", "source", "lang", "n_chars", "text"], {"n_chars": F.col("n_chars") + more}, span=span).collect()


def expected(rows):
    by_lang = lambda r: (r[2] is not None, (r[2] or "").encode())
    leaf = lambda r, more=0: row_hash(r[0], r[3], r[2], None if r[4] is None else r[4] + more, r[1])
    groups = [sorted(g, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for _, g in groupby(sorted(rows, key=by_lang), by_lang)]
    trees = [climbs([leaf(r) for r in g]) for g in groups]
    root, above = climbs([t[0] for t in trees])
    out = []
    for group, (subroot, siblings), over in zip(groups, trees, above):
        for r, mine in zip(group, siblings):
            path = mine + over
            now = folded(leaf(r, r[0] is not None and crc32(str(r[0]).encode()) % 7 == 0), path)
            out.append((r[0], leaf(r), subroot, root, hashed(*(d for _, d in path)), now, now == root))
    return out


@pytest.mark.parametrize("span", [1, 2, 10])
def test_every_row_against_the_plain_tree(spark, span):
    """Groups of one, of odd sizes and without a name; NULLs, empty and repeated texts."""
    rows = [(i, f"text {i % 5}", ["en", "de", "en", "", None, "en", "ä"][i % 7], "web" if i % 3 else None, i if i % 4 else None) for i in range(45)]
    rows += [(100, None, "one", "", 3), (101, "", "fr", "x", 0), (None, "no id", "en", "x", 5), (102, "ü\n" * 40_000, "fr", "x", 80_000)]
    found = check(spark, rows, span)
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected(rows)))
    assert {r.verified for r in found} == {True, False}


def test_one_row_and_none(spark):
    rows = [(3, "only", "en", "web", 4)]
    assert list(map(tuple, check(spark, rows))) == expected(rows)
    assert check(spark, []) == []
