"""Benchmark items in documents against a full alignment. Texts are made up."""

import random

from lodestar.llm import decontaminate as d


def least_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, x in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != x)))
        row = new
    return min(row)


def changed(rng, text, n):
    text = list(text)
    for _ in range(n):
        i = rng.randrange(len(text))
        text[i:i + 1] = rng.choice([[], ["q"], [text[i], "ž"]])
    return "".join(text)


def test_items_within_the_budget_are_found(spark):
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choices("abcdeéhnst漢", k=rng.randint(2, 7))) for _ in range(n))
    items = [(i, text(rng.randint(9, 40))) for i in range(12)] + [(50, None), (51, "short"), (52, "the same item twice, with forty characters"), (53, "the same item twice, with forty characters")]
    rows = [(0, None, 1), (1, "", 1), (2, text(300), 1)]
    for i, item in items[:12] * 3:
        edits = rng.choice([0, 1, len(item) // 20, len(item) // 20 + 2, len(item) // 8])
        rows.append((len(rows), text(rng.randint(0, 60)) + changed(rng, item, edits) + text(rng.randint(0, 20)), 1))
    rows += [(90, items[3][1].upper().replace(" ", " \n "), 1), (90, items[3][1].upper().replace(" ", " \n "), 1), (91, items[12 + 2][1] + "!", 1), (92, items[0][1] + items[1][1], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits int").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in d.overlaps(docs, benchmark).collect()}
    want = {}
    for i, t, _ in rows:
        for k, item in items:
            item = d.normalized(item)
            if len(item) >= 40 and (n := least_edits(item, d.normalized(t))) <= int(0.05 * len(item)):
                want[i, k] = n
    assert got == want and len(want) > 20
    clean = d.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i, *_ in rows if i not in {x for x, _ in want})
    assert d.overlaps(docs.limit(0), benchmark).count() == 0 == d.overlaps(docs, benchmark.limit(0)).count()


def test_several_blocks_of_items(spark, monkeypatch):
    monkeypatch.setattr(d, "BLOCK_CHARS", 60)
    items = [(i, f"number {i} of some questions that nobody has asked yet {i * 7919}") for i in range(4)]
    docs = spark.createDataFrame([(i, "before " + t + " after") for i, t in items] + [(9, "clean")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in d.overlaps(docs, benchmark).collect() if not r.edits}
    assert got == {(i, i) for i in range(4)}
    assert [r.doc_id for r in d.without_benchmark(docs, benchmark).collect()] == [9]


def test_short_items_must_match_whole_words(spark):
    """Questions under 40 characters, made up for the test, at every place of a text."""
    items = spark.createDataFrame([(1, "Who wrote Middlemarch"), (2, "7 times 8"), (3, "is it so 1"), (4, "yes"), (5, None), (6, " ")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "who wrote\nMIDDLEMARCH"), (2, "Tell me who wrote Middlemarch now"), (3, "who wrote Middlemarches"), (4, "who wrote Middlemerch"),
        (5, "xwho wrote Middlemarch"), (6, "yes"), (7, None), (8, "and is it so 1"), (9, "is it so 12"), (10, "")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in d.overlaps(docs, items).collect()}
    assert found == {(1, 1, 0), (2, 1, 0), (8, 3, 0)}
    assert {r.doc_id for r in d.without_benchmark(docs, items).collect()} == {3, 4, 5, 6, 7, 9, 10}
