"""Removal of repeated strings against a plain search. Texts are made up."""

import hashlib
import random

import pytest

from lodestar.llm import queries, repeats

L = 130


def expected(rows, length, keep_first):
    """rows: (id, text) in document order. The bytes that stay of each, and the runs removed."""
    seen, out = {}, []
    raws = [(t or "").encode() for _, t in rows]
    for d, raw in enumerate(raws):
        for i in range(len(raw) - length + 1):
            seen.setdefault(raw[i:i + length], []).append((d, i))
    for d, raw in enumerate(raws):
        gone = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            places = seen[raw[i:i + length]]
            if len(places) > 1 and (not keep_first or places[0] != (d, i)):
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(raw, gone) if not g), runs))
    return out


def made_up():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(60), text(45), "ab" * 200, "z" * 300]
    rows = []
    for i in range(30):
        parts = [text(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            s = rng.choice(shared)
            a = rng.randint(0, 40)
            parts += [s[a:len(s) - rng.randint(0, 40)], text(rng.randint(0, 30))]
        rows.append((i * 3, "".join(parts)))
    return rows + [(1000, rows[4][1]), (1001, rows[4][1]), (1002, rows[7][1][:-1]), (1003, None), (1004, ""), (1005, "short"), (1006, "short")]


@pytest.mark.parametrize("crowd, keep_first", [(200_000, False), (200_000, True), (50, False), (50, True)])
def test_same_bytes_stay(spark, monkeypatch, crowd, keep_first):
    """In suffix order, and with so small a limit that windows are matched by hash."""
    monkeypatch.setattr(repeats, "MOST_WINDOWS", crowd)
    rows = made_up()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, key string").repartition(4)
    got = {r.doc_id: r for r in repeats.remove_repeats(docs, L, keep_first).collect()}
    assert len(got) == len(rows)
    for (i, text), (kept, runs) in zip(rows, expected(rows, L, keep_first)):
        cut = got[i].cut
        assert (bytes(cut.kept), cut.n_spans) == (kept, runs), i
        assert cut.n_removed == len((text or "").encode()) - len(kept) and cut.kept_sha256 == hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("crowd, keep_first", [(200_000, False), (200_000, True), (50, False)])
def test_shorter_repeats_are_counted_but_stay(spark, monkeypatch, crowd, keep_first):
    monkeypatch.setattr(repeats, "MOST_WINDOWS", crowd)
    rows = made_up()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.cut for r in repeats.remove_repeats(docs, 2 * L, keep_first, notice=L).collect()}
    removed, noticed = expected(rows, 2 * L, keep_first), expected(rows, L, keep_first)
    for (i, text), (kept, runs), (rest, _) in zip(rows, removed, noticed):
        assert (bytes(got[i].kept), got[i].n_spans, got[i].n_repeated) == (kept, runs, len((text or "").encode()) - len(rest)), i
    assert any(c.n_repeated and not c.n_removed for c in got.values())


def test_passage_of_fifty_words_is_reported(spark, tmp_path):
    """The two documents are made up and share 55 words, fewer than 400 bytes."""
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    passage = text(55)
    rows = [(1, f"{text(90)} {passage} {text(70)}"), (2, f"{text(40)} {passage} {text(99)}"), (3, text(200))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.repeated_strings_removed(spark, str(tmp_path)).collect()}
    assert [got[i].n_removed for i in (1, 2, 3)] == [0, 0, 0]
    assert [got[i].n_repeated >= len(passage) for i in (1, 2, 3)] == [True, True, False] and got[3].n_repeated == 0


def test_repeated_rows_and_no_rows(spark):
    text = "".join(random.Random(1).choices("abcdefgh ", k=500))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text[:300])], "doc_id long, text string")
    assert sorted(r.cut.n_removed for r in repeats.remove_repeats(docs, L, False).collect()) == [300, 500, 500]
    assert sorted(r.cut.n_removed for r in repeats.remove_repeats(docs, L, True).collect()) == [0, 0, 300]
    assert repeats.remove_repeats(docs.limit(0), L).count() == 0


def test_parts_of_long_texts_agree():
    """Windows keep their anchors wherever a long text is divided."""
    raw = random.Random(4).randbytes(repeats.PART + 5000)
    windows = lambda found: {at + k: anchor for anchor, _, at, n in found for k in range(n)}
    whole, tail = windows(repeats.segments(raw, 400)), windows(repeats.segments(raw[repeats.PART - 2000:], 400))
    assert sorted(whole) == list(range(len(raw) - 399))
    assert all(whole[at + repeats.PART - 2000] == anchor for at, anchor in tail.items())


def test_previous_factors_by_definition():
    text = "abaababaabaab" * 2
    order = sorted(range(len(text)), key=lambda i: text[i:])
    common = lambda a, b: next((k for k in range(len(text)) if text[a + k:a + k + 1] != text[b + k:b + k + 1] or max(a, b) + k >= len(text)), 0)
    shared = [0] + [common(a, b) for a, b in zip(order, order[1:])]
    got = dict(zip(order, repeats.previous_factors(order, shared)))
    assert got == {i: max((common(i, j) for j in range(i)), default=0) for i in range(len(text))}
