"""Each stage of the corpus pipeline on made-up documents: NULL, empty and
repeated texts, no rows, and columns named like those that stages add."""

import random

import pytest

import corpus_pipeline as pipeline

EXTRA = ["cut", "size", "target", "source_size", "copies", "m", "hits", "copy"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in EXTRA)


def prose(seed, words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Benchmark and labels; item 1 is a part of document 3."""
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(1, prose(3)[200:400]), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0), (1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


SHARED = "\ufffd" + prose(99, 60) + "é"
ROWS = {0: prose(0), 1: prose(1), 2: prose(1), 3: prose(3), 4: None, 5: "", 6: prose(6) + "\ufffd " + SHARED, 7: "\ufffd" + prose(7) + " " + SHARED + "\ufffd"}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", "web" if i % 2 else None, len(text or ""), *(999 + k for k in range(len(EXTRA)))) for i, text in ROWS.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("name,expected", [("quality rules", {0, 1, 2, 3, 6, 7}), ("near duplicates", {0, 1, 3, 4, 6, 7}), ("repeated passages", {0, 1, 3, 4, 5, 6, 7}),
                                           ("benchmark leaks", {0, 1, 2, 4, 5, 6, 7}), ("source mix", None)])
def test_stage(spark, docs, folder, name, expected):
    stage = dict(pipeline.STAGES)[name]
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns and dict(out.dtypes) == dict(docs.dtypes)
    rows = out.collect()
    assert all([r[c] for c in EXTRA] == [999 + k for k in range(len(EXTRA))] for r in rows)
    if expected is None:
        assert rows and {r.doc_id for r in rows} <= set(ROWS)
    else:
        assert {r.doc_id for r in rows} == expected and len(rows) == len(expected)
    if name == "repeated passages":
        texts = {r.doc_id: r.text for r in rows}
        assert {i: t for i, t in texts.items() if i != 7} == {i: t for i, t in ROWS.items() if i in expected - {7}}
        # The second copy of the passage goes; characters that can't be read stay where they were.
        assert texts[7] == "\ufffd" + prose(7) + "\ufffd"
    else:
        assert all(r.text == ROWS[r.doc_id] for r in rows)
    assert stage(spark, docs.limit(0), folder).count() == 0
