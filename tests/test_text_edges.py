"""Text operators on invented bodies with missing markers and empty parts."""

from pyspark.sql import functions as F

from lodestar.operators import text as tx

END = "*** END OF THIS BOOK ***"


def _books(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "id long, body string")


def test_between_markers_cases(spark):
    df = _books(spark, ["pre CHAPTER I. a b " + END + " tail CHAPTER I. x", "no start " + END,
                        END + " then CHAPTER I. no end", ""])
    rows = {r.id: r for r in tx.between_markers(df, "id", "body", "CHAPTER I.", END).collect()}
    assert rows[0].body_part == "CHAPTER I. a b " and rows[0].n_chars == 15
    assert rows[1].body_part is None and rows[1].n_chars is None
    assert rows[2].body_part == "CHAPTER I. no end"
    assert rows[3].body_part is None


def test_sections_edge_cases(spark):
    df = _books(spark, [END + "\nCHAPTER I.\ntext", "intro\nCHAPTER I.", "CHAPTER I.\n\n\n",
                        "x\nCHAPTER I.\n  \nbody\n\nCHAPTER II.\nmore\n" + END])
    rows = sorted((r.id, r.section_no, r.heading, r.text)
                  for r in tx.sections(df, "id", "body", "CHAPTER ", END).collect())
    assert rows == [(1, 1, "CHAPTER I.", ""), (2, 1, "CHAPTER I.", ""),
                    (3, 1, "CHAPTER I.", "  \nbody"), (3, 2, "CHAPTER II.", "more")]


def test_char_classes_empty_and_accents(spark):
    df = _books(spark, ["", "Éa_ y\n1"])
    rows = {r.id: r for r in tx.char_classes(df, "id", "body").collect()}
    assert (rows[0].vowels, rows[0].other, rows[0].vowel_share) == (0, 0, None)
    r = rows[1]
    assert (r.vowels, r.consonants, r.spaces, r.other) == (1, 1, 1, 3)


def test_word_totals_and_tokens(spark):
    df = _books(spark, ["", "a  b\nc", "Hello, World! hello"])
    totals = {r.id: r.n for r in df.select("id", tx.word_total("body").alias("n")).collect()}
    assert totals == {0: 0, 1: 3, 2: 3}
    counts = {r.word: r["count"] for r in tx.word_counts(df, "id", "body").collect()}
    assert counts == {"a": 1, "b": 1, "c": 1, "hello": 2, "world": 1}


def test_natural_order(spark):
    from lodestar.functions.text import natural_key
    texts = ["", "10", "9", "a", "id1x20", "id1x3", "id10", "id2", "id" + "9" * 25]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    got = [r.t for r in df.orderBy(natural_key(F.col("t")).asc_nulls_last()).collect()]
    assert got == ["", "9", "10", "a", "id1x3", "id1x20", "id2", "id10", "id" + "9" * 25, None]
