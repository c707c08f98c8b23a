import pytest
from pyspark.sql import functions as F

from lodestar.plans import books, gems


def test_split_share_and_repeatability(spark, sf001):
    a = gems.gem_train_test_split(spark, sf001, seed=9)
    n = a.count()
    test = a.filter("split = 'test'").count()
    assert abs(test / n - 0.2) <= 3 * (0.2 * 0.8 / n) ** 0.5
    b = gems.gem_train_test_split(spark, sf001, seed=9).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())


def test_char_class_law(spark, sf001):
    out = books.book_char_classes(spark, sf001).join(books.books(spark, sf001), "book_id")
    rows = out.select("vowels", "consonants", "spaces", "other",
                      F.length("body").alias("n"), F.length(F.regexp_replace("body", "[^_]", "")).alias("u")).collect()
    for r in rows:
        assert r.vowels + r.consonants + r.spaces + r.other + r.u == r.n


def test_sections_on_invented_text(spark):
    body = ("Preamble line\nCHAPTER I.\n\nThe chapter word inside.\nCHAPTERS are not\n\n"
            "CHAPTER II. Two\nsecond  body\n\n*** END OF THIS BOOK ***\nCHAPTER III.\ntrailing")
    df = spark.createDataFrame([(1, body), (2, "no headings here")], "book_id long, body string")
    from lodestar.operators import text as tx
    out = tx.sections(df, "book_id", "body", "CHAPTER ", "*** END OF THIS BOOK ***").orderBy("section_no").collect()
    assert [(r.section_no, r.heading) for r in out] == [(1, "CHAPTER I."), (2, "CHAPTER II. Two")]
    assert out[0].text == "The chapter word inside.\nCHAPTERS are not"
    assert out[1].text == "second  body"
