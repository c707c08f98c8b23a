"""Book text jobs over ``book_texts`` (one whole book per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import normalize, space_tokens
from ..operators import relational as rel
from ..operators import text as tx
from ..operators.summaries import attach_scalars
from ..session import scratch_path
from ..sources.tables import read_table

HEADING = "CHAPTER "
END_MARKER = "*** END OF THIS BOOK ***"
START_MARKER = "CHAPTER I."


def books(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "book_texts").select("book_id", "body")


def book_chapters(spark: SparkSession, root: str) -> DataFrame:
    """Numbered chapters at line-start headings, preamble and end matter dropped."""
    return tx.sections(books(spark, root), "book_id", "body", HEADING, END_MARKER).select(
        "book_id", F.col("section_no").alias("chapter_no"), "heading", "text")


def book_between_markers(spark: SparkSession, root: str, start: str = START_MARKER,
                         end: str = END_MARKER) -> DataFrame:
    """The part of each book from the start marker up to the end marker."""
    return tx.between_markers(books(spark, root), "book_id", "body", start, end)


BOOK_BETWEEN_MARKERS_SQL = """
WITH p AS (SELECT book_id, body, instr(body, 'CHAPTER I.') AS s FROM book_texts),
q AS (SELECT book_id, body, s,
             CASE WHEN s > 0 THEN instr(substring(body, s + 10), '*** END OF THIS BOOK ***') END AS e
      FROM p)
SELECT book_id,
       CASE WHEN s = 0 THEN NULL WHEN e > 0 THEN substring(body, s, e + 10 - 1)
            ELSE substring(body, s) END AS body_part,
       CAST(length(CASE WHEN s = 0 THEN NULL WHEN e > 0 THEN substring(body, s, e + 10 - 1)
            ELSE substring(body, s) END) AS INTEGER) AS n_chars
FROM q
"""

NORMALIZED_SQL = "replace(regexp_replace(lower(body), '[[:punct:]]', '', 'g'), chr(10), ' ')"


def book_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Corpus word frequencies after lower-casing and removing punctuation."""
    return tx.word_counts(books(spark, root), "book_id", "body")


BOOK_WORD_COUNTS_SQL = f"""
SELECT word, COUNT(*) AS count FROM (
  SELECT unnest(string_split({NORMALIZED_SQL}, ' ')) AS word FROM book_texts)
WHERE word <> '' GROUP BY word
"""


def chapter_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty space-separated words per chapter."""
    ch = book_chapters(spark, root)
    return ch.select("book_id", "chapter_no", tx.word_total("text").alias("words"))


def chapter_word_counts(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Word counts per chapter, kept as a table at ``path``, with the whole
    book's counts merged from that table instead of from the text."""
    out = path or scratch_path(spark, "chapter-word-counts")
    words = F.explode(space_tokens(normalize(F.col("text"))))
    (book_chapters(spark, root).select("book_id", "chapter_no", words.alias("word"))
     .groupBy("book_id", "chapter_no", "word").agg(F.count(F.lit(1)).alias("count")).write.parquet(out))
    counts = spark.read.parquet(out)
    # A window holds one word of one book: at most a row per chapter.
    return counts.withColumn("book_count", F.sum("count").over(Window.partitionBy("book_id", "word")))


def vocabulary_first_seen(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first ``n`` distinct words in reading order, with corpus counts."""
    toks = tx.tokens(books(spark, root), "book_id", "body")
    words = toks.groupBy("word").agg(F.min(F.struct("book_id", "pos")).alias("_first"),
                                     F.count(F.lit(1)).alias("count"))
    order = [F.col("_first").asc(), F.col("word").asc()]
    return rel.top_k(words, order, n, "seen_rank").select("seen_rank", "word", "count")


VOCABULARY_FIRST_SEEN_SQL = f"""
WITH t AS (SELECT book_id, unnest(range(1, len(string_split({NORMALIZED_SQL}, ' ')) + 1)) AS pos,
                  unnest(string_split({NORMALIZED_SQL}, ' ')) AS word FROM book_texts),
w AS (SELECT word, MIN(struct_pack(b := book_id, p := pos)) AS f, COUNT(*) AS count FROM t
      WHERE word <> '' GROUP BY word)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY f, word) AS INTEGER) AS seen_rank, word, count
FROM w ORDER BY f, word LIMIT 100
"""


def book_char_classes(spark: SparkSession, root: str) -> DataFrame:
    """Per book: vowels, consonants, spaces, other characters and shares."""
    return tx.char_classes(books(spark, root), "book_id", "body")


def _count_sql(cls: str) -> str:
    return f"(length(body) - length(regexp_replace(body, '{cls}', '', 'g')))"


_V, _C = _count_sql("[aeiouAEIOU]"), _count_sql("[b-df-hj-np-tv-zB-DF-HJ-NP-TV-Z]")
_S, _U = _count_sql(" "), _count_sql("_")
BOOK_CHAR_CLASSES_SQL = f"""
WITH c AS (SELECT book_id, CAST({_V} AS BIGINT) AS vowels, CAST({_C} AS BIGINT) AS consonants,
                  CAST({_S} AS BIGINT) AS spaces,
                  CAST(length(body) - {_V} - {_C} - {_S} - {_U} AS BIGINT) AS other FROM book_texts)
SELECT *, CAST(vowels AS DOUBLE) / NULLIF(vowels + consonants + other, 0) AS vowel_share,
       CAST(consonants AS DOUBLE) / NULLIF(vowels + consonants + other, 0) AS consonant_share,
       CAST(other AS DOUBLE) / NULLIF(vowels + consonants + other, 0) AS other_share
FROM c
"""


def book_top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent normalized words, ties by word."""
    counts = book_word_counts(spark, root)
    return rel.top_k(counts, [F.col("count").desc(), F.col("word").asc()], k).select(
        "rank", "word", "count")


BOOK_TOP_WORDS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({BOOK_WORD_COUNTS_SQL}) ORDER BY count DESC, word LIMIT 20
"""


def chapter_text_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write each chapter's text under a folder per book and chapter; report
    the lines written."""
    out = path or scratch_path(spark, "chapter-text")
    ch = book_chapters(spark, root)
    (ch.filter(F.col("text") != "").select("book_id", "chapter_no", "text")
       .repartition("book_id", "chapter_no")
       .write.mode("errorifexists").partitionBy("book_id", "chapter_no").text(out))
    lines = F.when(F.col("text") == "", F.lit(0).cast("long")).otherwise(
        F.size(F.split("text", "\n", -1)).cast("long"))
    return ch.select("book_id", "chapter_no", lines.alias("lines"))


BOOK_CHAPTERS_SQL = r"""
WITH l AS (SELECT book_id, unnest(range(0, len(string_split(body, chr(10))))) AS line_no,
                  unnest(string_split(body, chr(10))) AS line FROM book_texts),
stop AS (SELECT book_id, MIN(line_no) AS s FROM l WHERE line = '*** END OF THIS BOOK ***' GROUP BY 1),
k AS (SELECT l.* FROM l LEFT JOIN stop USING (book_id) WHERE s IS NULL OR line_no < s),
n AS (SELECT *, starts_with(line, 'CHAPTER ') AS h,
             SUM(CASE WHEN starts_with(line, 'CHAPTER ') THEN 1 ELSE 0 END)
               OVER (PARTITION BY book_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS chapter_no
      FROM k),
c AS (SELECT book_id, chapter_no, MAX(CASE WHEN h THEN line END) AS heading,
             string_agg(CASE WHEN NOT h THEN line END, chr(10) ORDER BY line_no) AS body
      FROM n WHERE chapter_no > 0 GROUP BY 1, 2)
SELECT book_id, CAST(chapter_no AS INTEGER) AS chapter_no, heading,
       regexp_replace(regexp_replace(COALESCE(body, ''), '^\n+', ''), '\n+$', '') AS text
FROM c
"""

CHAPTER_WORD_TOTALS_SQL = f"""
SELECT book_id, chapter_no,
       CAST(len(list_filter(string_split(replace(text, chr(10), ' '), ' '), lambda x: x <> '')) AS BIGINT)
       AS words
FROM ({BOOK_CHAPTERS_SQL})
"""

CHAPTER_TEXT_EXPORT_SQL = f"""
SELECT book_id, chapter_no,
       CAST(CASE WHEN text = '' THEN 0 ELSE len(string_split(text, chr(10))) END AS BIGINT) AS lines
FROM ({BOOK_CHAPTERS_SQL})
"""

CHAPTER_WORD_COUNTS_SQL = f"""
WITH t AS (SELECT book_id, chapter_no, unnest(string_split({NORMALIZED_SQL.replace('body', 'text')}, ' ')) AS word
           FROM ({BOOK_CHAPTERS_SQL})),
c AS (SELECT book_id, chapter_no, word, COUNT(*) AS count FROM t WHERE word <> '' GROUP BY 1, 2, 3)
SELECT *, CAST(SUM(count) OVER (PARTITION BY book_id, word) AS BIGINT) AS book_count FROM c
"""


def chapter_distinctive_words(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` words that set each chapter apart: frequent in it, and found in
    few chapters of all books."""
    words = F.explode(space_tokens(normalize(F.col("text"))))
    counts = (book_chapters(spark, root).select("book_id", "chapter_no", words.alias("word"))
              .groupBy("book_id", "chapter_no", "word").agg(F.count(F.lit(1)).alias("count")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_in"))
    chapters = counts.agg(F.count_distinct("book_id", "chapter_no").alias("_all"))
    score = F.round(F.col("count") * F.ln(F.col("_all") / F.col("_in")), 6)
    scored = attach_scalars(counts.join(spread, "word"), chapters).withColumn("score", score).where("score > 0")
    # A window holds the different words of one chapter.
    order = F.row_number().over(Window.partitionBy("book_id", "chapter_no").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", order).where(F.col("rank") <= n).select("book_id", "chapter_no", "rank", "word", "count", "score")


CHAPTER_DISTINCTIVE_WORDS_SQL = f"""
WITH c AS ({BOOK_CHAPTERS_SQL}),
w AS (SELECT book_id, chapter_no, unnest(string_split({NORMALIZED_SQL.replace("body", "text")}, ' ')) AS word FROM c),
k AS (SELECT book_id, chapter_no, word, COUNT(*) AS count FROM w WHERE word <> '' GROUP BY ALL),
s AS (SELECT k.*, round(count * ln((SELECT COUNT(DISTINCT (book_id, chapter_no)) FROM k) / n), 6) AS score
      FROM k JOIN (SELECT word, COUNT(*) AS n FROM k GROUP BY word) USING (word))
SELECT book_id, chapter_no, CAST(ROW_NUMBER() OVER (PARTITION BY book_id, chapter_no ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, count, score FROM s WHERE score > 0 QUALIFY rank <= 10
"""
