"""Document operators: marker slicing, line-anchored sections, word and
character counts. Documents are (id, text) rows; a large text is exploded to
lines or tokens so later steps are shuffled and aggregated across tasks."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import count_matches, normalize, space_tokens


def between_markers(df: DataFrame, id_col: str, text: str, start: str, end: str) -> DataFrame:
    """Text from the first ``start`` marker up to, not including, the first
    ``end`` marker after it (or to the end); NULL without a start marker."""
    t = F.col(text)
    s = F.locate(start, t)
    e = F.call_function("locate", F.lit(end), t, s + len(start))
    part = F.when(s > 0, F.when(e > 0, F.substring(t, s, e - s)).otherwise(F.substring(t, s, F.length(t))))
    return df.select(id_col, part.alias("body_part")).withColumn("n_chars", F.length("body_part"))


def sections(df: DataFrame, id_col: str, text: str, heading_prefix: str, end_line: str) -> DataFrame:
    """Split texts at lines starting with ``heading_prefix``.

    Lines from the first line equal to ``end_line`` on, and lines before the
    first heading, are dropped. Returns one row per section with
    ``section_no`` (1, 2, ...), ``heading`` and ``text``: the lines after the
    heading up to the next one, newline-joined, without leading or trailing
    empty lines. Each text is cut within its own row, without a shuffle.
    """
    body = F.concat(F.lit("\n"), F.col(text), F.lit("\n"))
    stop = F.locate(f"\n{end_line}\n", body)
    body = F.when(stop > 0, F.substring(body, F.lit(1), stop - 1)).otherwise(body)
    # The piece before the first heading has position 0.
    pieces = df.select(id_col, F.posexplode(F.split(body, f"\n(?={re.escape(heading_prefix)})", -1))
                       .alias("section_no", "_piece")).filter(F.col("section_no") > 0)
    heading = F.substring_index("_piece", "\n", 1)
    rest = F.substring(F.col("_piece"), F.length(heading) + 1, F.length("_piece"))
    trimmed = F.regexp_replace(F.regexp_replace(rest, r"^\n+", ""), r"\n+\z", "")
    return pieces.select(id_col, "section_no", heading.alias("heading"), trimmed.alias("text"))


def tokens(df: DataFrame, id_col: str, text: str, normalized: bool = True) -> DataFrame:
    """One row per non-empty token with its position in the text."""
    t = normalize(F.col(text)) if normalized else F.translate(F.col(text), "\n", " ")
    exploded = df.select(id_col, F.posexplode(F.split(t, " ", -1)).alias("pos", "word"))
    return exploded.filter(F.col("word") != "")


def word_counts(df: DataFrame, id_col: str, text: str, normalized: bool = True) -> DataFrame:
    """Corpus word frequencies (partial counts per task, then merged)."""
    return tokens(df, id_col, text, normalized).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_total(text_col: str):
    """Non-empty space-separated pieces after newlines become spaces."""
    return F.size(space_tokens(F.translate(F.col(text_col), "\n", " "))).cast("long")


def char_classes(df: DataFrame, id_col: str, text: str) -> DataFrame:
    """Vowels (a e i o u), the 21 other ASCII letters, spaces and everything
    else except the underscore; shares of the non-space total."""
    t = F.col(text)
    vowels = count_matches(t, "[aeiouAEIOU]")
    consonants = count_matches(t, "[b-df-hj-np-tv-zB-DF-HJ-NP-TV-Z]")
    spaces = count_matches(t, " ")
    underscores = count_matches(t, "_")
    out = df.select(id_col, vowels.alias("vowels"), consonants.alias("consonants"),
                    spaces.alias("spaces"),
                    (F.length(t).cast("long") - vowels - consonants - spaces - underscores).alias("other"))
    total = F.col("vowels") + F.col("consonants") + F.col("other")
    return out.select("*", *[F.try_divide(F.col(c).cast("double"), total).alias(f"{c[:-1] if c != 'other' else c}_share")
                             for c in ("vowels", "consonants", "other")])
