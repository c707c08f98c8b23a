"""Text normalization and tokens as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \p{Punct} is exactly the 32 ASCII punctuation characters.
ASCII_PUNCT = r"\p{Punct}"


def normalize(c: Column) -> Column:
    """Lower-case, delete ASCII punctuation, newline to space."""
    return F.translate(F.regexp_replace(F.lower(c), ASCII_PUNCT, ""), "\n", " ")


def space_tokens(c: Column) -> Column:
    """Pieces between single spaces, empty pieces dropped."""
    return F.array_remove(F.split(c, " ", -1), "")


def count_matches(c: Column, char_class: str) -> Column:
    """Characters (code points) of ``c`` in a regex character class."""
    return (F.length(c) - F.length(F.regexp_replace(c, char_class, ""))).cast("long")


def natural_key(text: Column, digits: int = 20) -> Column:
    """A text that sorts ``text`` the way people count: ``id2`` before ``id10``.

    Every run of digits is padded with zeros to ``digits`` places; longer runs
    stay as they are.
    """
    parts = F.regexp_extract_all(text, F.lit(r"([0-9]+|[^0-9]+)"), F.lit(1))
    padded = F.transform(parts, lambda p: F.when(p.rlike("^[0-9]") & (F.length(p) < digits), F.lpad(p, digits, "0")).otherwise(p))
    return F.array_join(padded, "")
