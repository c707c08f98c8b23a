"""Find license notices in texts, with DataFrame functions only.

Fixed phrases are counted where their words stand in a row. Beyond them, an
exact set-similarity join finds every run of words, up to twice as long as a
notice, that holds at least a given part of the notice's words. Runs cross line
breaks and full stops, since headers are wrapped and hold abbreviations. A
notice's words are ordered by how often the corpus has them, rarest first; a run
can only reach the threshold if it has one of the first few (prefix filter), so
only the surroundings of these are compared in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.frames import spare, staged

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices by label, each a sentence as projects and pages print it.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
]

#: Words in a row that are searched at once, so that long texts take no more memory.
PIECE = 256
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced(text: Column) -> Column:
    """The words of ``text``, lower-cased, with one blank before and after each."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _NOT_WORD, " ")), F.lit(" "))


def _blanks(text: Column) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_columns(words: Column) -> dict[str, Column]:
    """Counts and places of PHRASES in the result of ``spaced``."""
    place = " (?=(?:" + "|".join(PHRASES) + ") )"
    n = F.regexp_count(words, F.lit(place)).cast("long")
    before = lambda pattern: F.when(n > 0, _blanks(F.regexp_extract(words, pattern, 1)).cast("long"))
    return {
        "n_words": F.when(F.char_length(words) > 2, _blanks(words) - 1).otherwise(0).cast("long"), "n_base": n,
        "first_word": before(f"^(?s:(.*?)){place}"), "last_word": before(f"^(?s:(.*)){place}"),
        "found": F.array_compact(F.array(*(F.when(F.contains(words, F.lit(f" {p} ")), F.lit(x)) for p, x in PHRASES.items()))),
    }


def similar_notices(docs: DataFrame, text_key: str, notices: list[tuple[str, str]], threshold: float) -> DataFrame:
    """For each text (by ``text_key``) with a match: its labels and the greatest
    part of a notice's words that one run of its words holds."""
    spark = docs.sparkSession
    # Notices are a short list given by the caller.
    sets = spark.createDataFrame(notices, "label string, notice string").select(
        "label", F.split(F.trim(spaced(F.col("notice"))), " ").alias("all")).select("label", F.array_distinct("all").alias("words"), (2 * F.size("all")).alias("run")).collect()
    vocabulary = sorted({w for s in sets for w in s["words"]})
    # A match lacks so few of a notice's words that it has one of these, so texts without any can't match.
    telling = sorted({w for s in sets for w in sorted(s["words"], key=len)[math.ceil(threshold * len(s["words"])) - 1:]})
    # Pieces overlap so far that each run lies inside one.
    overlap = max(s["run"] for s in sets) - 1
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - overlap, F.lit(1)), F.lit(PIECE))
    pieces = staged(docs.where(F.lower("text").rlike("|".join(telling))).select(text_key, F.split(F.trim(spaced(F.col("text"))), " ").alias("all"))
                    .select(text_key, F.explode(F.transform(starts, lambda at: F.slice("all", at, PIECE + overlap))).alias("all"))
                    .where(F.arrays_overlap("all", F.array(*map(F.lit, telling)))), "notices")
    words = pieces.select(text_key, "all", F.posexplode("all").alias("i", "word"))

    seen = {r["word"]: r["n"] for r in words.where(F.col("word").isin(vocabulary)).groupBy("word").agg(F.count("*").alias("n")).collect()}
    prefixes = []
    for s in sets:
        own = sorted(s["words"], key=lambda w: (seen.get(w, 0), w))
        need = math.ceil(threshold * len(own))
        prefixes += [(w, s["label"], own, need, s["run"]) for w in own[:len(own) - need + 1]]
    # A few words of each notice, hence small enough for every executor.
    prefix = F.broadcast(spark.createDataFrame(prefixes, "word string, label string, own array<string>, need int, run int"))
    first = F.greatest(F.col("i") - F.col("run") + 2, F.lit(1))
    held = lambda part: F.size(F.array_intersect("own", part))
    runs = F.sequence(F.lit(1), F.greatest(F.size("around") - F.col("run") + 1, F.lit(1)))
    pairs = (words.join(prefix, "word").select(text_key, "label", "own", "need", "run", F.slice("all", first, F.col("i") + F.col("run") + 1 - first).alias("around"))
             .where(held(F.col("around")) >= F.col("need"))
             .withColumn("most", F.array_max(F.transform(runs, lambda at: held(F.slice("around", at, F.col("run"))))))
             .where("most >= need"))
    return pairs.groupBy(text_key).agg(F.collect_set("label").alias("similar"), F.max(F.col("most") / F.size("own")).alias("part"))


def scan(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, threshold: float = 0.9) -> DataFrame:
    """``docs`` with what each whole ``text`` says about its license.

    Adds n_words, n_base (places of PHRASES), first_word and last_word (the
    least and greatest start, counted in words; NULL without a place),
    base_labels, labels (those of similar notices too; sorted, with commas) and
    score (the greatest part of a notice found in one run of words, 0 if under
    ``threshold``). Existing columns of these names are replaced. NULL texts
    count as empty; repeated rows all get the result of their text.
    """
    added = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    docs = docs.drop(*added)
    key, words, found = spare(docs, "text_key"), spare(docs, "spaced_words"), spare(docs, "found")
    docs = docs.withColumn(key, F.md5("text"))
    hits = similar_notices(docs.select(key, "text"), key, notices, threshold)
    hit = {c: spare(docs, f"hit_{c}") for c in hits.columns}
    columns = {found if k == "found" else k: v for k, v in phrase_columns(F.col(words)).items()}
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    none = F.array().cast("array<string>")
    return (docs.withColumn(words, spaced(F.col("text"))).withColumns(columns).drop(words)
            .join(hits.withColumnsRenamed(hit), F.col(key) == F.col(hit[key]), "left")
            .withColumns({"base_labels": listed(F.col(found)),
                          "labels": listed(F.concat(F.col(found), F.coalesce(F.col(hit["similar"]), none))),
                          "score": F.coalesce(F.col(hit["part"]), F.lit(0.0))})
            .drop(key, found, *hit.values()))
