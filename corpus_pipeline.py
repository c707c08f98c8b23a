"""From crawled documents to a training mix.

Each stage takes the documents that the one before kept. ``run`` writes every
stage's result to the shared folder, so a lost executor costs one stage at most.

All stages keep the columns of the documents, whatever their names. A NULL text
counts as an empty one, and an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import decontaminate, mixing, quality, repeats, simhash
from lodestar.llm.frames import spare, staged
from lodestar.sources.tables import read_table

#: Bytes that may not occur twice: somewhat less than 50 words.
REPEATED_BYTES = 240


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the calibrated quality rules reject, among them all
    with a NULL or short text. Repeated rows are judged alike."""
    labels = read_table(spark, sf_dir, "labels")
    flagged = quality.flagged_words(docs, labels)
    measured = staged(quality.measured_texts(docs, flagged), "measures")
    return quality.filter_documents(docs, quality.calibrate(measured, labels, flagged))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints differ in 3 bits or
    fewer. Texts without words, NULL or not, form one group."""
    return simhash.keep_one(docs, words=3, max_bits=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages out of all documents but the first that has them, and drops
    documents of which nothing is left. Texts without repeats stay as they are,
    also NULL and empty ones; of equal rows one stays."""
    cut = spare(docs, "cut")
    found = repeats.remove_repeats(docs, REPEATED_BYTES, keep_first=True, characters=True)
    changed = F.col(cut)["n_removed"] > 0
    text = F.when(changed, F.col(cut)["kept"].cast("string")).otherwise(F.col("text"))
    counted = {"n_chars": F.when(changed, F.char_length(text)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return found.withColumns({"text": text, **counted}).where(~changed | F.col("text").rlike(r"\S")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item; NULL and empty texts don't."""
    return decontaminate.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources get their shares. Without
    words a document takes no share, but may still be repeated; no source is one."""
    # The mix adds columns of its own, so a document's columns travel in one of theirs.
    rows = docs.select("doc_id", "source", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))
    return mixing.emit(mixing.mix(rows)).select("document.*")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
