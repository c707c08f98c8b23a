"""Corpus jobs: functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import decontaminate, licenses, mixing, neighbours, pseudo_likelihood, quality, repeats, simhash, token_counts, url_rules
from lodestar.llm.frames import staged
from lodestar.sources.tables import read_table

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None, max_tokens: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of
    ``max_tokens``. ``tokenizer`` defaults to the file in $TOKENIZER_DIR."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (token_counts.count_tokens(docs, path)
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit")))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each crawled page by its URL, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training mix takes of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.scan(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain measures of every document, and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    labels = read_table(spark, data_dir, "labels")
    flagged = quality.flagged_words(docs, labels)
    measured = staged(quality.measured_texts(docs, flagged), "measures")
    rules = quality.calibrate(measured, labels, flagged)
    m = F.col("m")
    return measured.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                           quality.base_failed(m).alias("base_failed"), quality.keeps(m, F.col("lang"), rules).alias("kept"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses if no string of 400 bytes may occur twice, and its
    bytes in repeated strings of 300 (n_repeated): passages of 50 words can be
    shorter than 400 bytes, so they stay but are reported."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (repeats.remove_repeats(docs, 400, keep_first=False, notice=300)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "cut.n_removed", "cut.n_spans", "cut.kept_sha256", "cut.n_repeated"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, up to small edits."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontaminate.overlaps(docs, read_table(spark, data_dir, "benchmark"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a network trained on the corpus finds each document's words."""
    return pseudo_likelihood.score(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def similar_vectors(spark: SparkSession, data_dir: str, one_in: int = 50) -> DataFrame:
    """The five closest embeddings to every ``one_in``-th one."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % one_in == 0)
