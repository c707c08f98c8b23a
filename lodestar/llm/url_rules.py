"""Allow and block URLs by host and path rules.

As in safe-browsing lists, each URL is expanded into expressions of a host
suffix and a path prefix, and these meet the rules by an equi-join on a short
prefix of their SHA-256. The whole digest then confirms a hit, and the longest
rule wins. Only lengths that rules have are expanded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.frames import ascii_lower, spare

KEY_DIGITS = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for NULL and for text without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://(?s:(.*))$", 1), F.lit(""))
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    # A host holds no slash and a path is empty or starts with one, so that the two can't be confused.
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict of each ``url``.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains if the URL's path starts with the rule's path. Of several, the
    one with the most characters wins, then ``block`` before ``allow``. URLs
    without a rule get ``default``. Existing columns of these names are
    replaced. Each distinct host and path is judged once, so a URL that fills a
    third of the table costs no more than others.
    """
    rules = (rules.select(ascii_lower(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict"))
             .dropna().groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))
             .withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path"))))
    # Numbers of host labels and path lengths that occur: a few dozen whatever the number of rules.
    shapes = rules.select(F.size(F.split("rule_host", r"\.")).alias("labels"), F.char_length("rule_path").alias("chars")).distinct().collect()
    host, path = host_and_path(F.col("url"))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    urls = pages.select("host", "path").distinct()
    digests = [F.when((F.size(F.split("host", r"\.")) >= s["labels"]) & (F.char_length("path") >= s["chars"]),
                      _digest(F.substring_index("host", ".", -s["labels"]), F.substring("path", 1, s["chars"]))) for s in shapes]
    hits = (urls.withColumn("digest", F.explode(F.array_compact(F.array(*digests)) if digests else F.array().cast("array<string>")))
            .withColumn("key", F.substring("digest", 1, KEY_DIGITS))
            .join(rules.withColumnRenamed("digest", "full").withColumn("key", F.substring("full", 1, KEY_DIGITS)), "key")
            .where("digest = full"))
    rule = F.concat("rule_host", "rule_path")
    best = (hits.groupBy(F.col("host").alias("hit_host"), F.col("path").alias("hit_path"))
            .agg(F.max(F.struct(F.char_length(rule).alias("n"), F.col("verdict").alias("v"), rule.alias("r"))).alias("best")))
    names = {x: spare(pages, x) for x in ("hit_host", "hit_path", "best")}
    best = best.withColumnsRenamed(names)
    return (pages.join(best, (F.col("host") == F.col(names["hit_host"])) & (F.col("path") == F.col(names["hit_path"])), "left")
            .withColumns({"rule": F.col(names["best"])["r"], "verdict": F.coalesce(F.col(names["best"])["v"], F.lit(default))})
            .drop(*names.values()))
