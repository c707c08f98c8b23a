"""Quality rules whose cutoffs carry a guarantee on falsely rejected documents.

Every document gets a few plain measures (symbols, capitals, repeated words and
lines, words typical of toxic texts). Each measure is divided by what good
documents rarely exceed; the largest quotient is the document's severity. The
severity above which documents go is chosen per language on labelled holdouts:
cutoffs are tried from lenient to strict, and a cutoff counts as certified
while an exact binomial test shows that fewer than ``max_false_rejects`` of the
good documents exceed it. Trying them in this fixed order and stopping at the
first failure needs no correction among cutoffs. Languages with too few good
holdout documents for any cutoff of their own are tested together and share one.
The error level is divided by the number of tests.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.frames import give_back, spare

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_capitals long, n_marks long, n_flagged long")
WHITE = b"\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"!?=_~^@+\\/{}[]"
# Everything in ASCII that isn't a letter becomes a blank before words are looked up.
TO_WORDS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))

#: The least value by which a measure is divided; good documents may all have 0.
FLOORS = {"symbols": 0.02, "capitals": 0.1, "marks": 0.02, "repeats": 0.1, "dup_lines": 0.1, "flagged": 0.25}
CUTOFFS = [round(32 / 1.25**i, 4) for i in range(17)]


@dataclass(frozen=True)
class Rules:
    """What ``calibrate`` found: divisors by measure, severity cutoffs by
    stratum, the flagged words, and the labelled strata without a cutoff, in
    which only the fixed limits reject (as they do in strata without labels)."""
    scales: dict[str, float]
    cutoffs: dict[str | None, float]
    flagged: frozenset[str] = field(default_factory=frozenset)
    unfiltered: frozenset[str | None] = field(default_factory=frozenset)


def _repeated(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur twice or more."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    row = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    pairs = np.unique(row[:-1] * len(ids) + row[1:], return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] * np.int64(len(ids)) + row[2:], return_inverse=True, return_counts=True)
    at = np.flatnonzero(times[which] > 1)
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[at + k] = True
    return int(inside.sum())


def _measure(text: str | None, flagged: frozenset[bytes]) -> tuple[int, ...]:
    text = text or ""
    raw = text.encode("utf-8", "replace")
    count = lambda chars: len(raw) - len(raw.translate(None, chars))
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return (len(words), len(text) - count(WHITE), count(SYMBOLS), len(lines) - len(set(lines)), _repeated(words),
            count(CAPITALS), count(MARKS), sum(map(flagged.__contains__, raw.lower().translate(TO_WORDS).split())))


def measures(text: Column, flagged: frozenset[str] = frozenset()) -> Column:
    """A struct of counts over the whole text; NULL counts as an empty text.

    Words are runs without ASCII white space. ``word_chars`` are their code
    points, ``n_dup_lines`` lines with a word that equal an earlier line.
    """
    known = frozenset(w.encode() for w in flagged)

    @F.pandas_udf(MEASURES)
    def measured(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([_measure(t, known) for t in texts], columns=[x.split()[0] for x in MEASURES.split(", ")])
        give_back()
        return found

    return measured(text)


def measured_texts(docs: DataFrame, flagged: frozenset[str] = frozenset(), stratum: str = "lang") -> DataFrame:
    """What ``calibrate`` needs of ``docs``: doc_id, the stratum, the measures ``m``
    and ``same``, which equal texts have in common."""
    return docs.select("doc_id", stratum, measures(F.col("text"), flagged).alias("m"), F.md5(F.coalesce("text", F.lit(""))).alias("same"))


def base_failed(m: Column) -> Column:
    """Under 50 words, or over half of them in repeated 3-word windows."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def _ratios(m: Column) -> dict[str, Column]:
    chars, words = F.greatest(m["word_chars"], F.lit(1)), F.greatest(m["n_words"], F.lit(1))
    return {"symbols": m["n_symbols"] / chars, "capitals": m["n_capitals"] / chars, "marks": m["n_marks"] / chars,
            "repeats": m["n_repeat_words"] / words, "dup_lines": m["n_dup_lines"] / words * 10,
            "flagged": m["n_flagged"].cast("double")}


def severity(m: Column, scales: dict[str, float]) -> Column:
    return F.greatest(*(x / F.lit(scales[k]) for k, x in _ratios(m).items()))


def labelled(labels: DataFrame) -> DataFrame:
    """One row for each labelled id: ``good`` unless any of its labels says low
    quality or toxic. Rows without an id or without both labels don't count."""
    return (labels.where("doc_id is not null and quality is not null and toxic is not null").groupBy("doc_id")
            .agg((F.min("quality") > F.max("toxic")).alias("good"), (F.max("toxic") > 0).alias("toxic")))


def in_fit_part(doc_id: Column) -> Column:
    """A quarter of the labelled ids shape the rules; the others are the holdout."""
    return F.pmod(F.xxhash64(doc_id, F.lit("fit")), F.lit(4)) == 0


def flagged_words(docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_fit_rows: int = 20_000, min_docs: int = 3,
                  min_share: float = 0.1, ratio: float = 20.0, most: int = 2_000) -> frozenset[str]:
    """Words that toxic documents have ``ratio`` times as often as others of
    their stratum, and that ``min_share`` of its toxic documents have.

    Learnt from at most ``max_fit_rows`` labelled documents outside the holdout.
    """
    some = (labelled(labels).where(in_fit_part(F.col("doc_id"))).orderBy(F.xxhash64("doc_id")).limit(max_fit_rows)
            .select("doc_id", "toxic"))
    # At most max_fit_rows ids and flags, hence small enough for every executor.
    known = docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("k"), "text").join(F.broadcast(some), "doc_id")
    counts = [F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("o")]
    totals = known.groupBy("k").agg(*counts).select("k", F.col("t").alias("all_t"), F.col("o").alias("all_o"))
    words = F.array_distinct(F.split(F.lower("text"), r"[\x00-`{-\x7f]+"))
    found = (known.select("k", "toxic", F.explode(words).alias("word")).where("word <> ''").groupBy("k", "word").agg(*counts)
             .where(F.col("t") >= min_docs).join(totals, "k").where(F.col("t") >= min_share * F.col("all_t"))
             .withColumn("r", (F.col("t") + 0.5) / (F.col("all_t") + 1) / ((F.col("o") + 0.5) / (F.col("all_o") + 1)))
             .where(F.col("r") >= ratio).orderBy(F.desc("r"), "word").limit(most))
    return frozenset(r["word"] for r in found.collect())


def at_most(k: int, n: int, p: float) -> float:
    """The exact probability of at most ``k`` successes in ``n`` trials of chance ``p``."""
    if k >= n:
        return 1.0
    i = np.arange(1, k + 1)
    steps = np.concatenate([[n * math.log1p(-p)], np.log((n - i + 1) / i) + math.log(p / (1 - p))])
    logs = np.cumsum(steps)
    return float(np.exp(logs - logs.max()).sum() * math.exp(logs.max()))


def certified(good: np.ndarray, bad: np.ndarray, n_good: int, limit: float, level: float) -> float | None:
    """The best of the certified cutoffs, or None.

    ``good`` and ``bad`` hold, for each of CUTOFFS, how many holdout documents
    exceed it. The best one rejects most bad documents, less ten times the good ones.
    """
    best, choice = 0.0, None
    for c, g, b in zip(CUTOFFS, good, bad):
        if not n_good or at_most(int(g), n_good, limit) > level:
            break
        if b - 10 * g > best:
            best, choice = b - 10 * g, c
    return choice


def calibrate(measured: DataFrame, labels: DataFrame, flagged: frozenset[str] = frozenset(), stratum: str = "lang",
              max_false_rejects: float = 0.05, level: float = 0.1, max_fit_rows: int = 20_000) -> Rules:
    """Find the rules from ``measured``, as ``measured_texts`` gives it.

    Copies are no new evidence, so a text counts once as good and once as bad.
    A stratum with too few good holdout documents to certify a cutoff shares the
    one that holds for all such strata taken together.
    Only counts by stratum and cutoff, and ratios of at most ``max_fit_rows``
    fit documents, come to the driver; all holdout rows are counted.
    """
    known = measured.join(labelled(labels), "doc_id").where(~base_failed(F.col("m")))
    fit = (known.where(in_fit_part(F.col("doc_id")) & F.col("good")).orderBy(F.xxhash64("doc_id")).limit(max_fit_rows)
           .select(*(x.alias(k) for k, x in _ratios(F.col("m")).items())))
    shown = fit.toPandas()
    scales = {k: max(low, float(shown[k].quantile(0.995)) if len(shown) else 0.0) for k, low in FLOORS.items()}
    passed = F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda c: F.col("s") <= c))
    rows = (known.where(~in_fit_part(F.col("doc_id"))).select(F.col(stratum).alias("k"), "good", "same", severity(F.col("m"), scales).alias("s"))
            .groupBy("k", "good", passed.alias("passed")).agg(F.count_distinct("same").alias("n")).collect())
    counts: dict[str | None, np.ndarray] = {}
    for r in rows:  # CUTOFFS fall, so a document exceeds all but the first ``passed``
        counts.setdefault(r["k"], np.zeros((2, len(CUTOFFS) + 1), int))[int(r["good"]), r["passed"]] += r["n"]
    # Too few: even without a false reject the test would fail.
    thin = [k for k, c in counts.items() if at_most(0, int(c[1].sum()), max_false_rejects) > level / len(counts)]
    groups = [[k] for k in counts if k not in thin] + ([thin] if thin else [])
    found: dict[str | None, float | None] = {}
    for group in groups:
        c = sum(counts[k] for k in group)
        found |= dict.fromkeys(group, certified(c[1].cumsum()[:-1], c[0].cumsum()[:-1], int(c[1].sum()), max_false_rejects, level / len(groups)))
    return Rules(scales, {k: c for k, c in found.items() if c is not None}, flagged, frozenset(k for k, c in found.items() if c is None))


def keeps(m: Column, stratum: Column, rules: Rules) -> Column:
    """True for documents that pass the fixed limits and the calibrated cutoff."""
    cut = F.lit(math.inf)
    for k, c in rules.cutoffs.items():
        cut = F.when(stratum.eqNullSafe(F.lit(k)), F.lit(c)).otherwise(cut)
    return ~base_failed(m) & (severity(m, rules.scales) <= cut)


def filter_documents(docs: DataFrame, rules: Rules, stratum: str = "lang") -> DataFrame:
    """The documents that ``rules`` keep, with all their columns."""
    m = spare(docs, "m")
    return (docs.withColumn(m, measures(docs["text"], rules.flagged))
            .where(keeps(F.col(m), F.col(stratum), rules)).drop(m))
