"""Find benchmark items in documents, also with some characters changed.

An occurrence with at most k edits shares all but k * q of an item's q-grams,
and these lie in a band of neighbouring diagonals (text position less item
position). So each task counts, for overlapping bands, the shared q-grams of an
item's rarest ones; bands that reach the bound are verified by an alignment
that stays inside the band. Documents are never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.frames import give_back, spare

Q = 12
#: Shared q-grams to ask for beyond those that edits may destroy, if an item has so many.
SPARE_GRAMS = 24
#: Characters of items that one pass over the documents looks for.
BLOCK_CHARS = 8_000_000


def normalized(text: str | None) -> str:
    """Lower case, with single blanks between words."""
    return " ".join((text or "").lower().split())


def codes(text: str) -> bytes:
    """One byte for each character; different characters may share one."""
    try:
        return text.encode("latin-1")
    except UnicodeEncodeError:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        return np.where(points < 256, points, points * np.uint32(2654435761) >> np.uint32(24)).astype(np.uint8).tobytes()


def grams(raw: bytes) -> np.ndarray:
    """A hash of the Q bytes from each position on."""
    eight = np.ndarray(max(0, len(raw) - 7), "<u8", raw, strides=(1,)) if len(raw) >= 8 else np.empty(0, np.uint64)
    n = max(0, len(raw) - Q + 1)
    mixed = eight[:n] * np.uint64(0x9E3779B97F4A7C15) ^ eight[Q - 8:Q - 8 + n] * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(29))


def banded_distance(item: str, text: str, most: int) -> int | None:
    """The least number of edits that turn ``item`` into a part of ``text``, or
    None beyond ``most``. Part of the text may precede and follow for free."""
    if item in text:
        return 0
    symbols = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    steps = np.arange(len(symbols) + 1)
    row = np.zeros(len(steps), np.int64)
    for i, c in enumerate(item, 1):
        best = np.minimum(row + 1, i)
        best[1:] = np.minimum(best[1:], row[:-1] + (symbols != ord(c)))
        row = np.minimum.accumulate(best - steps) + steps  # insertions run along the row
        if row.min() > most:
            return None
    return int(row.min())


@dataclass
class Items:
    """Benchmark texts and an index of the rare q-grams of each.

    Texts between blanks are sought as they are, blanks included, so that they
    only match whole words."""
    ids: list
    texts: list[str]
    edit_rate: float

    @cached_property
    def index(self):
        own = [grams(codes(t)) for t in self.texts]
        common = Counter(chain.from_iterable(g.tolist() for g in own))
        budgets, needs, rows = [], [], []
        for k, g in enumerate(own):
            budget = 0 if self.texts[k][0] == " " else min(int(self.edit_rate * len(self.texts[k])), (len(g) - 1) // Q)
            take = min(len(g), budget * Q + SPARE_GRAMS)
            places = np.array(sorted(range(len(g)), key=lambda i: common[int(g[i])])[:take])
            budgets.append(budget)
            needs.append(take - budget * Q)
            rows.append((g[places], np.full(take, k), places))
        gram, item, place = (np.concatenate(x) for x in zip(*rows))
        order = np.argsort(gram, kind="stable")
        known, first, times = np.unique(gram[order], return_index=True, return_counts=True)
        seen = np.zeros(2**22, bool)
        seen[known >> np.uint64(42)] = True
        return np.array(budgets), np.array(needs), known, first, times, item[order], place[order], seen

    def found(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """(text, item, edits) for every item within its budget in a text."""
        budgets, needs, known, first, times, item, place, seen = self.index
        texts = [f" {t} " for t in texts]
        raws = [codes(t) for t in texts]
        starts = np.cumsum([0] + [len(r) + Q for r in raws])
        hashes = grams(bytes(Q).join(raws))
        hit = np.flatnonzero(seen[hashes >> np.uint64(42)])
        at = np.minimum(np.searchsorted(known, hashes[hit]), len(known) - 1)
        exact = known[at] == hashes[hit]
        hit, at = hit[exact], at[exact]
        # Each hit meets every place where items have its gram.
        many = times[at]
        row = np.repeat(first[at] - np.cumsum(many) + many, many) + np.arange(many.sum())
        which, diagonal = item[row], np.repeat(hit, many) - place[row]
        width = budgets[which] + 1
        band = diagonal // width
        # A band covers two widths, so that any run of k + 1 diagonals lies inside one.
        keys = np.concatenate([band, band - 1]) + 1, np.concatenate([which, which])
        packed, counts = np.unique(keys[0] * np.int64(len(self.ids)) + keys[1], return_counts=True)
        enough = counts >= needs[packed % len(self.ids)]
        best: dict[tuple[int, int], int] = {}
        for key in packed[enough].tolist():
            k, budget = key % len(self.ids), int(budgets[key % len(self.ids)])
            low = (key // len(self.ids) - 1) * (budget + 1)
            middle = low + budget + len(self.texts[k]) // 2
            doc = min(max(int(np.searchsorted(starts, middle, "right")) - 1, 0), len(texts) - 1)
            edge = int(self.texts[k][0] != " ")  # the blanks around a text only count for items that have them
            a = max(edge, low - budget - int(starts[doc]))
            end = min(len(texts[doc]) - edge, low - int(starts[doc]) + 3 * budget + 2 + len(self.texts[k]))
            edits = banded_distance(self.texts[k], texts[doc][a:end], budget)
            if edits is not None:
                best[doc, k] = min(edits, best.get((doc, k), edits))
        return ((doc, k, edits) for (doc, k), edits in best.items())


def item_blocks(benchmark: DataFrame, edit_rate: float, min_chars: int) -> Iterator[Items]:
    """The benchmark in blocks of at most BLOCK_CHARS (or one longer item)."""
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        text = normalized(text)
        if len(text) < min_chars:
            text = f" {text} "
        if len(text) < Q:
            continue
        if texts and size + len(text) > BLOCK_CHARS:
            yield Items(ids, texts, edit_rate)
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size += len(text)
    if texts:
        yield Items(ids, texts, edit_rate)


def _found_in(text: Column, items: Items, kind: str, chars: int = 250_000) -> Column:
    """An array of (item_id, edits) for each text."""
    @F.pandas_udf(f"array<struct<item_id:{kind},edits:int>>")
    def found(all_texts: pd.Series) -> pd.Series:
        out: list[list] = [[] for _ in range(len(all_texts))]
        rows, size, start = [], 0, 0

        def search() -> None:
            for doc, k, edits in items.found(rows):
                out[start + doc].append({"item_id": items.ids[k], "edits": edits})

        for i, text in enumerate(all_texts):
            rows.append(normalized(text))
            size += len(rows[-1])
            if size > chars:  # bounds the arrays that a search makes
                search()
                rows, size, start = [], 0, i + 1
        if rows:
            search()
        give_back()
        return pd.Series(out)

    return found(text)


def _hits(benchmark: DataFrame, edit_rate: float, min_chars: int) -> list[Column]:
    """What each block of items finds in the column ``text``."""
    kind = benchmark.schema["item_id"].dataType.simpleString()
    return [_found_in(F.col("text"), items, kind) for items in item_blocks(benchmark, edit_rate, min_chars)]


def overlaps(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.05, min_chars: int = 40) -> DataFrame:
    """doc_id, item_id and edits for each item found in a document.

    An item is found if a part of the text equals it but for ``edit_rate`` of its
    characters; case and white space don't count. Items under ``min_chars``
    characters must occur unchanged and as whole words. Those under ten are
    everyday words that say nothing about where a text comes from; they are left
    out, as are NULL ones. NULL texts count as empty. Repeated rows give repeated
    results.
    """
    found = [docs.select("doc_id", hit.alias("hits")).select("doc_id", F.inline("hits")) for hit in _hits(benchmark, edit_rate, min_chars)]
    if not found:
        return docs.select("doc_id", F.lit(None).cast(benchmark.schema["item_id"].dataType).alias("item_id"), F.lit(0).alias("edits")).limit(0)
    return reduce(DataFrame.union, found)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.05, min_chars: int = 40) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""
    name = spare(docs, "hits")
    for hit in _hits(benchmark, edit_rate, min_chars):
        docs = docs.withColumn(name, hit).where(F.size(name) == 0).drop(name)
    return docs
