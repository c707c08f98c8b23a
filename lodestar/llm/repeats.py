"""Remove long strings that documents repeat, by longest previous factors.

Two equal strings of ``length`` bytes have the same least-hashed gram inside, so
the windows of a text are grouped by that gram, their anchor. Neighbouring
windows with one anchor form a segment. Segments that are equal as a whole are
recognised by a hash; only one of each kind goes on, and only if its anchor has
several kinds. Around such an anchor the windows that a rolling hash finds twice
are put in suffix order. A longest-previous-factor array, from the previous and
next smaller text position in that order, says which of them occurred before, and
over how many bytes. So one pass finds the strings to remove and shorter ones, too.

Groups of segments have a bounded size in a task: windows around an anchor with
more of them are matched by hash, with sums that combine before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.frames import give_back, join_counted, spare, staged

#: Windows around one anchor that a task puts in suffix order at once.
MOST_WINDOWS = 200_000
#: Small anchors are handled together, up to about so many windows.
BATCH_WINDOWS = 2**16
#: Texts are read in parts of so many bytes, which overlap by a window.
PART = 2**18
ODD = 0x9E3779B97F4A7C15


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random odd number for each byte; powers of ODD and of its inverse."""
    def powers(base: int) -> np.ndarray:
        out = np.ones(PART, np.uint64)
        for k in (2**i for i in range(PART.bit_length() - 1)):
            out[k:2 * k] = out[:k] * np.uint64(pow(base, k, 2**64))
        return out

    return np.random.default_rng(11).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1), powers(ODD), powers(pow(ODD, -1, 2**64))


def _rolling(bytes_: np.ndarray, length: int) -> np.ndarray:
    """A hash of each string of ``length`` bytes, of up to PART bytes."""
    numbers, powers, inverse = _tables()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(numbers[bytes_] * powers[:len(bytes_)])])
    return (sums[length:] - sums[:-length]) * inverse[:len(bytes_) - length + 1]


def segments(raw: bytes, length: int, reach: int | None = None) -> Iterator[tuple[int, int, int, int]]:
    """Anchor, hash, first window and number of windows of each segment. The hash
    covers ``reach`` bytes from each window's start, as far as the text goes."""
    reach = reach or length
    gram = length // 4
    width, place = length - gram + 1, np.uint64(PART - 1)
    for part in range(0, max(0, len(raw) - length + 1), PART - length + 1):
        bytes_ = np.frombuffer(raw, np.uint8, min(PART, len(raw) - part), part)
        grams = _rolling(bytes_, gram)
        grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        # High bits order the grams; the low ones hold the place, so that the first of equal grams is chosen.
        key = np.full(-(-len(grams) // width) * width, 2**64 - 1, np.uint64)
        key[:len(grams)] = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
        rows, windows = key.reshape(-1, width), len(bytes_) - length + 1
        before = np.minimum.accumulate(rows, axis=1).ravel()
        after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(after[:windows], before[width - 1:width - 1 + windows])
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        for a, b, g in zip(first.tolist(), [*first[1:].tolist(), windows], grams[(least[first] & place).astype(np.int64)].view(np.int64).tolist()):
            whole = xxhash.xxh3_64_intdigest(raw[part + a:part + b + reach - 1], b - a)
            yield g, whole - 2**63, part + a, b - a


def previous_factors(places: list[int], common: list[int]) -> list[int]:
    """For suffixes in suffix order: the longest prefix each shares with one
    that has a smaller place. ``common[i]`` is what i shares with i - 1."""
    longest, stack = [0] * len(places), []
    for i, place in enumerate([*places, -1]):
        shared = common[i] if 0 < i < len(places) else 0
        while stack and place < places[stack[-1][0]]:
            # i is the next smaller place, what lies below on the stack the previous one
            j, below = stack.pop()
            longest[j] = max(below, shared)
            shared = min(below, shared)
        stack.append((i, shared))
    return longest


def longest_repeats(windows: list[bytes], least: int, most: int, keep_first: bool) -> np.ndarray:
    """Whether each window occurs before (or anywhere else) over ``most`` bytes,
    only over ``least``, or not at all (0). They are given in text order."""
    order = sorted(range(len(windows)), key=windows.__getitem__)
    ordered = [windows[i] for i in order]
    # What each shares with the one before it in suffix order; at the end of a text windows are shorter.
    shared = np.zeros(len(order) + 1, np.int64)
    shared[1:-1] = [(most if len(a) == most else least) if a == b else least if least < most and a.startswith(b[:least]) else 0
                    for a, b in zip(ordered[1:], ordered)]
    found = np.zeros(len(order), np.int64)
    if not keep_first:  # the longest match anywhere is with a neighbour
        found[order] = np.maximum(shared[:-1], shared[1:])
        return found
    # Only stretches of neighbours that share the least length can reach it.
    first, many = _runs(shared[1:-1] > 0)
    for a, b in zip(first.tolist(), (first + many + 1).tolist()):
        found[order[a:b]] = previous_factors(order[a:b], [0, *shared[a + 1:b].tolist()])
    return found


def _twice(raws: list[bytes], counts: np.ndarray, length: int) -> np.ndarray:
    """Which of the first ``counts`` windows of the segments have a hash that occurs again."""
    numbers, powers, inverse = _tables()
    hashes = []
    for i in range(0, len(raws), 512):
        sizes, n = np.array([len(raw) for raw in raws[i:i + 512]]), counts[i:i + 512]
        starts = np.cumsum(sizes) - sizes
        text = np.frombuffer(b"".join(raws[i:i + 512]), np.uint8)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(numbers[text] * powers[np.arange(len(text)) - np.repeat(starts, sizes)])])
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = within + np.repeat(starts, n)
        hashes.append((sums[at + length] - sums[at]) * inverse[within])
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes)
    same = np.concatenate([[False], hashes[order[1:]] == hashes[order[:-1]], [False]])
    twice = np.zeros(len(hashes), bool)
    twice[order] = same[1:] | same[:-1]
    return twice


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] - edges[::2]


def _matched(kinds: DataFrame, lengths: list[int], keep_first: bool) -> DataFrame:
    """Repeated windows (key, at, n, full) of segments with different surroundings;
    ``full`` ones repeat over the greatest length.

    Rows with a ``hash`` are single windows of crowded anchors, not yet matched.
    """
    least, most = lengths[0], lengths[-1]
    schema = pa.schema([("key", pa.binary()), ("at", pa.int64()), ("n", pa.int64()), ("full", pa.bool_()), ("hash", pa.int64()), ("place", pa.int64())])

    def compared(rows: list[tuple[int, bytes, int, int, bytes]]) -> Iterator[pa.RecordBatch]:
        """All segments of one or more anchors, in order."""
        if len(rows) < 2:
            return
        anchors, keys, starts, counts, raws = zip(*rows)
        counts = np.array(counts)
        twice = np.flatnonzero(_twice(raws, counts, least))
        segment = np.repeat(np.arange(len(rows)), counts)
        within = np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)
        windows = [raws[s][i:i + most] for s, i in zip(segment[twice].tolist(), within[twice].tolist())]
        found, anchor = np.zeros(len(segment), np.int64), np.array(anchors)[segment[twice]]
        edges = [0, *(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1).tolist(), len(twice)]
        for a, b in zip(edges, edges[1:]):
            if b - a > 1:
                found[twice[a:b]] = longest_repeats(windows[a:b], least, most, keep_first)
        # Runs of equal matches within a segment.
        new = np.concatenate([[True], (found[1:] != found[:-1]) | (within[1:] == 0)])
        first = np.flatnonzero(new)
        many = np.diff(np.append(first, len(found)))
        first, many = first[found[first] > 0], many[found[first] > 0]
        none = pa.nulls(len(first), pa.int64())
        yield pa.record_batch([pa.array(keys, pa.binary()).take(pa.array(segment[first])), pa.array(np.array(starts)[segment[first]] + within[first]),
                               pa.array(many, pa.int64()), pa.array(found[first] == most), none, none], schema=schema)

    def hashed(key: bytes, start: int, n: int, raw: bytes, place: int) -> Iterator[pa.RecordBatch]:
        for length in lengths:
            hashes = [xxhash.xxh3_64_intdigest(raw[i:i + length], length) - 2**63 for i in range(min(n, len(raw) - length + 1))]
            if hashes:
                yield pa.record_batch([pa.array([key] * len(hashes), pa.binary()), pa.array(range(start, start + len(hashes)), pa.int64()), pa.array([1] * len(hashes), pa.int64()),
                                       pa.array([length == most] * len(hashes)), pa.array(hashes, pa.int64()), pa.array([place] * len(hashes), pa.int64())], schema=schema)

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, size, last = [], 0, (None, None, None)
        for batch in batches:
            for anchor, key, at, n, raw, place, crowded in zip(*(c.to_pylist() for c in batch.columns)):
                if (anchor, key, at) == last:  # the same text under the same id
                    continue
                if anchor != last[0] and size >= BATCH_WINDOWS:
                    yield from compared(group)
                    group, size = [], 0
                last = anchor, key, at
                if crowded:
                    yield from hashed(key, at, n, raw, place)
                else:
                    group.append((anchor, key, at, n, raw))
                    size += n
            give_back()
        yield from compared(group)

    order = ["anchor", "place", "key", "at"]
    # Crowded anchors need no common task, so their segments are spread by text as well.
    return (kinds.repartition("anchor", F.when(F.col("crowded"), F.col("key"))).sortWithinPartitions(*order)
            .select("anchor", "key", "at", "n", "raw", "place", "crowded").mapInArrow(around, "key binary, at long, n long, full boolean, hash long, place long"))


def _key() -> Column:
    return F.unhex(F.md5("text"))


def _place() -> Column:
    """Documents are ordered by id; those without one come last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))


def repeated_spans(docs: DataFrame, length: int = 400, keep_first: bool = True, notice: int | None = None) -> DataFrame:
    """For each distinct text with repeated strings of ``notice`` bytes (at most
    ``length``, the default): key (the MD5 of the text) and spans, an array of first window,
    number of windows and whether these repeat in full, that is over ``length``
    bytes or up to the end of the text.

    With ``keep_first`` the first occurrence is no repeat. Texts are in the order
    of their least doc_id, then key.
    """
    least = min(notice or length, length)
    lengths = sorted({least, length})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, key, raw in zip(*(c.to_pylist() for c in batch.columns)):
                if found := list(segments(raw, least, length)):
                    anchor, whole, at, n = (pa.array(x, pa.int64()) for x in zip(*found))
                    yield pa.record_batch([pa.array([place] * len(at), pa.int64()), pa.array([key] * len(at), pa.binary()), anchor, whole, at, n],
                                          names=["place", "key", "anchor", "whole", "at", "n"])
            give_back()

    texts = docs.where(F.octet_length("text") >= least).select(_place().alias("place"), _key().alias("key"), F.col("text").cast("binary").alias("raw"))
    parts = staged(texts.mapInArrow(cut, "place long, key binary, anchor long, whole long, at long, n long")
                   .groupBy("anchor", "whole", "key", "at", "n").agg(F.min("place").alias("place"), F.count("*").alias("times")), "segments")
    kinds = staged(parts.groupBy("anchor", "whole").agg(F.sum("times").alias("times"), F.min(F.struct("place", "key", "at", "n")).alias("first")), "kinds")
    several = (kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("first.n").alias("windows")).where("kinds > 1")
               .select("anchor", (F.col("windows") > MOST_WINDOWS).alias("crowded")))
    wanted = (kinds.join(several, "anchor").groupBy("first.key", "first.place")
              .agg(F.collect_list(F.struct("anchor", "first.at", "first.n", "crowded")).alias("wanted")))
    found = (texts.join(wanted, ["key", "place"]).select("key", "place", "raw", F.inline("wanted"))
             .withColumn("raw", F.substring("raw", F.col("at").cast("int") + 1, (F.col("n") + (length - 1)).cast("int"))))
    near = staged(_matched(found, lengths, keep_first), "matches")
    window = near.where("hash is not null")
    same = window.groupBy("hash").agg(F.count("*").alias("times"), F.min(F.struct("place", "key", "at")).alias("first")).where("times > 1")
    later = (F.struct("place", "key", "at") != F.col("first")) if keep_first else F.lit(True)
    spans = near.where("hash is null").select("key", "at", "n", "full").union(join_counted(window, same, ["hash"]).where(later).select("key", "at", "n", "full"))
    repeated = kinds.where("times > 1").select("anchor", "whole", "first", "times")
    later = (F.struct("key", "at") != F.struct("first.key", "first.at")) if keep_first else F.lit(True)
    spans = spans.union(join_counted(parts.drop("times"), repeated, ["anchor", "whole"]).where(later).select("key", "at", "n", F.lit(True).alias("full")))
    return spans.groupBy("key").agg(F.collect_list(F.struct("at", "n", "full")).alias("spans"))


def _covered(size: int, at: np.ndarray, n: np.ndarray, length: int) -> np.ndarray:
    """Which of ``size`` bytes the windows cover that lie within them."""
    n = np.clip(size - length + 1 - at, 0, n)
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, at[n > 0], 1)
    np.add.at(edges, (at + n + length - 1)[n > 0], -1)
    return np.cumsum(edges[:-1]) > 0


def _kept(raw: bytes | None, spans, length: int, least: int, characters: bool = False) -> tuple[bytes, int, int, int]:
    """What stays of ``raw``, the bytes and runs removed, and the bytes in repeated
    strings of ``least`` bytes; with ``characters`` a cut takes whole characters."""
    raw = raw or b""
    if spans is None or not len(spans):
        return raw, 0, 0, 0
    at, n, full = (np.array([s[k] for s in spans], np.int64) for k in ("at", "n", "full"))
    n_repeated = int(_covered(len(raw), at, n, least).sum())
    gone = _covered(len(raw), at[full > 0], n[full > 0], length)
    if characters:
        which = np.cumsum(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)
        touched = np.zeros(len(raw) + 1, bool)
        touched[which[gone]] = True
        gone = touched[which]
    return np.frombuffer(raw, np.uint8)[~gone].tobytes(), int(gone.sum()), len(_runs(gone)[0]), n_repeated


def remove_repeats(docs: DataFrame, length: int = 400, keep_first: bool = True, characters: bool = False, notice: int | None = None) -> DataFrame:
    """``docs`` with ``cut``: the text (kept, also as kept_sha256 of its bytes)
    without bytes that repeated strings of ``length`` bytes cover, n_removed,
    n_spans (runs removed) and n_repeated, the bytes that repeated strings of
    ``notice`` bytes cover (at most ``length``, the default), removed or not.

    With ``keep_first`` the copy in the least doc_id stays, else none does. With
    ``characters`` one that a repeated string covers in part goes as a whole.
    Strings are judged on the texts as given; they never cross documents. NULL
    texts count as empty. Rows with equal id and text are one document to
    ``keep_first`` and copies of each other otherwise.
    """
    key, spans, least, mine = (spare(docs, x) for x in ("text_key", "spans", "least_place", "cut"))
    shortest = min(notice or length, length)
    found = repeated_spans(docs, length, keep_first, shortest).withColumnsRenamed({"key": key, "spans": spans})
    joined = docs.withColumn(key, _key()).join(found, key, "left")
    if keep_first:  # copies of a whole text share its spans, but only the first of them stays
        copied = (docs.where(F.octet_length("text") >= shortest).groupBy(_key().alias(key)).agg(F.min(_place()).alias(least), F.max(_place()).alias("most"))
                  .where(F.col(least) < F.col("most")).drop("most"))
        whole = F.array(F.struct(F.lit(0).cast("long").alias("at"), (F.octet_length("text") - (shortest - 1)).cast("long").alias("n"), F.lit(True).alias("full")))
        joined = joined.join(copied, key, "left").withColumn(spans, F.when(_place() > F.col(least), whole).otherwise(F.col(spans))).drop(least)

    @F.pandas_udf("kept binary, kept_sha256 string, n_removed long, n_spans long, n_repeated long")
    def cut(raws: pd.Series, all_spans: pd.Series) -> pd.DataFrame:
        out = [_kept(raw, spans, length, shortest, characters) for raw, spans in zip(raws, all_spans)]
        give_back()
        return pd.DataFrame([(kept, hashlib.sha256(kept).hexdigest(), *counts) for kept, *counts in out],
                            columns=["kept", "kept_sha256", "n_removed", "n_spans", "n_repeated"])

    return joined.withColumn(mine, cut(F.col("text").cast("binary"), F.col(spans))).drop(key, spans)
