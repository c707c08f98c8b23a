"""Near-duplicate documents by SimHash fingerprints.

A fingerprint's segments are mapped to their bit counts. The Manhattan distance
between two such vectors never exceeds the number of differing bits, so texts
within ``max_bits`` lie within that distance. The vector is cut into blocks, of
which all but ``max_bits`` must agree exactly; each choice of agreeing blocks is
a cell of a grid, and fingerprints meet in cells. There the lower bound and then
the bits are compared, and links that join what a cell has joined already are
left out, so that output grows with the number of texts, not of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.components import components
from lodestar.llm.frames import give_back, spare, staged

SEED = 42
#: Cells with more fingerprints than this are divided by finer cells.
MOST_IN_CELL = 4096
EVEN_BITS = 0x5555555555555555


def fingerprint_of(text: str | None, words: int = 3) -> int:
    """A bit is 1 if more than half of the shingles' hashes have it; 0 without words."""
    row = (text or "").encode("utf-8", "replace").lower().split()  # ASCII only, both
    if not row:
        return 0
    joined = b" ".join(row)
    ends = np.cumsum([len(w) + 1 for w in row]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(words, len(row))
    h = xxhash.xxh64_intdigest
    hashes = np.array([h(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[k - 1:].tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):  # bounds memory for very long texts
        bits = np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, words: int = 3) -> Column:
    """The 64 bits as a signed long."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        found = pd.Series([fingerprint_of(t, words) for t in texts], dtype="int64")
        give_back()
        return found

    return hashed(text)


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def _cells(width: int, blocks: int, apart: int) -> list[int]:
    """Masks that keep all but ``apart`` of ``blocks`` blocks; a block's edges are multiples of ``width`` bits."""
    edges = [round(64 / width * i / blocks) * width for i in range(blocks + 1)]
    masks = [2**b - 2**a for a, b in zip(edges, edges[1:])]
    return [_signed(sum(c)) for c in combinations(masks, blocks - apart)]


def _in_cells(prints: DataFrame, value: Column, masks: list[int]) -> DataFrame:
    """fp once for each mask, with the cell that its value falls into."""
    cells = F.array(*(F.struct(F.lit(i).cast("short").alias("grid"), value.bitwiseAND(F.lit(m).cast("long")).alias("cell")) for i, m in enumerate(masks)))
    return prints.select("fp", F.inline(cells)).select("grid", "cell", "fp")


def _counts(x: np.ndarray) -> np.ndarray:
    """Bit counts of 2-bit segments, each in the segment's place."""
    return (x & np.uint64(EVEN_BITS)) + ((x >> np.uint64(1)) & np.uint64(EVEN_BITS))


def _manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The distance between vectors of counts 0, 1, 2 held in 2-bit segments."""
    # In unary (0: 00, 1: 01, 2: 11) the distance is the number of differing bits.
    unary = lambda c: c | ((c >> np.uint64(1)) & np.uint64(EVEN_BITS))
    return np.bitwise_count(unary(a) ^ unary(b))


def forest(ends: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs within ``max_bits``.

    Rows of a cell are adjacent; ``ends`` has the index after each row's cell.
    """
    n, at = len(fps), np.arange(len(fps))
    parent, vector, apart = np.arange(n), _counts(fps), 0

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    while True:
        apart += 1
        at = at[at + apart < ends[at]]
        if not len(at):
            joined = np.flatnonzero(parent != np.arange(n))
            return fps[joined], fps[parent[joined]]
        near = at[(parent[at] != parent[at + apart]) & (_manhattan(vector[at], vector[at + apart]) <= max_bits)]
        near = near[np.bitwise_count(fps[near] ^ fps[near + apart]) <= max_bits]
        for i in near.tolist():
            a, b = sorted((root(i), root(i + apart)))
            parent[b] = a
        while len(near) and (parent[parent] != parent).any():
            parent = parent[parent]


def _links(cells: DataFrame, max_bits: int, most: int | None) -> DataFrame:
    """Links (a, b) within cells; fingerprints of cells with over ``most`` come as (a, NULL)."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def rows(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        a = pa.array(a.view(np.int64))
        return pa.record_batch([a, pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))], schema=schema)

    def joined(grid: np.ndarray, cell: np.ndarray, fp: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(fp):
            first = np.flatnonzero(np.concatenate([[True], (grid[1:] != grid[:-1]) | (cell[1:] != cell[:-1])]))
            sizes = np.diff(np.append(first, len(fp)))
            alone, ends = np.repeat(sizes, sizes), np.repeat(first + sizes, sizes)
            if most and (crowd := alone > most).any():
                yield rows(fp[crowd], None)
                ends = np.where(crowd, 0, ends)
            yield rows(*forest(ends, fp, max_bits))

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, crowded = (np.empty(0, np.int16), np.empty(0, np.int64), np.empty(0, np.uint64)), None
        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            grid, cell, fp = (np.concatenate([x, y]) for x, y in zip(held, (new[0], new[1], new[2].view(np.uint64))))
            if not len(fp):
                continue
            last = np.flatnonzero((grid != grid[-1]) | (cell != cell[-1]))
            cut = last[-1] + 1 if len(last) else 0
            if crowded is not None:  # its first rows went out with an earlier batch
                k = int(((grid == crowded[0]) & (cell == crowded[1])).sum())
                if k:
                    yield rows(fp[:k], None)
                    grid, cell, fp, cut = grid[k:], cell[k:], fp[k:], max(0, cut - k)
            yield from joined(grid[:cut], cell[:cut], fp[:cut])
            held = grid[cut:], cell[cut:], fp[cut:]
            if most and len(held[2]) > most:
                yield rows(held[2], None)
                crowded, held = (held[0][0], held[1][0]), tuple(x[:0] for x in held)
        yield from joined(*held)

    return cells.repartition("grid", "cell").sortWithinPartitions("grid", "cell").mapInArrow(within, "a long, b long")


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect what all pairs of distinct ``fp`` within
    ``max_bits`` connect.

    Cells of the bit-count grid keep half of its 6 blocks or more. Where one
    holds over MOST_IN_CELL fingerprints, these meet again in cells that keep
    all but ``max_bits`` of 16 blocks of the bits themselves, which can't hold
    more than 2 ** (4 * max_bits).
    """
    fp, even = F.col("fp"), F.lit(EVEN_BITS).cast("long")
    # The sum of both bits of a segment, without the overflow that adding longs may report.
    low, high = fp.bitwiseAND(even), F.shiftrightunsigned(fp, 1).bitwiseAND(even)
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    first = staged(_links(_in_cells(prints, counts, _cells(2, 3 + max_bits, max_bits)), max_bits, MOST_IN_CELL), "near-links")
    crowded = first.where("b is null").select(F.col("a").alias("fp")).distinct()
    links = first.where("b is not null")
    if not crowded.isEmpty():
        links = links.union(_links(_in_cells(crowded, fp, _cells(1, 16, max_bits)), max_bits, None))
    return links


def _rooted(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints`` with the least fingerprint of each one's component as ``root``."""
    roots = components(near_links(prints.select("fp").distinct(), max_bits))
    return prints.join(roots, F.col("fp") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fp")).drop("node")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (hexadecimal) and component_id of every row.

    Rows belong together if fingerprints that differ in at most ``max_bits``
    bits connect them; component_id is the least doc_id among them (NULL if
    none has one). Texts without words have fingerprint 0 and are linked like
    others. Repeated rows stay.
    """
    prints = staged(docs.select("doc_id", fingerprints(F.col("text"), words).alias("fp")), "fingerprints")
    each = _rooted(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), max_bits)
    least = each.groupBy("root").agg(F.min("least").alias("component_id"))
    by_print = each.join(least, "root").select(F.col("fp").alias("of"), "component_id")
    return (prints.join(by_print, F.col("fp") == F.col("of"))
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def keep_one(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the
    least doc_id (a NULL id comes last), and of several texts under that id the
    one whose hash is least. All its columns stay."""
    row = F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.lit("|"), F.coalesce("text", F.lit(""))))
    prints = staged(docs.select("doc_id", row.alias("row"), fingerprints(F.col("text"), words).alias("fp")), "fingerprints")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    each = _rooted(prints.groupBy("fp").agg(F.min(order).alias("least")), max_bits)
    key = spare(docs, "row_key")
    kept = each.groupBy("root").agg(F.min("least").alias("least")).select(F.col("least.row").alias(key))
    return docs.withColumn(key, row).join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)
