"""The tree of openings that conversations share, and what caching them would save.

A node stands for a distinct sequence of first turns. Sums over subtrees come
from an Euler tour: every node has an arc that enters it and one that leaves it,
and each arc knows the next. Tasks first join up the arcs that they hold, then
the remaining pieces of the tour find their distance from its end by pointer
jumping, which doubles the reach in every round. With all arcs in tour order, a
subtree is what lies between its two arcs, so running sums give its totals.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.frames import join_counted, numbered, staged
from lodestar.operators.series import scan

#: Arcs that a task joins up by itself.
MOST_ARCS = 500_000
#: Turns, or arcs, that one window adds up.
STRETCH = 100_000
#: Ids per text that goes into a digest.
IDS = 256
PARTS = ["p0", "p1", "p2", "p3"]


def n_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.size(F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")).cast("long")


def _prefixes(turns: DataFrame) -> DataFrame:
    """For each turn: depth, words, ``key`` of the sequence up to it, ``up`` of the
    one before it, and whether it is the last.

    A key is made of sums of 128 hashed bits for each turn and its place, so a
    long conversation is added up by many tasks.
    """
    placed = numbered(turns, ["conv_id"], ["turn", "role", "text"], size="turns")
    halves = [F.xxhash64("place", "role", "text"), F.xxhash64("text", "role", "place")]
    bits = [part for h in halves for part in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(2**32 - 1)))]
    rows = placed.select("conv_id", "place", (F.col("place") + 1 == F.col("turns")).alias("last"), n_words(F.col("text")).alias("words"),
                         *(b.alias(f"own_{p}") for p, b in zip(PARTS, bits)))
    summed = scan(rows, ["conv_id"], [F.col("place")], F.floor(F.col("place") / STRETCH), sums={p: F.col(f"own_{p}") for p in PARTS})
    key = lambda depth, parts: F.unhex(F.md5(F.concat_ws(",", depth, *parts)))
    return summed.select("conv_id", (F.col("place") + 1).alias("depth"), "words", "last", key(F.col("place") + 1, PARTS).alias("key"),
                         key(F.col("place"), [F.col(p) - F.col(f"own_{p}") for p in PARTS]).alias("up"))


def _ends(ended: DataFrame) -> DataFrame:
    """For each ``key``: SHA-256 over its conv_ids, ascending and joined by commas.

    Ids are first joined in short texts, which a task then reads one after the other.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda: pa.record_batch([pa.array([now], pa.binary()), pa.array([state.hexdigest()])], names=["key", "ends_sha256"])
        now, state = None, sha256()
        for batch in batches:
            for key, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
                if key != now:
                    if now is not None:
                        yield row()
                    now, state = key, sha256()
                else:
                    state.update(b",")
                state.update(ids.encode())
        if now is not None:
            yield row()

    texts = (ended.groupBy("key", F.floor(F.col("conv_id") / IDS).alias("chunk"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return texts.repartition("key").sortWithinPartitions("key", "chunk").select("key", "ids").mapInArrow(hashed, "key binary, ends_sha256 string")


def _joined_up(arcs: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each arc of a task: the first arc of its piece (an index), and how far behind that it lies."""
    order = np.argsort(arcs)
    at = np.minimum(np.searchsorted(arcs, following, sorter=order), len(arcs) - 1)
    here = np.flatnonzero(arcs[order[at]] == following)
    before = np.arange(len(arcs))
    before[order[at[here]]] = here
    behind = (before != np.arange(len(arcs))).astype(np.int64)
    while (before[before] != before).any():
        behind += behind[before]
        before = before[before]
    return before, behind


def tour_places(arcs: DataFrame) -> DataFrame:
    """``arcs`` (arc, following; -1 after the last one) with ``place``, their rank
    in the tour from its end: the last arc has 1."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b["arc"].to_numpy(), b["following"].to_numpy()) for b in batches]
        if sum(len(a) for a, _ in held):
            mine, following = (np.concatenate(x) for x in zip(*held))
            first, behind = _joined_up(mine, following)
            # The last arc of each piece leads on to another task.
            last = np.zeros(len(mine), np.int64)
            np.maximum.at(last, first, behind)
            ends = np.flatnonzero(behind == last[first])
            out = np.zeros(len(mine), np.int64)
            out[first[ends]] = following[ends]
            for i in range(0, len(mine), 50_000):
                part = slice(i, i + 50_000)
                yield pa.record_batch([pa.array(x[part]) for x in (mine, mine[first], behind, last + 1, out)],
                                      names=["arc", "piece", "behind", "length", "next"])

    tasks = -(-arcs.count() // MOST_ARCS)
    if arcs.sparkSession.sparkContext.defaultParallelism > tasks:
        tasks = arcs.sparkSession.sparkContext.defaultParallelism
    cut = staged(arcs.select("arc", "following").repartitionByRange(tasks, "arc")
                 .mapInArrow(pieces, "arc long, piece long, behind long, length long, next long"), "pieces")
    ranks = staged(cut.where("arc = piece").select("piece", "next", F.col("length").alias("rank")), "ranks")
    while not (open_ := ranks.where("next >= 0")).isEmpty():
        on = ranks.select(F.col("piece").alias("next"), F.col("next").alias("then"), F.col("rank").alias("more"))
        ranks = staged(open_.join(on, "next").select("piece", F.col("then").alias("next"), (F.col("rank") + F.col("more")).alias("rank"))
                       .union(ranks.where("next < 0")), "ranks")
    return cut.join(ranks.select("piece", "rank"), "piece").select("arc", (F.col("rank") - F.col("behind")).alias("place"))


def openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns in ``turns`` (conv_id, turn,
    role, text), the empty one included.

    ``conversations`` (conv_id) may name more conversations, without any turn.
    Turns are in the order of turn (NULL first), role and text; repeated rows are
    turns of their own. NULL roles and texts count as empty; rows without a
    conv_id belong to no conversation. A node is named by the smallest conv_id that
    starts with it and its depth. Returns conv_id, depth, parent_conv_id, n_convs,
    n_children, n_leaves (nodes without children in its subtree), saved_tokens
    (words that need not be read again, over its subtree) and ends_sha256 (of the
    conversations that end here). Without conversations there are no rows.
    """
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", filled("role"), filled("text"))
    prefixes = staged(_prefixes(turns), "prefixes")
    ids = prefixes.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    ids = ids.distinct()
    start = F.unhex(F.md5(F.lit("0,0,0,0,0")))
    root = (ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
            .select(start.alias("key"), F.lit(None).cast("binary").alias("up"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("words")))
    found = prefixes.groupBy("key", "up", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("words").alias("words"))
    nodes = staged(numbered(root.union(found), [], ["conv_id", "depth"], place="node"), "nodes")

    below = nodes.where("up is not null").groupBy(F.col("up").alias("key")).agg(F.count("*").alias("n_children"), F.min("node").alias("first_child"))
    nodes = staged(nodes.join(below, "key", "left").fillna(0, ["n_children"]), "nodes")
    parents = nodes.where("n_children > 0").select(F.col("key").alias("up"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                   F.col("n_children").alias("times"))
    children = staged(numbered(join_counted(nodes.select("node", "up"), parents, ["up"]), ["parent"], ["node"]), "children")
    after = children.select("parent", (F.col("place") - 1).alias("place"), F.col("node").alias("sibling"))
    linked = (nodes.join(children.join(after, ["parent", "place"], "left").select("node", "parent", "parent_conv_id", "sibling"), "node", "left"))
    linked = staged(linked, "linked")

    saved = (F.col("n_convs") - 1) * F.col("words")
    enter = F.struct((F.col("node") * 2).alias("arc"), F.coalesce(F.col("first_child") * 2, F.col("node") * 2 + 1).alias("following"),
                     (F.col("n_children") == 0).cast("long").alias("leaf"), saved.alias("saved"))
    leave = F.struct((F.col("node") * 2 + 1).alias("arc"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1, F.lit(-1)).alias("following"),
                     F.lit(0).cast("long").alias("leaf"), F.lit(0).cast("long").alias("saved"))
    arcs = linked.select(F.inline(F.array(enter, leave)))
    toured = tour_places(arcs).join(arcs.drop("following"), "arc")
    # Places count from the end, so a node's leaving arc comes first and its entering one has the sum over both.
    sums = scan(toured, [], [F.col("place")], F.floor(F.col("place") / STRETCH), sums={"leaves": F.col("leaf"), "total": F.col("saved")})
    totals = sums.groupBy(F.shiftright("arc", 1).alias("node")).agg((F.max("leaves") - F.min("leaves")).alias("n_leaves"),
                                                                    (F.max("total") - F.min("total")).alias("saved_tokens"))
    silent = ids.join(prefixes.where("depth = 1").select("conv_id"), "conv_id", "left_anti").select(start.alias("key"), "conv_id")
    ends = _ends(prefixes.where("last").select("key", "conv_id").union(silent))
    return (linked.join(totals, "node").join(ends, "key", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))
