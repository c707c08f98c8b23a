"""A manifest of a data set as a tree of hashes, and checks of single rows against it.

Rows are leaves. The leaves of one group (a language, say) form a binary tree
whose top is the group's root; the groups' roots form one more tree. A stored row
links a node to its ancestor SPAN levels up and holds the siblings on the way, so
a climb from a leaf to the root takes few joins. The climb is a recursive query:
it starts at every leaf with the digest that the row has now and folds in one
sibling after the other.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.frames import numbered, staged

#: Levels of the tree between a stored node and its parent row.
SPAN = 10
STEP = pa.list_(pa.struct([("left", pa.binary()), ("right", pa.binary())]))
#: A group's name in the tree of roots is "="; this keeps a missing name apart from an empty one.
ROOTS = ""

# Siblings along n.steps are appended to a text and folded into a digest.
FOLDED = "aggregate(n.steps, {start}, (h, s) -> unhex(sha2(concat(lower(hex(coalesce(s.left, X''))), lower(hex(h)), lower(hex(coalesce(s.right, X'')))), 256)))"
SIBLINGS = "array_join(transform(n.steps, s -> lower(hex(coalesce(s.left, s.right, X'')))), '')"
CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT n.id, n.digest AS leaf, {FOLDED.format(start="n.claimed")} AS folded, {SIBLINGS} AS siblings,
         CAST(NULL AS BINARY) AS subroot, n.top, n.parent
  FROM {{leaves}} n
  UNION ALL
  SELECT c.id, c.leaf, {FOLDED.format(start="c.folded")}, concat(c.siblings, {SIBLINGS}),
         coalesce(c.subroot, CASE WHEN n.tree = '{ROOTS}' THEN n.digest END), n.top, n.parent
  FROM climb c JOIN {{nodes}} n ON c.parent = n.node
)
SELECT id, leaf, folded, siblings, subroot, top AS root FROM climb WHERE parent IS NULL
"""


def field(value: Column) -> Column:
    """A value with its length in front, so that no two rows read alike; NULL is ``-``."""
    text = value.cast("string")
    return F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def digest(row: DataFrame, columns: list[str], changed: dict[str, Column] | None = None) -> Column:
    """SHA-256 over ``columns`` of a row, with the values in ``changed`` in place of its own."""
    return F.unhex(F.sha2(F.concat(*(field((changed or {}).get(c, row[c])) for c in columns)), 256))


def _hash(*nodes: bytes) -> bytes:
    return sha256("".join(n.hex() for n in nodes).encode()).digest()


def _spanned(rows: pa.Table, span: int) -> pa.Table:
    """Adds ``steps`` and ``top`` to up to 2**span neighbouring nodes of one tree."""
    rows = rows.sort_by("place")
    level, height = rows["digest"].to_pylist(), min(span, (rows["nodes"][0].as_py() - 1).bit_length())
    steps: list[list[dict]] = [[] for _ in level]
    for up in range(height):
        for i, mine in enumerate(steps):
            at = i >> up
            other = level[at ^ 1] if at ^ 1 < len(level) else None
            mine.append({"left": other, "right": None} if at & 1 else {"left": None, "right": other})
        level = [_hash(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return rows.append_column("steps", pa.array(steps, STEP)).append_column("top", pa.array(level * len(rows), pa.binary()))


def _grown(level: DataFrame, span: int) -> DataFrame:
    """One stored row for each node of ``level`` (tree, stage, place, nodes, digest)."""
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in level.schema)}, steps array<struct<left: binary, right: binary>>, top binary"
    return staged(level.groupBy("tree", F.shiftright("place", span)).applyInArrow(lambda rows: _spanned(rows, span), schema), "tree")


def _tree(leaves: DataFrame, span: int) -> list[DataFrame]:
    """The stored levels over ``leaves``; the last rows of each tree hold its root."""
    levels = [_grown(leaves, span)]
    while (levels[-1].agg(F.max("nodes")).first()[0] or 0) > 2**span:
        tops = (levels[-1].where((F.col("place") % 2**span == 0) & (F.col("nodes") > 2**span))
                .select("tree", F.col("stage") + 1, F.shiftright("place", span), F.ceil(F.col("nodes") / 2**span), "top"))
        levels.append(_grown(tops.toDF("tree", "stage", "place", "nodes", "digest"), span))
    return levels


def verify(leaves: DataFrame, span: int = SPAN) -> DataFrame:
    """Check rows against the tree that their recorded digests form.

    ``leaves`` has id, group (any text, or NULL), digest as recorded and claimed,
    the digest of the row as it is now. In a group, leaves are in the order of id,
    then digest; equal rows are leaves of their own. An id of NULL comes first. Of two neighbours one
    is the other's sibling; a last one without is hashed alone. Returns id, leaf,
    subroot (of the group), root, siblings (their digests from leaf to root, as
    one text) and folded (the root that follows from claimed), digests as binary.
    A table without rows has no tree and gives no rows.
    """
    spark = leaves.sparkSession
    named = F.coalesce(F.concat(F.lit("="), "group"), F.lit("-"))
    placed = numbered(leaves.select("id", "group", "digest", "claimed"), ["group"], ["id", "digest"], size="nodes")
    levels = _tree(placed.select(named.alias("tree"), F.lit(0).alias("stage"), "place", "nodes", "digest", "id", "group", "claimed"), span)
    # Every group's root is the top over its last stored row; "-" sorts before "=".
    tops = levels[0].select("tree", "stage", "nodes", "top")
    for level in levels[1:]:
        tops = tops.union(level.select("tree", "stage", "nodes", "top"))
    tops = tops.where(F.col("nodes") <= 2**span).groupBy("tree").agg(F.first("top").alias("digest"))
    roots = numbered(tops.withColumnRenamed("tree", "member"), [], ["member"], size="nodes")
    joined = _tree(roots.select(F.lit(ROOTS).alias("tree"), F.lit(0).alias("stage"), "place", "nodes", "digest", "member"), span)
    members = joined[0].select(F.col("member").alias("tree"), F.struct(F.lit(ROOTS).alias("tree"), F.lit(0).alias("stage"), "place").alias("over"))

    def linked(level: DataFrame) -> DataFrame:
        """Adds each row's own key and its parent's."""
        up = F.struct("tree", (F.col("stage") + 1).alias("stage"), F.shiftright("place", span).alias("place"))
        return level.withColumns({"node": F.struct("tree", "stage", "place"), "parent": F.when(F.col("nodes") > 2**span, up)})

    def below(level: DataFrame) -> DataFrame:
        """The same, where the last row of a group's tree leads on to the tree of roots."""
        return linked(level).join(members, "tree").withColumn("parent", F.coalesce("parent", "over"))

    columns = ["tree", "node", "parent", "digest", "steps", "top"]
    nodes = linked(joined[0]).select(*columns)
    for level in [*map(linked, joined[1:]), *map(below, levels[1:])]:
        nodes = nodes.union(level.select(*columns))
    nodes = staged(nodes, "nodes")
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit, None)
    spark.conf.set(limit, "-1")  # the climb has a row for each leaf and stage
    try:
        return staged(spark.sql(CLIMB, leaves=below(levels[0]), nodes=nodes), "climb")
    finally:
        spark.conf.unset(limit) if before is None else spark.conf.set(limit, before)


def check_rows(docs: DataFrame, columns: list[str], now: dict[str, Column], id: str = "doc_id", group: str = "lang", span: int = SPAN) -> DataFrame:
    """Whether each row still fits the manifest over ``columns``, where ``now`` has
    the present values of some of them. Digests are lowercase hex text;
    proof_sha256 is the digest of all siblings up to the root.

    NULLs in any column count as values of their own. See ``verify`` for the rest.
    """
    leaves = docs.select(F.col(id).alias("id"), F.col(group).cast("string").alias("group"), digest(docs, columns).alias("digest"),
                         digest(docs, columns, now).alias("claimed"))
    text = lambda c: F.lower(F.hex(c)).alias(c)
    return verify(leaves, span).select(
        F.col("id").alias(id), text("leaf"), text("subroot"), text("root"), F.sha2("siblings", 256).alias("proof_sha256"),
        F.lower(F.hex("folded")).alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
