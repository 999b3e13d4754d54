"""A Merkle tree over the rows of a table, with a proof for every row.

Each row's hash is a leaf. The leaves of a group, in order, are hashed eight
at a time, and so are those hashes, until one is left, the group's subroot;
the subroots of all groups lead to the root in the same way. Whoever knows
the root can check any single row with the hashes beside its path.

Every level is a table of parents with one column for each slot of a child,
filled by conditional aggregates. All slots together make the parent's hash;
all but a child's own are its siblings. Proofs are handed down from the root,
so the table is never joined with a level as long as itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Children of a node.
FANOUT = 8


def record_hash(values: Sequence[Column | str]) -> Column:
    """Hex SHA-256 of a row's values in order: ``-`` for a null, otherwise the
    number of UTF-8 bytes, a colon and the value as text. So no two different
    rows are hashed as the same bytes."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed), 256)


def siblings_hash(siblings: str = "siblings") -> Column:
    """Hex SHA-256 of all siblings of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def fold(leaf: Column | str, siblings: str = "siblings") -> Column:
    """The root that follows from a leaf and its siblings; null for a null leaf."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, start, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _in_order(rows: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """``rows`` with their place ``at`` in the order of ``keys``, from 0.

    The rows are written in ranges of the keys, so their places stay the same
    when a task runs again; only the sizes of the ranges are added up in one task.
    """
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path)
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("part")).count()
    starts = sizes.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return placed.withColumn("part", part).join(starts, "part").withColumn("at", F.col("start") + within).drop("part", "start", "place")


def _levels(nodes: DataFrame, largest: int, folder: str, fanout: int) -> list[DataFrame]:
    """The levels of all trees above ``nodes`` (``tree``, place ``at`` in it,
    ``size`` of the level in that tree, ``node``, ``more``), lowest first.
    The ``largest`` tree has so many nodes."""
    levels = [nodes]
    while largest > 1:
        child = F.struct("node", "more") if len(levels) == 1 else F.struct("node")
        slots = {f"slot{k}": F.max(F.when(F.col("at") % fanout == k, child)) for k in range(fanout)}
        size = F.expr(f"(max(size) + {fanout - 1}) div {fanout}").alias("size")
        families = levels[-1].where("size > 1").groupBy("tree", F.expr(f"at div {fanout}").alias("at"))
        parents = families.agg(size, *[slot.alias(name) for name, slot in slots.items()])
        node = F.sha2(F.concat_ws("", *[f"{name}.node" for name in slots]), 256)
        parents.withColumn("node", node).write.parquet(f"{folder}/level{len(levels)}")
        levels.append(nodes.sparkSession.read.parquet(f"{folder}/level{len(levels)}"))
        largest = -(-largest // fanout)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """``tree``, the one ``node`` left of it, and the ``height`` where it is left."""
    tops = [level.where("size = 1").select("tree", "node", F.lit(k).alias("height")) for k, level in enumerate(levels)]
    return reduce(DataFrame.unionByName, tops)


def _proofs(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The lowest nodes with ``more`` and all their ``siblings``, lowest first.

    ``tops`` has ``tree``, ``height``, the ``siblings`` above each tree and
    further columns, which every node of the tree gets too.
    """
    given = [c for c in tops.columns if c not in ("tree", "height")]
    slots = [f"slot{k}" for k in range(fanout)]
    beside = lambda names: F.concat_ws("", *[f"{n}.node" for n in names])
    ended_at = lambda height: tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("at"), *given)

    leaves = levels[0].where("size = 1").select("tree", "at", "node", "more").join(ended_at(0), ["tree", "at"])
    paths = ended_at(len(levels) - 1)
    for height in range(len(levels) - 1, 0, -1):
        lowest = ["node", "more"] if height == 1 else []
        children = [
            F.when(
                F.col(slot).isNotNull(),
                F.struct(
                    (F.col("at") * fanout + k).alias("at"),
                    F.struct(beside(slots[:k]).alias("left"), beside(slots[k + 1 :]).alias("right")).alias("beside"),
                    *[F.col(slot)[c].alias(c) for c in lowest],
                ),
            )
            for k, slot in enumerate(slots)
        ]
        families = levels[height].select("tree", "at", *slots).join(paths, ["tree", "at"])
        each = families.select("tree", *given, F.explode(F.array(*children)).alias("child")).where("child IS NOT NULL")
        above = F.concat(F.array("child.beside"), "siblings").alias("siblings")
        paths = each.select("tree", "child.at", *[F.col(f"child.{c}") for c in lowest], *[above if c == "siblings" else c for c in given])
        paths = paths.unionByName(leaves if height == 1 else ended_at(height - 1))
    return (paths if len(levels) > 1 else leaves).drop("tree", "at")


def prove_rows(
    rows: DataFrame,
    folder: str,
    leaf: Column,
    group_col: str = "lang",
    id_col: str = "doc_id",
    carry: Mapping[str, Column] | None = None,
    fanout: int = FANOUT,
) -> DataFrame:
    """One row for each of ``rows``: ``id_col``, ``leaf``, the ``subroot`` of
    its group, the ``root``, its ``siblings`` (the hashes to the ``left`` and
    ``right`` of its path, from the lowest level to the root) and the values
    of ``carry``, which are computed while the texts are read.

    Leaves of a group are ordered by id, groups by name; nulls come first, and
    a null group is a group. Rows with equal ids are ordered by their hashes,
    and repeated rows are leaves of their own. A group of one row is its own
    subroot, and one group's subroot is the root. An empty table has no rows.
    Other columns count only where ``leaf`` uses them. Levels stay in ``folder``.
    """
    spark = rows.sparkSession
    more = F.struct(F.col(id_col).alias("id"), *[value.alias(f"carry_{name}") for name, value in (carry or {}).items()])
    rows.select(F.col(group_col).alias("name"), F.col(id_col).alias("id"), leaf.alias("node"), more.alias("more")).write.parquet(f"{folder}/leaves")
    leaves = _in_order(spark.read.parquet(f"{folder}/leaves"), ["name", "id", "node"], f"{folder}/level0")

    # A tree is named by the place of its first leaf, so it has a number even where its group is null.
    groups = leaves.groupBy("name").agg(F.min("at").alias("tree"), F.count(F.lit(1)).alias("size"))
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    nodes = leaves.join(groups.withColumnRenamed("name", "group"), F.col("name").eqNullSafe(F.col("group")))
    nodes = nodes.select("tree", (F.col("at") - F.col("tree")).alias("at"), "size", "node", "more")
    number, largest = groups.agg(F.count("tree"), F.max("size")).first()
    levels = _levels(nodes, largest or 0, folder, fanout)
    subroots = _tops(levels)

    ordered = _in_order(groups.select("tree"), ["tree"], f"{folder}/roots/level0").join(subroots, "tree")
    upper = ordered.select(F.lit(0).cast("long").alias("tree"), "at", F.lit(number).alias("size"), "node", F.struct("tree", "height").alias("more"))
    upper_levels = _levels(upper, number, f"{folder}/roots", fanout)
    root = _tops(upper_levels).select("tree", "height", F.col("node").alias("root"), _no_siblings().alias("siblings"))
    above = _proofs(upper_levels, root, fanout).select("more.*", F.col("node").alias("subroot"), "root", "siblings")
    above.write.parquet(f"{folder}/subroots")

    found = _proofs(levels, spark.read.parquet(f"{folder}/subroots"), fanout)
    carried = [F.col(f"more.carry_{name}").alias(name) for name in carry or {}]
    return found.select(F.col("more.id").alias(id_col), F.col("node").alias("leaf"), "subroot", "root", "siblings", *carried)


def _no_siblings() -> Column:
    return F.array().cast("array<struct<left: string, right: string>>")
