"""A Merkle manifest of a table: one digest for all of it, and for each row a
proof that it is part of it.

Rows are the leaves of one tree for each group (say, each language), in a
given order; the roots of these trees are the leaves of a last one.  Trees
are built level by level for all groups at once.  On each level every node
computes where its siblings stand (the other place of a pair, or the other
places of ``fanout``) and an equijoin of the level with itself fetches them.
The row in the first place then emits the parent.  On the way back down each
node takes its parent's proof and puts its own siblings before it.

A level has half the nodes of the one below, so all levels together shuffle
about twice the leaves, and no group is handled in one task, whatever its
share of the rows.

Defined cases: rows without a group are a group of their own, the first one;
leaves of equal order stand in order of their digest, so repeated rows are
leaves each and any order of the input gives the same root; an empty table
has no rows and no root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.accounts import consecutive_ids
from ledgerloom.session import materialize


def record_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a record: of each value its length in bytes, a colon and the
    value, or a dash for null, so that no two records read the same."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def build_levels(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of the trees of ``leaves`` (``tree``, ``i`` from 0, ``n`` leaves
    of the tree, ``node``), lowest first, each with the ``siblings`` of its nodes
    in the order in which they follow them, the first place after the last;
    and the root of each tree (``tree``, ``node``)."""
    levels, roots = [], leaves.where("n = 1").select("tree", "node")
    nodes = leaves.where("n > 1").select("tree", "i", "n", "node")
    while not nodes.isEmpty():
        joined, slot = nodes, F.col("i") % fanout
        for step in range(1, fanout):
            # the place whose node is `step` further on, seen from that node; for pairs this is i XOR 1
            wanted_by = F.col("i") - slot + (slot - step + fanout) % fanout
            others = nodes.select("tree", wanted_by.alias("i"), F.col("node").alias(f"s{step}"))
            joined = joined.join(others, ["tree", "i"], "left")
        siblings = F.array(*(F.coalesce(F.col(f"s{step}"), F.lit("")) for step in range(1, fanout)))
        level = materialize(joined.select("tree", "i", "n", "node", siblings.alias("siblings")), "merkle-level")
        levels.append(level)
        parents = level.where(slot == 0).select(
            "tree", (F.col("i") / fanout).cast("long").alias("i"), F.ceil(F.col("n") / fanout).alias("n"),
            F.sha2(F.concat("node", F.array_join("siblings", "")), 256).alias("node"),
        )
        roots = roots.union(parents.where("n = 1").select("tree", "node"))
        nodes = parents.where("n > 1")
    return levels, materialize(roots, "merkle-roots")


def proofs(levels: list[DataFrame], fanout: int) -> DataFrame | None:
    """For each leaf (``tree``, ``i``) its ``proof``, from the lowest level up: what
    stands ``before`` and ``after`` the node when its parent is computed."""
    found = None
    slot = (F.col("i") % fanout).cast("int")
    step = F.struct(
        F.array_join(F.slice("siblings", fanout - slot, slot), "").alias("before"),
        F.array_join(F.slice("siblings", F.lit(1), fanout - 1 - slot), "").alias("after"),
    )
    for level in reversed(levels):
        own = level.select("tree", "i", F.array(step).alias("own"), F.floor(F.col("i") / fanout).alias("up"))
        if found is None:
            found = own.select("tree", "i", F.col("own").alias("proof"))
        else:
            above = found.select("tree", F.col("i").alias("up"), F.col("proof").alias("rest"))
            found = own.join(above, ["tree", "up"], "left").select(
                "tree", "i", F.when(F.col("rest").isNull(), F.col("own")).otherwise(F.concat("own", "rest")).alias("proof")
            )
    return found


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their place ``i`` in their tree and its number of leaves ``n``."""
    numbered = materialize(consecutive_ids(leaves, ["tree", *order], -1, "at"), "merkle-leaves")
    trees = numbered.groupBy("tree").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    return numbered.join(trees, "tree").withColumn("i", F.col("at") - F.col("first")).drop("at", "first")


def _with_proofs(leaves: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """``leaves`` with their ``proof``, and the roots of their trees."""
    levels, roots = build_levels(leaves, fanout)
    none = F.array().cast("array<struct<before: string, after: string>>")
    found = proofs(levels, fanout)
    if found is None:
        return leaves.withColumn("proof", none), roots
    return leaves.join(found, ["tree", "i"], "left").withColumn("proof", F.coalesce("proof", none)), roots


def manifest(rows: DataFrame, leaf: Column, group: str, order: str, carry: dict[str, Column] | None = None, fanout: int = 2) -> DataFrame:
    """One row for each of ``rows``: ``group``, ``order``, ``leaf`` (its digest),
    ``subroot`` (of its group), ``root`` and ``proof``, and the columns of ``carry``."""
    carry = carry or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _numbered(
        rows.select(
            tree.alias("tree"), F.col(order).alias("key"), leaf.alias("node"), F.monotonically_increasing_id().alias("row"),
            F.struct(F.col(group).alias("group"), *(c.alias(name) for name, c in carry.items())).alias("carried"),
        ),
        ["key", "node", "row"],
    )
    leaves, subroots = _with_proofs(leaves, fanout)
    top = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "node"), ["of"])
    top, root = _with_proofs(top, fanout)
    above = top.join(root.withColumnRenamed("node", "root"), "tree")
    above = materialize(above.select(F.col("of").alias("tree"), F.col("node").alias("subroot"), "root", F.col("proof").alias("rest")), "merkle-groups")
    return leaves.join(above, "tree").select(
        F.col("carried.group").alias(group), F.col("key").alias(order), F.col("node").alias("leaf"), "subroot", "root",
        F.concat("proof", "rest").alias("proof"), *(F.col(f"carried.{name}").alias(name) for name in carry),
    )


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
