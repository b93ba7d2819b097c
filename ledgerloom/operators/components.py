"""Connected components of a bipartite membership graph, as DataFrame joins.

Nodes (customers) belong to groups (phone numbers); two nodes are connected
when they share a group.  Instead of emitting every pair of nodes in a
group, each round passes labels through the groups:

1. a group's label is the smallest label among its members;
2. the group offers it to its members and to the nodes their labels name;
3. every node then takes the label of the node that its own label names.

Step 3 doubles the distance a label travels, so the number of rounds grows
with the logarithm of the longest chain.  All steps are grouped minimums,
combined map-side, so a large group costs one partial aggregate per task,
not a list of its members.  Labels only decrease, and the loop stops when a
round changes none; each node then carries the smallest node id of its
component.  Every round writes its labels as a table under the session's
shared folder, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize


def connected_components(membership: DataFrame, node: str, group: str) -> DataFrame:
    """Per node in ``membership`` (columns ``node``, ``group``): ``component``,
    the smallest node id connected to it."""
    edges = materialize(membership.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct(), "edges")
    labels = materialize(edges.select("n").distinct().withColumn("label", F.col("n")), "labels")
    stable = False
    while not stable:
        labelled = edges.join(labels, "n")
        group_label = labelled.groupBy("g").agg(F.min("label").alias("gl"))
        offered = (
            labelled.join(group_label, "g").where("gl < label")
            .select(F.explode(F.array("n", "label")).alias("n"), "gl").groupBy("n").agg(F.min("gl").alias("offer"))
        )
        hooked = materialize(
            labels.join(offered, "n", "left").select("n", F.least("label", "offer").alias("label"), F.col("label").alias("was")),
            "hooked-labels",
        )
        named = hooked.select(F.col("n").alias("label"), F.col("label").alias("next"))
        updated = materialize(hooked.join(named, "label").select("n", F.col("next").alias("label"), "was"), "labels")
        stable = updated.where("label < was").isEmpty()
        labels = updated.select("n", "label")
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))


def clusters(membership: DataFrame, node: str, group: str, max_group_nodes: int) -> DataFrame:
    """Components of nodes linked through groups of 2 to ``max_group_nodes``
    distinct nodes; one row per node in a component of two or more, with
    ``cluster_rk`` (smallest node) and ``cluster_size``."""
    pairs = membership.select(node, group).distinct()
    sizes = pairs.groupBy(group).agg(F.count(F.lit(1)).alias("_nodes"))
    linking = pairs.join(
        sizes.where((F.col("_nodes") >= 2) & (F.col("_nodes") <= max_group_nodes)).select(group), group, "left_semi"
    )
    comp = connected_components(linking, node, group)
    size = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(size, "component").where(F.col("cluster_size") >= 2).select(
        node, F.col("component").alias("cluster_rk"), F.col("cluster_size").cast("bigint")
    )
