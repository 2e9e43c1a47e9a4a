"""Connected components of large graphs with DataFrame joins and aggregates.

Groups of equal values are linked through one hub node per value rather than
pairwise, so a group of n members costs n edges, never n².  Components are
found by minimum-label propagation with pointer jumping: every round each
node takes the smallest label among itself and its neighbours, then the label
of its label.  Rounds continue until no label changes (there is no cap), and
each round's labels are checkpointed so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge ``(src, dst)``, without repeats."""
    forward = edges.select("src", "dst")
    return forward.union(forward.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node id of the node's component."""
    both = undirected(edges).where(F.col("src") != F.col("dst")).checkpoint()
    if both.limit(1).count() == 0:
        return both.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    labels = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("m")).select(
        "node", F.least("node", "m").alias("label")).checkpoint()
    while True:
        spread = (both.join(labels.withColumnRenamed("node", "src"), "src")
                  .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("m")))
        stepped = labels.join(spread, "node", "left").select(
            "node", F.col("label").alias("previous"), F.least("label", F.coalesce("m", "label")).alias("label"))
        jumped = stepped.alias("a").join(
            stepped.select(F.col("node").alias("_n"), F.col("label").alias("_l")),
            F.col("a.label") == F.col("_n"), "left",
        ).select(F.col("a.node").alias("node"), F.col("a.previous").alias("previous"),
                 F.least("a.label", F.coalesce("_l", "a.label")).alias("label")).checkpoint()
        labels = jumped.select("node", "label")
        if jumped.where(F.col("label") != F.col("previous")).limit(1).count() == 0:
            return labels.withColumnRenamed("label", "component")


def hub_components(memberships: DataFrame) -> DataFrame:
    """Components of members linked through shared hubs: ``(member, component)``.

    ``memberships`` holds ``(member, hub)`` rows; two members are linked when
    they share a hub, transitively.  The graph is shrunk exactly before any
    iteration: a hub with one member links nothing and is dropped, and only
    members left with two or more hubs join those hubs together.  Components
    of the remaining hub graph (usually tiny) are then spread back to the
    members; a member with no shared hub is a component of its own, labelled
    by the member id.
    """
    pairs = memberships.select("member", "hub").where(F.col("hub").isNotNull()).distinct()
    sizes = pairs.groupBy("hub").agg(F.count(F.lit(1)).alias("_members"))
    shared = pairs.join(sizes.where(F.col("_members") > 1).select("hub"), "hub").checkpoint()
    first = shared.groupBy("member").agg(F.min("hub").alias("_first"))
    links = shared.join(first, "member").where(F.col("hub") != F.col("_first")).select(
        F.col("_first").alias("src"), F.col("hub").alias("dst"))
    hub_label = connected_components(links).withColumnRenamed("node", "hub")
    labelled = shared.join(hub_label, "hub", "left").select(
        "member", F.coalesce("component", "hub").alias("component"))
    per_member = labelled.groupBy("member").agg(F.min("component").alias("component"))
    everyone = memberships.select("member").distinct()
    return everyone.join(per_member, "member", "left").select(
        "member", F.coalesce("component", F.concat(F.lit("\u0000"), F.col("member"))).alias("component"))
