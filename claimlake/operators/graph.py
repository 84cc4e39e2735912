"""Connected components of the policy-vehicle graph, as iterated DataFrame joins.

Policies and vehicles are nodes of two kinds; every fact row is an edge. The
label of a node converges to the smallest node id in its component. Each round
(a "small star" then "large star" step, after Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) is a pair of grouped minimums and
joins over the edge list; the number of rounds grows with the logarithm of the
component diameter, not with the data. Edges are checkpointed every round so
lineage stays short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.session import checkpoint


def _node(kind: int, key: str):
    # Policies get even ids and vehicles odd ids, so the two kinds never merge
    # and the smallest id in a component is its smallest policy when it has one.
    return (F.col(key).cast("long") * 2 + F.lit(kind)).alias("_node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest of its neighbourhood."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.min("dst").alias("_m"))
    larger = both.filter(F.col("dst") > F.col("src"))
    out = larger.join(low, "src").select(F.col("dst").alias("src"), F.least(F.col("_m"), F.col("src")).alias("dst"))
    return out.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    low = oriented.groupBy("src").agg(F.min("dst").alias("_m"))
    linked = oriented.join(low, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    keep = low.select("src", F.col("_m").alias("dst"))
    return linked.filter(F.col("src") != F.col("dst")).unionByName(keep).distinct()


def connected_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of an undirected edge list ``src``, ``dst`` (longs)."""
    current = checkpoint(
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    )
    while True:
        nxt = checkpoint(_small_star(_large_star(current)))
        # Both edge sets are distinct, so equal sizes plus one-sided inclusion
        # means nothing changed; sizes of checkpointed data are cheap.
        same = nxt.count() == current.count() and nxt.exceptAll(current).limit(1).count() == 0
        current = nxt
        if same:
            break
    # After convergence every edge points a node at its component's smallest id.
    labels = current.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("label"))
    return labels.unionByName(roots).distinct()


def linked_claim_clusters(fact: DataFrame) -> DataFrame:
    """Per policy_key: its cluster (smallest policy_key linked through shared vehicles) and cluster sizes."""
    pairs = fact.select(
        _node(0, "policy_key").alias("src"), _node(1, "vehicle_key").alias("dst")
    ).filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    labels = connected_labels(pairs)
    kinds = labels.select(
        "node",
        "label",
        (F.col("node") % 2 == 0).alias("_is_policy"),
    )
    sizes = kinds.groupBy("label").agg(
        F.count_if(F.col("_is_policy")).alias("policies"),
        F.count_if(~F.col("_is_policy")).alias("vehicles"),
        F.min(F.when(F.col("_is_policy"), F.col("node"))).alias("_min_policy_node"),
    )
    policy_label = kinds.filter(F.col("_is_policy")).select(
        (F.col("node") / 2).cast("long").alias("policy_key"), "label"
    )
    claims = (
        fact.filter(F.col("policy_key").isNotNull())
        .groupBy("policy_key")
        .agg(F.count(F.lit(1)).alias("_claims"))
        .join(policy_label, "policy_key")
        .groupBy("label")
        .agg(F.sum("_claims").alias("claims"))
    )
    return (
        policy_label.join(sizes, "label")
        .join(claims, "label")
        .select(
            "policy_key",
            (F.col("_min_policy_node") / 2).cast("long").alias("component_id"),
            F.col("policies").cast("long").alias("policies"),
            F.col("vehicles").cast("long").alias("vehicles"),
            F.col("claims").cast("long").alias("claims"),
        )
    )
