"""Currency conversion graph: connected groups and fewest conversion steps.

Nodes are currency codes (bases and foreign currencies, exact strings); a rate
row with a positive rate links its base and foreign currency in both
directions.  One aggregation reduces the rates to their currency pairs; nodes
and links come from those and grow with the pairs, not with the rows.

Both algorithms iterate joins of the edge list with a node table until
nothing changes.  Each round's node table is checkpointed to the cluster's
checkpoint folder, which bounds the lineage and lets a lost executor recover
from the last round instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def currency_pairs(rates: DataFrame) -> DataFrame:
    """One row per base and foreign currency, checkpointed; ``linked`` if any of its rates is positive."""
    positive = F.coalesce(F.col("exchange_rate") > 0, F.lit(False))
    pairs = rates.groupBy(F.col("base_currency").alias("src"), F.col("foreign_currency").alias("dst"))
    return pairs.agg(F.max(positive).alias("linked")).checkpoint()


def conversion_edges(pairs: DataFrame) -> DataFrame:
    """Distinct undirected links ``src, dst`` (both directions) between different currencies."""
    links = pairs.where("linked AND src != dst").select("src", "dst")
    return links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def currency_nodes(pairs: DataFrame) -> DataFrame:
    """Distinct non-null base and foreign currency codes as ``node``."""
    return pairs.select(F.explode(F.array("src", "dst")).alias("node")).where("node IS NOT NULL").distinct()


def connected_components(rates: DataFrame) -> DataFrame:
    """``currency, component, component_size``: component is the smallest code reachable.

    Min-label propagation: every node starts with its own code as label and
    repeatedly takes the smallest label among itself and its neighbours.
    """
    pairs = currency_pairs(rates)
    edges = conversion_edges(pairs).checkpoint()
    labels = currency_nodes(pairs).select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offers = (
            edges.join(labels, edges.src == labels.node)
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("offer"))
        )
        updated = (
            labels.join(offers, "node", "left")
            .select(
                "node",
                F.least("label", F.coalesce("offer", "label")).alias("label"),
                (F.coalesce(F.col("offer"), F.col("label")) < F.col("label")).alias("changed"),
            )
            .checkpoint()
        )
        labels = updated.select("node", "label")
        if updated.where("changed").limit(1).count() == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("currency"), F.col("label").alias("component"), "component_size"
    )


def reachability(rates: DataFrame, source: str = "INR") -> DataFrame:
    """``currency, hops``: fewest links from ``source`` to each reachable currency (BFS)."""
    pairs = currency_pairs(rates)
    edges = conversion_edges(pairs).checkpoint()
    nodes = currency_nodes(pairs)
    frontier = nodes.where(F.col("node") == source).select("node").checkpoint()
    visited = frontier.select("node", F.lit(0).alias("hops")).checkpoint()
    hops = 0
    while frontier.limit(1).count() > 0:
        hops += 1
        nxt = (
            edges.join(frontier, edges.src == frontier.node)
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(visited, "node", "left_anti")
            .checkpoint()
        )
        visited = visited.unionByName(nxt.select("node", F.lit(hops).alias("hops"))).checkpoint()
        frontier = nxt
    return visited.select(F.col("node").alias("currency"), F.col("hops").cast("int").alias("hops"))
