"""Connected components over an edge table, by iterated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators.group_stats import stage_table


def star_edges(groups: DataFrame, members: str) -> DataFrame:
    """Edges from each member of a group to the group's smallest member:
    k - 1 edges per group of k, never all pairs."""
    return (groups.select(F.array_min(members).alias("dst"), F.explode(members).alias("src"))
            .filter(F.col("src") != F.col("dst")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (smallest node of its component) for every node
    on an edge.

    Each round every component takes the smallest label next to any of its
    nodes. Chains of components that take each other's labels are followed to
    their end by doubling, on the table of components, which holds one row
    each. At least half of the components still growing vanish in a round,
    so even a long path settles in about log2(length) rounds. Labels are
    written as a table every round, so lineage and size estimates stay one
    round long; a round is a few partially aggregated shuffles over edges and
    labels.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = stage_table(both.distinct())
    labels = stage_table(both.select(F.col("src").alias("node")).distinct()
                         .withColumn("component", F.col("node")))
    while True:
        offered = (both.join(labels, both["src"] == labels["node"])
                   .groupBy(F.col("dst").alias("node")).agg(F.min("component").alias("offer")))
        taken = stage_table(labels.join(offered, "node").groupBy("component").agg(
            F.least("component", F.min("offer")).alias("label")))
        if taken.filter("label < component").isEmpty():
            return labels
        shortened = True
        while shortened:
            onward = taken.select(F.col("component").alias("label"), F.col("label").alias("next"))
            jumped = stage_table(taken.join(onward, "label").select("component", "label", "next"))
            shortened = not jumped.filter("next < label").isEmpty()
            taken = jumped.select("component", F.col("next").alias("label"))
        labels = stage_table(labels.join(taken, "component").select("node", F.col("label").alias("component")))
