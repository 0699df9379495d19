"""Connected components of a large graph, by repeated contraction.

Each round maps every node to the neighbour (or itself) with the smallest
pseudo-random priority and replaces the graph by the graph of those
choices. Fresh priorities each round shrink any graph by a constant
fraction on average, long chains included, so the number of rounds grows
with the logarithm of the number of nodes. Only tables move: neither links
nor components ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Component label of every node that has a link.

    ``links`` holds one undirected link per row; repeated links, both
    directions and links of a node to itself are harmless, links with a
    null end are ignored. Returns ``node`` and ``label``; two nodes share a
    label exactly when a chain of links joins them. An empty table of links
    gives an empty result.
    """
    edges = materialize(links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                        .where(F.col("a") != F.col("b")).distinct(), "links")
    maps: list[DataFrame] = []
    while not edges.isEmpty():
        chosen = materialize(_nearest(edges, len(maps)), "chosen")
        maps.append(chosen)
        ends = [chosen.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label")) for end in "ab"]
        edges = materialize(edges.join(ends[0], "a").join(ends[1], "b")
                            .select(F.col("a_label").alias("a"), F.col("b_label").alias("b"))
                            .where("a != b").distinct(), "links")
    if not maps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    labels = maps.pop()
    while maps:
        later = labels.select(F.col("node").alias("label"), F.col("label").alias("final"))
        labels = maps.pop().join(later, "label", "left") \
            .select("node", F.coalesce("final", "label").alias("label"))
    return labels


def _nearest(edges: DataFrame, turn: int) -> DataFrame:
    """Each node with its neighbour, itself included, of smallest priority this turn."""
    def ranked(column: str) -> F.Column:
        return F.struct(F.xxhash64(column, F.lit(turn)).alias("priority"), F.col(column).alias("label"))

    both = edges.select(F.col("a").alias("node"), F.least(ranked("a"), ranked("b")).alias("best")).unionByName(
        edges.select(F.col("b").alias("node"), F.least(ranked("a"), ranked("b")).alias("best")))
    return both.groupBy("node").agg(F.min("best").alias("best")).select("node", "best.label")
