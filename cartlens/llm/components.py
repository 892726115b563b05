"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.tables import stored


def _towards_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Re-hang neighbours on the smallest node next to them.

    ``edges`` go from a larger node to a smaller one.  The large star moves a
    node's larger neighbours, the small star the node and its smaller ones.
    The smallest neighbour is an aggregate joined back, so that a node with
    very many neighbours never has to fit one task.
    """
    around = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))) if both_ways else edges
    around = around.select(F.col("high").alias("node"), F.col("low").alias("next"))
    smallest = around.groupBy("node").agg(F.least("node", F.min("next")).alias("smallest"))
    joined = around.join(smallest, "node")
    if both_ways:
        moved = joined.where("next > node").select(F.col("next").alias("high"), F.col("smallest").alias("low"))
    else:
        moved = joined.select(F.explode(F.array("node", "next")).alias("high"), F.col("smallest").alias("low"))
    return moved.where("high <> low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; the component is its smallest node.

    Links to itself and repeated links change nothing; a node without a link
    to another one is absent.  The number of passes grows with the logarithm
    of the component size.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = state
        edges = stored(_towards_smallest(_towards_smallest(edges, both_ways=True), both_ways=False))
