"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored


def connected_components(links: DataFrame, folder: str, rounds: int | None = None) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its smallest node.

    Alternates two steps that hang each node's neighbours on the smallest of them
    until only stars are left, which takes a number of rounds logarithmic in the
    size of a component. A node with very many links is never gathered in one task.

    With ``rounds`` it stops after so many. A large component may then still be split
    under several names, but nodes of one name are always connected.
    """
    edges = (links.where("a != b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, number = None, 0
    while True:
        edges = stored(edges, folder, f"edges-{number}")
        if number == rounds:
            named = edges.union(edges.select("b", "b")).groupBy("a").agg(F.min("b").alias("b"))
            return stored(named.toDF("node", "component"), folder, "named")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before, number = state, number + 1
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = (both.join(smallest, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        edges = (larger.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(smallest).distinct())
