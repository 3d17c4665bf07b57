"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocover.llm.components import BROADCAST_ROWS
from geocover.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id that links lead to.

    Each round hangs a node's larger neighbours, then its smaller ones, on the smallest node near by, and stores
    the new links in the checkpoint folder; the number of rounds grows with the logarithm of the longest chain.
    It ends when every node hangs on one other that hangs on none.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        nodes = edges.union(edges.select("b", "b")).groupBy(F.col("a").alias("id")).agg(
            F.min("b").alias("component"), F.max("b").alias("other")).checkpoint()
        count, loose = nodes.agg(F.count("*"), F.count_if(F.col("component") < F.col("other"))).first()
        nodes = nodes.select("id", "component")
        if not loose:
            return nodes
        near = F.broadcast(nodes) if count <= BROADCAST_ROWS else nodes
        large = edges.join(near, F.col("b") == F.col("id")).select("a", F.col("component").alias("b"))
        small = large.join(large.groupBy("a").agg(F.min("b").alias("low")), "a")
        edges = small.select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("edge")).select(
            "edge.a", F.col("edge.low").alias("b")).where("a <> b").distinct().checkpoint()
