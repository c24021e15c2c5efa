"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node``, ``component``.

    ``links`` has two columns of one comparable type; direction, repeats and links of a
    node to itself don't matter.  Each round hangs every node's larger neighbours, then
    its smaller ones, on its smallest neighbour.  That keeps the components, never adds
    links, and ends in stars after about log2(nodes) rounds.  Each round is written to
    the checkpoint folder.
    """
    a, b = links.columns
    edges = _tidy(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")))
    edges = cut_lineage(edges)
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        larger = both.where("component > node").join(least, "node").select(F.col("component").alias("node"), F.least("least", "node").alias("component"))
        edges = cut_lineage(_tidy(larger))
        least = edges.groupBy("node").agg(F.min("component").alias("least"))
        smaller = edges.join(least, "node")
        edges = cut_lineage(_tidy(smaller.select(F.greatest("component", "least").alias("node"), "least").union(least.select("node", "least")).toDF("node", "component")))
        before, state = state, _state(edges)
        if state == before:
            break
    return edges


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("node != component").distinct()


def _state(edges: DataFrame) -> tuple:
    """Changes whenever the links do."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())
