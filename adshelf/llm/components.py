"""Connected components of a document graph, each identified by its smallest node id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adshelf.operators.joins import join_lookup
from adshelf.sources.files import materialize


def _canonicalise_edges(edges_df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Materialize distinct edges without self-loops, directed from the larger ``node`` to the smaller ``other``."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")
    return materialize(
        edges_df.where(src != dst).select(*endpoints).distinct(), "links"
    )


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return the smallest reachable node as ``root`` for each ``node`` with an edge to a different ``other``.

    In each iteration, every node takes its smallest neighbour as its parent. Edges to a parent are redirected to the
    grandparent, and all others to the parents of their endpoints (Liu and Tarjan, 2019). The edge count never grows and
    path lengths halve, so duplicate groups converge in one or two iterations, and long chains in O(log n).
    """
    node, other = F.col("node"), F.col("other")
    links = _canonicalise_edges(links, node, other)
    while True:
        endpoints_df = links.select(
            F.explode(F.array(node, other)).alias("node"), "other"
        )
        agg_exprs = (
            F.min(other).alias("root"),
            F.max(other).alias("last"),
            F.count("*").alias("degree"),
        )
        parents_df = materialize(
            endpoints_df.groupBy("node").agg(*agg_exprs), "parents"
        )
        if parents_df.where(F.col("root") != F.col("last")).isEmpty():
            return parents_df.select("node", "root")
        for endpoint in ("node", "other"):
            lookup_df = parents_df.select(
                node.alias(endpoint),
                F.col("root").alias(f"{endpoint}_parent"),
                "degree",
            )
            links = join_lookup(links, lookup_df, [endpoint], weight="degree").drop(
                "degree"
            )
        parent = F.col("node_parent")
        links = _canonicalise_edges(
            links,
            F.when(other == parent, node).otherwise(parent),
            F.col("other_parent"),
        )
