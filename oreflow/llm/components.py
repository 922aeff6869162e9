"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from oreflow.operators.frames import checkpoint, checkpoint_and_measure
from oreflow.operators.lookup import SIZE_IN_BYTES_EXPR, join_lookup, join_measured


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, given a two-column edge list without self-loops.

    Every component converges to a star centred on its minimum node, in O(log² n) iterations at worst. The steps never
    increase the edge count and use only a node's minimum neighbour, so no task collects a high-degree node's neighbours.
    """
    endpoints = edge_list.toDF("one", "other")
    edges = endpoints.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("neighbour")
    )
    while True:
        edges = checkpoint(edges.distinct())
        reversed_edges = edges.select(
            col("neighbour").alias("node"), col("node").alias("neighbour")
        )
        nodes = (
            edges.union(reversed_edges)
            .groupBy("node")
            .agg(
                least("node", F.min("neighbour")).alias("component"),
                count("*").alias("degree"),
            )
        )
        nodes, metrics = checkpoint_and_measure(
            nodes,
            {
                "bytes": SIZE_IN_BYTES_EXPR,
                "inner_nodes": "count_if(component < node AND degree > 1)",
            },
        )
        if not metrics["inner_nodes"]:
            return nodes.drop("degree")

        large_star = join_measured(
            reversed_edges, nodes, metrics["bytes"], ["node"], "inner"
        )
        edges = _small_star(
            checkpoint(
                large_star.select("neighbour", "component").toDF("node", "neighbour")
            )
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))
    return join_lookup(edges, min_neighbours, ["node"], "inner").selectExpr(
        "IF(neighbour = smallest, node, neighbour) AS node", "smallest AS neighbour"
    )
