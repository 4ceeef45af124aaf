"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.sources.workspace import stage


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.inline(
            F.array(
                F.struct("node", "neighbour"),
                F.struct(
                    F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
                ),
            )
        )
    )


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours, and whether it is a star root or leaf.

    The result is staged so that downstream joins are plain joins, which Spark can split when a
    high-degree node causes skew.
    """
    n_smaller_neighbours = F.count_if(F.col("neighbour") < F.col("node"))
    return stage(
        edges.groupBy("node").agg(
            F.least(F.min("neighbour"), F.col("node")).alias("least"),
            ((n_smaller_neighbours == 0) | (F.count("*") == 1)).alias("settled"),
        )
    )


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    min_nodes = neighbourhoods.select(F.col("node").alias("neighbour"), "least")
    return edges.join(min_nodes, "neighbour").select(
        "node", F.col("least").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_nodes = _neighbourhoods(edges).select("node", "least")
    rewired_edges = edges.join(min_nodes, "node").select(
        F.col("neighbour").alias("node"), "least"
    )
    new_edges = rewired_edges.unionByName(min_nodes).withColumnRenamed(
        "least", "neighbour"
    )
    return new_edges.where(F.col("node") != F.col("neighbour")).distinct()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``root``, the minimum node in its component.

    ``edge_list`` has two node columns. The iteration count is logarithmic in the component size,
    the edge count never increases, and adjacency lists are never collected.
    """
    cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*cols).alias("node"), F.least(*cols).alias("neighbour")
    )
    edges = stage(edges.where(F.col("node") != F.col("neighbour")).distinct())
    while True:
        neighbourhoods = _neighbourhoods(_symmetrize_edges(edges))
        if neighbourhoods.where(~F.col("settled")).isEmpty():
            return neighbourhoods.select("node", F.col("least").alias("root"))
        edges = stage(_small_star(stage(_large_star(edges, neighbourhoods))))
