"""Connected components of a graph of any size and depth.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The edge count never grows, and a chain of n nodes takes about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from recoup.operators.joins import skew_join, exceeds_broadcast_limit
from recoup.workspace import stage


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is its component's smallest node.

    ``edge_list`` has two endpoint columns of the same type. Edges are undirected.
    """
    endpoints = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = stage(edges.filter(col("node") != col("root")).distinct(), "edges")
    shuffle = exceeds_broadcast_limit(edges)
    while not _is_star_forest(edges):
        edges = stage(_large_star(edges, shuffle), "edges")
        edges = stage(_small_star(edges, shuffle), "edges")
    return edges


def _large_star(edges: DataFrame, shuffle: bool) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    joined = skew_join(
        edges, min_neighbours, ["root"], "left", spread_by=["node"], shuffle=shuffle
    )
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame, shuffle: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = skew_join(
        edges, min_neighbours, ["node"], spread_by=["root"], shuffle=shuffle
    )
    source = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return joined.select(source.alias("node"), col("smallest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.filter((col("side") == 0) & (col("degree") > 1)).isEmpty()
