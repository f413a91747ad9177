"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
with the logarithm of a component's size rather than with its diameter.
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

from funnelyard.operators.joins import skew_join
from funnelyard.workspace import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column undirected edge list to its component's root (`leader`), the minimum node.

    Root nodes have no row of their own.
    """
    src, dst = edge_list.columns
    edges = edge_list.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("leader")
    )
    while True:
        edges = materialize(edges.distinct(), "components")
        if _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(
        F.min("leader").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined_df = skew_join(edges, _min_neighbours(edges, "leader"), ["leader"])
    return joined_df.select("node", coalesce("least", "leader").alias("leader"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    child = when(col("leader") == col("least"), col("node")).otherwise(col("leader"))
    joined_df = skew_join(edges, _min_neighbours(edges, "node"), ["node"])
    return joined_df.select(child.alias("node"), col("least").alias("leader"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "leader")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("edges"), F.min("side").alias("side")
    )
    return degrees.filter((col("side") == 0) & (col("edges") > 1)).isEmpty()
