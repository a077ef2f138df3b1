"""Connected components by alternating small-star and large-star steps (Kiveris et al. 2014).

Path lengths halve with every iteration, and a node's neighbours are aggregated to their minimum
rather than collected, so neither long paths nor high-degree nodes slow it down.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from filmyard.operators.skew import HotKeys
from filmyard.workspace import materialize, materialize_iteration


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("low", "high")).toDF("node", "neighbour")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other edge."""
    has_smaller = F.min("neighbour") < col("node")
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_smaller & (count("*") > 1)).alias("inner"))
    )
    return nodes.filter("inner").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = HotKeys.measure(edges, "low", spread_by=["high"]).join(
        edges, min_neighbours, "left"
    )
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = HotKeys.measure(edges, "high", spread_by=["low"]).join(
        edges, min_neighbours
    )
    neighbour_edges = joined.filter(col("low") != col("lowest")).select("low", "lowest")
    return min_neighbours.union(neighbour_edges).toDF("high", "low").distinct()


def connected_components(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    The smallest node of each component has no row in the result.
    """
    non_loop_links = links.filter(col(src) != col(dst))
    edges = non_loop_links.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = materialize(edges.distinct(), "edges")
    steps = cycle((_small_star, _large_star))
    while not _is_star_forest(edges):
        edges = materialize_iteration(next(steps)(edges), "edges", edges)
    return edges.toDF("node", "component")
