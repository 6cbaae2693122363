"""Distributed connected components using the large-star/small-star algorithm.

Edges are rewired towards smaller nodes until every component is a star around its smallest node
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count never grows,
and a path graph converges in a number of iterations logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm.corpus import materialize


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n") > 1)).count() == 0


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    return materialize(min_neighbours, "lowest-neighbours")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _find_min_neighbours(edges), F.col("low") == F.col("node"), "left"
    )
    return materialize(
        joined.select("high", F.coalesce("lowest", "low").alias("low")), "links"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_find_min_neighbours(edges), F.col("high") == F.col("node"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    rewired_edges = joined.select(new_high.alias("high"), F.col("lowest").alias("low"))
    return materialize(rewired_edges.distinct(), "links")


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return (node, root) for a two-column edge list, where root is the smallest reachable node.

    Root nodes have no row of their own.
    """
    endpoint_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct(), "links")
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "root")
