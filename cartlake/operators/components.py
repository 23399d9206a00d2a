"""Connected components of a graph represented as an edge list.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014): large-star and
small-star steps alternate until every component is a star centered on its smallest node. Paths
shrink geometrically and the edge count never grows. Each step is an aggregation and a lookup join,
so a high-degree node's edges are not concentrated in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import lookup_join
from cartlake.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's smallest node.

    Roots, and therefore isolated nodes, are omitted from the result.
    """
    src, dst = input_edges.columns
    edges = materialize(
        input_edges.filter(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return lookup_join(edges, min_neighbors, "low").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its smallest neighbor."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, min_neighbors, "high")
        .select(new_high, "smallest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbor has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    return (
        endpoints.groupBy("node")
        .agg(F.max("is_high").alias("is_high"), F.count("*").alias("links"))
        .filter((F.col("is_high") == 1) & (F.col("links") > 1))
        .isEmpty()
    )
