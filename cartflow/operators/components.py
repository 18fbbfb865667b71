"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and a chain of n nodes takes about log n iterations.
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

from cartflow.operators.joins import lookup_join
from cartflow.scratch import RollingCheckpoint, checkpointed


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    oriented = edge_list.select(
        greatest(*edge_list.columns), least(*edge_list.columns)
    ).toDF("high", "low")
    checkpoint = RollingCheckpoint()
    edges = checkpoint.save(oriented.where(col("high") != col("low")).distinct())
    while not _is_forest_of_stars(edges):
        edges = checkpoint.save(_small_star(checkpointed(_large_star(edges))))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if smaller."""
    parents = edges.groupBy("high").agg(F.min("low")).toDF("low", "parent")
    return lookup_join(edges, parents, ["low"]).select(
        "high", coalesce("parent", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, parents, ["high"], "inner")
    return joined.select(child.alias("high"), col("parent").alias("low")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return nodes.where((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
