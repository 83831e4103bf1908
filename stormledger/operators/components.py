"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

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

from stormledger.operators.joins import join_lookup
from stormledger.operators.sizing import materialize


def connected_components(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each `node` in an edge list to its `root`, the minimum node in its component. Roots have no row.

    Each step reconnects edges to a smaller neighbour, so a path of any length converges in a logarithmic
    number of steps. Neighbourhoods are only aggregated to their minimum, never collected in a single task.
    """
    oriented_edges = df.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(oriented_edges.filter(col("node") != col("root")).distinct())
    while not _has_converged(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", join_key)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_df = join_lookup(edges, _min_neighbours(edges, "root"), ["root"])
    return materialize(
        joined_df.select("node", coalesce("least", "root").alias("root")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = join_lookup(edges, _min_neighbours(edges, "node"), ["node"])
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return materialize(
        joined_df.select(new_node.alias("node"), col("least").alias("root")).distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints_df = edges.select(
        posexplode(array("root", "node")).alias("points", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees_df.filter((col("points") == 1) & (col("links") > 1)).isEmpty()
