"""Connected components for graphs of any size and topology."""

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

from dayfold.llm.tables import ScratchSpace


def connected_components(input_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Given edges between ``one`` and ``other``, map each ``node`` to ``root``, the smallest node in its component.

    Root nodes have no row of their own. This alternates the large-star and small-star steps of Kiveris et al. until
    the graph is a star forest, in a number of iterations roughly logarithmic in the longest path. A node's
    neighbours are aggregated to their minimum and never collected, so there is no limit on node degree.
    """
    endpoints = greatest("one", "other").alias("node"), least("one", "other").alias(
        "root"
    )
    edges = scratch.store(
        input_edges.select(*endpoints).filter("node != root").distinct()
    )
    while not _is_star_forest(edges):
        edges = scratch.store(
            _large_star(edges, scratch.store(_get_min_neighbours(edges)))
        )
        if _is_star_forest(edges):
            break
        edges = scratch.store(
            _small_star(edges, scratch.store(_get_min_neighbours(edges)))
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has no other edges."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    return (
        endpoints.groupBy("end")
        .agg((F.max("points") * count("*")).alias("edges"))
        .filter("edges > 1")
        .count()
        == 0
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_df = edges.join(min_neighbours.toDF("root", "lowest"), "root", "left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        edges.join(min_neighbours, "node")
        .select(source_node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )
