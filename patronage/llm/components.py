"""Connected components of an edge list, using hooking and shortcutting (pointer jumping)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.joins import salted_join
from patronage.session import materialize


def find_connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves have no row.

    ``input_edges_df`` has two columns of numeric node IDs. In each iteration, a node picks its smallest
    neighbour as its parent, moves its other edges to that parent, and connects to its grandparent.
    Path lengths halve, so few iterations are needed. Each iteration is materialized.
    """
    edges_df = materialize(
        _orient_edges(
            input_edges_df, input_edges_df[0], input_edges_df[1], moved=F.lit(True)
        )
    )
    while not edges_df.filter("moved").isEmpty():
        parents_df = edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        grandparents_df = parents_df.select(
            F.col("node").alias("root"), F.col("parent").alias("above")
        )
        joined_df = salted_join(
            edges_df, grandparents_df, "root", spread_by="node", how="left"
        ).join(parents_df, "node")
        is_parent_edge = F.col("root") == F.col("parent")
        src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        moved = ~is_parent_edge | F.col("above").isNotNull()
        edges_df = materialize(
            _orient_edges(joined_df, src, F.coalesce("above", "root"), moved)
        )
    return edges_df.drop("moved")


def _orient_edges(
    edges_df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Direct each edge from its larger node to its smaller one, dropping self-loops and duplicates."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    directed_df = edges_df.filter(src != dst).select(*endpoints, moved.alias("moved"))
    return directed_df.groupBy("node", "root").agg(F.bool_or("moved").alias("moved"))
