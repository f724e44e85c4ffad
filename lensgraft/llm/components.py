"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, greatest, least

from lensgraft.session import materialize


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each non-root ``id`` to ``root``, the smallest id in its component.

    Minima are aggregated map-side, materialized and joined back, so Spark can split the edges of a skewed node.
    """
    id_cols = pairs.columns
    directed_df = pairs.select(
        greatest(*id_cols).alias("id"), least(*id_cols).alias("root")
    ).filter("id > root")
    edges = materialize(directed_df.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star_step(materialize(_large_star_step(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, id, true, root, false) as (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        bool_or("points_down").alias("points_down"), count("*").alias("degree")
    )
    return nodes.filter("points_down and degree > 1").isEmpty()


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = edges.groupBy("id").agg(F.min("root")).toDF("root", "lowest")
    return edges.join(materialize(min_roots), "root", "left").select(
        "id", coalesce("lowest", "root").alias("root")
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_roots = edges.groupBy("id").agg(F.min("root").alias("lowest"))
    joined_df = edges.join(materialize(min_roots), "id")
    return joined_df.selectExpr(
        "if(root = lowest, id, root) as id", "lowest as root"
    ).distinct()
