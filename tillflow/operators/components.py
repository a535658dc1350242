"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the length of a path, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least

from tillflow.workspace import delete_materialized, materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``smallest`` to each edge: the minimum of its node and that node's neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("centre")).agg(
        F.min(least("node", "neighbour")).alias("smallest")
    )
    # A null-safe join key forces a separate shuffle for the aggregate. Without it, adaptive query
    # execution (AQE) cannot split the skewed partition of a high-degree node.
    return edges.join(min_neighbours, expr("node <=> centre"))


def _large_star(edges: DataFrame) -> DataFrame:
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "neighbour > node"
    )
    return larger_neighbours.selectExpr("neighbour AS node", "smallest AS neighbour")


def _small_star(edges: DataFrame) -> DataFrame:
    node_expr = "IF(neighbour = smallest, node, neighbour) AS node"
    return (
        _with_min_neighbour(edges)
        .selectExpr(node_expr, "smallest AS neighbour")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    node_stats = by_node.agg(
        F.min("neighbour").alias("lowest"), count("*").alias("degree")
    )
    return node_stats.filter("lowest < node AND degree > 1").isEmpty()


def component_roots(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    edges = df.select(greatest(src, dst), least(src, dst)).toDF("node", "neighbour")
    edges = materialize(edges.filter("node <> neighbour").distinct())
    while not _is_star_forest(edges):
        previous = edges
        edges = materialize(_small_star(_large_star(edges)))
        delete_materialized(previous)
    return edges.withColumnRenamed("neighbour", "root")
