"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain of n nodes takes
about log n steps, the edge count never grows, and high-degree nodes are partially aggregated before
every shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_alike
from tillhouse.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), map each node to the minimum node of its ``component``.

    The minimum node of each component is omitted from the output.
    """
    oriented_edges = input_edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(oriented_edges.filter("node != other").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("other", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    not_converged = F.expr("min(other) < node AND count(*) > 1 AS unsettled")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(not_converged)
        .filter("unsettled")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its smaller endpoint's minimum neighbour, if that is smaller still."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    joined = join_alike(edges, min_neighbours, ["other"], "left")
    return joined.selectExpr("node", "coalesce(lowest, other) AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Rewire each node and its other smaller neighbours to the node's minimum neighbour."""
    joined = join_alike(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "IF(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()
