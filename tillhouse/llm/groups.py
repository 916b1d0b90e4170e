"""Label near-duplicate clusters with their minimum id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_alike


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``id`` in each node's connected component.

    ``edges`` has the columns ``node`` and ``other``.
    """
    labelled_nodes = nodes.join(connected_components(edges), "node", "left")
    labelled_nodes = labelled_nodes.withColumn(
        "component", F.coalesce("component", "node")
    )
    min_ids = labelled_nodes.groupBy("component").agg(F.min("id").alias("component_id"))
    return join_alike(labelled_nodes, min_ids, ["component"]).drop("component")
