"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.measures import min_measure
from tillwatch.operators.skew import with_group_aggregates
from tillwatch.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges from a ``node`` to a smaller ``hub`` until each points to the minimum node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). A path of n nodes takes about log n iterations, and the edge count never increases.
    """
    node = F.col("node")
    hub = F.col("hub")
    min_node = F.col("lowest")
    edge_columns = ["node", "hub"]
    while not _is_star_forest(edges):
        bidirectional_edges = edges.select(node, hub).union(edges.select(hub, node))
        large_star_edges = materialize(
            with_group_aggregates(
                bidirectional_edges,
                ["hub"],
                edge_columns,
                lowest=min_measure(F.least(node, hub)),
            )
            .filter(node > hub)
            .select(node, min_node.alias("hub"))
            .distinct()
        )
        edges = materialize(
            with_group_aggregates(
                large_star_edges, ["node"], edge_columns, lowest=min_measure(hub)
            )
            .select(
                F.when(hub == min_node, node).otherwise(hub).alias("node"),
                min_node.alias("hub"),
            )
            .distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a hub appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "hub")).alias("end", "node"))
    node_degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("links")
    )
    return node_degrees.filter((F.col("end") == 0) & (F.col("links") > 1)).isEmpty()
