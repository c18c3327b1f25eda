"""Connected components by alternating large-star and small-star steps (Kiveris et al.).

The number of iterations is logarithmic in component size, so long chains are cheap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackgauge.sources.scratch import repartition_per_core, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its connected component.

    The root is the smallest node in the component. Roots do not get a row of their own.
    """
    directed_edges = _materialize_edges(_orient_edges(edges))
    while not _is_star_forest(directed_edges):
        directed_edges = _materialize_edges(_small_star(_large_star(directed_edges)))
    return directed_edges


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(repartition_per_core(edges), "components")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger ``node`` to the smaller ``root``; drop self-loops and duplicates."""
    endpoint_cols = edges.columns
    oriented = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    return oriented.filter(F.col("node") != F.col("root")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour.

    The result is materialized because Spark only splits a skewed join if neither side is an aggregate.
    """
    return _materialize_edges(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_by_root = _min_neighbours(edges).withColumnRenamed("node", "root")
    return _orient_edges(
        edges.join(min_by_root, "root", "left").select(
            "node", F.coalesce("least", "root")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_by_node = _min_neighbours(edges)
    return _orient_edges(
        min_by_node.union(edges.join(min_by_node, "node").select("root", "least"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("degree") > 1)).isEmpty()
