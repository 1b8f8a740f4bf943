"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is polylogarithmic in the length of the longest path. Each step only aggregates the
minimum neighbour, so no task has to collect a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wattsite.operators.joins import skew_aware_join
from wattsite.operators.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given a two-column edge list.

    Returns ``node`` and ``root``. A root has no row of its own.
    """
    non_loop_edges = edges.toDF("one", "other").filter("one <> other")
    directed_edges = stage(
        non_loop_edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        )
    )
    while not _is_forest_of_stars(directed_edges):
        directed_edges = stage(_small_star(stage(_large_star(directed_edges))))
    return directed_edges


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _smallest_neighbour(edges).withColumnRenamed("node", "root")
    joined = skew_aware_join(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_aware_join(edges, _smallest_neighbour(edges), ["node"])
    return joined.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: each node points to exactly one root, and no root points to another node."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (name, is_member)")
    degrees = endpoints.groupBy("name").agg(
        F.sum("is_member").alias("roots"), count("*").alias("links")
    )
    return degrees.filter("roots > 0 AND links > 1").isEmpty()
