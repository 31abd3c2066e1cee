"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is roughly logarithmic in the length of the longest path, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hirefunnel.operators.joins import lookup_join, measure_size_bytes
from hirefunnel.session import materialize


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in a two-column edge list. A component's root is its smallest id."""
    edges = (
        id_pairs.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS neighbour")
    )
    edges = materialize(edges.distinct())
    max_bytes = measure_size_bytes(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges, max_bytes), max_bytes))
    return edges.withColumnRenamed("neighbour", "root")


def _large_star(edges: DataFrame, max_bytes: int) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its lower endpoint, if that neighbour is smaller still."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined = lookup_join(edges, min_neighbours, ["neighbour"], "left", max_bytes)
    return joined.selectExpr("node", "coalesce(smallest, neighbour) AS neighbour")


def _small_star(edges: DataFrame, max_bytes: int) -> DataFrame:
    """Connect each node, and its other smaller neighbours, to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), ["node"], "inner", max_bytes)
    return joined.selectExpr(
        "IF(neighbour = smallest, node, neighbour) AS node", "smallest AS neighbour"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (id, points_down)"
    )
    degrees = endpoints.groupBy("id").agg(
        expr("bool_or(points_down) AND count(*) > 1 AS unsettled")
    )
    return degrees.filter("unsettled").isEmpty()
