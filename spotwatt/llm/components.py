"""Connected components: distributed for a full graph, and in memory for the small edge set of a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from spotwatt.llm.staging import store, materialize_result


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two columns of node ids; direction and duplicates are ignored. Alternating large-star and
    small-star steps (Kiveris et al., 2014) contract each component to a star in a logarithmic number of passes. The
    edge count never grows, and a high-degree node needs only a partial min aggregation and a splittable join, so its
    neighbours are never collected into a list.
    """

    def contract_to_stars() -> DataFrame:
        oriented_edges = _materialize_oriented_edges(edges)
        while True:
            symmetric_edges = oriented_edges.unionByName(
                oriented_edges.select(
                    col("root").alias("node"), col("node").alias("root")
                )
            )
            n_smaller_neighbours = count_if(col("root") < col("node"))
            nodes = symmetric_edges.groupBy("node").agg(
                least(F.min("root"), "node").alias("least"),
                ((n_smaller_neighbours == 0) | (count("*") == 1)).alias("settled"),
            )
            nodes = store(nodes, "nodes")
            if nodes.where(~col("settled")).isEmpty():
                return oriented_edges
            large_star = oriented_edges.join(
                nodes.withColumnRenamed("node", "root"), "root"
            ).select("node", "least")
            oriented_edges = _small_star(_materialize_oriented_edges(large_star))

    return materialize_result(edges.sparkSession, "components", contract_to_stars)


def find_local_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray, roots: np.ndarray | None = None
) -> np.ndarray:
    """Return the smallest node in each node's component, starting from ``roots`` if given. Node ids are zero-based."""
    roots = np.arange(n_nodes) if roots is None else roots
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = store(
        edges.groupBy("node").agg(F.min("root").alias("least")), "nodes"
    )
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return _materialize_oriented_edges(
        edges.join(min_neighbours, "node").select(source_node, "least")
    )


def _materialize_oriented_edges(edges: DataFrame) -> DataFrame:
    """Materialize the distinct edges, oriented from the larger ``node`` to the smaller ``root``, without self-loops."""
    oriented_edges = edges.toDF("a", "b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    return store(oriented_edges.where(col("node") != col("root")).distinct(), "links")
