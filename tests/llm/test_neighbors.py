import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from spotwatt.llm import neighbors
from spotwatt.llm.neighbors import (
    DescentParams,
    find_near_duplicate_vectors,
    build_neighbor_graph,
)
from spotwatt.llm.staging import store
from tests.llm.corpora import sort_rows, find_connected_components

EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def generate_clustered_vectors(cluster_sizes, spread):
    rng = np.random.default_rng(9)
    centroids = np.repeat(
        rng.standard_normal((len(cluster_sizes), 24)), cluster_sizes, axis=0
    )
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return rng.permutation(centroids + spread * rng.standard_normal(centroids.shape))


def compute_exact_adjacency(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def compare_with_brute_force(spark, vectors, params):
    """Return the number of vectors whose degree or component differs from brute force, and the audit recall."""
    adjacency = compute_exact_adjacency(vectors)
    roots = find_connected_components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    embeddings = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
    )
    actual = find_near_duplicate_vectors(embeddings, params).collect()
    expected = {
        (i, adjacency[i].sum(), roots[i], roots[i] == i) for i in range(len(vectors))
    }
    return len(expected - {row[:4] for row in actual}), actual[0].audit_recall


def test_counts_all_edges_for_dense_clusters_and_exact_duplicates(spark, as_if_large):
    vectors = generate_clustered_vectors(
        [1] * 400 + [2] * 50 + [5, 20, 300], spread=0.04
    )
    vectors = np.vstack([vectors, np.repeat(vectors[:3], 40, axis=0)])
    adjacency = compute_exact_adjacency(vectors)
    roots = find_connected_components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    embeddings = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
    )
    actual = find_near_duplicate_vectors(
        embeddings, DescentParams(bucket_rows=60, block_rows=110)
    ).collect()
    assert sorted(actual) == [
        (i, adjacency[i].sum(), roots[i], roots[i] == i, 1.0)
        for i in range(len(vectors))
    ]


def test_nn_descent_recovers_from_poor_seeding_and_audit_estimates_recall(spark):
    vectors = generate_clustered_vectors([1] * 200 + [25] * 20, spread=0.065)
    expected = set(zip(*np.nonzero(compute_exact_adjacency(vectors))))
    rows = [(i, vector, 1) for i, vector in enumerate(vectors.tolist())]
    points = store(
        spark.createDataFrame(rows, "id BIGINT, vector ARRAY<DOUBLE>, weight BIGINT"),
        "points",
    )

    def measure_recall(max_steps):
        params = DescentParams(
            bucket_rows=12, min_recall=0.6, max_steps=max_steps, max_seedings=1
        )
        graph = build_neighbor_graph(points, params)
        actual = {(row.id, row.neighbor) for row in graph.links.collect()}
        assert (
            actual <= expected
            and abs(graph.recall - len(actual) / len(expected)) < 0.06
        )
        return len(actual) / len(expected)

    assert measure_recall(max_steps=0) < 0.85 and measure_recall(max_steps=3) > 0.99


def test_finds_pairs_in_buckets_spanning_multiple_blocks(spark):
    vectors = generate_clustered_vectors([2] * 150, spread=0.001)
    params = DescentParams(block_rows=15, max_steps=0, audit_rows=0)
    assert compare_with_brute_force(spark, vectors, params) == (0, 1.0)


def test_falls_back_to_exact_search_when_recall_stays_low(spark, monkeypatch):
    original_buckets = neighbors._buckets

    def assign_singleton_buckets(*args):
        return (
            original_buckets(*args)
            .dropDuplicates(["id"])
            .withColumn("group", col("id"))
        )

    monkeypatch.setattr(neighbors, "_buckets", assign_singleton_buckets)
    vectors = generate_clustered_vectors([1] * 40 + [2] * 30 + [60], spread=0.04)
    assert compare_with_brute_force(
        spark, vectors, DescentParams(block_rows=40, max_seedings=1)
    ) == (0, 1.0)


@pytest.mark.parametrize("only_in_bucket", [False, True])
def test_single_edge_connects_vector_to_dense_cluster(
    spark, monkeypatch, only_in_bucket
):
    def assign_fixed_buckets(points, *_):
        return points.selectExpr(
            "CAST(id BETWEEN 70 AND 79 AS INT) AS `group`", "id", "vector"
        ).union(points.where("id BETWEEN 60 AND 79").selectExpr("2", "id", "vector"))

    monkeypatch.setattr(neighbors, "_buckets", assign_fixed_buckets)
    axes = np.eye(100)
    cluster = math.cos(0.25) * axes[99] + math.sin(0.25) * axes[:80]
    border_points = math.cos(0.65) * axes[99] + math.sin(0.65) * axes[70:80]
    # Below the similarity threshold, but close enough to push the cluster out of the border points' neighbor lists.
    distractors = [
        math.cos(0.55) * border_points + math.sin(0.55) * axis
        for axis in axes[80:87]
        if only_in_bucket
    ]
    params = DescentParams(
        block_rows=60 if only_in_bucket else 1000, max_steps=0, audit_rows=0
    )
    assert compare_with_brute_force(
        spark, np.vstack([cluster, border_points, *distractors]), params
    ) == (0, 1.0)


def test_recall_audit_detects_missed_pairs_despite_dense_cluster(spark, monkeypatch):
    def bucket_dense_cluster_only(points, *_):
        return points.selectExpr("greatest(id, 299) AS `group`", "id", "vector")

    monkeypatch.setattr(neighbors, "_buckets", bucket_dense_cluster_only)
    vectors = np.vstack(
        [
            generate_clustered_vectors([300], spread=0.01),
            -generate_clustered_vectors([2, 2], spread=0.01),
        ]
    )
    assert compare_with_brute_force(
        spark, vectors, DescentParams(audit_rows=20, max_steps=0, max_seedings=1)
    ) == (0, 1.0)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    isolated_vectors = [*invalid_vectors, [1.0, 0.0, 0.0], [-1.0, 0.0]]
    polar_coords = [(0, 1e300), (0.44, 1e-300), (0.88, 1), (1.34, 1)]
    chain = [
        [math.cos(angle) * scale, math.sin(angle) * scale]
        for angle, scale in polar_coords
    ]
    rows = [*enumerate(isolated_vectors + chain), (10, chain[1]), (None, [1.0, 0.0])]
    embeddings = spark.createDataFrame(
        [(*row, "clash") for row in rows], f"{EMBEDDING_SCHEMA}, vector STRING"
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(9), 12, None]]
    expected += [(9, 1, 9, True), *[(10, 2, 9, False)] * 2, (11, 1, 9, False)]
    assert sort_rows(
        find_near_duplicate_vectors(embeddings).drop("audit_recall").collect()
    ) == sort_rows(expected)


def test_empty_table(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], EMBEDDING_SCHEMA)).count()
        == 0
    )
