"""Near-duplicate embedding detection with NN-descent (Dong et al., 2011).

Each vector keeps a list of its best neighbors so far, seeded from random-hyperplane LSH buckets. Each iteration joins
the lists on their shared members, compares neighbors of neighbors, and keeps the improvements. A link is a pair of
vectors whose cosine similarity is at or above the threshold. A list that fills up with links doubles in capacity.

A vector is saturated when its links fill a list of the maximum size, and a component that contains one is dense.
Dense components are never materialized as pairs: each comparison emits a spanning forest of the links it found, and
links within a dense component are counted exactly, block by block. A bucket too large for one task is compared in
block pairs, so any two vectors that share a bucket are still compared. NN-descent is ineffective within a dense
component, so a vector that has a neighbor in one, or shares an oversized bucket with a member, is compared with all
of its members.

Recall is audited against a brute-force search on a sample, and the search is reseeded while recall is too low. If the
last seeding round still misses the target, the search falls back to an exact, blocked all-pairs comparison.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from spotwatt.llm.batches import Group, map_groups
from spotwatt.llm.components import connected_components, find_local_roots
from spotwatt.llm.staging import broadcast_if_small, store, materialize_result
from spotwatt.operators.lookup import replicate_per_salt, find_hot_keys, with_salt

logger = logging.getLogger(__name__)

# Sentinels for ``floor``, the similarity a new neighbor must exceed: a list with spare capacity, and a saturated list.
_ANY_NEIGHBOR, _NO_NEIGHBOR = -2.0, 2.0


@dataclass(frozen=True)
class DescentParams:
    """Similarity threshold and tuning parameters for NN-descent.

    Neighbor lists start at ``list_size`` and double up to ``max_list_size``. LSH buckets hold about ``bucket_rows``
    vectors, and each comparison handles at most roughly twice ``block_rows``. The recall audit samples ``audit_rows``
    saturated and ``audit_rows`` unsaturated vectors by hash and compares them with all others. If either recall is
    below ``min_recall`` after ``max_seedings`` rounds, the search falls back to an exact comparison.
    """

    min_cosine: float = 0.9
    list_size: int = 6
    max_list_size: int = 48
    bucket_rows: int = 400
    block_rows: int = 1000
    max_steps: int = 8
    audit_rows: int = 1000
    min_recall: float = 0.97
    max_seedings: int = 4
    seed: int = 42


@dataclass(frozen=True)
class NeighborGraph:
    """Similarity graph over distinct vectors.

    ``links`` has ``id``, ``neighbor`` and ``cosine`` for every link found, in both directions, capped at
    ``max_list_size`` per vector. ``nodes`` has each ``id`` with its uncapped, weighted ``n_links``, its
    ``component_id``, and ``in_crowd``, which flags saturated vectors. ``recall`` is the lower of the estimated recalls
    for saturated and unsaturated vectors.
    """

    links: DataFrame
    nodes: DataFrame
    recall: float


@dataclass(frozen=True)
class _SearchState:
    """Current neighbor lists, plus spanning edges for all links found, including links not kept in any list."""

    lists: DataFrame
    forest: DataFrame


def find_near_duplicate_vectors(
    embeddings: DataFrame, params: DescentParams = DescentParams()
) -> DataFrame:
    """Return ``n_links``, ``component_id``, ``kept`` and ``audit_recall`` for each (``vec_id``, ``embedding``) row.

    Cosine similarity is computed in double precision. ``component_id`` is the smallest ``vec_id`` in the connected
    component, and that vector is marked ``kept``. A vector has no links if it is null, empty or all zeros, contains a
    null or non-finite value, or has a null ``vec_id``. Vectors of different dimensions are never linked. Rows that
    share a ``vec_id`` are deduplicated to their maximum valid embedding, and all receive its result.
    """

    def build_result() -> DataFrame:
        is_finite = forall(
            "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
        )
        valid = embeddings.where(
            isnotnull("vec_id")
            & is_finite
            & exists("embedding", lambda value: value != 0)
        )
        vectors = valid.groupBy("vec_id").agg(F.max("embedding").alias("vector"))
        vector_hash = struct(
            xxhash64("vector").alias("high"),
            xxhash64(lit("low"), "vector").alias("low"),
        )
        vectors = store(vectors.withColumn("name", vector_hash), "vectors")
        # Deduplicate identical vectors into one point, weighted by their count.
        point_aggs = F.min("vec_id").cast("long").alias("id"), count("*").alias(
            "weight"
        )
        points = store(vectors.groupBy("name", "vector").agg(*point_aggs), "points")
        graph = build_neighbor_graph(points.select("id", "vector", "weight"), params)
        results = (
            vectors.select("vec_id", "name")
            .join(points.drop("vector"), "name")
            .join(graph.nodes, "id")
        )
        joined = embeddings.select("vec_id").join(results, "vec_id", "left")
        component_id = coalesce("component_id", "vec_id")
        return joined.select(
            "vec_id",
            coalesce(col("n_links") + col("weight") - 1, lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
            lit(graph.recall).alias("audit_recall"),
        )

    return materialize_result(embeddings.sparkSession, "near-vectors", build_result)


def build_neighbor_graph(
    points: DataFrame, params: DescentParams = DescentParams()
) -> NeighborGraph:
    """Build the graph from a materialized table of distinct ``id``, finite non-zero ``vector`` and ``weight``."""
    n_points = points.count()
    vectors = broadcast_if_small(points.select("id", "vector"))
    state = None
    for seeding_no in range(params.max_seedings):
        buckets, hot_buckets = _assign_blocks(
            _buckets(points, n_points, params, seeding_no), params
        )
        seeds = buckets.withColumns({"floor": lit(_ANY_NEIGHBOR), "is_new": lit(True)})
        state = _update_search_state(
            state, _compare_blocks(_self_pair_blocks(seeds), params), params
        )
        if hot_buckets is not None:
            cross_pairs = _explode_block_pairs(
                _with_similarity_floors(hot_buckets, state.lists)
            ).where(col("low") != col("high"))
            state = _update_search_state(
                state, _compare_blocks(cross_pairs, params), params
            )
        for _ in range(params.max_steps):
            neighborhoods = _build_neighborhoods(state.lists, params).join(
                vectors, "id"
            )
            state = _update_search_state(
                state, _compare_blocks(neighborhoods, params), params
            )
            # Stop only when no list changed: a better neighbor below the threshold may still lead to a link.
            if state.lists.where("is_new").isEmpty():
                break
        graph, state = _finalize_graph(points, state, hot_buckets, params)
        if graph.recall >= params.min_recall:
            return graph
        logger.warning(
            "the audit found a recall of %.3f after %d seedings",
            graph.recall,
            seeding_no + 1,
        )
    logger.warning("comparing all %d vectors with each other", n_points)
    all_blocks, _ = _assign_blocks(
        points.select(size("vector").alias("group"), "id", "vector"), params
    )
    edges = _compare_blocks(
        _explode_block_pairs(_with_similarity_floors(all_blocks, state.lists)), params
    )
    graph, _ = _finalize_graph(
        points, _update_search_state(state, edges, params), None, params
    )
    return graph


def _update_search_state(
    state: _SearchState | None, edges: DataFrame, params: DescentParams
) -> _SearchState:
    """Merge the candidate neighbors and spanning edges from a block comparison into the search state."""
    candidates = edges.where(isnotnull("cosine"))
    forest = edges.where(isnull("cosine")).select("id", "neighbor")
    neighbor_lists = store(
        _merge_neighbor_lists(state.lists if state else None, candidates, params),
        "neighbors",
    )
    return _SearchState(neighbor_lists, state.forest.union(forest) if state else forest)


def _finalize_graph(
    points: DataFrame,
    state: _SearchState,
    hot_buckets: DataFrame | None,
    params: DescentParams,
) -> tuple[NeighborGraph, _SearchState]:
    """Merge linked candidates into dense components until convergence, then count links and estimate recall."""
    if hot_buckets is not None:
        hot_buckets = store(hot_buckets.select("group", "id"), "hot-buckets")
    while True:
        state = _SearchState(state.lists, connected_components(state.forest))
        assigned_points, dense_points = _assign_components(points, state, params)
        if dense_points.isEmpty():
            break
        edges = _compare_blocks(
            _pair_dense_components_with_candidates(
                assigned_points, dense_points, state.lists, hot_buckets, params
            ),
            params,
        )
        # Every link found here merges two components, so the loop terminates.
        if edges.where(isnull("cosine")).isEmpty():
            break
        state = _update_search_state(state, edges, params)
    links = state.lists.where(col("cosine") >= params.min_cosine)
    nodes = store(_build_nodes(assigned_points, dense_points, links, params), "nodes")
    return (
        NeighborGraph(
            links.select("id", "neighbor", "cosine"),
            nodes,
            _estimate_recall(points, nodes, params),
        ),
        state,
    )


def _buckets(
    points: DataFrame, n_points: int, params: DescentParams, seeding_no: int
) -> DataFrame:
    """Assign random-hyperplane LSH buckets, using enough hash tables that linked vectors are likely to collide."""
    n_bits = max(1, math.ceil(math.log2(max(n_points, 1) / params.bucket_rows)))
    collision_prob = min((1 - math.acos(params.min_cosine) / math.pi) ** n_bits, 0.5)
    n_tables = max(
        1,
        math.ceil(
            math.log(max(1 - params.min_recall, 1e-3)) / math.log(1 - collision_prob)
        ),
    )

    def compute_lsh_codes(vectors: pa.Array) -> pa.Array:
        codes = np.zeros((len(vectors), n_tables), np.int64)
        for indices, matrix in _group_by_dimension(vectors):
            rng = np.random.default_rng([params.seed, seeding_no])
            sign_bits = (
                matrix @ rng.standard_normal((matrix.shape[1], n_tables * n_bits)) > 0
            )
            codes[indices] = sign_bits.reshape(-1, n_tables, n_bits) @ (
                1 << np.arange(n_bits)
            )
        return pa.array(list(codes), pa.list_(pa.int64()))

    codes = posexplode(arrow_udf(compute_lsh_codes, "array<bigint>")("vector"))
    hashed = points.select("id", "vector", codes.alias("table", "code"))
    return hashed.select(
        xxhash64(size("vector"), "table", "code").alias("group"), "id", "vector"
    )


def _assign_blocks(
    members: DataFrame, params: DescentParams
) -> tuple[DataFrame, DataFrame | None]:
    """Add ``block`` and per-group ``n_blocks``. Return all rows, and the rows of multi-block groups or None."""
    hot_groups = find_hot_keys(members, ["group"], params.block_rows)
    if hot_groups is None:
        return members.withColumns({"n_blocks": lit(1), "block": lit(0)}), None
    joined = members.join(hot_groups, "group", "left").withColumn(
        "n_blocks", coalesce("_n_salts", lit(1))
    )
    assigned = joined.drop("_n_salts").withColumn("block", _block_id("n_blocks"))
    return assigned, assigned.where(col("n_blocks") > 1)


def _block_id(n_blocks: str) -> Column:
    return pmod(xxhash64("id"), col(n_blocks))


def _self_pair_blocks(members: DataFrame) -> DataFrame:
    """Pair each block with itself."""
    return members.withColumns({"low": col("block"), "high": col("block")})


def _explode_block_pairs(members: DataFrame) -> DataFrame:
    """Replicate each row for every (``low``, ``high``) block pair that includes its block."""
    paired = members.withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
    return paired.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    ).drop("other")


def _with_similarity_floors(members: DataFrame, neighbor_lists: DataFrame) -> DataFrame:
    """Add ``floor``, the similarity a candidate must exceed to enter the row's list, and mark all rows as new."""
    floors = broadcast_if_small(
        neighbor_lists.where(col("rank") == 1).select("id", "floor")
    )
    floor = coalesce("floor", lit(_ANY_NEIGHBOR))
    return members.join(floors, "id", "left").withColumns(
        {"floor": floor, "is_new": lit(True)}
    )


def _build_neighborhoods(neighbor_lists: DataFrame, params: DescentParams) -> DataFrame:
    """Group each vector's forward and reverse neighbors, salting the reverse neighbors of hubs into blocks."""
    forward = neighbor_lists.select(
        col("id").alias("group"), col("neighbor").alias("id"), "is_new"
    )
    reverse = neighbor_lists.select(col("neighbor").alias("group"), "id", "is_new")
    hubs = find_hot_keys(reverse, ["group"], params.bucket_rows)
    if hubs is None:
        members = forward.union(reverse).withColumn("_salt", lit(0))
    else:
        forward = replicate_per_salt(forward, hubs, ["group"]).drop("_n_salts")
        members = forward.unionByName(with_salt(reverse, hubs, ["group"], "id"))
    members = members.groupBy("group", "_salt", "id").agg(
        F.max("is_new").alias("is_new")
    )
    members = _self_pair_blocks(members.withColumnRenamed("_salt", "block"))
    return members.join(
        broadcast_if_small(
            neighbor_lists.where(col("rank") == 1).select("id", "floor")
        ),
        "id",
    )


def _compare_blocks(block_pairs: DataFrame, params: DescentParams) -> DataFrame:
    """Compare each block pair and materialize the best candidate neighbors, plus spanning edges with a null cosine."""

    def select_candidates(
        cosines: np.ndarray, floors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        is_candidate = cosines > floors[:, None]
        is_link = cosines >= params.min_cosine
        if cosines.shape[1] > 2 * params.list_size and is_candidate.any():
            non_links = np.where(is_link, -np.inf, cosines)
            is_top_k = (
                non_links
                >= np.partition(non_links, -params.list_size, axis=1)[
                    :, -params.list_size, None
                ]
            )
            is_candidate &= np.where(
                is_link, np.cumsum(is_link, axis=1) <= params.max_list_size, is_top_k
            )
        return np.nonzero(is_candidate)

    def compare_pair(group: Group) -> list[np.ndarray]:
        ids = group["id"]
        is_new = group["is_new"]
        is_self_pair = group["low"][0] == group["high"][0]
        low, high = (
            np.flatnonzero(group["block"] == group[side]) for side in ("low", "high")
        )
        low_vectors = group["vector"][low]
        cosines = _cosine_similarities(
            low_vectors, low_vectors if is_self_pair else group["vector"][high]
        )
        cosines[(low[:, None] == high) | ~(is_new[low, None] | is_new[high])] = -np.inf
        left, right = np.nonzero(cosines >= params.min_cosine)
        roots = find_local_roots(len(ids), low[left], high[right])
        non_roots = np.flatnonzero(ids[roots] != ids)
        edges = [
            (ids[non_roots], ids[roots[non_roots]], np.full(len(non_roots), np.nan))
        ]
        directions = (
            [(low, high, cosines)]
            if is_self_pair
            else [(low, high, cosines), (high, low, cosines.T)]
        )
        for src, dst, similarities in directions:
            members, neighbors = select_candidates(similarities, group["floor"][src])
            edges.append(
                (
                    ids[src[members]],
                    ids[dst[neighbors]],
                    similarities[members, neighbors],
                )
            )
        return [np.concatenate(parts) for parts in zip(*edges)]

    df = block_pairs.select(
        "group", "low", "high", "block", "id", "vector", "floor", "is_new"
    )
    results = map_groups(
        df,
        ["group", "low", "high"],
        "id",
        compare_pair,
        "id BIGINT, neighbor BIGINT, cosine DOUBLE",
    )
    return store(results, "comparisons")


def _merge_neighbor_lists(
    neighbor_lists: DataFrame | None, candidates: DataFrame, params: DescentParams
) -> DataFrame:
    """Merge candidates into the neighbor lists, growing each list to fit its links, up to ``max_list_size``."""
    entries = candidates.withColumn("is_new", lit(True))
    if neighbor_lists is not None:
        entries = entries.union(
            neighbor_lists.select("id", "neighbor", "cosine", lit(False))
        )
    entries = entries.groupBy("id", "neighbor").agg(
        F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new")
    )
    # Rank links by neighbor id rather than similarity so that saturated lists converge quickly.
    id_window = Window.partitionBy("id")
    rank = col("rank")
    rank_window = id_window.orderBy(
        least("cosine", lit(params.min_cosine)).desc(), "neighbor"
    )
    ranked = entries.withColumn("rank", row_number().over(rank_window)).where(
        rank <= params.max_list_size
    )
    ranked = ranked.withColumn(
        "n_links", count_if(col("cosine") >= params.min_cosine).over(id_window)
    )
    doublings = greatest(ceil(log2((col("n_links") + 1) / params.list_size)), lit(0))
    capacity = least(params.list_size * F.pow(2, doublings), lit(params.max_list_size))
    last_cosine = coalesce(
        F.max(when(rank == capacity, col("cosine"))).over(id_window), lit(_ANY_NEIGHBOR)
    )
    floor = when(col("n_links") == params.max_list_size, _NO_NEIGHBOR).otherwise(
        last_cosine
    )
    return ranked.where(rank <= capacity).withColumn("floor", floor).drop("n_links")


def _assign_components(
    points: DataFrame, state: _SearchState, params: DescentParams
) -> tuple[DataFrame, DataFrame]:
    """Return all points with their ``component_id``, and the points in dense components with ``n_blocks`` added.

    ``state.forest`` must already map each node directly to its root.
    """
    assigned = _with_similarity_floors(points, state.lists).withColumn(
        "in_crowd", col("floor") == _NO_NEIGHBOR
    )
    assigned = assigned.join(
        broadcast_if_small(state.forest.toDF("id", "root")), "id", "left"
    )
    assigned = assigned.withColumn("component_id", coalesce("root", "id")).drop("root")
    sizes = assigned.groupBy("component_id")
    sizes = sizes.agg(
        F.max("in_crowd").alias("crowded"),
        ceil(count("*") / params.block_rows).alias("n_blocks"),
    )
    dense_components = broadcast_if_small(
        store(sizes.where("crowded").drop("crowded"), "crowds")
    )
    return assigned, store(assigned.join(dense_components, "component_id"), "crowded")


def _pair_dense_components_with_candidates(
    assigned_points: DataFrame,
    dense_points: DataFrame,
    neighbor_lists: DataFrame,
    hot_buckets: DataFrame | None,
    params: DescentParams,
) -> DataFrame:
    """Pair every block of a dense component with its candidates.

    A candidate is a point outside the component that has a neighbor in it or shares a hot bucket with a member.
    """
    members = dense_points.withColumnRenamed("component_id", "group")
    membership = members.select(col("id").alias("neighbor"), "group", "n_blocks")
    candidate_ids = neighbor_lists.join(membership, "neighbor").select(
        "group", "n_blocks", "id"
    )
    if hot_buckets is not None:
        member_buckets = (
            hot_buckets.toDF("bucket", "neighbor")
            .join(membership, "neighbor")
            .drop("neighbor")
            .distinct()
        )
        collisions = hot_buckets.toDF("bucket", "id").join(
            broadcast_if_small(store(member_buckets, "crowd-buckets")), "bucket"
        )
        candidate_ids = candidate_ids.unionByName(collisions.drop("bucket"))
    candidates = store(
        candidate_ids.distinct()
        .join(assigned_points, "id")
        .where(col("component_id") != col("group")),
        "outsiders",
    )
    block_counts = candidates.groupBy("group").agg(
        ceil(count("*") / params.block_rows).alias("n_outer")
    )
    block_counts = broadcast_if_small(store(block_counts, "outer-blocks"))
    # Candidate blocks get negative ids, so they are always the low side of a pair.
    candidates = candidates.join(block_counts, "group").withColumn(
        "block", -1 - _block_id("n_outer")
    )
    members = _self_pair_blocks(
        members.join(block_counts, "group").withColumn("block", _block_id("n_blocks"))
    )
    members = members.withColumn("low", explode(sequence(-col("n_outer"), lit(-1))))
    return _explode_block_pairs(candidates).drop("component_id").unionByName(members)


def _build_nodes(
    assigned_points: DataFrame,
    dense_points: DataFrame,
    links: DataFrame,
    params: DescentParams,
) -> DataFrame:
    """Return each point's component and link count: exact in dense components, otherwise from the neighbor lists."""
    weights = assigned_points.select(col("id").alias("neighbor"), "weight")
    list_counts = (
        links.join(weights, "neighbor")
        .groupBy("id")
        .agg(F.sum("weight").alias("n_listed"))
    )
    joined = assigned_points.join(list_counts, "id", "left").join(
        _count_links_by_block(dense_points, params.min_cosine), "id", "left"
    )
    n_links = coalesce("n_exact", "n_listed", lit(0))
    return joined.select("id", n_links.alias("n_links"), "component_id", "in_crowd")


def _count_links_by_block(dense_points: DataFrame, min_cosine: float) -> DataFrame:
    """Count links within each component exactly. Each block pair is compared separately and emits only counts."""

    def count_links(group: Group) -> tuple[np.ndarray, np.ndarray]:
        low, high = (
            np.flatnonzero(group["block"] == group[side]) for side in ("low", "high")
        )
        is_link = (
            _cosine_similarities(group["vector"][low], group["vector"][high])
            >= min_cosine
        )
        if group["low"][0] == group["high"][0]:
            is_link = np.triu(is_link, 1)
        weights = group["weight"]
        return group["id"][np.append(low, high)], np.append(
            is_link @ weights[high], weights[low] @ is_link
        )

    block_pairs = _explode_block_pairs(
        dense_points.withColumn("block", _block_id("n_blocks"))
    )
    block_pairs = block_pairs.select(
        "component_id", "low", "high", "block", "id", "vector", "weight"
    )
    counts = map_groups(
        block_pairs,
        ["component_id", "low", "high"],
        "id",
        count_links,
        "id BIGINT, n BIGINT",
    )
    return counts.groupBy("id").agg(F.sum("n").alias("n_exact"))


def _estimate_recall(
    points: DataFrame, nodes: DataFrame, params: DescentParams
) -> float:
    """Estimate mean per-point recall for saturated and unsaturated points, and return the lower of the two.

    The sample is stratified so that a large dense component can't mask misses elsewhere. Return 1.0 if no sampled
    point has a link.
    """
    strata = (
        nodes.where(col("in_crowd") == is_saturated).select("id")
        for is_saturated in (True, False)
    )
    saturated, unsaturated = (
        df.orderBy(xxhash64("id", lit(params.seed))).limit(params.audit_rows)
        for df in strata
    )
    sample = points.join(broadcast(saturated.union(unsaturated)), "id").toArrow()
    ids = sample["id"].to_numpy()
    queries = {
        matrix.shape[1]: (ids[indices], matrix)
        for indices, matrix in _group_by_dimension(sample["vector"].combine_chunks())
    }

    def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = params.block_rows
        for block in (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            for indices, matrix in _group_by_dimension(block["vector"]):
                query_ids, query_vectors = queries.get(
                    matrix.shape[1], (ids[:0], matrix[:0])
                )
                is_not_self = query_ids[:, None] != block["id"].to_numpy()[indices]
                is_link = is_not_self & (
                    _cosine_similarities(query_vectors, matrix) >= params.min_cosine
                )
                n_true = is_link @ block["weight"].to_numpy()[indices]
                yield pa.record_batch(
                    {"id": query_ids[n_true > 0], "n": n_true[n_true > 0]}
                )

    ground_truth = (
        points.mapInArrow(count_links, "id BIGINT, n BIGINT")
        .groupBy("id")
        .agg(F.sum("n").alias("n_true"))
    )
    recall = avg(least(col("n_links") / col("n_true"), lit(1.0)))
    recall_by_stratum = (
        ground_truth.join(nodes, "id").groupBy("in_crowd").agg(recall.alias("recall"))
    )
    return min((row.recall for row in recall_by_stratum.collect()), default=1.0)


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and rescaled matrix of the vectors of each distinct dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, _rescale_rows(
            vectors.take(indices).flatten().to_numpy().reshape(-1, dim)
        )


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, which is exact, to avoid overflow when squaring."""
    matrix = matrix.astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left, right = (
        (_rescale_rows(left),) * 2
        if left is right
        else (_rescale_rows(left), _rescale_rows(right))
    )
    return (
        left
        @ right.T
        / np.sqrt(np.outer(np.square(left).sum(axis=1), np.square(right).sum(axis=1)))
    )
