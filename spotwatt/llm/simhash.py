"""Near-duplicate document detection with SimHash fingerprints and an exact vantage-point tree search.

Each tree node partitions fingerprints by their Hamming distance to a vantage point: inside or outside a radius.
By the triangle inequality, if two fingerprints are within ``max_distance`` of each other, their distances to the
vantage point differ by at most ``max_distance``. The inner partition is therefore extended by that margin, so every
close pair shares a partition and all other comparisons across the boundary are pruned.

The top levels of the tree assign fingerprints to shards. Spark keeps splitting any shard that is too large for one
task, and each task builds the remaining levels locally.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from spotwatt.llm.batches import Group, limit_arrow_batch_size, map_groups
from spotwatt.llm.components import connected_components, find_local_roots
from spotwatt.llm.fuse_filter import murmur3_fmix64
from spotwatt.llm.staging import (
    broadcast_if_small,
    join_null_safe,
    store,
    materialize_result,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_ROWS = 40_000

_HASH_SEED = 42
_LEAF_ROWS = 384
_VANTAGE_TRIES = 3
_SHINGLE_CHUNK_SIZE = 65_535


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text as a signed integer.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Each bit is a majority vote over the XXH64
    hashes of all shingles, including duplicates, with ties giving 0. A text shorter than ``shingle_words`` forms a
    single shingle; a null or blank text hashes to zero.
    """

    def compute_simhash(text: bytes | None) -> bytes:
        words = (text or b"").lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_CHUNK_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_CHUNK_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(
                    compute_simhash(text.as_py())
                    for text in texts.cast(pa.large_binary())
                ),
                "<i8",
            )
        )

    return arrow_udf(compute_fingerprints, "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return the ``fingerprint``, ``text_hash`` and near-duplicate group of each (``doc_id``, ``text``) row.

    A group is a connected component of fingerprints, linked when they differ in at most ``max_distance`` bits. It is
    identified by its canonical member through ``component_id`` (the smallest ``doc_id``) and ``component_hash`` (that
    member's ``text_hash``). Null and blank texts are matched like any other. Duplicate input rows are preserved.
    ``component_id`` is null only if every member of the group has a null ``doc_id``.
    """
    limit_arrow_batch_size(docs.sparkSession)

    def build_groups() -> DataFrame:
        hashed = docs.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            fingerprint("text", shingle_words),
        )
        hashed = store(
            hashed.toDF("doc_id", "text_hash", "fingerprint"), "fingerprints"
        )
        # Deduplicate first so that the tree only receives distinct fingerprints.
        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
        distinct = store(
            hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
            "distinct",
        )
        roots = connected_components(
            find_close_pairs(distinct, max_distance, shard_rows, spanning=True)
        )
        with_roots = distinct.join(
            broadcast_if_small(roots.toDF("fingerprint", "root")), "fingerprint", "left"
        )
        with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
        canonical_docs = store(
            with_roots.groupBy("root").agg(F.min("first").alias("first")), "groups"
        )
        joined = hashed.join(with_roots.drop("first"), "fingerprint").join(
            canonical_docs, "root"
        )
        component_cols = col("first.doc_id").alias("component_id"), col(
            "first.text_hash"
        ).alias("component_hash")
        return joined.select(*hashed.columns, *component_cols)

    return materialize_result(docs.sparkSession, "near-duplicates", build_groups)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each near-duplicate group, preserving all its columns.

    Among rows with the same ``doc_id`` and ``text``, an arbitrary one is kept.
    """
    join_keys = ["doc_id", "text_hash"]
    is_canonical = col("doc_id").eqNullSafe(col("component_id")) & (
        col("text_hash") == col("component_hash")
    )
    canonical = find_near_duplicate_groups(docs, shingle_words, max_distance).where(
        is_canonical
    )
    canonical = store(
        canonical.groupBy(*join_keys).agg((count("*") > 1).alias("repeated")), "kept"
    )
    keyed = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )

    def select_canonical(duplicated: bool) -> DataFrame:
        return join_null_safe(
            keyed,
            broadcast_if_small(canonical.where(col("repeated") == duplicated)),
            join_keys,
            "left_semi",
        )

    # Run dropDuplicates only on the few rows with duplicate keys, to avoid shuffling every document's text.
    return (
        select_canonical(False)
        .union(select_canonical(True).dropDuplicates(join_keys))
        .select("row.*")
    )


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
    spanning: bool = False,
) -> DataFrame:
    """Find all pairs ``low`` < ``high`` of the distinct ``fingerprint`` values within ``max_distance`` bits.

    With ``spanning``, each shard instead emits a spanning forest with the same connectivity, at most one pair per
    fingerprint.
    """

    def search_shard(shard: Group) -> tuple[np.ndarray, np.ndarray]:
        values = shard["fingerprint"]
        pair_batches = _search_tree(values.view(np.uint64), max_distance)
        if not spanning:
            low, high = map(np.concatenate, zip(*pair_batches))
            return values[low], values[high]
        roots = None
        for low, high in pair_batches:
            roots = find_local_roots(len(values), low, high, roots)
        is_non_root = values[roots] != values
        return values[roots[is_non_root]], values[is_non_root]

    shards = _assign_shards(
        fingerprints.select("fingerprint"), max_distance, shard_rows
    )
    return map_groups(
        shards, ["shard"], "fingerprint", search_shard, "low BIGINT, high BIGINT"
    ).distinct()


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Assign fingerprints to overlapping shards. A shard's id, a hash of its tree path, is also its vantage point."""
    shard = col("shard")
    distance = bit_count(col("fingerprint").bitwiseXOR(col("shard")))
    inner = when(
        distance <= col("radius") + max_distance, xxhash64(shard, lit("inner"))
    )
    outer = when(distance > col("radius"), xxhash64(shard, lit("outer")))
    child_shards = explode(array_compact(array(inner, outer))).alias("shard")
    pending = store(_split_top_levels(fingerprints, max_distance, shard_rows), "shards")
    finalized = []
    while True:
        radii = store(
            _choose_split_radii(
                pending.withColumn("distance", distance), max_distance, shard_rows
            ),
            "radii",
        )
        if radii.isEmpty():
            return reduce(DataFrame.unionByName, finalized, pending)
        radii = broadcast_if_small(radii)
        finalized.append(pending.join(radii, "shard", "left_anti"))
        pending = store(
            pending.join(radii, "shard").select("fingerprint", child_shards), "shards"
        )


def _split_top_levels(
    fingerprints: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Split, in a single pass, as many tree levels as uniformly distributed fingerprints would need.

    Their distances to any point follow a binomial distribution, so a balanced split radius is known without counting.
    """
    radius = (63 - max_distance) // 2
    child_fraction = (
        sum(math.comb(64, distance) for distance in range(radius + 1, 65)) / 2**64
    )
    n_shards = max(fingerprints.count() / shard_rows, 1)
    n_levels = (
        math.ceil(math.log(n_shards, 1 / child_fraction))
        if 2 * child_fraction**2 < 1
        else 0
    )

    def shard_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            shards = murmur3_fmix64(np.ones_like(values))
            for _ in range(n_levels):
                distances = np.bitwise_count(values ^ shards)
                is_inner = distances <= radius + max_distance
                is_outer = distances > radius
                values = np.append(values[is_inner], values[is_outer])
                shards = murmur3_fmix64(
                    np.append(shards[is_inner] + 1, shards[is_outer] + 2)
                )
            yield pa.record_batch(
                {"fingerprint": values.view(np.int64), "shard": shards.view(np.int64)}
            )

    return fingerprints.mapInArrow(shard_batches, "fingerprint BIGINT, shard BIGINT")


def _choose_split_radii(
    shards: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Choose the split radius that minimizes pairwise comparisons for each oversized shard.

    A shard is omitted if no radius reduces the comparisons. That only happens when all its fingerprints are within a
    few bits of one value, which also bounds its size.
    """
    # Each window partition has one row per distance, so at most 65 rows.
    shard_window = Window.partitionBy("shard")
    distance_window = shard_window.orderBy("distance")
    sizes = (
        shards.groupBy("shard", "distance")
        .count()
        .select(
            "shard",
            "distance",
            F.sum("count").over(shard_window).alias("n_all"),
            F.sum("count")
            .over(distance_window.rangeBetween(Window.unboundedPreceding, max_distance))
            .alias("n_inner"),
            F.sum("count")
            .over(distance_window.rangeBetween(1, Window.unboundedFollowing))
            .alias("n_outer"),
        )
    )
    cost = F.pow("n_inner", 2) + F.pow("n_outer", 2)
    candidate_splits = sizes.where(
        (col("n_all") > shard_rows) & (cost < F.pow("n_all", 2))
    )
    return candidate_splits.groupBy("shard").agg(
        F.min(struct(cost, "distance"))["distance"].alias("radius")
    )


def _search_tree(
    values: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all close pairs in one shard, in batches. Pairs may repeat where partitions overlap."""
    rng = np.random.default_rng(0)
    stack = [np.arange(len(values))]
    while stack:
        indices = stack.pop()
        points = values[indices]
        masks = (
            _split_by_vantage_point(points, max_distance, rng)
            if len(indices) > _LEAF_ROWS
            else None
        )
        if masks:
            stack += [indices[mask] for mask in masks]
            continue
        step = max(1, _LEAF_ROWS**2 // len(indices))
        for start in range(0, len(indices), step):
            is_close = (
                np.bitwise_count(points[start : start + step, None] ^ points[start:])
                <= max_distance
            )
            low, high = np.divmod(np.flatnonzero(is_close), is_close.shape[1])
            yield indices[start + low[low < high]], indices[start + high[low < high]]


def _split_by_vantage_point(
    points: np.ndarray, max_distance: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...] | None:
    """Return the inner and outer partition masks, or None if no attempted split reduces the comparisons.

    The radius is chosen as in ``_choose_split_radii``.
    """
    for _ in range(_VANTAGE_TRIES):
        distances = np.bitwise_count(points ^ np.uint64(rng.bit_generator.random_raw()))
        cumulative_counts = np.cumsum(
            np.bincount(distances, minlength=65 + max_distance)
        )
        costs = (
            cumulative_counts[max_distance:] ** 2
            + (len(points) - cumulative_counts[:65]) ** 2
        )
        radius = int(costs.argmin())
        if costs[radius] < len(points) ** 2:
            return distances <= radius + max_distance, distances > radius
    return None
