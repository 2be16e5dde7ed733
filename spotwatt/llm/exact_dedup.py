"""Incremental exact deduplication of a corpus that arrives in batches.

Each batch is committed as an immutable snapshot. Duplicates within the batch are grouped first. The digests of its
distinct texts are then checked against the binary fuse filters of every earlier snapshot, and only the candidate
matches are joined to that snapshot's buckets for a byte-for-byte comparison. As a result, most stored texts are never
shuffled again.

Texts are duplicates if they are identical after removing ASCII whitespace. Null text is treated as empty.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    struct,
    xxhash64,
)

from spotwatt.llm.fuse_filter import FuseFilter
from spotwatt.llm.staging import (
    broadcast_if_small,
    store,
    materialize_result,
    write_table,
)
from spotwatt.settings import TASK_ROWS
from spotwatt.sources.storage import (
    read_marker,
    new_scratch_path,
    temporary_scratch,
    write_marker,
)

_FILTERS_SCHEMA = "shard BIGINT, seed BIGINT, segment_length BIGINT, cells BINARY"


@dataclass(frozen=True)
class Snapshot:
    """A committed batch, identified by its sequence ``number`` in the corpus. Its directory holds four tables.

    * ``buckets``: one ``entry`` per distinct text, with its ``digest``, its bytes, and aggregates over its copies;
    * ``filters``: one binary fuse filter for each of the ``n_shards`` digest shards;
    * ``repeats``: entries also present in an earlier snapshot, with their first occurrence as ``origin``;
    * ``members``: every document's ``doc_id`` and ``text_sha256``.
    """

    spark: SparkSession
    path: str
    number: int
    n_shards: int

    @staticmethod
    def open(spark: SparkSession, path: str) -> "Snapshot":
        """Open the snapshot at ``path``. Raise ``FileNotFoundError`` if it is missing or only partially written."""
        marker = read_marker(spark, f"{path}/_SEALED")
        if not marker:
            raise FileNotFoundError(f"no sealed snapshot at {path}")
        return Snapshot(spark, path, *map(int, marker.split()))

    def table(self, name: str) -> DataFrame:
        """Read one of the snapshot's tables."""
        return self.spark.read.parquet(f"{self.path}/{name}")

    def screen(self, digests: DataFrame, n_digests: int) -> DataFrame:
        """Return the ``digest`` values that may be in the snapshot, with false positives but no false negatives."""
        # Salt the shards so that a batch much larger than the snapshot probes each filter in several slices.
        n_slices = max(
            1, math.ceil(n_digests / self.n_shards / TASK_ROWS.of(self.spark))
        )
        slice_id = pmod(xxhash64("digest"), lit(n_slices)).alias("slice")
        probes = digests.select("digest", _shard_id(self.n_shards), slice_id)
        all_slice_ids = explode(sequence(lit(0).cast("long"), lit(n_slices - 1)))
        filters = self.table("filters").withColumn("slice", all_slice_ids)
        cogrouped = probes.groupBy("shard", "slice").cogroup(
            filters.groupBy("shard", "slice")
        )
        return cogrouped.applyInArrow(_probe_filter, "digest BIGINT")


def write_snapshot(
    docs: DataFrame, path: str, earlier: Sequence[Snapshot] = ()
) -> Snapshot:
    """Match a batch of ``doc_id`` and ``text`` rows against all earlier snapshots and write it as the next snapshot.

    ``path`` must not already exist. Earlier snapshots are not modified.
    """
    spark = docs.sparkSession
    snapshot_number = 1 + max((snapshot.number for snapshot in earlier), default=-1)
    length = coalesce(F.length("text"), lit(0))
    texts = docs.select(
        "doc_id", length.alias("length"), _normalize_text("text").alias("body")
    )
    rank = struct(
        (-col("length")).alias("shortness"), isnull("doc_id").alias("unnamed"), "doc_id"
    )
    # Put the digest first in the grouping key so that sorting rarely has to compare the full text.
    distinct_texts = texts.groupBy(_digest("body").alias("digest"), "body")
    distinct_texts = distinct_texts.agg(
        count("*").alias("n_copies"), F.min(rank).alias("best")
    )
    entry_id = struct(
        lit(snapshot_number).alias("snapshot"),
        monotonically_increasing_id().alias("row"),
    )
    # Sort before assigning entry ids so that they are deterministic across task retries.
    entries = distinct_texts.sortWithinPartitions("digest", "body").withColumn(
        "entry", entry_id
    )
    buckets = write_table(
        entries.withColumn("text_sha256", sha2("body", 256)), f"{path}/buckets"
    )
    write_table(
        texts.select("doc_id", sha2("body", 256).alias("text_sha256")),
        f"{path}/members",
    )

    n_entries = buckets.count()
    with temporary_scratch(spark):
        empty_matches = buckets.select("entry", col("entry").alias("origin")).limit(0)
        matches = reduce(
            DataFrame.union,
            [
                _find_snapshot_matches(snapshot, buckets, n_entries)
                for snapshot in earlier
            ],
            empty_matches,
        )
        write_table(
            matches.groupBy("entry").agg(F.min("origin").alias("origin")),
            f"{path}/repeats",
        )

    n_shards = max(1, math.ceil(n_entries / TASK_ROWS.of(spark)))
    shards = buckets.select("digest", _shard_id(n_shards)).groupBy("shard")
    write_table(shards.applyInArrow(_build_filter, _FILTERS_SCHEMA), f"{path}/filters")
    write_marker(spark, f"{path}/_SEALED", f"{snapshot_number} {n_shards}")
    return Snapshot(spark, path, snapshot_number, n_shards)


def get_duplicate_groups(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document in the snapshots.

    Each group keeps the document whose original text has the most code points. Ties are broken by the smallest
    ``doc_id``, nulls last. Duplicate rows are all counted, and every row whose id equals ``keep_id`` is ``kept``.
    """

    def read_entries(snapshot: Snapshot) -> DataFrame:
        entries = snapshot.table("buckets").join(
            broadcast_if_small(snapshot.table("repeats")), "entry", "left"
        )
        origin = coalesce("origin", "entry").alias("origin")
        return entries.select(
            "entry.snapshot", "text_sha256", origin, "n_copies", "best"
        )

    entries = reduce(DataFrame.union, map(read_entries, snapshots))
    members = [
        snapshot.table("members").withColumn("snapshot", lit(snapshot.number))
        for snapshot in snapshots
    ]
    aggregations = F.min("best")["doc_id"].alias("keep_id"), F.sum("n_copies").alias(
        "group_size"
    )
    groups = store(entries.groupBy("origin").agg(*aggregations), "groups")
    joined = (
        reduce(DataFrame.union, members)
        .join(entries, ["snapshot", "text_sha256"])
        .join(groups, "origin")
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return joined.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def find_duplicates(docs: DataFrame, n_batches: int = 2) -> DataFrame:
    """Run ``get_duplicate_groups`` on a full corpus, split into batches to limit the size of each shuffle."""
    spark = docs.sparkSession
    batch_id = pmod(xxhash64("doc_id"), lit(n_batches))

    def process_batches() -> DataFrame:
        snapshots = []
        for i in range(n_batches):
            snapshots.append(
                write_snapshot(
                    docs.where(batch_id == i),
                    new_scratch_path(spark, "snapshot"),
                    snapshots,
                )
            )
        return get_duplicate_groups(snapshots)

    return materialize_result(spark, "duplicates", process_batches)


def _normalize_text(text: str) -> Column:
    return regexp_replace(coalesce(text, lit("")), r"[\x20\x09-\x0D]+", "").cast(
        "binary"
    )


def _digest(body: str) -> Column:
    """Return a compact hash for filters and joins. Collisions are safe because matches are verified byte for byte."""
    return xxhash64(body)


def _shard_id(n_shards: int) -> Column:
    return pmod("digest", lit(n_shards)).alias("shard")


def _find_snapshot_matches(
    snapshot: Snapshot, buckets: DataFrame, n_entries: int
) -> DataFrame:
    """Return each new ``entry`` whose text is already in the snapshot, with the matching entry as ``origin``."""
    candidates = broadcast_if_small(
        store(snapshot.screen(buckets, n_entries), "positives")
    )
    new_entries = buckets.select("digest", "body", "entry").join(
        candidates, "digest", "left_semi"
    )
    existing_entries = snapshot.table("buckets").select(
        "digest", "body", col("entry").alias("origin")
    )
    return new_entries.join(
        existing_entries.join(candidates, "digest", "left_semi"), ["digest", "body"]
    ).select("entry", "origin")


def _build_filter(shard: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(shard["digest"].to_numpy())
    return pa.Table.from_pylist(
        [{"shard": shard["shard"][0].as_py(), **fuse_filter._asdict()}]
    )


def _probe_filter(probes: pa.Table, filters: pa.Table) -> pa.Table:
    digests = probes.select(["digest"])
    if not len(filters):
        return digests.slice(0, 0)
    fuse_filter = FuseFilter(**filters.select(FuseFilter._fields).to_pylist()[0])
    return digests.filter(fuse_filter.may_contain(digests["digest"].to_numpy()))
