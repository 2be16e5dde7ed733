"""Upserts on plain Parquet, for clusters without a table format that supports ``MERGE``.

Each upsert appends only its new and changed rows as a commit, numbered sequentially from 0::

    <table>/commits=7-7/period=712/part-*.parquet

A directory is committed once Spark writes its ``_SUCCESS`` marker. Partial writes are therefore invisible,
and repeating a completed commit is a no-op, so micro-batch replays are idempotent. Readers take each key from
its latest commit, and skip most data through partition pruning on ``period`` and the zone and ``day`` sort order.
A table supports one writer at a time, which deletes only superseded directories that it wrote itself.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, floor, lit, struct
from pyspark.sql.types import StructType

from spotwatt.functions.columns import ColumnOrName, any_of
from spotwatt.functions.times import DAY_SECONDS, time_slot
from spotwatt.market import KEY_COLUMNS, get_present_columns
from spotwatt.operators.dedup import first_per_key
from spotwatt.operators.lookup import fits_broadcast
from spotwatt.sources.storage import (
    exists,
    glob,
    materialize,
    remove_owned_dir,
    create_small_dataframe,
)

PERIOD_DAYS = 91
# Tiered compaction merges every 8 commits into one directory, then every 64, and so on. Reads open few
# directories, and each row is rewritten only a few times.
COMPACT_EVERY = 8

_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def epoch_day(ts: ColumnOrName) -> Column:
    """Return the timestamp's UTC day number since the Unix epoch, aliased as ``day``."""
    return time_slot(ts, DAY_SECONDS).alias("day")


@dataclass(frozen=True)
class ScanScope:
    """The subset of a table to scan: UTC days, optionally restricted by other columns such as the zone."""

    cells: DataFrame
    days_by_period: Mapping[int, tuple[int, int]]
    zone_range: tuple[str, str] | None
    is_small: bool

    @classmethod
    def of(cls, cells: DataFrame) -> ScanScope:
        """Build a scope from rows with a ``day`` from :func:`epoch_day`. Other columns are additional join keys."""
        cells = cells.distinct()
        zone = col("zone") if "zone" in cells.columns else lit(None).cast("string")
        bounds = struct(F.min("day"), F.max("day")).alias("days"), array(
            F.min(zone), F.max(zone)
        ).alias("zones")
        periods = (
            cells.groupBy(_period_column())
            .agg(*bounds, count("*").alias("n_cells"))
            .collect()
        )
        zones = sorted(
            zone for period in periods for zone in period.zones if zone is not None
        )
        can_broadcast = fits_broadcast(cells, sum(period.n_cells for period in periods))
        days_by_period = {period.period: tuple(period.days) for period in periods}
        return cls(
            cells,
            days_by_period,
            (zones[0], zones[-1]) if zones else None,
            can_broadcast,
        )

    def filter(self, rows: DataFrame) -> DataFrame:
        """Filter rows, which must have a ``day``, to this scope. Day and zone ranges are pushed down to the scan."""
        in_range = any_of(
            col("day").between(first, last)
            for first, last in self.days_by_period.values()
        )
        if self.zone_range:
            in_range &= col("zone").between(*self.zone_range)
        scope_df = broadcast(self.cells) if self.is_small else self.cells
        return rows.where(in_range).join(scope_df, self.cells.columns, "semi")


class KeyedTable:
    """A stored table with one row per key. ``time`` must give the same timestamp for every version of a key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = KEY_COLUMNS,
        time: ColumnOrName = "ts",
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.keys = list(keys)
        self.time = time
        self._as_last_written: list[range] = []
        self._own_folders: set[str] = set()

    def read(self, scope: ScanScope | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to a scope."""
        return self._latest(self._live(), scope).select(*self.columns)

    def changes(self, commit: int) -> DataFrame:
        """Return the rows inserted or updated by a completed commit."""
        return self._latest([_single_commit_range(commit)]).select(*self.columns)

    def has(self, commit: int) -> bool:
        """Return whether the commit has completed."""
        return exists(
            self.spark, f"{self._folder(_single_commit_range(commit))}/_SUCCESS"
        )

    def next_commit(self) -> int:
        """Return the number following the last completed commit, or 0 if there is none."""
        return max((commits.stop for commits in self._live()), default=0)

    def put(self, rows: DataFrame, commit: int) -> None:
        """Upsert the rows, which must have unique keys, replacing any stored rows with matching keys."""
        if not self.has(commit):
            versioned_df = rows.select(
                *self.columns,
                epoch_day(self.time),
                lit(commit).cast("long").alias("commit"),
            )
            self._write(versioned_df, _single_commit_range(commit))
            self._compact(commit + 1)

    def merge(
        self,
        batch_df: DataFrame,
        commit: int,
        order_by: Sequence[str] = ("seq",),
        descending: bool = False,
    ) -> None:
        """Merge the batch, keeping the first row per key by ``order_by`` across stored and incoming rows."""
        if not self.has(commit):
            deduplicated_df = first_per_key(
                batch_df.select(*self.columns),
                self.keys,
                order_by,
                descending=descending,
            )
            new_order, stored_order = (
                struct(*[f"{side}.{name}" for name in order_by])
                for side in ("new", "stored")
            )
            self.put(
                self._unless_stored(
                    deduplicated_df,
                    (
                        stored_order >= new_order
                        if descending
                        else stored_order <= new_order
                    ),
                ),
                commit,
            )

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose keys are not yet in the table."""
        return self._unless_stored(rows, lit(True))

    def superseded(self) -> list[str]:
        """List superseded directories that still exist. They can be deleted once in-flight reads have finished."""
        active_ranges = self._live()
        replayable_range = _single_commit_range(self.next_commit() - 1)
        return [
            self._folder(commits)
            for commits in self._finished()
            if commits not in (*active_ranges, replayable_range)
        ]

    def _unless_stored(
        self, rows: DataFrame, stored_takes_precedence: Column
    ) -> DataFrame:
        active_ranges = self._live()
        if not active_ranges:
            return rows
        rows = materialize(rows, "batch")
        scope = ScanScope.of(
            rows.select(*get_present_columns(self.keys, ["zone"]), epoch_day(self.time))
        )
        # Superseded versions never outrank the current one, so the anti join needs no prior deduplication.
        versions_df = self._scan(
            [
                path
                for paths in self._paths_by_period(active_ranges, scope)
                for path in paths
            ],
            scope,
        )
        key_conditions = [
            col(f"new.{key}") == col(f"stored.{key}") for key in self.keys
        ]
        return rows.alias("new").join(
            versions_df.alias("stored"),
            [*key_conditions, stored_takes_precedence],
            "left_anti",
        )

    def _compact(self, n_commits: int) -> None:
        tier_size = 1
        while n_commits % (tier_size * COMPACT_EVERY) == 0:
            tier_size *= COMPACT_EVERY
        if tier_size > 1:
            # Delete directories superseded by earlier compactions; their readers have had several commits to finish.
            for folder in self._own_folders.intersection(self.superseded()):
                remove_owned_dir(self.spark, folder)
                self._own_folders.remove(folder)
            compacted_range = range(n_commits - tier_size, n_commits)
            compacted_df = self._latest(
                [
                    commits
                    for commits in self._live()
                    if commits.start in compacted_range
                ]
            )
            self._write(compacted_df, compacted_range)

    def _latest(
        self, commit_ranges: Sequence[range], scope: ScanScope | None = None
    ) -> DataFrame:
        """Return the latest row per key. Periods stored in a single directory skip the deduplication shuffle."""
        paths_by_period = self._paths_by_period(commit_ranges, scope)
        df = self._scan(
            [paths[0] for paths in paths_by_period if len(paths) == 1], scope
        )
        if overlapping_paths := [
            path for paths in paths_by_period if len(paths) > 1 for path in paths
        ]:
            return df.unionByName(
                first_per_key(
                    self._scan(overlapping_paths, scope),
                    self.keys,
                    ["commit"],
                    descending=True,
                )
            )
        return df

    def _scan(self, paths: Sequence[str], scope: ScanScope | None) -> DataFrame:
        schema = f"{self.schema}, day BIGINT, commit BIGINT"
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(*paths)
        return df if scope is None else scope.filter(df)

    def _write(self, rows: DataFrame, commits: range) -> None:
        previous_ranges = self._live()
        # Rebalance to write as few files per period as its size allows, instead of one small file per task.
        rebalanced_df = rows.select("*", _period_column()).hint("rebalance", "period")
        writer = rebalanced_df.sortWithinPartitions(
            "period", *get_present_columns(self.keys, ["zone"]), "day"
        ).write
        writer.options(**_WRITE_OPTIONS).parquet(
            self._folder(commits), mode="overwrite", partitionBy="period"
        )
        self._own_folders.add(self._folder(commits))
        self._as_last_written = _exclude_superseded_ranges([*previous_ranges, commits])

    def _folder(self, commits: range) -> str:
        return f"{self.path}/commits={commits[0]}-{commits[-1]}"

    def _finished(self) -> list[range]:
        """List the commit range of every directory with a ``_SUCCESS`` marker."""
        markers = glob(self.spark, f"{self.path}/commits=*/_SUCCESS")
        bounds = [
            re.search(r"(\d+)-(\d+)/_SUCCESS$", marker).groups() for marker in markers
        ]
        return [range(int(first), int(last) + 1) for first, last in bounds]

    def _live(self) -> list[range]:
        """Return the fewest ranges covering all completed commits. The last writer caches them to avoid a listing."""
        if self._as_last_written and not self.has(self._as_last_written[-1].stop):
            return self._as_last_written
        return _exclude_superseded_ranges(self._finished())

    def _paths_by_period(
        self, commit_ranges: Sequence[range], scope: ScanScope | None
    ) -> list[list[str]]:
        paths = defaultdict(list)
        for commits in commit_ranges:
            for path in glob(self.spark, f"{self._folder(commits)}/period=*"):
                paths[int(path.rpartition("=")[2])].append(path)
        return [
            paths[period]
            for period in paths
            if scope is None or period in scope.days_by_period
        ]


def get_changed_days(tables: Iterable[KeyedTable], commit: int) -> DataFrame:
    """Return the distinct ``zone`` and ``day`` pairs that the commit changed in any of the tables."""
    changed_day_dfs = [
        table.changes(commit).select("zone", epoch_day(table.time)) for table in tables
    ]
    return reduce(DataFrame.unionByName, changed_day_dfs).distinct()


def _period_column() -> Column:
    return floor(col("day") / PERIOD_DAYS).alias("period")


def _exclude_superseded_ranges(commit_ranges: Iterable[range]) -> list[range]:
    active_ranges: list[range] = []
    for commits in sorted(
        commit_ranges, key=lambda commits: (commits.start, -commits.stop)
    ):
        if not active_ranges or commits.start >= active_ranges[-1].stop:
            active_ranges.append(commits)
    return active_ranges


def _single_commit_range(commit: int) -> range:
    return range(commit, commit + 1)
