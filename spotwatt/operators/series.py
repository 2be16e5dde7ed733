"""Window operations (lags, rolling aggregates, fills, row numbers, quantiles) for zones of any size.

A window partitioned by zone puts a zone's entire history in one task, so a single skewed zone can become the
bottleneck of a job. :class:`ZoneSeries` therefore counts each zone's rows first and handles two cases separately:

* A **short** zone fits in one task. It is shuffled once; deduplication and all later steps share one sort.
* A **long** zone is deduplicated by aggregation and split, on hour boundaries, into segments of roughly equal
  row count. Each segment includes overlap rows from before its start, so lags are correct across boundaries.
  Operations with unbounded frames (row numbers, fills, quantiles) use small summaries that are joined back.

Both cases give the same results as a window over the whole zone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    percentile,
    sequence,
    when,
)

from spotwatt.functions.columns import ColumnOrName
from spotwatt.functions.times import HOUR_SECONDS, time_slot
from spotwatt.operators.dedup import (
    drop_null_timestamps,
    first_per_key,
    first_with_count,
)
from spotwatt.operators.lookup import join_summary, get_row_id_column
from spotwatt.operators.quantiles import exact_quantiles, in_memory_quantiles
from spotwatt.settings import TASK_ROWS
from spotwatt.sources.storage import materialize

# Up to this many long zones are selected with a filter pushed down to the scan; above that, a join is used.
MAX_LISTED_ZONES = 1000
# Segments are hash-partitioned, so the load is balanced only if each task gets several segments.
_SEGMENTS_PER_TASK = 8

# A row of a long zone belongs to segment _home and is replicated to all later segments up to _reach. Rows that
# share both values form a subsegment: a time range that each window partition contains entirely or not at all.
_SUBSEGMENT_KEY = ("zone", "_home", "_reach")
# Row counts before a row's home segment and in its zone. Computed during segmentation; invalidated by filtering.
_OFFSET_COLUMNS = ("_rows_before", "_rows_in_zone")
_LAYOUT_COLUMNS = ("_segment", "_home", "_reach", *_OFFSET_COLUMNS)


def _segment_window(*tie_breakers: str) -> WindowSpec:
    return Window.partitionBy("zone", "_segment").orderBy("ts", *tie_breakers)


@dataclass(frozen=True)
class ZoneSeries:
    """Per-zone time series with one row per timestamp, partitioned for time-ordered window operations."""

    short: DataFrame
    long: DataFrame | None
    lookback: int
    _in_order: WindowSpec = field(default_factory=_segment_window, repr=False)

    @classmethod
    def of(
        cls, raw_df: DataFrame, *, lookback: int = 0, count_as: str | None = None
    ) -> ZoneSeries:
        """Build a series ordered by ``zone`` and ``ts``, keeping the row with the lowest ``seq`` per timestamp.

        Rows with a null timestamp are dropped, and input without ``seq`` must already be deduplicated. ``lookback``
        is the maximum row offset for :meth:`lag` and :meth:`rolling`. ``count_as`` names an output column for the
        number of records per timestamp before deduplication.
        """
        may_have_duplicates = "seq" in raw_df.columns
        short, long = split_by_zone_size(raw_df)
        short = short.withColumn("_segment", lit(0))
        short = (
            _deduplicate(short, count_as)
            if may_have_duplicates
            else drop_null_timestamps(short)
        )
        if long is None:
            return cls(short, None, lookback)
        long = drop_null_timestamps(long)
        if may_have_duplicates:
            long = first_with_count(long, count_as) if count_as else first_per_key(long)
        return cls(
            short, _assign_segments(materialize(long, "long-zones"), lookback), lookback
        )

    @classmethod
    def of_bounded(cls, rows: DataFrame, *, lookback: int = 0) -> ZoneSeries:
        """Wrap deduplicated rows whose count per zone is bounded by construction, such as one per hour."""
        return cls(rows.withColumn("_segment", lit(0)), None, lookback)

    @property
    def columns(self) -> list[str]:
        """The names of the data columns."""
        return [name for name in self.short.columns if name not in _LAYOUT_COLUMNS]

    def rows(self) -> DataFrame:
        """Return the series as a plain DataFrame."""
        trimmed = self._without_margins().transform(
            lambda df: df.drop(*_LAYOUT_COLUMNS)
        )
        return (
            trimmed.short
            if trimmed.long is None
            else trimmed.short.unionByName(trimmed.long)
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> ZoneSeries:
        """Apply a transformation, which must preserve all rows and pass through unknown columns."""
        return replace(
            self,
            short=func(self.short),
            long=None if self.long is None else func(self.long),
        )

    def with_columns(self, columns: Mapping[str, Column]) -> ZoneSeries:
        """Add or replace columns, which may use :meth:`lag` and :meth:`rolling`.

        The segment overlap covers ``lookback`` rows, so the combined offset of chained lags must not exceed it.
        """
        return self.transform(lambda df: df.withColumns(dict(columns)))

    def select(self, *names: str) -> ZoneSeries:
        """Select the given data columns, in order. They must include ``zone`` and ``ts``."""
        return self.transform(
            lambda df: df.select(
                *names, *[c for c in _LAYOUT_COLUMNS if c in df.columns]
            )
        )

    def where(self, condition: Column) -> ZoneSeries:
        """Filter the rows. Lags are unavailable afterwards, since the overlap would no longer hold enough rows."""
        return self._without_margins().transform(
            lambda df: df.where(condition).drop(*_OFFSET_COLUMNS)
        )

    def settled(self) -> ZoneSeries:
        """Materialize the long zones to avoid expensive recomputation in a subsequent multi-pass step."""
        return (
            self
            if self.long is None
            else replace(self, long=materialize(self.long, "long-zones"))
        )

    def lag(self, value: ColumnOrName, rows: int) -> Column:
        """Return ``value`` lagged by ``rows`` rows within the zone, or null if there is no such row."""
        self._check_reach(rows)
        return F.lag(value, rows).over(self._in_order)

    def rolling(
        self, agg_func: Callable[[str], Column], name: str, oldest: int, newest: int
    ) -> Column:
        """Aggregate a column from ``oldest`` to ``newest`` rows preceding; null if any value is null or missing."""
        self._check_reach(oldest)
        frame = self._in_order.rowsBetween(-oldest, -newest)
        return when(
            count(name).over(frame) == oldest - newest + 1, agg_func(name).over(frame)
        )

    def numbered(self) -> ZoneSeries:
        """Add ``row_no``, the one-based row number within the zone, and ``n_rows``, the zone's row count."""
        trimmed = self._without_margins()
        row_number = F.row_number().over(self._in_order).cast("long")
        short = trimmed.short.withColumns(
            {"row_no": row_number, "n_rows": count("*").over(self._whole_segment())}
        )
        if trimmed.long is None:
            return replace(trimmed, short=short)
        long = (
            trimmed.long
            if _OFFSET_COLUMNS[0] in trimmed.long.columns
            else _with_offsets(trimmed.long)
        )
        long = long.withColumns(
            {"row_no": col("_rows_before") + row_number, "n_rows": col("_rows_in_zone")}
        )
        return replace(trimmed, short=short, long=long)

    def with_nearest(
        self,
        *,
        before: Mapping[str, str] | None = None,
        after: Mapping[str, str] | None = None,
    ) -> ZoneSeries:
        """Set each column in ``{name: source}`` to the source column's nearest non-null value, at any distance.

        ``before`` forward-fills and ``after`` backward-fills. Both include the current row.
        """
        before, after = before or {}, after or {}
        running_window = self._in_order.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        fill_columns = {
            name: last(source, ignorenulls=True).over(running_window)
            for name, source in before.items()
        }
        # lead() runs in linear time and reuses the existing sort. An unbounded following frame would be quadratic.
        fill_columns |= {
            name: coalesce(
                source, expr(f"lead(`{source}`) IGNORE NULLS").over(self._in_order)
            )
            for name, source in after.items()
        }
        short = self.short.withColumns(fill_columns)
        if self.long is None:
            return replace(self, short=short)
        long = join_summary(
            self.long,
            _find_subsegment_boundary_values(self.long, before, after),
            _SUBSEGMENT_KEY,
        )
        long = long.withColumns(
            {
                name: coalesce(value, f"_far_{name}")
                for name, value in fill_columns.items()
            }
        )
        return replace(
            self,
            short=short,
            long=long.drop(*[f"_far_{name}" for name in fill_columns]),
        )

    def quantiles(
        self, columns: Sequence[str], levels: Mapping[str, float]
    ) -> DataFrame:
        """Compute ``n_values`` and the exact quantiles ``{name: level}`` per zone and ``measure``."""
        trimmed = self._without_margins()
        short = in_memory_quantiles(trimmed.short, columns, levels)
        return (
            short
            if trimmed.long is None
            else short.unionByName(exact_quantiles(trimmed.long, columns, levels))
        )

    def with_quantile(self, columns: Mapping[str, str], level: float) -> ZoneSeries:
        """Set each column in ``{name: source}`` to the source column's exact quantile within the zone."""
        full_window = self._whole_segment()
        short = self.short.withColumns(
            {
                name: percentile(c, level).over(full_window)
                for name, c in columns.items()
            }
        )
        if self.long is None:
            return replace(self, short=short)
        quantiles_df = exact_quantiles(
            self._without_margins().long, list(columns.values()), {"quantile": level}
        )
        pivot_columns = [
            F.max(when(col("measure") == c, col("quantile"))).alias(name)
            for name, c in columns.items()
        ]
        long = join_summary(
            self.long,
            quantiles_df.groupBy("zone").agg(*pivot_columns),
            ["zone"],
            salt_by="ts",
        )
        return replace(self, short=short, long=long)

    def _whole_segment(self) -> WindowSpec:
        # Keep the ordering so that this frame shares a Window operator with the ordered functions.
        return self._in_order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def _without_margins(self) -> ZoneSeries:
        if self.long is None or self.lookback == 0:
            return replace(self, lookback=0)
        return replace(
            self, long=self.long.where(col("_segment") == col("_home")), lookback=0
        )

    def _check_reach(self, rows: int) -> None:
        if not 0 <= rows <= self.lookback:
            raise ValueError(
                f"can't look {rows} rows back in a series laid out for {self.lookback}"
            )


def split_by_zone_size(rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split the rows into short zones, which fit in one task, and long zones (None if there are none)."""
    zone_counts_df = rows.groupBy("zone").count()
    long_zones_df = zone_counts_df.where(
        col("count") > TASK_ROWS.of(rows.sparkSession)
    ).select("zone")
    long_zone_names = [row.zone for row in long_zones_df.take(MAX_LISTED_ZONES + 1)]
    if not long_zone_names:
        return rows, None
    if len(long_zone_names) <= MAX_LISTED_ZONES:
        is_long = col("zone").isin(long_zone_names)
        return rows.where(~is_long), rows.where(is_long)
    flagged_df = join_summary(
        rows,
        long_zones_df.withColumn("_is_long", lit(True)),
        ["zone"],
        salt_by=get_row_id_column(rows),
    )
    return flagged_df.where(isnull("_is_long")).drop("_is_long"), flagged_df.where(
        "_is_long"
    ).drop("_is_long")


def _deduplicate(raw_df: DataFrame, count_as: str | None) -> DataFrame:
    ts = col("ts")
    is_first = ts.isNotNull() & ~ts.eqNullSafe(F.lag(ts).over(_segment_window("seq")))
    flagged_df = raw_df.withColumn("_is_first", is_first)
    if count_as:
        same_ts_window = _segment_window().rangeBetween(
            Window.currentRow, Window.currentRow
        )
        flagged_df = flagged_df.withColumn(count_as, count("*").over(same_ts_window))
    return flagged_df.where("_is_first").drop("_is_first")


def _assign_segments(rows: DataFrame, lookback: int) -> DataFrame:
    """Assign each row a home segment, and replicate it to every later segment that starts within the lookback."""
    rows_per_segment = math.ceil(TASK_ROWS.of(rows.sparkSession) / _SEGMENTS_PER_TASK)
    rows = rows.withColumn("_hour", time_slot("ts", HOUR_SECONDS))
    # These windows run over one row per zone and hour, so their partition size is bounded by the time range.
    cumulative_count = F.sum("count").over(Window.partitionBy("zone").orderBy("_hour"))
    home_segment = floor((col("_through") - col("count")) / rows_per_segment)
    last_segment = (
        floor((col("_through") + (lookback - 1)) / rows_per_segment)
        if lookback
        else home_segment
    )
    hourly_counts_df = (
        rows.groupBy("zone", "_hour").count().withColumn("_through", cumulative_count)
    )
    layout_df = hourly_counts_df.withColumns(
        {"_home": home_segment, "_reach": last_segment}
    ).select("_hour", *_SUBSEGMENT_KEY, *_offset_columns())
    assigned_df = join_summary(rows, layout_df, ["zone", "_hour"]).drop("_hour")
    return assigned_df.withColumn(
        "_segment", explode(sequence("_home", "_reach")) if lookback else col("_home")
    )


def _with_offsets(long: DataFrame) -> DataFrame:
    cumulative_count = F.sum("count").over(Window.partitionBy("zone").orderBy("_home"))
    segment_counts_df = (
        long.groupBy("zone", "_home").count().withColumn("_through", cumulative_count)
    )
    return join_summary(
        long,
        segment_counts_df.select("zone", "_home", *_offset_columns()),
        ["zone", "_home"],
    )


def _offset_columns() -> list[Column]:
    """Return the offset columns, derived from each time range's ``count`` and cumulative count ``_through``."""
    rows_before = F.min(col("_through") - col("count")).over(
        Window.partitionBy("zone", "_home")
    )
    return [
        rows_before.alias("_rows_before"),
        F.max("_through").over(Window.partitionBy("zone")).alias("_rows_in_zone"),
    ]


def _find_subsegment_boundary_values(
    long: DataFrame, before: Mapping[str, str], after: Mapping[str, str]
) -> DataFrame:
    """For each subsegment, find the nearest non-null values in the zone's earlier and later ones, as ``_far_<name>``."""
    boundary_aggregates, fill_columns = [], []
    for sources, agg_func, sort_order in ((before, max_by, asc), (after, min_by, desc)):
        zone_window = Window.partitionBy("zone").orderBy(
            sort_order("_home"), sort_order("_reach")
        )
        preceding_window = zone_window.rowsBetween(Window.unboundedPreceding, -1)
        for name, source in sources.items():
            boundary_aggregates.append(
                agg_func(source, when(isnotnull(source), col("ts"))).alias(name)
            )
            fill_columns.append(
                last(name, ignorenulls=True)
                .over(preceding_window)
                .alias(f"_far_{name}")
            )
    return (
        long.groupBy(*_SUBSEGMENT_KEY)
        .agg(*boundary_aggregates)
        .select(*_SUBSEGMENT_KEY, *fill_columns)
    )
