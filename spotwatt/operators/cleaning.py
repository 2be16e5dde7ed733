"""Interpolate missing values and clip price outliers per zone."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_keys,
    stack,
    to_json,
    try_divide,
    try_element_at,
    when,
)

from spotwatt.functions.columns import all_not_null
from spotwatt.functions.prices import clip, clip_bounds
from spotwatt.market import (
    CLEANING_QUANTILE,
    EPSILON,
    KEY_COLUMNS,
    MEASURE_COLUMNS,
    PRICE_FLOOR,
    PRICE_COLUMNS,
    get_present_columns,
)
from spotwatt.operators.lookup import join_summary
from spotwatt.operators.series import ZoneSeries
from spotwatt.operators.summaries import summarize_each


class _GapBoundaryColumns(NamedTuple):
    """Column names for the row number and value of the nearest non-null cell on each side of a gap."""

    start_row: str
    start: str
    end_row: str
    end: str

    @classmethod
    def of(cls, measure: str) -> _GapBoundaryColumns:
        return cls(*(f"_{field}_of_{measure}" for field in cls._fields))

    def on_line(self) -> Column:
        """Interpolate linearly between the boundaries at ``row_no``. If only one exists, use its value."""
        start_row, start, end_row, end = map(col, self)
        slope = try_divide(end - start, end_row - start_row)
        return coalesce(start + slope * (col("row_no") - start_row), start, end)


def interpolate(
    series: ZoneSeries, measures: Sequence[str] = MEASURE_COLUMNS
) -> ZoneSeries:
    """Interpolate nulls linearly by row position. A zone's leading and trailing nulls take the nearest value."""
    measures = get_present_columns(series.columns, measures)
    fill_exprs = {
        name: coalesce(name, _GapBoundaryColumns.of(name).on_line())
        for name in measures
    }
    return (
        _with_gap_boundaries(series, measures)
        .with_columns(fill_exprs)
        .select(*series.columns)
    )


def clip_prices(
    series: ZoneSeries, quantile: float = CLEANING_QUANTILE, floor: float = PRICE_FLOOR
) -> ZoneSeries:
    """Clip each price column between ``floor`` and that column's per-zone quantile."""
    clip_exprs = {
        name: clip(name, f"_cap_{name}", floor)
        for name in get_present_columns(series.columns, PRICE_COLUMNS)
    }
    return _with_caps(series, quantile).with_columns(clip_exprs).select(*series.columns)


def clean(series: ZoneSeries, measures: Sequence[str] = MEASURE_COLUMNS) -> ZoneSeries:
    """Interpolate all measures, then clip prices at quantiles computed after interpolation."""
    return clip_prices(interpolate(series, measures).settled())


def interpolate_map_column(df: DataFrame, map_col: str) -> DataFrame:
    """Interpolate a map column of arbitrary measures, returning long-format ``name``, ``value`` and ``filled``.

    ``df`` must be a stored table with one row per zone and timestamp. Each input row produces one output row for
    every map key that occurs in its zone.
    """
    measure_names_df = df.select(
        "zone", explode(map_keys(map_col)).alias("name")
    ).distinct()
    value = try_element_at(map_col, col("name"))
    # Use a composite key so each (zone, measure) pair is treated as a separate series.
    series_key = to_json(array("zone", "name")).alias("zone")
    long_df = join_summary(df, measure_names_df, ["zone"], salt_by="ts").withColumns(
        {"value": value, "filled": value}
    )
    long_df = long_df.select(
        series_key, col("zone").alias("own_zone"), "ts", "name", "value", "filled"
    )
    return (
        interpolate(ZoneSeries.of(long_df), ["filled"])
        .rows()
        .drop("zone")
        .withColumnRenamed("own_zone", "zone")
    )


def report_interpolated_cells(series: ZoneSeries) -> DataFrame:
    """Return every null cell with the value :func:`interpolate` assigns it and the kind and length of its gap."""
    measures = get_present_columns(series.columns, MEASURE_COLUMNS)
    incomplete_df = (
        _with_gap_boundaries(series, measures).where(~all_not_null(measures)).rows()
    )
    stack_args = [
        arg
        for name in measures
        for arg in (lit(name), name, *_GapBoundaryColumns.of(name))
    ]
    boundaries = _GapBoundaryColumns.of("value")
    unpivot_expr = stack(lit(len(measures)), *stack_args).alias(
        "measure", "value", *boundaries
    )
    has_start = isnotnull(boundaries.start)
    has_end = isnotnull(boundaries.end)
    gap_kind = (
        when(has_start & has_end, "inner")
        .when(has_end, "leading")
        .when(has_start, "trailing")
    )
    gap_rows = (
        coalesce(boundaries.end_row, col("n_rows") + 1)
        - coalesce(boundaries.start_row, lit(0))
        - 1
    )
    return (
        incomplete_df.select(*KEY_COLUMNS, "row_no", "n_rows", unpivot_expr)
        .where(isnull("value"))
        .select(
            *KEY_COLUMNS,
            "measure",
            gap_kind.otherwise("empty").alias("kind"),
            gap_rows.alias("gap_rows"),
            boundaries.on_line().alias("filled"),
        )
    )


def summarize_clipping(
    series: ZoneSeries, quantile: float = CLEANING_QUANTILE, floor: float = PRICE_FLOOR
) -> DataFrame:
    """Return the :func:`clip_prices` bounds and the number of values clipped at each, per zone and price column."""

    def build_clipping_stats(name: str) -> list[Column]:
        price, (lower_bound, upper_bound) = col(name), clip_bounds(
            f"_cap_{name}", floor
        )
        return [
            F.max(when(isnotnull(price), lower_bound)).alias("lower_bound"),
            F.max(upper_bound).alias("upper_bound"),
            count_if(price < lower_bound - EPSILON).alias("n_raised"),
            count_if(price > upper_bound + EPSILON).alias("n_lowered"),
        ]

    agg_exprs = {
        name: build_clipping_stats(name)
        for name in get_present_columns(series.columns, PRICE_COLUMNS)
    }
    return summarize_each(_with_caps(series, quantile).rows(), "measure", agg_exprs)


def _with_gap_boundaries(series: ZoneSeries, measures: Sequence[str]) -> ZoneSeries:
    """Add row numbers and the :class:`_GapBoundaryColumns` of each measure."""
    non_null_row_exprs, before, after = {}, {}, {}
    for name in measures:
        boundaries = _GapBoundaryColumns.of(name)
        non_null_row_col = f"_row_with_{name}"
        non_null_row_exprs[non_null_row_col] = when(isnotnull(name), col("row_no"))
        before |= {boundaries.start_row: non_null_row_col, boundaries.start: name}
        after |= {boundaries.end_row: non_null_row_col, boundaries.end: name}
    return (
        series.numbered()
        .with_columns(non_null_row_exprs)
        .with_nearest(before=before, after=after)
    )


def _with_caps(series: ZoneSeries, quantile: float) -> ZoneSeries:
    return series.with_quantile(
        {
            f"_cap_{name}": name
            for name in get_present_columns(series.columns, PRICE_COLUMNS)
        },
        quantile,
    )
