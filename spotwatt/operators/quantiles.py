"""Exact and approximate per-zone quantiles, for zones that may be too large for one task.

All three operators return one row per zone and ``measure``, with the exact ``n_values`` and a column for each
entry of ``{name: level}``.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    inline,
    lit,
    percentile,
    percentile_approx,
    raise_error,
    struct,
    when,
)

from spotwatt.functions.columns import ColumnOrName
from spotwatt.market import KEY_COLUMNS
from spotwatt.operators.lookup import join_summary
from spotwatt.operators.summaries import summarize_each

# Maximum rank error of a quantile sketch, as a fraction of the number of values.
RANK_ERROR = 1e-4

_QUANTILE_KEY = ("zone", "measure", "n_values", "level")


def approx_quantile_columns(
    column: ColumnOrName, levels: Mapping[str, float], rank_error: float = RANK_ERROR
) -> list[Column]:
    """Return aggregates that estimate the quantiles ``{name: level}`` from one mergeable sketch of bounded size."""
    return _array_to_columns(
        percentile_approx(column, list(levels.values()), round(1 / rank_error)), levels
    )


def estimate_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    levels: Mapping[str, float],
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Estimate quantiles to within ``rank_error`` of the true rank, in one pass over zones of any size."""
    aggregates = {
        name: [
            count(name).alias("n_values"),
            *approx_quantile_columns(name, levels, rank_error),
        ]
        for name in columns
    }
    return summarize_each(rows, "measure", aggregates)


def in_memory_quantiles(
    rows: DataFrame, columns: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles in one pass. Each zone must fit in a task's memory."""
    aggregates = {
        name: [
            count(name).alias("n_values"),
            *_array_to_columns(percentile(name, list(levels.values())), levels),
        ]
        for name in columns
    }
    return summarize_each(rows, "measure", aggregates)


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    levels: Mapping[str, float],
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles in two passes, without sorting a zone or holding it in memory.

    The first pass uses a sketch to find tight bounds around each quantile. The second builds a histogram with one
    bin below the bounds, one above, and one per distinct value within them. The two ranks needed for interpolation
    can then be looked up in this small histogram, regardless of the distribution.
    """
    bound_levels = {
        f"low_{name}": max(0.0, level - 2 * rank_error)
        for name, level in levels.items()
    }
    bound_levels |= {
        f"high_{name}": min(1.0, level + 2 * rank_error)
        for name, level in levels.items()
    }
    values_df = rows.unpivot(list(KEY_COLUMNS), list(columns), "measure", "value")
    values_df = join_summary(
        values_df,
        estimate_quantiles(rows, columns, bound_levels, rank_error),
        ["zone", "measure"],
        salt_by="ts",
    )
    bounds = {
        level: struct(
            lit(level),
            col(f"low_{name}").alias("low"),
            col(f"high_{name}").alias("high"),
        )
        for name, level in levels.items()
    }
    values_df = values_df.select(
        "*", inline(F.array(*bounds.values())).alias("level", "low", "high")
    )
    pivot_columns = [
        F.max(when(col("level") == level, col("quantile"))).alias(name)
        for name, level in levels.items()
    ]
    # Each zone has few bins, so one repartition by zone covers all downstream operations, here and in the caller.
    histogram_df = _build_histogram(values_df).repartition("zone")
    return (
        _interpolate(histogram_df)
        .groupBy("zone", "measure", "n_values")
        .agg(*pivot_columns)
    )


def _array_to_columns(array: Column, names: Iterable[str]) -> list[Column]:
    return [array[index].alias(name) for index, name in enumerate(names)]


def _build_histogram(values_df: DataFrame) -> DataFrame:
    """Count each distinct value within the bounds. Values outside the bounds form a single bin on each side."""
    value = col("value")
    side = when(value < col("low"), -1).when(value > col("high"), 1).otherwise(0)
    return values_df.groupBy(
        *_QUANTILE_KEY, side.alias("side"), when(side == 0, value).alias("inside")
    ).agg(
        count(value).alias("n"),
        F.min(value).alias("smallest"),
        F.max(value).alias("largest"),
    )


def _interpolate(histogram_df: DataFrame) -> DataFrame:
    """Interpolate each ``quantile`` from the cumulative counts of its histogram."""
    cumulative_df = histogram_df.withColumn(
        "n_through",
        F.sum("n").over(Window.partitionBy(*_QUANTILE_KEY).orderBy("smallest")),
    )
    position = col("level") * (col("n_values") - 1)
    lower = _value_at_rank(floor(position))
    upper = _value_at_rank(ceil(position))
    quantile = lower + (upper - lower) * (position - floor(position))
    return cumulative_df.groupBy(*_QUANTILE_KEY).agg(quantile.alias("quantile"))


def _value_at_rank(rank: Column) -> Column:
    """Return a histogram aggregate for the value at a zero-based rank. It raises if the exact value is unavailable."""
    first_rank = col("n_through") - col("n")
    last_rank = col("n_through") - 1
    value = (
        when((col("side") == 0) | (rank == first_rank), col("smallest"))
        .when(rank == last_rank, col("largest"))
        .otherwise(raise_error("the quantile lies outside its sketched bracket"))
    )
    return F.max(when(rank.between(first_rank, last_rank), value))
