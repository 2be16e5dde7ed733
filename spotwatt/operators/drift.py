"""Measure per-column distribution drift between each zone's training and holdout sets."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    log1p,
    signum,
    struct,
)

from spotwatt.operators.splits import RowRange
from spotwatt.settings import TASK_ROWS
from spotwatt.sources.storage import materialize

# Differences beyond this many decimal places are treated as floating-point noise.
_DECIMALS = 6
_RANGE_BUCKETS_PER_TASK = 64
# A feature row uses about as much memory as this many single-value rows.
_VALUES_PER_ROW = 2
# Slices are hash-partitioned, so each task needs several for the load to be balanced.
_SLICES_PER_TASK = 4

_ZONE_COLUMNS = ["zone", "n_train", "n_holdout"]
_DISTANCE_SCHEMA = (
    "zone STRING, feature STRING, n_train BIGINT, n_holdout BIGINT, distance DOUBLE"
)


def compute_drift(numbered_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov (KS) ``distance`` per zone and ``feature``.

    Only zones with both training and holdout rows are included. The input is materialized and counted first, so the
    number of tasks scales with the row count and memory per task stays bounded.
    """
    training, holdout = RowRange.everything().split()
    rows_per_task = TASK_ROWS.of(numbered_df.sparkSession)
    split_exprs = (
        training.length.alias("n_train"),
        holdout.length.alias("n_holdout"),
        training.condition.alias("trains"),
    )
    is_large_zone = col("n_train") + col("n_holdout") > rows_per_task
    df = materialize(
        numbered_df.where(training.length > 0).select(
            "zone", "row_no", *split_exprs, *columns
        ),
        "drift",
    )
    n_small_zone_rows, n_large_zone_rows = df.agg(
        count_if(~is_large_zone), count_if(is_large_zone)
    ).first()
    df = df.withColumns(
        {name: F.round(col(name).cast("double"), _DECIMALS) for name in columns}
    )
    drift_df = _compute_ks_for_small_zones(
        df.where(~is_large_zone), columns, n_small_zone_rows, rows_per_task
    )
    if n_large_zone_rows:
        drift_df = drift_df.unionByName(
            _compute_ks_for_large_zones(
                df.where(is_large_zone), columns, n_large_zone_rows, rows_per_task
            )
        )
    # Round away accumulated floating-point error so that distances of 0 and 1 are exact.
    return drift_df.withColumn("distance", F.round("distance", 11))


def _compute_ks_for_small_zones(
    df: DataFrame, columns: Sequence[str], n_rows: int, rows_per_task: int
) -> DataFrame:
    """Compute KS distances for zones that fit in one task, sorting one column at a time in memory."""

    def compute_zone_distances(zone_table: pa.Table) -> pa.Table:
        train_mask = zone_table["trains"].to_numpy()
        distances = []
        for name in columns:
            values = zone_table[name].fill_null(-np.inf).to_numpy()
            samples = np.sort(values[train_mask]), np.sort(values[~train_mask])
            train_cdf, holdout_cdf = (
                np.searchsorted(sample, np.concatenate(samples), side="right")
                / len(sample)
                for sample in samples
            )
            distances.append(np.abs(train_cdf - holdout_cdf).max())
        result = (
            zone_table.select(_ZONE_COLUMNS)
            .take([0] * len(columns))
            .add_column(1, "feature", pa.array(columns))
        )
        return result.append_column("distance", pa.array(distances))

    n_tasks = max(
        math.ceil(n_rows / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        df.repartition(n_tasks, "zone")
        .groupBy("zone")
        .applyInArrow(compute_zone_distances, _DISTANCE_SCHEMA)
    )


def _compute_ks_for_large_zones(
    df: DataFrame, columns: Sequence[str], n_rows: int, rows_per_task: int
) -> DataFrame:
    """Compute KS distances by counting values per zone slice and accumulating CDF differences per range bucket.

    Only each bucket's minimum, maximum and net difference are combined, so no task sorts a whole zone.
    """
    group_keys = ["zone", "feature", "n_train", "n_holdout"]
    n_tasks = math.ceil(
        n_rows
        * len(columns)
        / (max(rows_per_task, TASK_ROWS.default) * _VALUES_PER_ROW)
    )
    sliced_df = df.withColumn(
        "slice_no", floor(col("row_no") * (n_tasks * _SLICES_PER_TASK) / n_rows)
    )
    feature_values = array(
        *[
            struct(lit(name).alias("feature"), col(name).alias("value"))
            for name in columns
        ]
    )
    long_df = sliced_df.repartition(n_tasks, "zone", "slice_no").select(
        "slice_no", *_ZONE_COLUMNS, "trains", inline(feature_values)
    )
    value_counts = long_df.groupBy("slice_no", *group_keys, "value")
    value_counts = value_counts.agg(
        count_if("trains").alias("n_early"), count("*").alias("n")
    )

    tasks_per_zone = floor((col("n_train") + col("n_holdout")) / rows_per_task)
    range_bucket = floor(
        signum("value")
        * log1p(F.abs("value"))
        * tasks_per_zone
        * _RANGE_BUCKETS_PER_TASK
    )
    value_counts = value_counts.withColumn("stretch", range_bucket).repartition(
        n_tasks, *group_keys, "stretch"
    )
    frequency_diff = col("n_early") / col("n_train") - (
        col("n") - col("n_early")
    ) / col("n_holdout")
    local_cdf_diff = F.sum(frequency_diff).over(
        Window.partitionBy(*group_keys, "stretch").orderBy("value")
    )
    bucket_stats = value_counts.withColumn("gap", local_cdf_diff).groupBy(
        *group_keys, "stretch"
    )
    bucket_stats = bucket_stats.agg(
        F.min("gap").alias("low"),
        F.max("gap").alias("high"),
        F.sum(frequency_diff).alias("net"),
    )

    bucket_offset = F.sum("net").over(
        Window.partitionBy(*group_keys).orderBy("stretch")
    ) - col("net")
    bucket_distances = bucket_stats.withColumn(
        "widest",
        greatest(F.abs(bucket_offset + col("low")), F.abs(bucket_offset + col("high"))),
    )
    return bucket_distances.groupBy(*group_keys).agg(F.max("widest").alias("distance"))
