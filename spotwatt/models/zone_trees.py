"""Level-wise training of gradient-boosted trees for all zones at once.

MLlib fits one model per job, so overhead would dominate with thousands of zones. Instead, binned rows are stored in
blocks. At each level, the blocks are joined with their zone's existing splits and aggregated into histograms by node,
feature and bin. The histograms are then merged by zone to find the best splits. No task collects a whole zone.

Rows are sampled by a hash of seed, zone and timestamp, and residuals are summed as fixed-point integers. A zone's
trees therefore depend only on its own rows, not on other zones, the partitioning or any memory setting.
"""

import math
import random
from collections.abc import Iterable, Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    nullifzero,
    pmod,
    sequence,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spotwatt.market import FEATURES, KEY_COLUMNS, get_present_columns
from spotwatt.models import zone_blocks
from spotwatt.models.fitting import BoostParams, labelled
from spotwatt.operators.lookup import Summary
from spotwatt.operators.quantiles import exact_quantiles
from spotwatt.settings import TASK_ROWS
from spotwatt.sources.files import write_table
from spotwatt.sources.storage import new_scratch_path, create_small_dataframe

# Fixed-point resolution of the labels. Allows summing 2^35 rows per zone without overflow.
_FIXED_POINT_UNIT = 2.0**-24
# A feature's bins cover its full range in the zone. Values outside "low" and "high" go into wider tail bins, so
# rare spikes stay distinguishable without widening the inner bins.
_RANGE_QUANTILES = {"least": 0.0, "low": 0.005, "high": 0.995, "most": 1.0}

# A block of this many rows takes about 2 MB.
_BLOCK_ROWS = 50_000
# Re-evaluating a few completed trees at each level is cheaper than checkpointing residuals after every tree.
_TREES_PER_CHECKPOINT = 5

_SPLITS_SCHEMA = "zone STRING, node_no INT, mean DOUBLE, gain DOUBLE, input INT, cut INT, left_mean DOUBLE, right_mean DOUBLE"
_TRAVERSAL_COLUMNS = (
    "tree_no",
    "node_no",
    "mean",
    "input",
    "cut",
    "left_mean",
    "right_mean",
)
_GRID_COLUMNS = ("start", "width", "below", "above")


def boost_by_zone(df: DataFrame, params: BoostParams) -> DataFrame:
    """Train boosted trees per ``zone`` and return their nodes in storage format. As in MLlib, the first tree has weight 1."""
    spark = df.sparkSession
    feature_names = get_present_columns(df.columns, FEATURES)
    df = labelled(df).withColumn("draw", xxhash64(lit(params.seed), *KEY_COLUMNS))
    grids = Summary.of(_compute_bin_grids(df, feature_names, params.max_bins))
    blocks = _build_blocks(
        grids.attach_to(df, ["zone"], salt_by="draw"), feature_names, params
    )

    def attach_splits(blocks: DataFrame, splits: DataFrame, n_nodes: int) -> DataFrame:
        """Join each block with its zone's ``splits``. ``n_nodes`` is an upper bound on the splits per zone."""
        splits_by_zone = splits.groupBy("zone").agg(
            collect_list(struct(*_TRAVERSAL_COLUMNS)).alias("splits")
        )
        summary = Summary(
            splits_by_zone,
            grids.n_rows
            * n_nodes
            * len(_TRAVERSAL_COLUMNS)
            // len(splits_by_zone.columns),
        )
        return summary.attach_to(blocks, ["zone"], salt_by="residuals", keys=df)

    rng = random.Random(params.seed)
    levels_path = new_scratch_path(spark, "levels")
    checkpoint_paths = cycle([new_scratch_path(spark, "blocks") for _ in range(2)])
    schema = f"{_SPLITS_SCHEMA}, tree_no INT, depth INT"
    for first_tree in range(0, params.n_estimators, _TREES_PER_CHECKPOINT):
        trees = range(
            first_tree, min(first_tree + _TREES_PER_CHECKPOINT, params.n_estimators)
        )
        checkpointed_blocks, tree_paths, n_nodes = (
            write_table(blocks, next(checkpoint_paths)),
            [],
            0,
        )
        blocks_with_splits = attach_splits(
            checkpointed_blocks, create_small_dataframe(spark, [], schema), n_nodes
        )
        for tree_no in trees:
            feature_indices = sorted(
                rng.sample(
                    range(len(feature_names)),
                    math.ceil(params.colsample_bytree * len(feature_names)),
                )
            )
            tree_paths.append(f"{levels_path}/tree_no={tree_no}")
            for depth in range(params.max_depth):
                histograms = _compute_level_histograms(
                    blocks_with_splits,
                    range(first_tree, tree_no),
                    depth,
                    feature_indices,
                    params,
                )
                write_table(
                    _find_best_splits(histograms, depth, feature_indices, params),
                    f"{tree_paths[-1]}/depth={depth}",
                )
                n_nodes += 2**depth
                recent_splits = (
                    spark.read.schema(schema)
                    .option("basePath", levels_path)
                    .parquet(*tree_paths)
                )
                blocks_with_splits = attach_splits(
                    checkpointed_blocks, recent_splits, n_nodes
                )
        blocks = _update_residuals(blocks_with_splits, trees, params)
    return _splits_to_nodes(
        grids.attach_to(spark.read.schema(schema).parquet(levels_path), ["zone"]),
        feature_names,
        params,
    )


def _bin_counts(n_bins: int) -> tuple[int, int]:
    """Return the number of inner bins and the number of bins per tail."""
    n_tail = max(1, n_bins // 8)
    return max(2, n_bins - 2 * n_tail), n_tail


def _compute_bin_grids(
    df: DataFrame, feature_names: list[str], n_bins: int
) -> DataFrame:
    """Compute inner-bin ``start`` and ``width`` and tail-bin widths ``below`` and ``above`` per zone and feature."""
    n_inner, n_tail = _bin_counts(n_bins)
    min_value, low, high, max_value = map(col, _RANGE_QUANTILES)
    width = coalesce(
        nullifzero(high - low), nullifzero(max_value - min_value), lit(1.0)
    ) / (n_inner - 1)
    start = low - width / 2
    lower_width, upper_width = (
        greatest(tail_span / (n_tail - 0.5), width)
        for tail_span in (low - min_value, max_value - high)
    )
    grid_exprs = {
        "start": start,
        "width": width,
        "below": lower_width,
        "above": upper_width,
    }
    grids_df = exact_quantiles(df, feature_names, _RANGE_QUANTILES).withColumns(
        grid_exprs
    )
    pivot_exprs = {
        f"{name}_{field}": when(col("measure") == name, col(field))
        for name in feature_names
        for field in grid_exprs
    }
    return grids_df.groupBy("zone").agg(
        *[F.max(expr).alias(column) for column, expr in pivot_exprs.items()]
    )


def _bin_index(feature: str, n_bins: int) -> Column:
    """Return the feature's bin index. Inner bins start at 0, lower-tail bins are negative, and nulls follow the last bin."""
    n_inner, n_tail = _bin_counts(n_bins)
    start, width, lower_width, upper_width = (
        col(f"{feature}_{field}") for field in _GRID_COLUMNS
    )
    offset = col(feature) - start
    excess = offset - n_inner * width
    position = (
        when(offset < 0, offset / lower_width)
        .when(excess > 0, n_inner + excess / upper_width)
        .otherwise(offset / width)
    )
    return coalesce(floor(position), lit(n_inner + n_tail)).cast("short")


def _split_threshold(feature_names: list[str], n_bins: int) -> Column:
    """Return the upper edge of bin ``cut`` for feature ``input``, with bins indexed from the lowest."""
    n_inner, n_tail = _bin_counts(n_bins)
    start, width, lower_width, upper_width = (
        get(F.array(*[f"{name}_{field}" for name in feature_names]), "input")
        for field in _GRID_COLUMNS
    )
    edge = col("cut") - n_tail + 1
    tail_offset = when(edge < 0, edge * lower_width).when(
        edge > n_inner, n_inner * width + (edge - n_inner) * upper_width
    )
    return start + tail_offset.otherwise(edge * width)


def _total_bins(n_bins: int) -> int:
    """Return the number of bins in a block, where bins are indexed from the lowest and the null bin is last."""
    n_inner, n_tail = _bin_counts(n_bins)
    return n_inner + 2 * n_tail + 1


def _tree_learning_rates(trees: range, params: BoostParams) -> dict[int, float]:
    return {tree_no: params.learning_rate if tree_no else 1.0 for tree_no in trees}


def _build_blocks(
    df: DataFrame, feature_names: list[str], params: BoostParams
) -> DataFrame:
    """Bin labelled rows and pack them into blocks without a shuffle. Rows must include their zone's bin grids."""
    total_bins, (_, n_tail) = _total_bins(params.max_bins), _bin_counts(params.max_bins)
    max_rows = min(_BLOCK_ROWS, TASK_ROWS.of(df.sparkSession))

    def is_sampled(tree_no: Column) -> Column:
        # The first tree sets the zone's base price, so it skips subsampling to get rows from even the smallest zone.
        hash_bucket = pmod(xxhash64("draw", tree_no.cast("string")), lit(2**20))
        return (tree_no == 0) | (hash_bucket < params.subsample * 2**20)

    bins = F.array(
        *[
            (_bin_index(name, params.max_bins) + n_tail).cast("short")
            for name in feature_names
        ]
    ).alias("bins")
    binned_df = df.select(
        "zone", "draw", bins, floor(col("label") / _FIXED_POINT_UNIT).alias("residual")
    )
    sample_mask = transform(sequence(lit(0), lit(params.n_estimators - 1)), is_sampled)
    sorted_df = (
        binned_df.sortWithinPartitions("zone")
        .withColumn("drawn", sample_mask)
        .drop("draw")
    )
    return sorted_df.mapInArrow(
        lambda batches: zone_blocks.pack_blocks(batches, max_rows, total_bins),
        zone_blocks.BLOCK_SCHEMA,
    )


def _update_residuals(
    blocks_with_splits: DataFrame, trees: range, params: BoostParams
) -> DataFrame:
    """Subtract the completed trees' predictions from each block's residuals."""
    total_bins = _total_bins(params.max_bins)
    learning_rates = _tree_learning_rates(trees, params)
    max_depth = params.max_depth

    def subtract_predictions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for zone, bins, sample_mask, residuals, _ in zone_blocks.unpack_blocks(
            batches, total_bins, learning_rates, max_depth
        ):
            yield zone_blocks.to_record_batch(
                zone, bins=bins, drawn=sample_mask, residuals=residuals
            )

    return blocks_with_splits.mapInArrow(subtract_predictions, zone_blocks.BLOCK_SCHEMA)


def _compute_level_histograms(
    blocks_with_splits: DataFrame,
    completed_trees: range,
    depth: int,
    feature_indices: list[int],
    params: BoostParams,
) -> DataFrame:
    """Return one histogram row per block for level ``depth`` of the tree that follows ``completed_trees``."""
    total_bins = _total_bins(params.max_bins)
    learning_rates = _tree_learning_rates(completed_trees, params)
    max_depth = params.max_depth
    tree_no = completed_trees.stop
    shape = (len(feature_indices), 2**depth, total_bins)

    def build_block_histograms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for zone, bins, sample_mask, residuals, splits in zone_blocks.unpack_blocks(
            batches, total_bins, learning_rates, max_depth
        ):
            nodes, _ = zone_blocks.traverse_tree(bins, splits, tree_no, depth)
            histogram = zone_blocks.build_histogram(
                bins[feature_indices],
                nodes - (2**depth - 1),
                sample_mask[tree_no],
                residuals,
                shape,
            )
            yield zone_blocks.to_record_batch(zone, **histogram)

    return blocks_with_splits.mapInArrow(
        build_block_histograms, zone_blocks.HISTOGRAM_SCHEMA
    )


def _find_best_splits(
    histograms: DataFrame, depth: int, feature_indices: list[int], params: BoostParams
) -> DataFrame:
    """Return each active node's mean residual and its best valid split, if any. Bins up to ``cut`` go left."""
    shape = (len(feature_indices), 2**depth, _total_bins(params.max_bins))
    min_child_rows = max(params.min_child_weight, 1)
    gamma = params.gamma
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SPLITS_SCHEMA))

    def find_zone_splits(zone_histograms: pa.Table) -> pa.Table:
        is_nonempty, counts, totals = (
            array.swapaxes(0, 1)
            for array in zone_blocks.merge_histograms(zone_histograms, shape)
        )
        n_left = counts.cumsum(axis=2)
        sum_left = totals.cumsum(axis=2)
        n_right = n_left[..., -1:] - n_left
        sum_right = sum_left[..., -1:] - sum_left
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_left = sum_left / n_left
            mean_right = sum_right / n_right
            gains = np.square((mean_left - mean_right) * _FIXED_POINT_UNIT) / (
                1 / n_left + 1 / n_right
            )
        gains[
            ~(
                is_nonempty
                & (np.minimum(n_left, n_right) >= min_child_rows)
                & (gains > gamma)
            )
        ] = -np.inf
        zone = zone_histograms["zone"][0].as_py()
        nodes = []
        for node in np.flatnonzero(is_nonempty[:, 0].any(axis=1)):
            nodes.append(
                {
                    "zone": zone,
                    "node_no": 2**depth - 1 + node,
                    "mean": np.nan_to_num(mean_left[node, 0, -1]),
                }
            )
            # Break ties on gain by taking the last feature, then the last bin.
            best = (node, *np.argwhere(gains[node] == gains[node].max())[-1])
            if gains[best] > -np.inf:
                nodes[-1] |= {
                    "gain": gains[best],
                    "input": feature_indices[best[1]],
                    "cut": best[2],
                }
                nodes[-1] |= {
                    "left_mean": mean_left[best],
                    "right_mean": mean_right[best],
                }
        return pa.Table.from_pylist(nodes, arrow_schema)

    return histograms.groupBy("zone").applyInArrow(find_zone_splits, _SPLITS_SCHEMA)


def _splits_to_nodes(
    splits: DataFrame, feature_names: list[str], params: BoostParams
) -> DataFrame:
    is_split = isnotnull("input")
    node_no = col("node_no")
    scale = (
        when(col("tree_no") == 0, 1.0).otherwise(params.learning_rate)
        * _FIXED_POINT_UNIT
    )
    nodes = splits.select(
        "zone",
        "tree_no",
        "node_no",
        get(lit(feature_names), "input").alias("feature"),
        _split_threshold(feature_names, params.max_bins).alias("threshold"),
        when(is_split, 2 * node_no + 1).alias("left_node"),
        when(is_split, 2 * node_no + 2).alias("right_node"),
        "gain",
        when(~is_split, col("mean") * scale).alias("leaf"),
    )
    children = stack(
        lit(2), 2 * node_no + 1, "left_mean", 2 * node_no + 2, "right_mean"
    ).alias("node_no", "leaf")
    max_depth_leaves = splits.where(
        is_split & (col("depth") == params.max_depth - 1)
    ).select("zone", "tree_no", children)
    return nodes.unionByName(
        max_depth_leaves.withColumn("leaf", col("leaf") * scale),
        allowMissingColumns=True,
    )
