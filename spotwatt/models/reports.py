"""Model evaluation and feature importance reports, as tables ready for plotting."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    row_number,
    struct,
    var_pop,
    when,
)

from spotwatt.functions.metrics import regression_metrics, rmse_of_constant
from spotwatt.market import EPSILON, KEY_COLUMNS
from spotwatt.models.ensemble import TreeEnsemble
from spotwatt.models.scoring import union_group_reports, score, score_with_models
from spotwatt.operators.series import ZoneSeries
from spotwatt.operators.splits import RowRange, get_latest_rows

# Number of features in the importance report, and of rows per zone in the latest-predictions report.
TOP_FEATURES = 15
LATEST_PREDICTION_ROWS = 100
# Bin width of the scatter density chart, in EUR/MWh.
SCATTER_BIN_WIDTH = 5.0


class MeanBaseline(NamedTuple):
    """Row counts of a train/test split, and the test RMSE of always predicting the training mean."""

    n_train: int
    n_test: int
    rmse: float | None


def compute_mean_baselines(
    numbered_df: DataFrame, splits: Sequence[tuple[RowRange, RowRange]]
) -> list[MeanBaseline]:
    """Compute the mean baseline of every (training, test) split in a single pass."""

    def build_baseline(training: RowRange, test: RowRange) -> Column:
        train_target, test_target = (
            when(row_range.condition, col("target")) for row_range in (training, test)
        )
        rmse = rmse_of_constant(
            avg(train_target), avg(test_target), var_pop(test_target)
        )
        return struct(F.count(train_target), F.count(test_target), rmse).alias(
            "baseline"
        )

    return [
        MeanBaseline(*stats)
        for stats in numbered_df.agg(
            *[build_baseline(*split) for split in splits]
        ).first()
    ]


def compute_overall_metrics(scored_df: DataFrame) -> dict[str, float | None]:
    """Compute overall MAE, RMSE and R-squared of ``predicted_price`` against ``target``; each is None if empty."""
    return (
        scored_df.agg(*regression_metrics("target", "predicted_price")).first().asDict()
    )


def measure(df: DataFrame, model: TreeEnsemble) -> dict[str, float | None]:
    """Score the feature rows and return the model's MAE, RMSE and R-squared on the price scale."""
    return compute_overall_metrics(score(df, model))


def holdout_predictions(numbered_df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return the ``target`` and ``predicted_price`` of every holdout row."""
    return score(RowRange.holdout().of(numbered_df), model).select(
        *KEY_COLUMNS, "target", "predicted_price"
    )


def holdout_intervals(
    features: ZoneSeries, model: TreeEnsemble, tail_prob: float = 0.05
) -> DataFrame:
    """Return holdout predictions with prediction intervals, and whether the target is ``covered``.

    Intervals use the ``tail_prob`` and ``1 - tail_prob`` quantiles of each zone's training residuals, and are
    null for zones without any.
    """
    training, holdout = RowRange.everything().split()
    target = col("target")
    predicted = col("predicted_price")
    scored = features.transform(lambda df: score(df, model)).select(
        *KEY_COLUMNS, "target", "predicted_price"
    )
    errors = (
        scored.settled()
        .numbered()
        .with_columns({"error": when(training.condition, target - predicted)})
    )
    intervals = (
        errors.settled()
        .with_quantile({"low": "error"}, tail_prob)
        .with_quantile({"high": "error"}, 1 - tail_prob)
    )
    lower = predicted + col("low")
    upper = predicted + col("high")
    return holdout.of(intervals.rows()).select(
        *scored.columns,
        training.length.alias("n_errors"),
        lower.alias("lower_price"),
        upper.alias("upper_price"),
        target.between(lower - EPSILON, upper + EPSILON).alias("covered"),
    )


def compute_metrics_by_group(scored_df: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count, MAE, RMSE and R-squared of ``predicted_price`` against ``target`` per group."""
    return scored_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), *regression_metrics("target", "predicted_price")
    )


def rank_models(df: DataFrame, groups: Iterable[list[TreeEnsemble]]) -> DataFrame:
    """Compute each model's metrics and RMSE rank (``rank_no``) per zone. Ties go to the newer model."""
    rank_window = Window.partitionBy("zone").orderBy("rmse", desc("model_id"))
    metrics_df = union_group_reports(
        groups,
        lambda models: compute_metrics_by_group(
            score_with_models(df, models), "model_id", "zone"
        ),
    )
    return metrics_df.withColumn("rank_no", row_number().over(rank_window))


def gain_importance(models: DataFrame, top_n: int = TOP_FEATURES) -> DataFrame:
    """Return the ``top_n`` features of each saved model, ranked by mean gain per split."""
    rank_window = Window.partitionBy("model_id").orderBy(desc("mean_gain"), "feature")
    return (
        models.select("model_id", inline("nodes"))
        .where(isnotnull("feature"))
        .groupBy("model_id", "feature")
        .agg(F.count("*").alias("n_splits"), avg("gain").alias("mean_gain"))
        .select(
            "model_id",
            "feature",
            row_number().over(rank_window).alias("rank_no"),
            "n_splits",
            "mean_gain",
        )
        .where(col("rank_no") <= top_n)
    )


def get_latest_predictions(
    scored_df: DataFrame, count: int = LATEST_PREDICTION_ROWS
) -> DataFrame:
    """Return each zone's latest scored rows, numbered from 0, with the range of all its actuals and predictions.

    The input is scanned twice, so pass a materialized DataFrame.
    """
    zone_stats_df = scored_df.groupBy("zone").agg(
        least(F.count("*"), lit(count)).alias("n_points"),
        F.min(least("target", "predicted_price")).alias("range_low"),
        F.max(greatest("target", "predicted_price")).alias("range_high"),
    )
    point_no = (col("n_points") - col("rows_back")).cast("int").alias("point_no")
    points_df = get_latest_rows(scored_df, count).join(zone_stats_df, "zone")
    return points_df.select(
        *KEY_COLUMNS, point_no, "target", "predicted_price", "range_low", "range_high"
    )


def scatter_density(
    scored_df: DataFrame, bin_width: float = SCATTER_BIN_WIDTH
) -> DataFrame:
    """Compute a 2D histogram of actual versus predicted prices, with bins identified by their lower edges.

    Replaces a scatter plot when there are too many points to draw individually.
    """
    actual_from, predicted_from = (
        floor(col(name) / bin_width) * bin_width
        for name in ("target", "predicted_price")
    )
    by_bin = scored_df.groupBy(
        actual_from.alias("actual_from"), predicted_from.alias("predicted_from")
    )
    return by_bin.agg(F.count("*").alias("n_rows"))
