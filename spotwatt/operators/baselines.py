"""What the feature table says without a model: the bar that models must clear, and which features matter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, greatest, lit, var_pop

from spotwatt.functions.metrics import (
    regression_metrics,
    correlation,
    rmse,
    rmse_of_constant,
)
from spotwatt.market import FEATURES, get_present_columns
from spotwatt.operators.splits import N_FOLDS, RowRange
from spotwatt.operators.summaries import summarize_each

# Features that can be used directly as forecasts.
NAIVE_FORECASTS = ("price_lag_24", "price_lag_48", "price_lag_168", "price_mean_24h")


def evaluate_baselines(
    features_df: DataFrame, baselines: Sequence[str] = NAIVE_FORECASTS
) -> DataFrame:
    """Compute MAE, RMSE and R-squared per zone, using each ``baseline`` feature as the forecast."""
    metric_exprs = {
        name: [count("*").alias("n_rows"), *regression_metrics("target", name)]
        for name in baselines
    }
    return summarize_each(features_df, "baseline", metric_exprs)


def cross_validate_baselines(
    numbered_df: DataFrame, n_folds: int = N_FOLDS
) -> DataFrame:
    """Compute each zone's mean RMSE across folds for the training-mean and previous-day price baselines.

    Rows are not duplicated per fold: the RMSE of a constant prediction can be derived from the mean and variance of
    the validation rows, so one aggregate per segment of rows is enough.
    """
    df = numbered_df.withColumn(
        "fold_rows", RowRange.everything().fold_length(n_folds)
    ).where(col("fold_rows") > 0)
    # Segment -1 holds the training-only rows. Every other segment k is the validation set of fold k.
    segments_from_end = floor((col("n_rows") - col("row_no")) / col("fold_rows"))
    segment = greatest(n_folds - 1 - segments_from_end, lit(-1))
    segment_stats = df.groupBy("zone", "fold_rows", segment.alias("stretch")).agg(
        count("*").alias("n"),
        F.sum("target").alias("total"),
        var_pop("target").alias("variance"),
        rmse(col("price_lag_24") - col("target")).alias("lag_rmse"),
    )
    training_window = (
        Window.partitionBy("zone")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    training_mean = F.sum("total").over(training_window) / F.sum("n").over(
        training_window
    )
    mean_rmse = rmse_of_constant(
        training_mean, col("total") / col("n"), col("variance")
    )
    return (
        segment_stats.withColumn("mean_rmse", mean_rmse)
        .where(col("stretch") >= 0)
        .groupBy("zone", "fold_rows")
        .agg(
            avg("mean_rmse").alias("cv_rmse_mean"),
            avg("lag_rmse").alias("cv_rmse_lag_24"),
        )
    )


def compute_target_correlation(features_df: DataFrame) -> DataFrame:
    """Compute each feature's Pearson correlation with the target per zone, or null if either is constant."""
    return (
        features_df.unpivot(
            ["zone", "target"],
            get_present_columns(features_df.columns, FEATURES),
            "feature",
            "value",
        )
        .groupBy("zone", "feature")
        .agg(
            count("*").alias("n_rows"),
            correlation("value", "target").alias("correlation"),
        )
    )
