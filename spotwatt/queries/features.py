"""The feature table, its parts, its splits, and what it shows without a model."""

from pyspark.sql import DataFrame, SparkSession

from spotwatt.functions.prices import from_log_scale, to_log_scale
from spotwatt.market import FEATURES, KEY_COLUMNS, PRICE_COLUMNS, SUPPLY_COLUMNS
from spotwatt.models.scoring import build_training_data
from spotwatt.operators import baselines, drift, features, quality, splits
from spotwatt.plans.features import build_features, read_features
from spotwatt.queries.history import distinct_history, history_series
from spotwatt.sources.files import read_history
from spotwatt.sources.storage import materialize, new_scratch_path
from spotwatt.sources.tables import table_path


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of the history, as a plan."""
    return features.build_feature_series(read_history(spark, data_dir)).rows()


def unlabelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table without its target, which is cheaper, for scoring."""
    return features.build_unlabelled_series(read_history(spark, data_dir)).rows()


def _numbered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        features.build_unlabelled_series(read_history(spark, data_dir))
        .select(*KEY_COLUMNS)
        .settled()
        .numbered()
        .rows()
    )


def numbered_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with the row positions that splits are made from."""
    return (
        features.build_feature_series(read_history(spark, data_dir))
        .settled()
        .numbered()
        .rows()
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and read the training table back from its CSV output."""
    output = new_scratch_path(spark, "features")
    build_features(spark, table_path(data_dir, "market_history"), output)
    return read_features(spark, output)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size, time span and target range of each zone's part of the feature table."""
    return quality.summarize_feature_table(feature_rows(spark, data_dir))


def clean_grid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of hourly, filled and clipped series: lags are true hours and outages lose no rows."""
    return features.build_feature_series(
        read_history(spark, data_dir), regularize=True
    ).rows()


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute local calendar fields, weekend and holiday flags, and the cyclical hour encoding for every row."""
    return features.with_calendar(
        distinct_history(spark, data_dir).select(*KEY_COLUMNS)
    )


def supply_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill load, solar and wind, and compute net load, total renewables and the load trend."""
    series = features.forward_fill_supply(
        history_series(
            spark, data_dir, *SUPPLY_COLUMNS, lookback=features.HOURS_PER_DAY
        )
    )
    return (
        series.with_columns(features.supply_demand_columns(series)).rows().drop("seq")
    )


def price_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price lags and the previous day's rolling mean and standard deviation, including warm-up rows."""
    series = history_series(spark, data_dir, "price", lookback=features.LOOKBACK)
    return (
        series.with_columns(features.price_history_columns(series))
        .rows()
        .drop("seq", "price")
    )


def neighbor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the previous day's neighbour prices and cross-border spreads for every row."""
    series = history_series(
        spark, data_dir, *PRICE_COLUMNS, lookback=features.HOURS_PER_DAY
    )
    return (
        series.with_columns(features.neighbor_history_columns(series))
        .rows()
        .drop("seq", *PRICE_COLUMNS)
    )


def log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clipped target, the log-scale training label and its inverse transform for every price."""
    df = (
        features.with_target(history_series(spark, data_dir, "price"))
        .rows()
        .drop("seq", "cap")
    )
    return df.withColumn("label", to_log_scale("target")).withColumn(
        "restored", from_log_scale("label")
    )


def approx_clip_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the target at an approximate cap, avoiding a per-zone sort."""
    prices_df = materialize(
        distinct_history(spark, data_dir).select(*KEY_COLUMNS, "price"), "prices"
    )
    return features.with_target_from_caps(prices_df, features.estimate_caps(prices_df))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as ordered feature vectors and labels."""
    return build_training_data(feature_rows(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each zone's feature rows chronologically into 80% training and 20% holdout."""
    return splits.assign_holdout_roles(_numbered_keys(spark, data_dir)).select(
        *KEY_COLUMNS, "row_no", "role"
    )


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each zone's feature rows to five expanding-window cross-validation folds, avoiding look-ahead leakage."""
    return splits.assign_fold_roles(_numbered_keys(spark, data_dir)).select(
        "zone", "fold_no", "ts", "role"
    )


def naive_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-zone error metrics for naive lagged-price forecasts, the baselines a model must beat."""
    return baselines.evaluate_baselines(feature_rows(spark, data_dir))


def baseline_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate two naive baselines with five-fold time series cross-validation, for comparison with tuned models."""
    return baselines.cross_validate_baselines(numbered_feature_rows(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with the target, per zone."""
    return baselines.compute_target_correlation(feature_rows(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature and target drift from each zone's training set, to show where retraining is needed."""
    return drift.compute_drift(
        numbered_feature_rows(spark, data_dir), [*FEATURES, "target"]
    )


def feature_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What becomes of each zone's raw rows on the way to the feature table: kept, or lost and why."""
    return quality.count_rows_by_drop_reason(read_history(spark, data_dir))
