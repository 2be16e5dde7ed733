"""Forecasting and evaluation queries that use the saved models."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spotwatt.models import forecasting, reports, scoring, store
from spotwatt.models.ensemble import TreeEnsemble
from spotwatt.models.stopping import FOLD_PATIENCE, until_stop
from spotwatt.operators.features import build_feature_series
from spotwatt.operators.splits import RowRange
from spotwatt.plans import ingest, prediction
from spotwatt.queries.features import numbered_feature_rows, unlabelled_rows
from spotwatt.sources.files import read_history
from spotwatt.sources.run_log import read_log
from spotwatt.sources.storage import materialize, new_scratch_path
from spotwatt.sources.tables import read_table, table_path

# A recomputed loss must decrease by more than floating-point error to count as an improvement.
_REPLAY_TOLERANCE = 1e-12


def _load_production_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    return store.load_model(spark, table_path(data_dir, "saved_models"))


def _load_model_groups(
    spark: SparkSession, data_dir: str
) -> Iterator[list[TreeEnsemble]]:
    return store.load_model_groups(spark, table_path(data_dir, "saved_models"))


def _get_holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return RowRange.holdout().of(numbered_feature_rows(spark, data_dir))


def _score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.holdout_predictions(
        numbered_feature_rows(spark, data_dir), _load_production_model(spark, data_dir)
    )


def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each zone's five latest feature rows with the production model and write the forecast file."""
    model = _load_production_model(spark, data_dir)
    return prediction.write_forecast(
        unlabelled_rows(spark, data_dir), model, new_scratch_path(spark, "forecast")
    )


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with the production model and return the written table."""
    model = _load_production_model(spark, data_dir)
    return prediction.write_scores(
        unlabelled_rows(spark, data_dir), model, new_scratch_path(spark, "scores")
    )


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align every feature row to each saved model's feature order, filling missing feature columns with 0."""
    feature_orders = store.load_feature_orders(
        spark, table_path(data_dir, "saved_models")
    )
    return scoring.align(unlabelled_rows(spark, data_dir), feature_orders)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's last 100 holdout rows and its value range, for the evaluation charts."""
    return reports.get_latest_predictions(
        materialize(_score_holdout(spark, data_dir), "holdout")
    )


def prediction_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D histogram of actual versus predicted price over all holdout rows, for the scatter plot."""
    return reports.scatter_density(_score_holdout(spark, data_dir))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's top 15 features by mean split gain."""
    return reports.gain_importance(read_table(spark, data_dir, "saved_models"))


def early_stopping_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's holdout loss per boosting round, up to where early stopping would trigger."""
    loss_curves_df = scoring.union_group_reports(
        _load_model_groups(spark, data_dir),
        partial(scoring.loss_curves, _get_holdout_rows(spark, data_dir)),
    )
    return until_stop(loss_curves_df, FOLD_PATIENCE, _REPLAY_TOLERANCE)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every saved model's accuracy metrics and rank on each zone's holdout set."""
    return reports.rank_models(
        _get_holdout_rows(spark, data_dir), _load_model_groups(spark, data_dir)
    )


def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each saved model's size and holdout metrics as a run, and return the log."""
    holdout_df = _get_holdout_rows(spark, data_dir)
    log_path = new_scratch_path(spark, "run-log")
    for models in _load_model_groups(spark, data_dir):
        prediction.log_evaluations(holdout_df, models, log_path)
    return read_log(spark, log_path).select("model_id", "kind", "name", "amount")


def unpriced_hours_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the upcoming hours whose other measures are available but whose price is not yet known."""
    return forecasting.forecast_unpriced(
        read_history(spark, data_dir), _load_production_model(spark, data_dir)
    )


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a three-day forecast in which each day's predictions feed the next day's lag features."""
    return forecasting.backtest_recursively(
        read_history(spark, data_dir), _load_production_model(spark, data_dir)
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 90% prediction interval per holdout forecast, from the zone's earlier errors, with a coverage flag."""
    return reports.holdout_intervals(
        build_feature_series(read_history(spark, data_dir)),
        _load_production_model(spark, data_dir),
    )


def as_of_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the production model on point-in-time data as of the start of each day, versus the complete data."""
    return forecasting.backtest_as_of(
        ingest.read_feeds_with_fetch_time(spark, data_dir),
        _load_production_model(spark, data_dir),
    )
