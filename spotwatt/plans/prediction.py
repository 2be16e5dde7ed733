"""Jobs that score data with saved models and validate prediction requests."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spotwatt.market import KEY_COLUMNS
from spotwatt.models.ensemble import TreeEnsemble
from spotwatt.models.reports import compute_metrics_by_group
from spotwatt.models.scoring import score, score_with_models
from spotwatt.models.store import load_model
from spotwatt.operators.splits import get_latest_rows
from spotwatt.plans.features import read_features
from spotwatt.sources import requests
from spotwatt.sources.files import write_rows, write_table, write_with_quarantine
from spotwatt.sources.run_log import Run, append_run
from spotwatt.sources.storage import materialize

logger = logging.getLogger(__name__)

FORECAST_ROWS = 5

_PREDICTION_COLUMNS = (*KEY_COLUMNS, "prediction_log", "predicted_price")


def forecast(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    output: str,
    rows_per_zone: int = FORECAST_ROWS,
) -> DataFrame:
    """Forecast each zone's latest rows of a stored feature table with the model in service."""
    return write_forecast(
        read_features(spark, features_path),
        load_model(spark, model_path),
        output,
        rows_per_zone,
    )


def write_forecast(
    features_df: DataFrame,
    model: TreeEnsemble,
    output: str,
    rows_per_zone: int = FORECAST_ROWS,
) -> DataFrame:
    """Score each zone's latest feature rows, overwrite ``output`` with the predictions as CSV, and return them."""
    predictions_df = materialize(
        score(get_latest_rows(features_df, rows_per_zone), model).select(
            *_PREDICTION_COLUMNS
        ),
        "forecast",
    )
    n_rows = write_rows(
        predictions_df.drop("prediction_log").sortWithinPartitions(*KEY_COLUMNS), output
    )
    logger.info("wrote %d forecasts to %s", n_rows, output)
    return predictions_df


def score_table(
    spark: SparkSession, features_path: str, model_path: str, output: str
) -> DataFrame:
    """Score every row of a stored feature table with the model in service."""
    return write_scores(
        read_features(spark, features_path), load_model(spark, model_path), output
    )


def write_scores(features_df: DataFrame, model: TreeEnsemble, output: str) -> DataFrame:
    """Score every feature row, overwrite ``output`` with the predictions as Parquet, and return the stored table."""
    return write_table(score(features_df, model).select(*_PREDICTION_COLUMNS), output)


def log_evaluations(
    holdout_df: DataFrame,
    models: Sequence[TreeEnsemble],
    log_path: str,
    experiment: str = "saved_models",
) -> None:
    """Evaluate all models on the holdout set in one pass, and append one run per model to the run log."""
    metrics_df = compute_metrics_by_group(
        score_with_models(holdout_df, models), "model_id"
    )
    metrics_by_model = {row.model_id: row.asDict() for row in metrics_df.collect()}
    for model in models:
        params = {"n_trees": model.n_trees, "n_features": len(model.feature_names)}
        metrics = {
            name: metrics_by_model.get(model.model_id, {}).get(name)
            for name in ("mae", "rmse", "r2")
        }
        run = Run(
            experiment, f"model-{model.model_id}", model.model_id, params, metrics
        )
        append_run(holdout_df.sparkSession, log_path, run)


def validate_and_store_requests(
    spark: SparkSession, data_dir: str, output: str
) -> DataFrame:
    """Write valid requests as 26 typed columns, quarantine invalid ones with their body and reason, and return both.

    Value ranges are not validated, so integers are also stored as doubles: a request could overflow any integer type.
    """
    return write_with_quarantine(
        requests.read_requests(spark, data_dir), requests.is_valid(), output
    )
