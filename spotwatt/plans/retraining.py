"""Retrain as new history arrives, and publish models for the scoring stream to load."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from spotwatt.models.fitting import BoostParams
from spotwatt.models.reports import compute_mean_baselines, measure
from spotwatt.models.stopping import FINAL_PATIENCE, fit_on_span
from spotwatt.models.store import load_model, get_latest_model_id, publish_model
from spotwatt.operators.features import build_feature_series
from spotwatt.operators.splits import RowRange
from spotwatt.plans.training import numbered_table
from spotwatt.sources.run_log import Run, append_run, has_run
from spotwatt.sources.storage import temporary_scratch

logger = logging.getLogger(__name__)

EXPERIMENT = "retraining"


def retrain(
    history_df: DataFrame,
    model_path: str,
    log_path: str,
    params: BoostParams = BoostParams(),
    patience: int = FINAL_PATIENCE,
) -> int | None:
    """Train a model on the raw history and publish it. Return its id, or None if nothing is published.

    The job is safe to schedule: it is a no-op if the history has not grown since a logged run. A model is published
    only if its RMSE beats both the training-mean baseline and the serving model on the same holdout set.
    """
    spark = history_df.sparkSession
    n_rows, max_seq = history_df.agg(count("*"), F.max("seq")).first()
    run_name = f"{n_rows}-rows-to-seq-{max_seq}"
    if has_run(spark, log_path, EXPERIMENT, run_name):
        logger.info("the history has not grown since the last retraining")
        return None
    train_range, holdout_range = RowRange.everything().split()
    with temporary_scratch(spark):
        numbered_df = numbered_table(build_feature_series(history_df))
        model = fit_on_span(numbered_df, train_range, params, patience).model
        [baseline] = compute_mean_baselines(numbered_df, [(train_range, holdout_range)])
        metrics = measure(holdout_range.of(numbered_df), model) | {
            "baseline_rmse": baseline.rmse
        }
        if get_latest_model_id(spark, model_path) is not None:
            metrics["serving_rmse"] = measure(
                holdout_range.of(numbered_df), load_model(spark, model_path)
            )["rmse"]
    should_publish = metrics["rmse"] < min(
        baseline.rmse, metrics.get("serving_rmse", baseline.rmse)
    )
    model_id = (
        publish_model(spark, model, model_path).model_id if should_publish else None
    )
    append_run(
        spark,
        log_path,
        Run(
            EXPERIMENT,
            run_name,
            model_id,
            asdict(params) | {"patience": patience},
            metrics,
        ),
    )
    logger.info("retrained with %s; published as model %s", metrics, model_id)
    return model_id
