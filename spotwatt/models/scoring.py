"""Model scoring. Models are shipped to the executors and applied per Arrow batch, so scoring never shuffles."""

import logging
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
)

from spotwatt.functions.prices import from_log_scale, to_log_scale
from spotwatt.market import FEATURES, KEY_COLUMNS
from spotwatt.models import kernels
from spotwatt.models.ensemble import TreeEnsemble
from spotwatt.sources.storage import materialize

logger = logging.getLogger(__name__)


def feature_vector(names: Sequence[str], columns: Collection[str]) -> Column:
    """Assemble the named features, in order, into an array of doubles. Missing columns are filled with 0."""
    missing = _find_missing_features(names, columns)
    return array(*[lit(0.0) if name in missing else name for name in names]).cast(
        "array<double>"
    )


def build_training_data(
    features_df: DataFrame, names: Sequence[str] = FEATURES
) -> DataFrame:
    """Build training rows with an ordered ``features`` vector and a log-scale ``label``."""
    vector = feature_vector(names, features_df.columns)
    return features_df.select(
        *KEY_COLUMNS,
        vector.alias("features"),
        "target",
        to_log_scale("target").alias("label"),
    )


def align(rows: DataFrame, feature_orders: Mapping[int, Sequence[str]]) -> DataFrame:
    """Return, per model and row, the ``features`` in that model's order and the number filled with 0."""
    _warn_of_missing_features(rows, feature_orders)
    feature_structs = [
        struct(
            _model_id_column(model_id),
            feature_vector(names, rows.columns).alias("features"),
            lit(len(_find_missing_features(names, rows.columns))).alias("n_absent"),
        )
        for model_id, names in feature_orders.items()
    ]
    return rows.select(*KEY_COLUMNS, inline(array(*feature_structs))).select(
        "model_id", *KEY_COLUMNS, "features", "n_absent"
    )


def score(rows: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add ``prediction_log`` and ``predicted_price``, both null if any of the model's features is null.

    Features are matched by name, so column order and extra columns don't matter. Supports streaming DataFrames.
    """
    scored_df = rows.withColumn(
        "prediction_log", _log_predictions(rows, [model])["model_0"]
    )
    return scored_df.withColumn(
        "predicted_price", from_log_scale("prediction_log", model.target_offset)
    )


def score_with_models(rows: DataFrame, models: Sequence[TreeEnsemble]) -> DataFrame:
    """Return each row once per model, with ``model_id`` and ``predicted_price``. The features are read once."""
    prediction_structs = [
        struct(
            _model_id_column(model.model_id),
            from_log_scale(f"_logs.model_{index}", model.target_offset).alias(
                "predicted_price"
            ),
        )
        for index, model in enumerate(models)
    ]
    scored_df = rows.withColumn("_logs", _log_predictions(rows, models))
    return scored_df.select("*", inline(array(*prediction_structs))).drop("_logs")


def union_group_reports(
    groups: Iterable[list[TreeEnsemble]],
    build_report: Callable[[list[TreeEnsemble]], DataFrame],
) -> DataFrame:
    """Union the reports of all model groups. Each report is materialized before the next group is loaded."""
    return reduce(
        DataFrame.unionByName,
        [materialize(build_report(models), "report") for models in groups],
    )


def loss_curves(
    rows: DataFrame, models: Sequence[TreeEnsemble], label: str | None = None
) -> DataFrame:
    """Compute the log-scale RMSE over labelled rows for each model and boosting round (``round_no``).

    Unless ``label`` names a column, the label is the target on each model's own log scale. Each task
    pre-aggregates its squared errors per boosting round, which avoids exploding rows per tree.
    """
    input_names = _distinct_feature_names(rows, models)
    flat_models = [(model.model_id, model.flattened(input_names)) for model in models]

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = kernels.as_matrix(batch["features"], len(input_names))
            for (model_id, trees), labels in zip(
                flat_models, kernels.as_matrix(batch["labels"], len(flat_models))
            ):
                has_label = ~np.isnan(labels)
                errors = kernels.staged_squared_errors(
                    trees, matrix.compress(has_label, axis=1), labels[has_label]
                )
                yield pa.record_batch(
                    {"model_id": [model_id], "n": [has_label.sum()], "errors": [errors]}
                )

    labels = array(
        *[label or to_log_scale("target", model.target_offset) for model in models]
    )
    return (
        rows.select(
            feature_vector(input_names, rows.columns).alias("features"),
            labels.alias("labels"),
        )
        .mapInArrow(
            sum_squared_errors, "model_id BIGINT, n BIGINT, errors ARRAY<DOUBLE>"
        )
        .where(col("n") > 0)
        .select("model_id", "n", posexplode("errors").alias("tree_no", "error"))
        .groupBy("model_id", (col("tree_no") + 1).alias("round_no"))
        .agg(sqrt(F.sum("error") / F.sum("n")).alias("loss"))
    )


def _log_predictions(rows: DataFrame, models: Sequence[TreeEnsemble]) -> Column:
    """Return a struct column of log-scale predictions, with fields ``model_0``, ``model_1`` and so on."""
    input_names = _distinct_feature_names(rows, models)
    flat_models = {
        f"model_{index}": model.flattened(input_names)
        for index, model in enumerate(models)
    }

    @arrow_udf(", ".join(f"{name} DOUBLE" for name in flat_models))
    def predict_log_price(vectors: pa.Array) -> pa.Array:
        matrix = kernels.as_matrix(vectors, len(input_names))
        predictions = [kernels.predict(trees, matrix) for trees in flat_models.values()]
        return pa.StructArray.from_arrays(predictions, list(flat_models))

    return predict_log_price(feature_vector(input_names, rows.columns))


def _distinct_feature_names(
    rows: DataFrame, models: Sequence[TreeEnsemble]
) -> list[str]:
    """Return the distinct feature names across the models, warning about any that are missing."""
    _warn_of_missing_features(
        rows, {model.model_id: model.feature_names for model in models}
    )
    return list(dict.fromkeys(name for model in models for name in model.feature_names))


def _warn_of_missing_features(
    rows: DataFrame, feature_orders: Mapping[int, Sequence[str]]
) -> None:
    for model_id, names in feature_orders.items():
        if missing := _find_missing_features(names, rows.columns):
            logger.warning(
                "model %d: absent features are filled with 0: %s",
                model_id,
                ", ".join(missing),
            )


def _find_missing_features(names: Sequence[str], columns: Collection[str]) -> list[str]:
    # Only standard features are read, which prevents leakage of the target or the row's own price.
    return [name for name in names if name not in FEATURES or name not in columns]


def _model_id_column(model_id: int) -> Column:
    return lit(model_id).cast("long").alias("model_id")
