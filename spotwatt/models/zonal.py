"""Per-zone models, kept in a DataFrame because their number grows with the number of zones."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, floor, lit, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema

from spotwatt.functions.prices import from_log_scale
from spotwatt.market import FEATURES, TARGET_OFFSET, get_present_columns
from spotwatt.models import kernels
from spotwatt.models.fitting import BoostParams
from spotwatt.models.scoring import feature_vector
from spotwatt.models.zone_trees import boost_by_zone
from spotwatt.settings import TASK_ROWS
from spotwatt.sources.files import write_table
from spotwatt.sources.storage import temporary_scratch


def fit_zone_models(df: DataFrame, params: BoostParams, path: str) -> DataFrame:
    """Fit one boosted model per zone, overwrite ``path`` with the models, and return the written table.

    Each model depends only on its own zone's rows. Zones without labelled rows get no model.
    """
    with temporary_scratch(df.sparkSession):
        nodes = boost_by_zone(df, params)
        # The hyperparameters bound the node count per model, regardless of the zone's row count.
        models = nodes.groupBy("zone").agg(
            lit(0.0).alias("base_score"),
            lit(get_present_columns(df.columns, FEATURES)).alias("feature_names"),
            sort_array(collect_list(struct(*nodes.columns[1:]))).alias("nodes"),
            lit(TARGET_OFFSET).alias("target_offset"),
        )
        return write_table(models, path)


def score_by_zone(numbered_df: DataFrame, models: DataFrame) -> DataFrame:
    """Replace the feature columns with ``predicted_price`` from each zone's model, or null if it has none.

    Rows are cogrouped with their model in bounded ``row_no`` slices, so a large zone is spread across tasks.
    """
    passthrough_columns = [name for name in numbered_df.columns if name not in FEATURES]
    input_names = list(FEATURES)
    slice_no = floor(col("row_no") / TASK_ROWS.of(numbered_df.sparkSession))
    vector = feature_vector(input_names, numbered_df.columns)
    sliced_df = numbered_df.select(
        *passthrough_columns, slice_no.alias("slice_no"), vector.alias("features")
    )
    slice_models_df = numbered_df.select(
        col("zone").alias("model_zone"), slice_no.alias("model_slice")
    ).distinct()
    slice_models_df = slice_models_df.join(
        models.withColumnRenamed("zone", "model_zone"), "model_zone"
    )

    schema = numbered_df.select(*passthrough_columns).schema.add(
        "prediction_log", "double"
    )
    # Tasks receive timestamps tagged with the session time zone and must return them tagged as UTC.
    arrow_schema = to_arrow_schema(schema)

    def predict_slice(slice_rows: pa.Table, model: pa.Table) -> pa.Table:
        predictions = pa.nulls(len(slice_rows), pa.float64())
        if len(model):
            nodes = pa.Table.from_struct_array(model["nodes"][0].values)
            trees = kernels.flatten(nodes, model["base_score"][0].as_py(), input_names)
            predictions = kernels.predict(
                trees, kernels.as_matrix(slice_rows["features"], len(input_names))
            )
        return (
            slice_rows.select(passthrough_columns)
            .append_column("prediction_log", predictions)
            .cast(arrow_schema)
        )

    cogrouped = sliced_df.groupBy("zone", "slice_no").cogroup(
        slice_models_df.groupBy("model_zone", "model_slice")
    )
    scored_df = cogrouped.applyInArrow(predict_slice, schema)
    return scored_df.withColumn(
        "predicted_price", from_log_scale("prediction_log")
    ).drop("prediction_log")
