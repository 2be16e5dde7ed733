"""Model store: a Parquet table with one row per model, where the highest ``model_id`` is the active model.

Each row holds everything needed for scoring: the trees, the feature order and the target offset.
"""

from collections.abc import Iterator
from dataclasses import replace
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, desc
from pyspark.sql.types import StructType

from spotwatt.market import TARGET_OFFSET
from spotwatt.models.ensemble import TreeEnsemble
from spotwatt.sources.storage import exists, find_first_existing_path
from spotwatt.sources.tables import SCHEMAS

# Models are copied to every executor, so cap the number of nodes loaded at once. The largest model in the
# hyperparameter search space, 3000 full trees of depth 10, has about six million nodes.
MAX_NODES = 8_000_000


def read_models(spark: SparkSession, path: str) -> DataFrame:
    """Read the saved models table."""
    return spark.read.schema(SCHEMAS["saved_models"]).parquet(
        find_first_existing_path(spark, path, "saved model")
    )


def get_latest_model_id(spark: SparkSession, path: str) -> int | None:
    """Return the id of the active model, or None if there is none."""
    return (
        read_models(spark, path).agg(F.max("model_id")).first()[0]
        if exists(spark, path)
        else None
    )


def load_model(spark: SparkSession, path: str) -> TreeEnsemble:
    """Load the active model."""
    ensembles = _collect_models(
        read_models(spark, path).orderBy(desc("model_id")).limit(1)
    )
    if not ensembles:
        raise FileNotFoundError(f"no saved model at {path}")
    return ensembles[0]


def load_model_groups(spark: SparkSession, path: str) -> Iterator[list[TreeEnsemble]]:
    """Yield all saved models, oldest first, in groups of at most ``MAX_NODES`` nodes."""
    models = read_models(spark, path)
    groups = []
    n_group_nodes = 0
    for model_id, n_nodes in _collect_per_model(
        spark, path, array_size("nodes")
    ).items():
        if not groups or n_group_nodes + n_nodes > MAX_NODES:
            groups.append([])
            n_group_nodes = 0
        groups[-1].append(model_id)
        n_group_nodes += n_nodes
    for ids in groups:
        ensembles = _collect_models(
            models.where(col("model_id").between(ids[0], ids[-1]))
        )
        yield sorted(ensembles, key=lambda model: model.model_id)


def load_feature_orders(spark: SparkSession, path: str) -> dict[int, list[str]]:
    """Load the ordered feature names of every saved model, keyed by id, without loading the trees."""
    return _collect_per_model(spark, path, col("feature_names"))


def _collect_per_model(spark: SparkSession, path: str, fact: Column) -> dict[int, Any]:
    values_by_id = dict(
        sorted(read_models(spark, path).select("model_id", fact).collect())
    )
    if not values_by_id:
        raise FileNotFoundError(f"no saved model at {path}")
    return values_by_id


def _collect_models(models: DataFrame) -> list[TreeEnsemble]:
    n_nodes = models.agg(F.sum(array_size("nodes"))).first()[0] or 0
    if n_nodes > MAX_NODES:
        raise ValueError(
            f"models of {n_nodes} nodes are too large to load at once; the limit is {MAX_NODES}"
        )
    table = models.drop("saved_at").fillna({"target_offset": TARGET_OFFSET}).toArrow()
    return [
        TreeEnsemble(
            tuple(metadata.pop("feature_names")),
            pa.Table.from_struct_array(nodes.values),
            **metadata,
        )
        for metadata, nodes in zip(
            table.drop_columns("nodes").to_pylist(), table["nodes"]
        )
    ]


def model_to_dataframe(spark: SparkSession, model: TreeEnsemble) -> DataFrame:
    """Convert the model to a single-row DataFrame with the saved models schema."""
    nodes = model.nodes.to_struct_array().combine_chunks()
    row = {
        "model_id": [model.model_id],
        "saved_at": [datetime.now(UTC)],
        "base_score": [model.base_score],
        "feature_names": [list(model.feature_names)],
        "nodes": pa.ListArray.from_arrays([0, len(nodes)], nodes),
        "target_offset": [model.target_offset],
    }
    return spark.createDataFrame(
        pa.table(row), StructType.fromDDL(SCHEMAS["saved_models"])
    )


def save_model(spark: SparkSession, model: TreeEnsemble, path: str) -> None:
    """Save the model to ``path``, overwriting any existing models."""
    model_to_dataframe(spark, model).write.parquet(path, mode="overwrite")


def publish_model(spark: SparkSession, model: TreeEnsemble, path: str) -> TreeEnsemble:
    """Append the model to the store under the next id, making it the active model."""
    published = replace(model, model_id=(get_latest_model_id(spark, path) or 0) + 1)
    model_to_dataframe(spark, published).write.parquet(path, mode="append")
    return published
