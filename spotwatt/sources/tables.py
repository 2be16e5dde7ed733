"""Schemas and readers for the landing tables.

Each table is stored in the data directory as ``<name>.parquet``, either a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession

from spotwatt.market import MEASURE_COLUMNS
from spotwatt.sources.storage import (
    exists,
    get_file_count_and_size,
    find_first_existing_path,
    is_file,
)

# Default Parquet row group size. A row group is the smallest part of a file that can be assigned to a task.
_ROW_GROUP_BYTES = 128 * 1024**2

NODE_FIELDS = """tree_no INT, node_no INT, feature STRING, threshold DOUBLE,
    left_node INT, right_node INT, gain DOUBLE, leaf DOUBLE"""

SCHEMAS = {
    "price_feed": "seq BIGINT, zone STRING, ts TIMESTAMP, price DOUBLE, fetched_at TIMESTAMP",
    "load_feed": "seq BIGINT, zone STRING, ts TIMESTAMP, load_forecast DOUBLE, fetched_at TIMESTAMP",
    "generation_feed": """seq BIGINT, zone STRING, ts TIMESTAMP, technology STRING, forecast_mw DOUBLE,
        fetched_at TIMESTAMP""",
    "weather_payloads": "seq BIGINT, zone STRING, body STRING, fetched_at TIMESTAMP",
    "market_history": "seq BIGINT, zone STRING, ts_text STRING, "
    + ", ".join(f"{m} DOUBLE" for m in MEASURE_COLUMNS),
    "csv_exports": "file_id BIGINT, zone STRING, layout_no INT, body STRING",
    "score_requests": "request_id BIGINT, caller STRING, sent_at TIMESTAMP, body STRING",
    "saved_models": f"""model_id BIGINT, saved_at TIMESTAMP, base_score DOUBLE, feature_names ARRAY<STRING>,
        nodes ARRAY<STRUCT<{NODE_FIELDS}>>, target_offset DOUBLE""",
    "forecast_log": """forecast_id BIGINT, model_name STRING, zone STRING, ts TIMESTAMP,
        predicted_price DOUBLE, issued_at TIMESTAMP""",
    "search_trials": """trial_id BIGINT, study_id BIGINT, trial_no INT, n_estimators INT, max_depth INT,
        learning_rate DOUBLE, subsample DOUBLE, colsample_bytree DOUBLE, min_child_weight INT, gamma DOUBLE,
        fold_rmse ARRAY<DOUBLE>, finished_at TIMESTAMP""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data directory."""
    return exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        find_first_existing_path(spark, table_path(data_dir, name), name)
    )


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to parse, repartitioning if it has too few splits to use all cores."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    n_files, n_bytes = get_file_count_and_size(spark, table_path(data_dir, name))
    return (
        df.repartition(parallelism)
        if max(n_files, n_bytes / _ROW_GROUP_BYTES) < parallelism
        else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing table as a file stream with its declared schema."""
    path = find_first_existing_path(spark, table_path(data_dir, name), name)
    if is_file(spark, path):
        # The file source only accepts directories and globs, so wrap a single file name in a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default the source skips files over a week older than the newest one, which would drop backfills.
    return reader.option("maxFileAge", "36500d").parquet(path)
