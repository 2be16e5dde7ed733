"""Read and write market, feature and forecast tables as CSV or Parquet.

CSV is the exchange format: a header, no index column, empty cells for nulls, and local times with a UTC offset
to disambiguate the repeated 02:00 hour when DST ends. Line breaks and percent signs in strings are percent-encoded,
so each row is one line and large files are splittable. Parquet is more efficient between pipeline stages.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    shiftleft,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from spotwatt.functions.columns import quoted
from spotwatt.functions.parsing import nan_to_null
from spotwatt.functions.times import local_text, parse_exported_instant, parse_instant
from spotwatt.market import (
    FEATURES,
    HOME_ZONE,
    INTEGER_FEATURES,
    MARKET_TZ,
    MEASURE_COLUMNS,
)
from spotwatt.operators.lookup import join_summary
from spotwatt.sources.storage import find_data_file, find_first_existing_path
from spotwatt.sources.tables import read_table

Format = Literal["csv", "parquet"]

# Accepted names for the timestamp column, in order of preference.
_TIME_COLUMNS = ("ts", "ts_text", "timestamp")
_DECLARED_TYPES = {
    **dict.fromkeys(
        (*MEASURE_COLUMNS, *FEATURES, "target", "prediction_log", "predicted_price"),
        DoubleType(),
    ),
    **dict.fromkeys(INTEGER_FEATURES, IntegerType()),
    **dict.fromkeys(("zone", *_TIME_COLUMNS), StringType()),
    "seq": LongType(),
}
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))


def write_rows(
    df: DataFrame, path: str, fmt: Format = "csv", tz: str = MARKET_TZ
) -> int:
    """Overwrite ``path`` with the DataFrame and return the number of rows written."""
    observation = Observation()
    df = df.observe(observation, count("*").alias("n_rows"))
    if fmt == "csv":
        formatted_timestamps = {
            name: local_text(name, tz)
            for name, dtype in df.dtypes
            if dtype == "timestamp"
        }
        _replace_in_string_columns(df, _CSV_ESCAPES).withColumns(
            formatted_timestamps
        ).write.csv(path, mode="overwrite", **_CSV_DIALECT)
    elif fmt == "parquet":
        df.write.parquet(path, mode="overwrite")
    else:
        raise ValueError(f"unknown table format {fmt!r}")
    return observation.get["n_rows"]


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the entire Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_with_quarantine(df: DataFrame, is_valid: Column, path: str) -> DataFrame:
    """Sort the rows into the folders ``verdict=accepted`` and ``verdict=quarantined`` in one pass; return both."""
    verdict = when(is_valid, "accepted").otherwise("quarantined")
    return write_table(
        df.withColumn("verdict", verdict), path, partition_by="verdict"
    ).drop("verdict")


def rejects_path(table_path: str) -> str:
    """Return the sibling path where a table's job writes rejected input records."""
    return f"{table_path.rstrip('/')}_rejects"


def read_csv(
    spark: SparkSession, candidate_paths: str | Sequence[str], *, infer: bool = False
) -> DataFrame:
    """Read CSV from the first candidate path that exists, leaving timestamps as unparsed strings.

    Known columns get their declared type regardless of position. Others remain strings, unless ``infer``
    enables an extra pass to infer numeric types. A malformed line or a mismatched header fails the read.
    """
    path = find_first_existing_path(spark, candidate_paths, "CSV table")
    source_schema = spark.read.csv(path, **_CSV_DIALECT).schema
    if infer and not set(source_schema.names) <= _DECLARED_TYPES.keys():
        source_schema = spark.read.csv(path, inferSchema=True, **_CSV_DIALECT).schema
    types = {
        f.name: f.dataType for f in source_schema if isinstance(f.dataType, NumericType)
    } | _DECLARED_TYPES
    schema = StructType(
        [
            StructField(name, types.get(name, StringType()))
            for name in source_schema.names
        ]
    )
    df = spark.read.csv(
        path, schema, mode="FAILFAST", enforceSchema=False, **_CSV_DIALECT
    )
    return _replace_in_string_columns(
        df, [(code, char) for char, code in reversed(_CSV_ESCAPES)]
    )


def read_rows(
    spark: SparkSession,
    candidate_paths: str | Sequence[str],
    description: str = "table",
    zone: str = HOME_ZONE,
    infer: bool = False,
) -> DataFrame:
    """Read a CSV or Parquet time-series table from the first candidate path that exists.

    The result has a ``zone`` (the given one if the column is missing) and a timestamp ``ts``. String timestamps
    are preserved in ``ts_text``, and ``ts`` is null where parsing fails. NaN becomes null.
    """
    path = find_first_existing_path(spark, candidate_paths, description)
    is_csv = not (find_data_file(spark, path) or "").endswith(".parquet")
    df = read_csv(spark, path, infer=infer) if is_csv else spark.read.parquet(path)
    if not set(_TIME_COLUMNS) & set(df.columns):
        raise ValueError(
            f"the {description} at {path} has none of the time columns {', '.join(_TIME_COLUMNS)}"
        )
    if "zone" not in df.columns:
        df = df.select(lit(zone).alias("zone"), "*")
    elif is_csv:
        # The CSV reader turns an empty zone code into null.
        df = df.fillna({"zone": ""})
    return _normalize_columns(df, exported=is_csv)


def read_market_rows(
    spark: SparkSession,
    candidate_paths: str | Sequence[str],
    zone: str = HOME_ZONE,
    infer: bool = False,
) -> DataFrame:
    """Read a raw or cleaned market table. If ``seq`` is missing, derive it from file path and row position."""
    df = read_rows(spark, candidate_paths, "market table", zone, infer)
    if "seq" in df.columns:
        return df
    split_keys = {
        "_file": col("_metadata.file_path"),
        "_start": col("_metadata.file_block_start"),
    }
    # The low 33 bits of this ID are the row number within a partition, so they increase within each file split.
    indexed_df = df.withColumns(
        split_keys | {"seq": monotonically_increasing_id() % 2**33}
    )
    # This unpartitioned window only processes one row per file split.
    split_no = (row_number().over(Window.orderBy(*split_keys)) - 1).cast("long")
    splits_df = (
        df.withColumns(split_keys)
        .select(*split_keys)
        .distinct()
        .withColumn("_split_no", split_no)
    )
    sequenced_df = join_summary(indexed_df, splits_df, list(split_keys)).withColumn(
        "seq", shiftleft("_split_no", 33) + col("seq")
    )
    return sequenced_df.select(*map(quoted, df.columns), "seq")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw market history, parsing ``ts_text`` into ``ts`` and converting NaN to null."""
    return _normalize_columns(read_table(spark, data_dir, "market_history"))


def _replace_in_string_columns(
    df: DataFrame, replacements: Sequence[tuple[str, str]]
) -> DataFrame:
    string_columns = {
        name: quoted(name)
        for name, dtype in df.dtypes
        if dtype == "string" and name not in _TIME_COLUMNS
    }
    for old, new in replacements:
        string_columns = {
            name: replace(column, lit(old), lit(new))
            for name, column in string_columns.items()
        }
    return df.withColumns(string_columns)


def _normalize_columns(df: DataFrame, exported: bool = False) -> DataFrame:
    types = dict(df.dtypes)
    time_column = next(name for name in _TIME_COLUMNS if name in types)
    updates = {
        name: nan_to_null(name)
        for name in types
        if types[name] == "double" and name in _DECLARED_TYPES
    }
    if types[time_column] != "timestamp":
        ts_text = col("ts").cast("string")
        updates |= {
            "ts": (
                parse_exported_instant(ts_text) if exported else parse_instant(ts_text)
            ),
            "ts_text": ts_text,
        }
    return df.withColumnRenamed(time_column, "ts").withColumns(updates)
