"""Read and validate scoring requests, whose JSON bodies must contain all 26 features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    col,
    concat,
    concat_ws,
    get,
    isnull,
    json_object_keys,
    lit,
    when,
    zip_with,
)

from spotwatt.functions.columns import with_pushdown_barrier
from spotwatt.functions.parsing import finite_number, parse_json_object
from spotwatt.market import FEATURES, INTEGER_FEATURES
from spotwatt.sources.tables import read_documents

# Read fields as strings first, because a typed read would reject "1.5" as a number and 3.0 as an integer.
_BODY_FIELDS = ", ".join(f"{name} STRING" for name in FEATURES)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, validate and deduplicate requests. Valid bodies are dropped before the deduplication shuffle."""
    return validate_requests(
        read_documents(spark, data_dir, "score_requests")
    ).distinct()


def is_valid() -> Column:
    """Return a predicate matching validated requests that can be scored."""
    return col("status") == "valid"


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Validate each ``body`` and extract its 26 features as doubles. Keep the body only if validation fails.

    ``status`` is ``malformed`` unless the body is one JSON object, ``invalid`` if it has ``missing_fields``
    or ``mistyped_fields``, and otherwise ``valid``. ``reason`` holds the error message. Values must be finite
    numbers or strings containing one, and whole numbers for integer features. Extra fields are ignored.
    """
    feature_names = lit(list(FEATURES))
    is_malformed = isnull("_fields")
    invalid_fields = F.filter(
        feature_names,
        lambda _, position: ~is_malformed & get("_values", position).isNull(),
    )
    parsed_df = (
        requests_df.withColumn(
            "_fields", with_pushdown_barrier(parse_json_object("body", _BODY_FIELDS))
        )
        .withColumn("_texts", array("_fields.*"))
        .withColumn(
            "_values",
            with_pushdown_barrier(
                zip_with(feature_names, "_texts", _parse_feature_value)
            ),
        )
        .withColumn("_unread", with_pushdown_barrier(invalid_fields))
    )
    is_invalid = array_size("_unread") > 0
    status = (
        when(is_malformed, "malformed").when(is_invalid, "invalid").otherwise("valid")
    )
    # Explicit nulls and missing fields both parse as null. Check the JSON keys of invalid bodies to distinguish them.
    missing_fields = when(
        is_invalid, array_except("_unread", json_object_keys("body"))
    ).otherwise(col("_unread"))
    error_message = concat_ws(
        "; ",
        _format_field_errors("missing", "missing_fields"),
        _format_field_errors("mistyped", "mistyped_fields"),
    )
    return (
        parsed_df.withColumns({"status": status, "missing_fields": missing_fields})
        .withColumn("mistyped_fields", array_except("_unread", "missing_fields"))
        .withColumn(
            "reason",
            when(is_malformed, "the body is not one JSON object").when(
                is_invalid, error_message
            ),
        )
        .withColumn("body", when(~is_valid(), col("body")))
        .withColumns(
            {name: get("_values", position) for position, name in enumerate(FEATURES)}
        )
        .drop("_fields", "_texts", "_values", "_unread")
    )


def _parse_feature_value(name: Column, text: Column) -> Column:
    number = finite_number(text)
    return when(~name.isin(*INTEGER_FEATURES) | (number % 1 == 0), number)


def _format_field_errors(label: str, fields_column: str) -> Column:
    return when(
        array_size(fields_column) > 0,
        concat(lit(f"{label}: "), array_join(fields_column, ", ")),
    )
