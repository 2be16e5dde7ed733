"""Parse weather API responses: JSON objects whose ``hourly`` field holds parallel arrays."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    exists,
    isnull,
    json_object_keys,
    posexplode,
    transform,
    upper,
    when,
)

from spotwatt.functions.columns import any_of, with_pushdown_barrier, count_nulls
from spotwatt.functions.parsing import parse_json_object
from spotwatt.functions.times import parse_instant
from spotwatt.market import WEATHER_COLUMNS
from spotwatt.sources.tables import read_documents

# Deduplication order: for each timestamp, keep the first entry of the earliest payload.
READING_ORDER = ("seq", "entry_no")
READING_SCHEMA = f"zone STRING, ts TIMESTAMP, seq BIGINT, entry_no INT, {', '.join(f'{m} DOUBLE' for m in WEATHER_COLUMNS)}"

_PAYLOAD_FIELDS = f"hourly STRUCT<time ARRAY<STRING>, {', '.join(f'{m} ARRAY<DOUBLE>' for m in WEATHER_COLUMNS)}>"


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the weather payloads in the data directory."""
    return parse_payloads(read_documents(spark, data_dir, "weather_payloads"))


def is_usable() -> Column:
    """Return a predicate that matches valid parsed payloads."""
    return col("status") == "ok"


def parse_payloads(payloads_df: DataFrame) -> DataFrame:
    """Parse and validate payloads, returning ``seq``, ``zone``, ``status``, ``instants`` and one array per measure.

    The status is the first match among ``not_object`` (not a single JSON object), ``no_times`` (no array at
    ``hourly.time``), ``bad_lists`` (a measure that is not an equal-length array of numbers or nulls),
    ``bad_time`` (a null or unparseable timestamp) and ``ok``. The ``body`` is kept for invalid payloads only.
    """
    return (
        payloads_df.withColumn(
            "hourly",
            with_pushdown_barrier(parse_json_object("body", _PAYLOAD_FIELDS)["hourly"]),
        )
        .withColumn(
            "instants", with_pushdown_barrier(transform("hourly.time", parse_instant))
        )
        .withColumn("status", with_pushdown_barrier(_payload_status()))
        .select(
            "seq",
            upper("zone").alias("zone"),
            "status",
            "instants",
            *[f"hourly.{name}" for name in WEATHER_COLUMNS],
            when(~is_usable(), col("body")).alias("body"),
        )
    )


def readings(parsed_df: DataFrame) -> DataFrame:
    """Explode valid payloads into one row per array position (``entry_no``), keeping duplicate timestamps."""
    # arrays_zip pads with nulls, so a missing measure becomes null at every position.
    zipped = arrays_zip(
        col("instants").alias("ts"),
        *[coalesce(name, array()).alias(name) for name in WEATHER_COLUMNS],
    )
    exploded_df = parsed_df.where(is_usable()).select(
        "seq", "zone", posexplode(zipped).alias("entry_no", "entry")
    )
    return exploded_df.select(*READING_ORDER, "zone", "entry.*")


def get_unusable_payloads(parsed_df: DataFrame) -> DataFrame:
    """Return invalid payloads with their status and body, so that the API call can be retried."""
    return parsed_df.where(~is_usable()).select("seq", "zone", "status", "body")


def audit_payloads(parsed_df: DataFrame) -> DataFrame:
    """Return each payload's status and, if it is valid, its entry count, time range and missing measure count."""
    metrics = {
        "n_entries": array_size("instants"),
        "first_ts": array_min("instants"),
        "last_ts": array_max("instants"),
        "n_absent": count_nulls(WEATHER_COLUMNS),
    }
    return parsed_df.select(
        "seq",
        "zone",
        "status",
        *[when(is_usable(), metric).alias(name) for name, metric in metrics.items()],
    )


def _payload_status() -> Column:
    # Valid, complete payloads are parsed once. Only the rest are re-parsed with looser schemas to classify the error.
    untyped = parse_json_object("body", "hourly STRING")
    times_only = parse_json_object("body", "hourly STRUCT<time ARRAY<STRING>>")[
        "hourly"
    ]["time"]
    parse_error = (
        when(untyped.isNull(), "not_object")
        .when(times_only.isNull(), "no_times")
        .otherwise("bad_lists")
    )
    has_length_mismatch = any_of(
        array_size(f"hourly.{name}") != array_size("instants")
        for name in WEATHER_COLUMNS
    )
    # Explicitly null and missing measures both parse as null, so use the JSON keys to distinguish them.
    null_measures = array_compact(
        array(*[when(isnull(f"hourly.{name}"), name) for name in WEATHER_COLUMNS])
    )
    has_explicit_null = (array_size(null_measures) > 0) & arrays_overlap(
        null_measures, json_object_keys(untyped["hourly"])
    )
    return (
        when(isnull("instants"), parse_error)
        .when(has_length_mismatch | has_explicit_null, "bad_lists")
        .when(exists("instants", lambda ts: ts.isNull()), "bad_time")
        .otherwise("ok")
    )
