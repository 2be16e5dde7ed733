"""Hourly resampling and gap detection.

Both operators first aggregate each zone to one row per UTC hour. This bounds the subsequent window partitions
to under 9,000 rows per year, regardless of the zone's sampling rate or number of duplicates.
"""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    lag,
    lead,
    min_by,
    sequence,
    when,
)

from spotwatt.functions.times import (
    HOUR_SECONDS,
    is_whole_hour,
    add_seconds,
    slot_start,
    time_slot,
)
from spotwatt.market import MEASURE_COLUMNS, get_present_columns
from spotwatt.operators.dedup import drop_null_timestamps


def resample_hourly(raw_df: DataFrame) -> DataFrame:
    """Resample each zone to one row per whole hour in its time range, so that a lag of 24 rows is 24 hours.

    An hour is ``observed`` if a record falls exactly on it, and takes its measures from the first such record ingested.
    """
    measures = get_present_columns(raw_df.columns, MEASURE_COLUMNS)
    on_the_hour = is_whole_hour("ts")
    ingestion_order = when(on_the_hour, col("seq"))
    first_values = [min_by(name, ingestion_order).alias(name) for name in measures]
    hourly_df = _group_by_hour(raw_df).agg(
        bool_or(on_the_hour).alias("has_row"), *first_values
    )

    # Explode each hour with data to cover the missing hours after it. Skip the first hour if the zone starts mid-hour.
    hour_no = col("hour_no")
    has_row = col("has_row")
    zone_window = Window.partitionBy("zone").orderBy("hour_no")
    starts_mid_hour = ~has_row & lag(hour_no).over(zone_window).isNull()
    last_no = coalesce(lead(hour_no).over(zone_window) - 1, hour_no)
    observed = has_row & (col("grid_no") == hour_no)
    return (
        hourly_df.withColumns(
            {"first_no": hour_no + starts_mid_hour.cast("int"), "last_no": last_no}
        )
        .where(col("first_no") <= col("last_no"))
        .withColumn("grid_no", explode(sequence("first_no", "last_no")))
        .select(
            "zone",
            slot_start("grid_no", HOUR_SECONDS).alias("ts"),
            observed.alias("observed"),
            *[when(observed, col(name)).alias(name) for name in measures],
        )
    )


def find_gaps(raw_df: DataFrame) -> DataFrame:
    """Find consecutive timestamps in a zone over an hour apart, and count the whole hours strictly between them."""
    hourly_df = _group_by_hour(raw_df).agg(
        F.min("ts").alias("after_ts"), F.max("ts").alias("last_ts")
    )
    hours_between = (
        col("hour_no")
        - time_slot("before_ts", HOUR_SECONDS)
        - is_whole_hour("after_ts").cast("int")
    )
    return (
        hourly_df.withColumn(
            "before_ts",
            lag("last_ts").over(Window.partitionBy("zone").orderBy("hour_no")),
        )
        .where(col("after_ts") > add_seconds("before_ts", HOUR_SECONDS))
        .select("zone", "before_ts", "after_ts", hours_between.alias("missing_hours"))
    )


def _group_by_hour(raw_df: DataFrame) -> GroupedData:
    return drop_null_timestamps(raw_df).groupBy(
        "zone", time_slot("ts", HOUR_SECONDS).alias("hour_no")
    )
