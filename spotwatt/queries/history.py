"""Queries that sort, profile, clean and export the raw market history."""

from pyspark.sql import DataFrame, SparkSession

from spotwatt.market import (
    CLEANING_QUANTILE,
    KEY_COLUMNS,
    MEASURE_COLUMNS,
    PRICE_COLUMNS,
    TARGET_QUANTILE,
)
from spotwatt.operators import cleaning, grid, quality
from spotwatt.operators.dedup import drop_null_timestamps, first_per_key
from spotwatt.operators.quantiles import estimate_quantiles
from spotwatt.operators.series import ZoneSeries
from spotwatt.plans.cleaning import clean_table
from spotwatt.sources.files import read_history, read_rows, write_rows
from spotwatt.sources.storage import new_scratch_path
from spotwatt.sources.tables import table_path

_CAP_LEVELS = {"q99": TARGET_QUANTILE, "q995": CLEANING_QUANTILE}


def distinct_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-ingested row per zone and valid timestamp, for queries that do not need ordering."""
    return first_per_key(
        drop_null_timestamps(read_history(spark, data_dir)).drop("ts_text")
    )


def history_series(
    spark: SparkSession, data_dir: str, *measures: str, lookback: int = 0
) -> ZoneSeries:
    """Return the deduplicated history as a time-ordered series with the given measures."""
    return ZoneSeries.of(
        read_history(spark, data_dir).select(*KEY_COLUMNS, "seq", *measures),
        lookback=lookback,
    )


def clean_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and read the cleaned table back from its CSV output."""
    output_path = new_scratch_path(spark, "cleaned")
    clean_table(spark, table_path(data_dir, "market_history"), output_path)
    return read_rows(spark, output_path).drop("ts_text")


def market_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the market table as CSV and read it back, including the raw timestamp strings from the file."""
    output_path = new_scratch_path(spark, "export")
    write_rows(distinct_history(spark, data_dir).drop("seq"), output_path)
    return (
        read_rows(spark, [output_path])
        .select(*KEY_COLUMNS, "ts_text", *MEASURE_COLUMNS)
        .withColumnRenamed("ts_text", "written_time")
    )


def ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each zone's deduplicated rows in time order and count the deliveries per timestamp."""
    series = ZoneSeries.of(
        read_history(spark, data_dir).select(*KEY_COLUMNS, "seq", "price"),
        count_as="copies",
    )
    return (
        series.numbered()
        .rows()
        .select(*KEY_COLUMNS, "row_no", "seq", "price", "copies")
    )


def missing_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each zone's missing values per measure and in total, before imputation."""
    return quality.missing_cells(distinct_history(spark, data_dir))


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quantiles used as price caps, per zone and price column."""
    return history_series(spark, data_dir, *PRICE_COLUMNS).quantiles(
        PRICE_COLUMNS, _CAP_LEVELS
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price caps with a single-pass quantile sketch."""
    return estimate_quantiles(
        distinct_history(spark, data_dir), PRICE_COLUMNS, _CAP_LEVELS
    )


def interpolated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value imputed during cleaning, with the length of its gap."""
    return cleaning.report_interpolated_cells(
        history_series(spark, data_dir, *MEASURE_COLUMNS)
    )


def clip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the clipping bounds and the number of clipped values for each price column."""
    return cleaning.summarize_clipping(
        cleaning.interpolate(history_series(spark, data_dir, *PRICE_COLUMNS)).settled()
    )


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each zone to a continuous hourly grid."""
    return grid.resample_hourly(read_history(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps that make row-based lags differ from time-based lags."""
    return grid.find_gaps(read_history(spark, data_dir))
