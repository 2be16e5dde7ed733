"""Jobs that clean raw data and upsert it into the stored market table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull, lit
from pyspark.sql.types import NumericType

from spotwatt.concurrency import run_concurrently
from spotwatt.functions.columns import count_nulls
from spotwatt.functions.parsing import nan_to_null
from spotwatt.market import KEY_COLUMNS, MEASURE_COLUMNS
from spotwatt.operators.cleaning import clean, interpolate_map_column
from spotwatt.operators.dedup import drop_null_timestamps
from spotwatt.operators.series import ZoneSeries
from spotwatt.sources.files import Format, read_market_rows, rejects_path, write_rows
from spotwatt.sources.keyed_table import KeyedTable
from spotwatt.sources.storage import find_first_existing_path, temporary_scratch

logger = logging.getLogger(__name__)

_MARKET_SCHEMA = f"zone STRING, ts TIMESTAMP, seq BIGINT, {', '.join(f'{m} DOUBLE' for m in MEASURE_COLUMNS)}"


@dataclass(frozen=True)
class CleaningReport:
    """Counts of written rows, missing values and quarantined rows for a cleaning run."""

    n_rows: int
    n_missing_cells: int
    n_unreadable: int


def clean_table(
    spark: SparkSession, source: str | Sequence[str], output: str, fmt: Format = "csv"
) -> CleaningReport:
    """Deduplicate, impute and clip the raw table at ``source``, and overwrite ``output`` with the result.

    All numeric columns are imputed regardless of name; other columns pass through unchanged. ``source`` may list
    candidate paths. Rows with unparseable timestamps are quarantined in the rejects table next to the output.
    """
    raw_df = read_market_rows(spark, source, infer=True)
    (n_rows, n_missing_cells), n_quarantined = run_concurrently(
        spark,
        lambda: _write_cleaned(raw_df, output, fmt),
        lambda: _quarantine_invalid_timestamps(raw_df, rejects_path(output)),
    )
    report = CleaningReport(n_rows, n_missing_cells, n_quarantined)
    logger.info("cleaned into %s: %s", output, report)
    return report


def clean_generation(spark: SparkSession, source: str, output: str) -> CleaningReport:
    """Overwrite ``output`` with each technology of a landed generation table at each of its zone's instants, filled."""
    generation_df = spark.read.parquet(
        find_first_existing_path(spark, source, "generation table")
    )
    observation = Observation()
    with temporary_scratch(spark):
        filled_df = interpolate_map_column(generation_df, "forecast_mw").toDF(
            *KEY_COLUMNS, "technology", "forecast_mw", "filled_mw"
        )
        filled_df = filled_df.observe(
            observation, count_if(isnull("forecast_mw")).alias("n_missing")
        )
        report = CleaningReport(
            write_rows(filled_df, output, "parquet"),
            observation.get["n_missing"],
            n_unreadable=0,
        )
    logger.info("cleaned into %s: %s", output, report)
    return report


def get_market_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the stored market table maintained by :func:`merge_raw_rows`."""
    return KeyedTable(spark, folder, _MARKET_SCHEMA)


def merge_raw_rows(batch_df: DataFrame, folder: str) -> None:
    """Upsert raw rows into the stored market table, keeping the lowest ``seq`` per zone and timestamp.

    Batches may arrive out of order or be replayed. Rows with unparseable timestamps are quarantined per commit.
    """
    if "seq" not in batch_df.columns:
        raise ValueError(
            "rows need a seq column to be merged, because it decides between batches"
        )
    spark = batch_df.sparkSession
    table = get_market_table(spark, folder)
    commit = table.next_commit()
    missing_columns = {
        name: lit(None).cast("double")
        for name in MEASURE_COLUMNS
        if name not in batch_df.columns
    }
    with temporary_scratch(spark):
        run_concurrently(
            spark,
            lambda: table.merge(
                drop_null_timestamps(batch_df).withColumns(missing_columns), commit
            ),
            lambda: _quarantine_invalid_timestamps(
                batch_df, f"{rejects_path(folder)}/commit={commit}"
            ),
        )


def _write_cleaned(raw_df: DataFrame, path: str, fmt: Format) -> tuple[int, int]:
    """Write the cleaned rows and return the row and missing-value counts, computed in the same pass."""
    output_columns = [
        *KEY_COLUMNS,
        *(
            name
            for name in raw_df.columns
            if name not in (*KEY_COLUMNS, "seq", "ts_text")
        ),
    ]
    # Temporarily alias unknown columns, since their names may contain special characters.
    aliases = {
        name: name if name in (*KEY_COLUMNS, *MEASURE_COLUMNS) else f"extra_{i}"
        for i, name in enumerate(output_columns)
    }
    df, observation = (
        raw_df.toDF(*[aliases.get(name, name) for name in raw_df.columns]).drop(
            "ts_text"
        ),
        Observation(),
    )
    measures = [
        name
        for name in aliases.values()
        if isinstance(df.schema[name].dataType, NumericType)
    ]
    df = df.withColumns(
        {
            name: nan_to_null(df[name].cast("double"))
            for name in measures
            if name not in MEASURE_COLUMNS
        }
    )
    with temporary_scratch(raw_df.sparkSession):
        series = ZoneSeries.of(df).with_columns({"n_missing": count_nulls(measures)})
        cleaned_df = (
            clean(series, measures)
            .rows()
            .observe(observation, F.sum("n_missing").alias("n_missing"))
        )
        return (
            write_rows(
                cleaned_df.select(*aliases.values()).toDF(*output_columns), path, fmt
            ),
            observation.get["n_missing"] or 0,
        )


def _quarantine_invalid_timestamps(raw_df: DataFrame, path: str) -> int:
    return write_rows(raw_df.where(isnull("ts")).drop("ts"), path, "parquet")
