"""Jobs that ingest landed feeds and exports into stored tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, upper

from spotwatt.concurrency import run_concurrently
from spotwatt.functions.parsing import zone_suffix
from spotwatt.functions.times import in_local_years, local_year
from spotwatt.market import KEY_COLUMNS, MEASURE_COLUMNS, NEIGHBORS, YEARS
from spotwatt.operators.assembly import (
    RawFeeds,
    assemble,
    deduplicate_feed,
    collect_generation_by_technology,
    pivot_neighbor_prices,
)
from spotwatt.operators.dedup import first_per_key
from spotwatt.sources import exports, weather
from spotwatt.sources.feeds import FEEDS, GENERATION_FEED, PRICE_FEED
from spotwatt.sources.files import (
    Format,
    rejects_path,
    write_rows,
    write_table,
    write_with_quarantine,
)
from spotwatt.sources.storage import (
    exists,
    glob,
    materialize,
    read_marker,
    create_small_dataframe,
    temporary_scratch,
    write_marker,
)
from spotwatt.sources.tables import has_table, read_documents

logger = logging.getLogger(__name__)

_YEAR_MARKER = "_FINISHED"
_ZONES_MARKER = "_ZONES"
_BACKFILL_SCHEMA = f"zone STRING, ts TIMESTAMP, {', '.join(f'{m} DOUBLE' for m in MEASURE_COLUMNS)}, local_year INT"


@dataclass(frozen=True)
class IngestReport:
    """Summary of an ingestion run: rows written, payloads skipped and missing measures."""

    n_rows: int
    n_unusable_payloads: int
    absent_measures: tuple[str, ...]


def read_market(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = YEARS,
    zones: Sequence[str] | None = None,
    fetched_before: datetime | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return a lazy DataFrame of raw market rows for the given local years, and the parsed weather payloads.

    ``zones`` is case-insensitive, and the selected zones still get their neighbours' prices. If ``fetched_before``
    is set, the table is built as of that point in time.
    """
    ingest_filter = _build_ingest_filter(zones, fetched_before)
    feeds = _read_raw_feeds(spark, data_dir, years, ingest_filter)
    payloads_df, neighbor_prices = run_concurrently(
        spark,
        lambda: _read_weather_payloads(spark, data_dir, ingest_filter),
        lambda: pivot_neighbor_prices(feeds.prices),
    )
    return (
        assemble(
            replace(feeds, weather=_extract_weather_readings(payloads_df, years)),
            by_instant=neighbor_prices,
        ),
        payloads_df,
    )


def read_feeds_with_fetch_time(
    spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS
) -> RawFeeds:
    """Read all four feeds for the given local years; prices, load and generation keep their ``fetched_at``."""
    feeds = [feed.read(spark, data_dir, years=years, stamped=True) for feed in FEEDS]
    return RawFeeds(
        *feeds, _extract_weather_readings(weather.read_payloads(spark, data_dir), years)
    )


def with_all_measures(market: DataFrame) -> DataFrame:
    """Select the key columns and all eleven measures, adding null columns for any failed feed."""
    missing_columns = {
        name: lit(None).cast("double")
        for name in MEASURE_COLUMNS
        if name not in market.columns
    }
    return market.withColumns(missing_columns).select(*KEY_COLUMNS, *MEASURE_COLUMNS)


def ingest(
    spark: SparkSession,
    data_dir: str,
    output: str,
    years: Sequence[int] = YEARS,
    fmt: Format = "csv",
    zones: Sequence[str] | None = None,
) -> IngestReport:
    """Overwrite ``output`` with the raw market table for the given local years and zones (all zones by default).

    Only the price feed is required; a zone has no rows for a year without prices. Invalid weather payloads
    are skipped and recorded in the rejects table next to the output.
    """
    with temporary_scratch(spark):
        market_df, payloads_df = read_market(spark, data_dir, years, zones)
        n_rows, n_quarantined = run_concurrently(
            spark,
            lambda: write_rows(market_df, output, fmt),
            lambda: _quarantine_invalid_payloads(payloads_df, rejects_path(output)),
        )
    report = IngestReport(
        n_rows,
        n_quarantined,
        tuple(name for name in MEASURE_COLUMNS if name not in market_df.columns),
    )
    logger.info("ingested into %s: %s", output, report)
    return report


def backfill(
    spark: SparkSession,
    data_dir: str,
    output: str,
    years: Sequence[int] = YEARS,
    zones: Sequence[str] | None = None,
) -> list[int]:
    """Backfill the raw market table one local year at a time, and return the years written by this run.

    Each fully written year gets a completion marker. Completed years are skipped and incomplete ones are ignored by
    :func:`read_backfill`, so an interrupted backfill can be resumed by rerunning it with the same zones.
    """
    requested_zones = (
        "all" if zones is None else repr(sorted({zone.upper() for zone in zones}))
    )
    ingest_filter = _build_ingest_filter(zones)
    if (stored_zones := read_marker(spark, f"{output}/{_ZONES_MARKER}")) not in (
        None,
        requested_zones,
    ):
        raise ValueError(
            f"the backfill at {output} was begun for other zones: {stored_zones}"
        )
    pending_years = [
        year
        for year in years
        if not exists(spark, f"{output}/local_year={year}/{_YEAR_MARKER}")
    ]
    with temporary_scratch(spark):
        payloads_df = (
            _read_weather_payloads(spark, data_dir, ingest_filter)
            if pending_years
            else None
        )
        for year in pending_years:
            path = f"{output}/local_year={year}"
            feeds = replace(
                _read_raw_feeds(spark, data_dir, [year], ingest_filter),
                weather=_extract_weather_readings(payloads_df, [year]),
            )
            n_rows = write_rows(assemble(feeds), path, "parquet")
            write_marker(spark, f"{output}/{_ZONES_MARKER}", requested_zones)
            write_marker(spark, f"{path}/{_YEAR_MARKER}", str(n_rows))
            logger.info("stored %d rows of %d", n_rows, year)
    return pending_years


def read_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Read the completed year partitions of a backfill, matching columns by name; missing measures are null."""
    completed_paths = [
        marker.rpartition("/")[0]
        for marker in glob(spark, f"{folder}/local_year=*/{_YEAR_MARKER}")
    ]
    if not completed_paths:
        return create_small_dataframe(spark, [], _BACKFILL_SCHEMA)
    return (
        spark.read.schema(_BACKFILL_SCHEMA)
        .option("basePath", folder)
        .parquet(*completed_paths)
    )


def land_prices(
    spark: SparkSession, data_dir: str, output: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Overwrite ``output`` with the first price received per key, laid out for zone and time-range queries.

    The table is partitioned by year, then clustered and sorted by zone so that Parquet statistics allow data
    skipping; partitioning by zone would create many small files. Returns the stored table.
    """
    prices_df = first_per_key(PRICE_FEED.read(spark, data_dir, years=years)).drop("seq")
    enriched_df = prices_df.withColumns(
        {"local_year": local_year("ts"), "column_suffix": zone_suffix("zone")}
    )
    clustered_df = enriched_df.repartitionByRange(
        "local_year", *KEY_COLUMNS
    ).sortWithinPartitions("local_year", *KEY_COLUMNS)
    return write_table(clustered_df, output, "local_year").select(
        *KEY_COLUMNS, "local_year", "column_suffix", "price"
    )


def land_generation(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Overwrite ``output`` with one generation row per zone and timestamp, containing all reported technologies."""
    return write_table(
        collect_generation_by_technology(
            deduplicate_feed(GENERATION_FEED.read(spark, data_dir))
        ),
        output,
    )


def unpack_weather(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write the parsed weather payloads, quarantine the invalid ones, and return the readings."""
    return weather.readings(
        write_with_quarantine(
            weather.read_payloads(spark, data_dir), weather.is_usable(), output
        )
    )


def import_exports(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write the lines of each zone's latest CSV exports, quarantine the invalid ones, and return the valid ones."""
    lines_df = exports.parse_lines(
        exports.filter_latest_layout(read_documents(spark, data_dir, "csv_exports"))
    )
    return exports.select_valid_lines(
        write_with_quarantine(lines_df, isnull("problem"), output)
    )


def _has_feed(spark: SparkSession, data_dir: str, table: str) -> bool:
    table_exists = has_table(spark, data_dir, table)
    if not table_exists:
        logger.warning("%s is absent; carrying on without its columns", table)
    return table_exists


def _read_weather_payloads(
    spark: SparkSession, data_dir: str, is_wanted: Column
) -> DataFrame | None:
    """Read and materialize the weather payloads so they are parsed only once; return None if the feed is missing."""
    if not _has_feed(spark, data_dir, "weather_payloads"):
        return None
    payloads_df = read_documents(spark, data_dir, "weather_payloads").where(is_wanted)
    return materialize(weather.parse_payloads(payloads_df), "payloads")


def _quarantine_invalid_payloads(payloads_df: DataFrame | None, path: str) -> int:
    return (
        0
        if payloads_df is None
        else write_rows(weather.get_unusable_payloads(payloads_df), path, "parquet")
    )


def _build_ingest_filter(
    zones: Sequence[str] | None, fetched_before: datetime | None = None
) -> Column:
    zone_filter = (
        lit(True)
        if zones is None
        else upper("zone").isin(*[zone.upper() for zone in zones], *NEIGHBORS)
    )
    return (
        zone_filter
        if fetched_before is None
        else zone_filter & (col("fetched_at") < fetched_before)
    )


def _read_raw_feeds(
    spark: SparkSession, data_dir: str, years: Sequence[int], is_wanted: Column
) -> RawFeeds:
    """Read the price feed, plus load and generation if they have landed, filtered by ``is_wanted``."""
    available_feeds = [
        feed
        for feed in FEEDS
        if feed is PRICE_FEED or _has_feed(spark, data_dir, feed.table)
    ]
    dfs_by_feed = {
        feed: feed.read(spark, data_dir, years=years, stamped=True).where(is_wanted)
        for feed in available_feeds
    }
    return RawFeeds(*map(dfs_by_feed.get, FEEDS))


def _extract_weather_readings(
    payloads_df: DataFrame | None, years: Sequence[int]
) -> DataFrame | None:
    return (
        None
        if payloads_df is None
        else weather.readings(payloads_df).where(in_local_years("ts", years))
    )
