"""Queries that ingest landed feeds, weather payloads and CSV exports into market rows."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from spotwatt.market import KEY_COLUMNS, PRICE_COLUMNS, YEARS
from spotwatt.operators import assembly, quality
from spotwatt.plans import ingest
from spotwatt.plans.cleaning import clean_generation
from spotwatt.plans.reingest import MarketStore
from spotwatt.sources import weather
from spotwatt.sources.feeds import FEEDS, GENERATION_FEED, LOAD_FEED, PRICE_FEED, Feed
from spotwatt.sources.files import read_rows
from spotwatt.sources.storage import materialize, new_scratch_path

# The initial load ran at the end of the last ingested year; the hub zone has received late-arriving data since.
INITIAL_LOAD_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)
REINGESTED_ZONES = ("xhub",)


def _read_deduplicated_feed(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    return assembly.deduplicate_feed(feed.read(spark, data_dir))


def _read_non_neighbor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return assembly.exclude_neighbor_zones(
        _read_deduplicated_feed(spark, data_dir, PRICE_FEED)
    )


def assemble_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and read the raw market table back from its CSV output."""
    output_path = new_scratch_path(spark, "raw")
    ingest.ingest(spark, data_dir, output_path)
    return ingest.with_all_measures(read_rows(spark, output_path))


def zone_reingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load up to the cutoff, reingest the hub zone from the full feeds, and return the raw table."""
    store = MarketStore(spark, new_scratch_path(spark, "market-store"))
    store.ingest(data_dir, fetched_before=INITIAL_LOAD_CUTOFF)
    store.ingest(data_dir, REINGESTED_ZONES)
    return store.read()


def yearly_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the first year, resume in a second run, and summarize the stored table per zone and year."""
    output_path = new_scratch_path(spark, "backfill")
    ingest.backfill(spark, data_dir, output_path, YEARS[:1])
    ingest.backfill(spark, data_dir, output_path, YEARS)
    return quality.summarize_market_by_year(ingest.read_backfill(spark, output_path))


def price_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first-delivered prices partitioned by year and zone, and return the stored table."""
    return ingest.land_prices(spark, data_dir, new_scratch_path(spark, "prices"))


def load_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-delivered load forecast per zone and timestamp, at the feed's native resolution."""
    return _read_deduplicated_feed(spark, data_dir, LOAD_FEED).drop("seq")


def generation_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-delivered generation forecasts per zone and timestamp, as a map keyed by technology."""
    return assembly.collect_generation_by_technology(
        _read_deduplicated_feed(spark, data_dir, GENERATION_FEED)
    )


def clean_generation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the generation table with every technology, fill each one's gaps, and return the cleaned table."""
    landing_path = new_scratch_path(spark, "generation")
    cleaned_path = new_scratch_path(spark, "cleaned-generation")
    ingest.land_generation(spark, data_dir, landing_path)
    clean_generation(spark, landing_path, cleaned_path)
    return spark.read.parquet(cleaned_path)


def generation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the per-technology forecasts into solar and wind totals per zone and timestamp."""
    return assembly.aggregate_solar_and_wind(
        _read_deduplicated_feed(spark, data_dir, GENERATION_FEED)
    )


def weather_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings from valid weather payloads and quarantine the invalid payloads."""
    return ingest.unpack_weather(spark, data_dir, new_scratch_path(spark, "payloads"))


def weather_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each weather payload is valid and any failure reason, so failed calls can be retried."""
    return weather.audit_payloads(weather.read_payloads(spark, data_dir))


def csv_export_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each zone's latest CSV exports by column name and quarantine malformed lines."""
    return ingest.import_exports(
        spark, data_dir, new_scratch_path(spark, "export-lines")
    )


def join_neighbor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each zone's prices to the three neighboring zones' prices on timestamp."""
    prices_df = PRICE_FEED.read(spark, data_dir)
    return assembly.add_neighbor_prices(
        _read_non_neighbor_prices(spark, data_dir), prices_df
    ).select(*KEY_COLUMNS, *PRICE_COLUMNS)


def join_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join prices to load forecasts on zone and timestamp, flagging the matched rows."""
    return assembly.add_load(
        _read_non_neighbor_prices(spark, data_dir),
        _read_deduplicated_feed(spark, data_dir, LOAD_FEED),
    )


def join_generation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join prices to solar and wind forecasts on zone and timestamp."""
    return assembly.add_generation(
        _read_non_neighbor_prices(spark, data_dir),
        _read_deduplicated_feed(spark, data_dir, GENERATION_FEED),
    )


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join prices to weather readings on zone and timestamp; overlapping payloads yield one row per reading."""
    readings_df = weather.readings(
        materialize(weather.read_payloads(spark, data_dir), "payloads")
    )
    return assembly.add_all_weather_readings(
        _read_non_neighbor_prices(spark, data_dir), readings_df
    )


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's distinct timestamps per zone and year, so failed fetches can be retried."""
    feed_dfs = {
        feed.table.removesuffix("_feed"): feed.read(spark, data_dir) for feed in FEEDS
    }
    return quality.compute_feed_coverage(
        feed_dfs | {"weather": weather.readings(weather.read_payloads(spark, data_dir))}
    )


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps with conflicting price deliveries, showing the revisions that deduplication discards."""
    return quality.find_revisions(PRICE_FEED.read(spark, data_dir), "price")


def approx_feed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's duplicate rate per month."""
    return quality.estimate_duplicate_rates(
        {feed: feed.read(spark, data_dir) for feed in FEEDS}
    )
