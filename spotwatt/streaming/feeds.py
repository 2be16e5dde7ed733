"""Streaming jobs that deduplicate feeds, keeping the first record per key, and join them into market rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from spotwatt.concurrency import map_concurrently
from spotwatt.market import SUPPLY_COLUMNS
from spotwatt.operators.assembly import add_generation, add_load, exclude_neighbor_zones
from spotwatt.sources import weather
from spotwatt.sources.feeds import FEEDS, PRICE_FEED, Feed
from spotwatt.sources.files import write_table
from spotwatt.sources.keyed_table import ScanScope, get_changed_days
from spotwatt.sources.storage import materialize
from spotwatt.streaming.job import StreamJob

_MARKET_SCHEMA = f"zone STRING, ts TIMESTAMP, price DOUBLE, {', '.join(f'{m} DOUBLE' for m in SUPPLY_COLUMNS)}"


class FeedStream(StreamJob):
    """Base class for jobs that store the first-delivered record per key for each of their ``feeds``."""

    feeds: tuple[Feed, ...]

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.inputs = tuple(feed.table for feed in self.feeds)
        self.readings = {
            feed: self.table(feed.table, feed.schema, feed.keys) for feed in self.feeds
        }

    def merge_feeds(self, input_dfs: Mapping[str, DataFrame], batch_no: int) -> None:
        """Upsert each feed's new rows into its table, keeping the lowest ``seq`` per key even if it arrives late."""

        def merge_feed(feed: Feed) -> None:
            self.readings[feed].merge(feed.deliveries(input_dfs[feed.table]), batch_no)

        map_concurrently(self.spark, merge_feed, self.feeds)


class FirstPriceStream(FeedStream):
    """Keep the first-delivered price for each zone and timestamp."""

    feeds = (PRICE_FEED,)

    def process(self, input_dfs: Mapping[str, DataFrame], batch_no: int) -> None:
        self.merge_feeds(input_dfs, batch_no)

    def result(self) -> DataFrame:
        return self.readings[PRICE_FEED].read()


class WeatherStream(StreamJob):
    """Keep the first weather reading per zone and timestamp. Invalid payloads go to the ``quarantine`` directory."""

    inputs = ("weather_payloads",)

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.readings = self.table("weather", weather.READING_SCHEMA)

    def process(self, input_dfs: Mapping[str, DataFrame], batch_no: int) -> None:
        parsed_df = materialize(
            weather.parse_payloads(self.share_out(input_dfs["weather_payloads"])),
            "payloads",
        )
        write_table(
            weather.get_unusable_payloads(parsed_df),
            f"{self.folder}/quarantine/batch_no={batch_no}",
        )
        self.readings.merge(
            weather.readings(parsed_df), batch_no, weather.READING_ORDER
        )

    def result(self) -> DataFrame:
        return self.readings.read().drop("entry_no")


class MarketStream(FeedStream):
    """Join prices with load and generation. Late-arriving data updates the joined row regardless of the delay."""

    feeds = FEEDS

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.market = self.table("market", _MARKET_SCHEMA)

    def process(self, input_dfs: Mapping[str, DataFrame], batch_no: int) -> None:
        self.merge_feeds(input_dfs, batch_no)
        scope = (
            ScanScope.of(get_changed_days(self.readings.values(), batch_no))
            if batch_no > 0
            else None
        )
        prices_df, load_df, generation_df = (
            table.read(scope) for table in self.readings.values()
        )
        self.market.put(
            add_generation(
                add_load(exclude_neighbor_zones(prices_df), load_df), generation_df
            ),
            batch_no,
        )

    def result(self) -> DataFrame:
        return self.market.read()
