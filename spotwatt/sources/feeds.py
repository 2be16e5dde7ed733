"""Read price, load and generation feed deliveries, which may include duplicates and revisions for a timestamp."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper

from spotwatt.functions.parsing import nan_to_null
from spotwatt.functions.times import in_local_years
from spotwatt.market import KEY_COLUMNS
from spotwatt.sources.tables import read_table


@dataclass(frozen=True)
class Feed:
    """A feed's source table, value column and any key columns in addition to zone and timestamp."""

    table: str
    value: str
    extra_keys: tuple[str, ...] = ()

    @property
    def keys(self) -> tuple[str, ...]:
        """The key columns that identify one reading."""
        return (*KEY_COLUMNS, *self.extra_keys)

    @property
    def schema(self) -> str:
        """The DDL schema of this feed's deliveries."""
        extra_keys_ddl = "".join(f"{key} STRING, " for key in self.extra_keys)
        return f"zone STRING, ts TIMESTAMP, {extra_keys_ddl}seq BIGINT, {self.value} DOUBLE"

    def deliveries(self, raw_df: DataFrame, stamped: bool = False) -> DataFrame:
        """Uppercase zones and convert NaN to null in batch or streaming rows. Keep ``fetched_at`` if ``stamped``."""
        value = nan_to_null(self.value).alias(self.value)
        metadata_columns = ["fetched_at"] if stamped else []
        return raw_df.select(
            upper("zone").alias("zone"),
            "ts",
            *self.extra_keys,
            "seq",
            value,
            *metadata_columns,
        )

    def read(
        self,
        spark: SparkSession,
        data_dir: str,
        *,
        years: Iterable[int] | None = None,
        zones: Iterable[str] | None = None,
        stamped: bool = False,
    ) -> DataFrame:
        """Read the feed's deliveries from ``data_dir``, optionally filtered by local year and zone."""
        df = self.deliveries(read_table(spark, data_dir, self.table), stamped)
        if years is not None:
            df = df.where(in_local_years("ts", years))
        if zones is not None:
            df = df.where(col("zone").isin([zone.upper() for zone in zones]))
        return df


PRICE_FEED = Feed("price_feed", "price")
LOAD_FEED = Feed("load_feed", "load_forecast")
GENERATION_FEED = Feed("generation_feed", "forecast_mw", ("technology",))
FEEDS = (PRICE_FEED, LOAD_FEED, GENERATION_FEED)
