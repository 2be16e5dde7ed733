"""Join the feeds into the raw market table.

Prices are the base table: every other feed is left-joined on zone and exact timestamp, with no averaging or forward
fill. Each side is first reduced to one row per zone and timestamp, which leaves it partitioned and sorted for the join.

Arguments named ``deduped_df`` expect a deduplicated feed, such as from :func:`deduplicate_feed` or a stored table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    map_from_entries,
    min_by,
    sort_array,
    struct,
    when,
)

from spotwatt.functions.columns import alias_columns
from spotwatt.market import (
    KEY_COLUMNS,
    MEASURE_COLUMNS,
    NEIGHBORS,
    WEATHER_COLUMNS,
    get_present_columns,
)
from spotwatt.operators.dedup import first_per_key, order_keys_timestamp_first
from spotwatt.operators.lookup import Summary, join_one_to_many
from spotwatt.sources.feeds import GENERATION_FEED
from spotwatt.sources.weather import READING_ORDER


@dataclass(frozen=True)
class RawFeeds:
    """All input feeds before deduplication. A failed feed is None."""

    prices: DataFrame
    load: DataFrame | None = None
    generation: DataFrame | None = None
    weather: DataFrame | None = None


def assemble(
    feeds: RawFeeds,
    neighbors: Mapping[str, str] = NEIGHBORS,
    by_instant: Summary | None = None,
) -> DataFrame:
    """Build the raw market table, with one row per zone and timestamp in the price feed.

    Columns of failed feeds are omitted. ``by_instant`` is an optional precomputed result of
    :func:`pivot_neighbor_prices`.
    """
    market = exclude_neighbor_zones(deduplicate_feed(feeds.prices), neighbors)
    if feeds.load is not None:
        market = add_load(market, deduplicate_feed(feeds.load))
    if feeds.generation is not None:
        market = add_generation(market, deduplicate_feed(feeds.generation))
    if feeds.weather is not None:
        market = add_weather(market, deduplicate_feed(feeds.weather))
    # Join neighbor prices last, since this is the only join that can change the partitioning.
    by_instant = by_instant or pivot_neighbor_prices(feeds.prices, neighbors)
    market = by_instant.attach_to(
        market,
        ["ts"],
        salt_by="zone",
        keys=exclude_neighbor_zones(feeds.prices, neighbors),
    )
    return market.select(
        *get_present_columns(
            market.columns,
            [*KEY_COLUMNS, "price", *neighbors.values(), *MEASURE_COLUMNS],
        )
    )


def deduplicate_feed(feed_df: DataFrame) -> DataFrame:
    """Deduplicate any of the four feeds, keeping the first record received for each key."""
    # Only generation has a technology key, and only weather is also ordered by position within the payload.
    keys = get_present_columns(feed_df.columns, GENERATION_FEED.keys)
    return first_per_key(
        feed_df, keys, get_present_columns(feed_df.columns, READING_ORDER)
    )


def exclude_neighbor_zones(
    prices: DataFrame, neighbors: Mapping[str, str] = NEIGHBORS
) -> DataFrame:
    """Return the prices of all zones except the neighbors."""
    return prices.where(~col("zone").isin(*neighbors)).select(*KEY_COLUMNS, "price")


def pivot_neighbor_prices(
    prices: DataFrame, neighbors: Mapping[str, str] = NEIGHBORS
) -> Summary:
    """Pivot prices to one row per timestamp using ``{zone: column}``, deduplicating to the first price received."""
    seq_by_column = {
        name: when(col("zone") == zone, col("seq")) for zone, name in neighbors.items()
    }
    neighbor_df = prices.where(col("zone").isin(*neighbors))
    return Summary.of(
        neighbor_df.groupBy("ts").agg(
            *[min_by("price", seq).alias(name) for name, seq in seq_by_column.items()]
        )
    )


def add_neighbor_prices(
    market: DataFrame, prices: DataFrame, neighbors: Mapping[str, str] = NEIGHBORS
) -> DataFrame:
    """Add all neighbor prices with a single join on the timestamp."""
    return pivot_neighbor_prices(prices, neighbors).attach_to(
        market, ["ts"], salt_by="zone"
    )


def add_load(market: DataFrame, deduped_df: DataFrame) -> DataFrame:
    """Add ``load_forecast`` and a ``matched`` flag that distinguishes a null value from a missing record."""
    load = deduped_df.select(*KEY_COLUMNS, "load_forecast", lit(True).alias("matched"))
    return market.join(load, list(KEY_COLUMNS), "left").fillna({"matched": False})


def aggregate_solar_and_wind(
    deduped_df: DataFrame, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Sum solar and wind output per zone and timestamp, and count the technologies in each sum.

    A technology is wind if its name contains ``Wind``, and otherwise solar if it contains ``Solar``. Nulls count
    as 0 when a category has several technologies; a single technology's value is kept as is, even if null.
    """
    is_wind = col("technology").contains("Wind")
    is_solar = col("technology").contains("Solar") & ~is_wind

    def sum_forecasts(condition: Column) -> Column:
        non_null_sum = F.sum(when(condition, col("forecast_mw")))
        return coalesce(non_null_sum, when(count_if(condition) > 1, 0.0))

    agg_exprs = {
        "solar_forecast": sum_forecasts(is_solar),
        "wind_forecast": sum_forecasts(is_wind),
        "n_solar": count_if(is_solar).cast("int"),
        "n_wind": count_if(is_wind).cast("int"),
    }
    return (
        deduped_df.groupBy(*order_keys_timestamp_first(keys))
        .agg(*alias_columns(agg_exprs))
        .select(*keys, *agg_exprs)
    )


def collect_generation_by_technology(deduped_df: DataFrame) -> DataFrame:
    """Return one row per zone and timestamp, with ``forecast_mw`` as a map from technology to output."""
    output_map = map_from_entries(
        sort_array(collect_list(struct("technology", "forecast_mw")))
    )
    return deduped_df.groupBy(*KEY_COLUMNS).agg(output_map.alias("forecast_mw"))


def add_generation(market: DataFrame, deduped_df: DataFrame) -> DataFrame:
    """Add ``solar_forecast`` and ``wind_forecast``."""
    return market.join(
        aggregate_solar_and_wind(deduped_df).drop("n_solar", "n_wind"),
        list(KEY_COLUMNS),
        "left",
    )


def add_weather(market: DataFrame, deduped_df: DataFrame) -> DataFrame:
    """Add the four weather measures."""
    return market.join(
        deduped_df.select(*KEY_COLUMNS, *WEATHER_COLUMNS), list(KEY_COLUMNS), "left"
    )


def add_all_weather_readings(market: DataFrame, readings: DataFrame) -> DataFrame:
    """Join all weather readings, repeating each market row once per matching payload position.

    ``readings`` is scanned twice, so it should come from stored payloads.
    """
    return join_one_to_many(
        market,
        readings.withColumnRenamed("seq", "payload_seq"),
        KEY_COLUMNS,
        salt_by="payload_seq",
    )
