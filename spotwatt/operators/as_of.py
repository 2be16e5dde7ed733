"""Point-in-time features as of the start of each row's day, for backtests without look-ahead bias.

A record is available from the first local day that starts after it was fetched. This applies both to a row's own
measures and to the earlier rows it depends on. Row positions are preserved. Weather comes from an archive and is
treated as always available.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    sequence,
    struct,
    unix_date,
    when,
)

from spotwatt.functions.columns import alias_columns
from spotwatt.functions.times import local_date
from spotwatt.market import (
    FEATURES,
    KEY_COLUMNS,
    NEIGHBORS,
    PRICE_COLUMNS,
    SUPPLY_COLUMNS,
)
from spotwatt.operators import features
from spotwatt.operators.assembly import (
    RawFeeds,
    assemble,
    deduplicate_feed,
    aggregate_solar_and_wind,
)
from spotwatt.operators.dedup import order_keys_timestamp_first
from spotwatt.operators.features import HOURS_PER_DAY, LOOKBACK, PRICE_LAGS
from spotwatt.operators.lookup import join_summary
from spotwatt.operators.series import ZoneSeries
from spotwatt.sources.storage import materialize


def with_known_features(feeds: RawFeeds) -> DataFrame:
    """The feature table of four feeds with ``fetched_at``, and in ``known`` each row's features at its day's start.

    A feature that needs a price not yet delivered is null. Load, solar and wind carry on from what was known.
    """
    # Carry each price's availability day through the joins so the feeds only need to be assembled once.
    market = assemble(
        replace(
            feeds,
            prices=feeds.prices.withColumn("price", struct("price", _known_from())),
        )
    )
    availability_exprs = {
        f"{name}_from": col(name)["known_from"] for name in PRICE_COLUMNS
    }
    price_exprs = {name: col(name)["price"] for name in PRICE_COLUMNS}
    market = materialize(
        market.withColumns(availability_exprs | price_exprs | {"day": _day("ts")}),
        "market",
    )
    series = features.with_features(
        features.with_target(ZoneSeries.of(market, lookback=LOOKBACK))
    )
    available_from = _feature_availability_days(series)
    series = series.with_columns(
        {f"knows_{name}": day <= col("day") for name, day in available_from.items()}
    )
    series = series.select(
        *features.get_feature_table_columns(series.columns),
        "day",
        *[f"knows_{name}" for name in available_from],
    )
    rows = materialize(series.numbered().rows(), "features")

    as_of_exprs = {
        name: when(col(f"knows_{name}"), col(name)) for name in available_from
    }
    supply_df = _add_supply_as_of(
        rows.select(*KEY_COLUMNS, "row_no", "day"), _build_supply_versions(feeds)
    )
    as_of_exprs |= {
        name: col("supply")[name] for name in supply_df.schema["supply"].dataType.names
    }
    as_of_struct = struct(
        *[as_of_exprs.get(name, col(name)).alias(name) for name in FEATURES]
    ).alias("known")
    complete_df = rows.where(features.is_complete(rows.columns))
    return complete_df.join(supply_df, list(KEY_COLUMNS)).select(
        *features.get_feature_table_columns(rows.columns), as_of_struct
    )


def _day(timestamp_col: str) -> Column:
    return unix_date(local_date(timestamp_col))


def _known_from() -> Column:
    return (_day("fetched_at") + 1).alias("known_from")


def _feature_availability_days(series: ZoneSeries) -> dict[str, Column]:
    """Map each price-derived feature to the first day on which all its input prices are available."""
    days = {f"price_lag_{lag}": series.lag("price_from", lag) for lag in PRICE_LAGS}
    window_available_from = series.rolling(
        F.max, "price_from", oldest=2 * HOURS_PER_DAY - 1, newest=HOURS_PER_DAY
    )
    days |= dict.fromkeys(("price_mean_24h", "price_std_24h"), window_available_from)
    for name in NEIGHBORS.values():
        neighbor_available_from = days[f"{name}_lag_{HOURS_PER_DAY}"] = series.lag(
            f"{name}_from", HOURS_PER_DAY
        )
        days[f"spread_be_{name.removeprefix('price_')}_lag_{HOURS_PER_DAY}"] = greatest(
            neighbor_available_from, days[f"price_lag_{HOURS_PER_DAY}"]
        )
    return days


def _build_supply_versions(feeds: RawFeeds) -> DataFrame:
    """Version each timestamp's load, solar and wind by ``known_from`` day, using the technologies available by then."""
    load = deduplicate_feed(feeds.load).select(
        *KEY_COLUMNS, _known_from(), "load_forecast"
    )
    technology_df = deduplicate_feed(feeds.generation).select(
        *KEY_COLUMNS, "technology", "forecast_mw", _known_from().alias("since")
    )
    versioned_df = technology_df.withColumn(
        "stages",
        collect_set("since").over(
            Window.partitionBy(*order_keys_timestamp_first(KEY_COLUMNS))
        ),
    )
    available_df = versioned_df.withColumn("known_from", explode("stages")).where(
        col("since") <= col("known_from")
    )
    generation = aggregate_solar_and_wind(
        available_df, (*KEY_COLUMNS, "known_from")
    ).drop("n_solar", "n_wind")
    return load.unionByName(generation, allowMissingColumns=True)


def _add_supply_as_of(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each row's supply and demand features as of the start of its day, in a ``supply`` struct.

    Each daily snapshot (``view``) holds that day's rows plus the 24 preceding rows needed for the load trend. Older
    rows only contribute their latest available value, computed as a running maximum over days. No task holds more
    than one snapshot at a time.
    """
    day_starts = rows.groupBy("zone", col("day").alias("view")).agg(
        F.min("row_no").alias("first_no")
    )
    lookback_df = day_starts.withColumn(
        "row_no",
        explode(sequence(col("first_no") - HOURS_PER_DAY, col("first_no") - 1)),
    )
    lookback_df = lookback_df.groupBy("zone", "row_no").agg(
        collect_list("view").alias("views")
    )
    joined_df = rows.join(lookback_df, ["zone", "row_no"], "left").join(
        versions, list(KEY_COLUMNS), "left"
    )
    snapshot_days = coalesce(array_append("views", col("day")), array("day"))
    joined_df = materialize(joined_df.withColumn("views", snapshot_days), "versions")

    carryover_day = greatest("known_from", array_max("views") + 1).alias("view")
    timestamped_exprs = {
        name: when(isnotnull(name), struct("ts", "known_from", name))
        for name in SUPPLY_COLUMNS
    }
    history_df = joined_df.select(
        "zone", carryover_day, *alias_columns(timestamped_exprs)
    ).unionByName(day_starts, allowMissingColumns=True)
    history_df = history_df.groupBy("zone", "view").agg(
        *[F.max(name).alias(name) for name in SUPPLY_COLUMNS]
    )
    # Each partition of this window has only one row per day.
    daily_window = Window.partitionBy("zone").orderBy("view")
    carryover_df = history_df.select(
        "zone",
        "view",
        *[
            F.max(name).over(daily_window)[name].alias(f"last_{name}")
            for name in SUPPLY_COLUMNS
        ],
    )

    is_available = col("known_from") <= col("view")
    latest_exprs = {
        name: max_by(name, when(is_available & isnotnull(name), col("known_from")))
        for name in SUPPLY_COLUMNS
    }
    snapshots_df = (
        joined_df.withColumn("view", explode("views"))
        .groupBy(*KEY_COLUMNS, "day", "view")
        .agg(*alias_columns(latest_exprs))
    )
    snapshot_window = Window.partitionBy("zone", "view").orderBy("ts")
    ffill_exprs = {
        name: coalesce(last(name, True).over(snapshot_window), f"last_{name}", lit(0.0))
        for name in SUPPLY_COLUMNS
    }
    trend_exprs = {
        "load_trend_24h": col("load_forecast")
        - F.lag("load_forecast", HOURS_PER_DAY).over(snapshot_window)
    }
    supply_struct = struct(
        *SUPPLY_COLUMNS, *alias_columns(features.supply_balance_columns() | trend_exprs)
    )
    supply_df = (
        join_summary(snapshots_df, carryover_df, ["zone", "view"])
        .withColumns(ffill_exprs)
        .withColumn("supply", supply_struct)
    )
    return supply_df.where(col("view") == col("day")).select(*KEY_COLUMNS, "supply")
