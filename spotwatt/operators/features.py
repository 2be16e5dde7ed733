"""Feature engineering: the target and the 26 features.

Lags are measured in rows, not hours; resample the series to hourly first if the two must match. Every price
feature is lagged by at least a day, because newer prices are not available to a day-ahead forecast.
"""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    isnotnull,
    lit,
    month,
    sin,
    stddev_samp,
    weekday,
)

from spotwatt.functions.calendars import BELGIUM, Calendar, is_weekend
from spotwatt.functions.columns import all_not_null
from spotwatt.functions.prices import clip
from spotwatt.functions.times import local_date, local_hour
from spotwatt.market import (
    FEATURE_GROUPS,
    FEATURES,
    KEY_COLUMNS,
    MEASURE_COLUMNS,
    NEIGHBORS,
    SUPPLY_COLUMNS,
    TARGET_QUANTILE,
    get_present_columns,
)
from spotwatt.operators.cleaning import clean
from spotwatt.operators.grid import resample_hourly
from spotwatt.operators.lookup import join_summary
from spotwatt.operators.quantiles import approx_quantile_columns
from spotwatt.operators.series import ZoneSeries

# Row offsets: one day, and the zone's price lags of one day, two days and one week.
HOURS_PER_DAY = 24
PRICE_LAGS = (24, 48, 168)
LOOKBACK = max(PRICE_LAGS)

# A null in these columns excludes a row from the feature table. Calendar and forward-filled columns are never null.
_NULLABLE_COLUMNS = (
    "target",
    *FEATURE_GROUPS["neighbors"],
    *FEATURE_GROUPS["weather"],
    *FEATURE_GROUPS["price_history"],
)


def with_target(series: ZoneSeries, level: float = TARGET_QUANTILE) -> ZoneSeries:
    """Add ``cap``, the zone's exact price quantile, and ``target``, the price clipped at that cap."""
    return series.with_quantile({"cap": "price"}, level).with_columns(
        {"target": clip("price", "cap")}
    )


def with_target_from_caps(df: DataFrame, caps_df: DataFrame) -> DataFrame:
    """Add ``cap`` and ``target`` using a precomputed lookup table of ``zone`` and ``cap``."""
    return join_summary(df, caps_df, ["zone"], salt_by="ts").withColumn(
        "target", clip("price", "cap")
    )


def estimate_caps(df: DataFrame, level: float = TARGET_QUANTILE) -> DataFrame:
    """Estimate each zone's ``cap`` with a quantile sketch, which avoids a sort and a second pass."""
    return df.groupBy("zone").agg(*approx_quantile_columns("price", {"cap": level}))


def with_calendar(df: DataFrame, calendar: Calendar = BELGIUM) -> DataFrame:
    """Add local calendar features from ``ts``. Monday is day 0; the hour also gets a cyclical sin/cos encoding."""
    local_df = df.withColumns(
        {
            "_day": local_date("ts", calendar.tz),
            "local_hour": local_hour("ts", calendar.tz),
        }
    )
    angle = 2 * math.pi * col("local_hour") / 24
    calendar_columns = {
        "day_of_week": weekday("_day"),
        "local_month": month("_day"),
        "is_weekend": is_weekend("_day").cast("int"),
        "is_holiday": calendar.is_holiday("_day").cast("int"),
        "hour_sin": sin(angle),
        "hour_cos": cos(angle),
    }
    return local_df.withColumns(calendar_columns).drop("_day")


def forward_fill_supply(series: ZoneSeries) -> ZoneSeries:
    """Forward-fill load, solar and wind, using 0 before a zone's first non-null value."""
    filled = series.with_nearest(before={name: name for name in SUPPLY_COLUMNS})
    return filled.with_columns(
        {name: coalesce(name, lit(0.0)) for name in SUPPLY_COLUMNS}
    )


def load_trend_columns(series: ZoneSeries) -> dict[str, Column]:
    """Return the expression for the day-over-day change in load."""
    return {
        "load_trend_24h": col("load_forecast")
        - series.lag("load_forecast", HOURS_PER_DAY)
    }


def supply_balance_columns() -> dict[str, Column]:
    """Return expressions for total renewable generation and net load."""
    renewables = col("solar_forecast") + col("wind_forecast")
    net_load = col("load_forecast") - renewables
    return {
        "renewable_total": renewables,
        "net_load_forecast": net_load,
        "non_renewable_needed": net_load,
    }


def supply_demand_columns(series: ZoneSeries) -> dict[str, Column]:
    """Return the supply balance and load trend expressions. Expects forward-filled inputs."""
    return supply_balance_columns() | load_trend_columns(series)


def neighbor_history_columns(series: ZoneSeries) -> dict[str, Column]:
    """Return the previous day's price for each neighbour in the series, and the zone's spread over it."""
    zone_lag = series.lag("price", HOURS_PER_DAY)
    neighbor_columns = get_present_columns(series.columns, NEIGHBORS.values())
    neighbor_lags = {
        name.removeprefix("price_"): series.lag(name, HOURS_PER_DAY)
        for name in neighbor_columns
    }
    return {
        **{
            f"price_{market}_lag_{HOURS_PER_DAY}": price
            for market, price in neighbor_lags.items()
        },
        **{
            f"spread_be_{market}_lag_{HOURS_PER_DAY}": zone_lag - price
            for market, price in neighbor_lags.items()
        },
    }


def price_history_columns(series: ZoneSeries) -> dict[str, Column]:
    """Return lags of the unclipped price, and its 24-row rolling mean and sample standard deviation lagged by a day."""
    return {
        **{f"price_lag_{offset}": series.lag("price", offset) for offset in PRICE_LAGS},
        "price_mean_24h": series.rolling(
            avg, "price", oldest=2 * HOURS_PER_DAY - 1, newest=HOURS_PER_DAY
        ),
        "price_std_24h": series.rolling(
            stddev_samp, "price", oldest=2 * HOURS_PER_DAY - 1, newest=HOURS_PER_DAY
        ),
    }


def select_market_inputs(df: DataFrame) -> DataFrame:
    """Select the feature inputs from a market table. Price, load, solar and wind are required."""
    missing_columns = [
        name for name in ("price", *SUPPLY_COLUMNS) if name not in df.columns
    ]
    if missing_columns:
        raise ValueError(
            f"features need the columns {', '.join(missing_columns)}, which the market table lacks"
        )
    return df.select(
        *get_present_columns(df.columns, [*KEY_COLUMNS, "seq", *MEASURE_COLUMNS])
    )


def with_features(series: ZoneSeries, calendar: Calendar = BELGIUM) -> ZoneSeries:
    """Add the features to every row, including warm-up rows. Features of missing neighbours are omitted."""
    series = forward_fill_supply(series)
    series = series.with_columns(
        supply_demand_columns(series)
        | neighbor_history_columns(series)
        | price_history_columns(series)
    )
    return series.transform(lambda df: with_calendar(df, calendar))


def get_feature_table_columns(columns: Collection[str]) -> list[str]:
    """The columns of the feature table, in order, that can be had from the given ones."""
    return get_present_columns(columns, ["zone", "target", "ts", *FEATURES])


def is_complete(columns: Collection[str]) -> Column:
    """Return whether a row from :func:`with_features` has no null feature or target among ``columns``."""
    return all_not_null(get_present_columns(columns, _NULLABLE_COLUMNS))


def build_feature_series(
    raw_df: DataFrame, *, regularize: bool = False, calendar: Calendar = BELGIUM
) -> ZoneSeries:
    """The feature table of raw rows: zone, target, instant and features, without the incomplete rows.

    With ``regularize``, zones are first put on the hourly grid, filled and clipped, so that lags are true
    hours and outages lose no rows. Filling looks ahead, which can flatter a backtest.
    """
    raw_df = select_market_inputs(raw_df)
    if regularize:
        hourly = clean(ZoneSeries.of_bounded(resample_hourly(raw_df)))
        series = ZoneSeries.of_bounded(hourly.rows(), lookback=LOOKBACK)
    else:
        series = ZoneSeries.of(raw_df, lookback=LOOKBACK)
    series = with_features(with_target(series), calendar)
    return series.where(is_complete(series.columns)).select(
        *get_feature_table_columns(series.columns)
    )


def build_unlabelled_series(
    raw_df: DataFrame, calendar: Calendar = BELGIUM
) -> ZoneSeries:
    """Build the rows of :func:`build_feature_series` without the target, skipping the passes that compute zone caps."""
    series = with_features(
        ZoneSeries.of(select_market_inputs(raw_df), lookback=LOOKBACK), calendar
    )
    return series.where(isnotnull("price") & is_complete(series.columns)).select(
        *get_feature_table_columns(series.columns)
    )
