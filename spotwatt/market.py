"""Column names and constants shared by the market tables: keys, measures and features."""

from collections.abc import Collection, Iterable

# Every market table has one row per market zone and delivery timestamp.
KEY_COLUMNS = ("zone", "ts")

# Market time zone, default years to ingest, and default zone for files that don't specify one.
MARKET_TZ = "Europe/Brussels"
YEARS = (2022, 2023, 2024)
HOME_ZONE = "BE"

# Markets treated as neighbors of every other zone, mapped to their price columns.
NEIGHBORS = {"FR": "price_fr", "DE_LU": "price_de", "NL": "price_nl"}

# The eleven measures of the raw table, in column order.
PRICE_COLUMNS = ("price", *NEIGHBORS.values())
SUPPLY_COLUMNS = ("load_forecast", "solar_forecast", "wind_forecast")
WEATHER_COLUMNS = (
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
    "direct_radiation",
)
MEASURE_COLUMNS = (*PRICE_COLUMNS, *SUPPLY_COLUMNS, *WEATHER_COLUMNS)

# The 26 model features in their standard order, grouped by category.
FEATURE_GROUPS = {
    "calendar": ("hour_sin", "hour_cos", "day_of_week", "is_holiday", "is_weekend"),
    "supply_demand": (
        "load_forecast",
        "net_load_forecast",
        "solar_forecast",
        "wind_forecast",
        "renewable_total",
        "non_renewable_needed",
        "load_trend_24h",
    ),
    "neighbors": (
        "price_fr_lag_24",
        "price_de_lag_24",
        "price_nl_lag_24",
        "spread_be_fr_lag_24",
        "spread_be_de_lag_24",
        "spread_be_nl_lag_24",
    ),
    "weather": ("temperature_2m", "wind_speed_10m", "direct_radiation"),
    "price_history": (
        "price_lag_24",
        "price_lag_48",
        "price_lag_168",
        "price_mean_24h",
        "price_std_24h",
    ),
}
FEATURES = tuple(name for group in FEATURE_GROUPS.values() for name in group)
INTEGER_FEATURES = ("day_of_week", "is_holiday", "is_weekend")

# Prices (EUR/MWh) are clipped between a fixed floor and a per-zone upper quantile.
PRICE_FLOOR = -50.0
CLEANING_QUANTILE = 0.995
TARGET_QUANTILE = 0.99

# Models are trained on log1p(target + offset); the offset shifts the price floor to zero.
TARGET_OFFSET = 50.0

# Tolerance for floating-point comparisons.
EPSILON = 1e-9


def get_present_columns(
    columns: Collection[str], requested: Iterable[str]
) -> list[str]:
    """Return the distinct requested columns that exist, in order. Columns can be missing after a feed failure."""
    return [name for name in dict.fromkeys(requested) if name in columns]
