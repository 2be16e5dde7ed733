"""Forecasts and backtests for hours whose price is unknown or masked."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, isnull, when

from spotwatt.functions.columns import count_nulls
from spotwatt.market import FEATURES, KEY_COLUMNS, get_present_columns
from spotwatt.models.ensemble import TreeEnsemble
from spotwatt.models.scoring import score
from spotwatt.operators import features
from spotwatt.operators.as_of import with_known_features
from spotwatt.operators.assembly import RawFeeds
from spotwatt.operators.features import HOURS_PER_DAY, LOOKBACK
from spotwatt.operators.series import ZoneSeries
from spotwatt.operators.splits import get_latest_rows


def forecast_unpriced(deliveries: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Score the rows after each zone's last known price. Rows with null features are marked ``incomplete``."""
    series = ZoneSeries.of(features.select_market_inputs(deliveries), lookback=LOOKBACK)
    series = features.with_features(series.with_nearest(after={"next_price": "price"}))
    unpriced_df = series.where(isnull("next_price")).rows()
    n_missing = count_nulls(get_present_columns(unpriced_df.columns, FEATURES))
    return score(unpriced_df, model).select(
        *KEY_COLUMNS,
        when(n_missing == 0, "scored").otherwise("incomplete").alias("status"),
        n_missing.alias("n_missing"),
        when(n_missing == 0, col("predicted_price")).alias("predicted_price"),
    )


def backtest_as_of(feeds: RawFeeds, model: TreeEnsemble) -> DataFrame:
    """Score each feature row with hindsight, and point-in-time from deliveries fetched before its day began.

    ``as_of_price`` is null if any feature was unavailable at that cutoff; ``n_unknown`` counts those features.
    """
    hindsight_df = score(with_known_features(feeds), model).withColumnRenamed(
        "predicted_price", "hindsight_price"
    )
    as_of_df = hindsight_df.select(*KEY_COLUMNS, "target", "hindsight_price", "known.*")
    n_unknown = count_nulls(FEATURES)
    as_of_price = when(n_unknown == 0, col("predicted_price")).alias("as_of_price")
    return score(as_of_df, model).select(
        *KEY_COLUMNS,
        "target",
        "hindsight_price",
        n_unknown.alias("n_unknown"),
        as_of_price,
    )


def backtest_recursively(
    deliveries: DataFrame, model: TreeEnsemble, days: int = 3
) -> DataFrame:
    """Mask each zone's last ``days`` days of prices and forecast them day by day from the earlier predictions.

    ``round_no`` is the 1-based forecast day. The masked days' features depend only on a zone's latest rows, so
    after one pass over the history each step processes a few hundred rows per zone.
    """
    history_df = features.forward_fill_supply(
        ZoneSeries.of(features.select_market_inputs(deliveries))
    ).rows()
    recent_df = features.with_calendar(
        get_latest_rows(history_df, days * HOURS_PER_DAY + LOOKBACK)
    )
    recent_df = recent_df.withColumn(
        "round_no", (days - floor((col("rows_back") - 1) / HOURS_PER_DAY)).cast("int")
    )
    round_no = col("round_no")
    price = col("price")
    series = ZoneSeries.of_bounded(recent_df, lookback=LOOKBACK)
    series = series.with_columns(features.supply_demand_columns(series))
    series = series.with_columns({"actual": price, "price": when(round_no < 1, price)})
    price_features = features.neighbor_history_columns(
        series
    ) | features.price_history_columns(series)
    for day in range(1, days + 1):
        series = series.with_columns(price_features).transform(
            lambda df: score(df, model)
        )
        should_fill = (round_no == day) & features.is_complete(series.columns)
        series = series.with_columns(
            {"price": when(should_fill, col("predicted_price")).otherwise(price)}
        )
    forecast_df = series.where(round_no >= 1).rows()
    return forecast_df.select(
        *KEY_COLUMNS,
        "round_no",
        col("actual").alias("price"),
        price.alias("predicted_price"),
    )
