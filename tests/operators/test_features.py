import numpy as np
import pytest

from spotwatt.market import FEATURES
from spotwatt.operators import features, quality
from spotwatt.operators.series import ZoneSeries
from tests.support import (
    collect_column,
    from_pandas,
    hour,
    to_sorted_arrow,
    generate_market_data,
    collect_sorted_tuples,
)


def compute_features(spark, market, **options):
    return to_sorted_arrow(
        features.build_feature_series(from_pandas(spark, market), **options).rows()
    )


def test_feature_values_of_first_row_after_warm_up(spark):
    market = generate_market_data({"a": 200}).assign(
        price=np.arange(200.0), price_fr=100.0
    )
    market = market.assign(
        load_forecast=np.arange(832.0, 1032.0),
        solar_forecast=300.0,
        wind_forecast=900.0,
    )
    table = compute_features(spark, market)
    assert table.column_names == ["zone", "target", "ts", *FEATURES]
    assert table["ts"].to_pylist() == [hour(i) for i in range(168, 200)]
    expected = {
        "target": 168,
        "hour_sin": np.sin(2 * np.pi / 24),
        "day_of_week": 0,
        "renewable_total": 1200,
        "net_load_forecast": -200,
        "non_renewable_needed": -200,
        "load_trend_24h": 24,
        "spread_be_fr_lag_24": 44,
        "price_lag_24": 144,
        "price_lag_48": 120,
        "price_lag_168": 0,
        "price_mean_24h": 132.5,
        "price_std_24h": np.sqrt(50),
    }
    assert table.select(list(expected)).to_pylist()[0] == pytest.approx(expected)
    assert table["target"][-1].as_py() == pytest.approx(0.99 * 199)


def test_features_do_not_leak_prices_from_last_24_hours(spark):
    market = generate_market_data({"a": 220})
    perturbed_market = market.copy()
    perturbed_market.loc[196:, ["price", "price_fr", "price_de", "price_nl"]] += 1000
    assert compute_features(spark, perturbed_market).select(
        FEATURES
    ) == compute_features(spark, market).select(FEATURES)


def test_supply_is_forward_filled_and_leading_nulls_become_zero(spark, layout):
    market = generate_market_data({"a": 5}).assign(
        load_forecast=[None, 5, None, None, 7]
    )
    filled = features.forward_fill_supply(ZoneSeries.of(from_pandas(spark, market)))
    assert collect_column(filled.rows(), "load_forecast") == [0, 5, 5, 5, 7]


def test_omits_features_derived_from_missing_optional_columns(spark):
    table = compute_features(
        spark,
        generate_market_data({"a": 170}).drop(columns=["price_nl", "temperature_2m"]),
    )
    assert set(FEATURES) - set(table.column_names) == {
        "price_nl_lag_24",
        "spread_be_nl_lag_24",
        "temperature_2m",
    }
    assert len(table) == 2


def test_error_lists_missing_required_columns(spark):
    with pytest.raises(ValueError, match="load_forecast, wind_forecast"):
        compute_features(
            spark,
            generate_market_data({"a": 1}).drop(
                columns=["wind_forecast", "load_forecast"]
            ),
        )


def test_hourly_resampling_preserves_rows_and_lag_alignment_across_outage(spark):
    market = (
        generate_market_data({"a": 200})
        .assign(price=np.arange(200.0))
        .drop(index=range(170, 180))
    )
    table = compute_features(spark, market, regularize=True)
    assert table["price_lag_24"].to_pylist() == pytest.approx(range(144, 176))


def test_drop_reason_report_counts_each_raw_row_once(spark):
    market = generate_market_data({"a": 202})
    market.loc[200, "ts"] = None
    market.loc[201, ["ts", "seq"]] = [hour(50), 999]
    for row, column in [
        (199, "price"),
        (0, "price"),
        (150, "price_de"),
        (180, "direct_radiation"),
    ]:
        market.loc[row, column] = None
    market.loc[181, ["relative_humidity_2m", "load_forecast"]] = None
    assert collect_sorted_tuples(
        quality.count_rows_by_drop_reason(from_pandas(spark, market))
    ) == [("a", 202, 1, 1, 168, 1, 1, 1, 1, 28)]
