import itertools
import math

import pytest

from spotwatt.market import FEATURES
from spotwatt.models import forecasting, scoring, store
from spotwatt.models.reports import rank_models
from tests.models.trees import generate_random_model, predict_row
from tests.support import (
    from_pandas,
    hour,
    to_sorted_arrow,
    generate_market_data,
    rmse,
    make_df,
    collect_sorted_tuples,
)

FEATURE_NAMES = ["price_lag_24", "day_of_week", "temperature_2m"]


@pytest.fixture
def rows(spark):
    grid = [
        ("a", hour(n), *values, n - 52)
        for n, values in enumerate(itertools.product(range(4), repeat=3))
    ]
    schema = "zone STRING, ts TIMESTAMP, temperature_2m DOUBLE, price_lag_24 DOUBLE, day_of_week INT, target DOUBLE"
    return make_df(spark, schema, *grid)


def test_batch_scoring_matches_row_by_row_traversal_including_at_thresholds(rows):
    model = generate_random_model(FEATURE_NAMES)
    scored = to_sorted_arrow(scoring.score(rows, model)).to_pylist()
    assert len(scored) == 64
    for row in scored:
        assert row["prediction_log"] == pytest.approx(predict_row(model, row))
        assert row["predicted_price"] == pytest.approx(
            math.exp(predict_row(model, row)) - 51
        )


def test_align_zero_fills_missing_features_warns_once_and_does_not_leak_target(
    rows, caplog
):
    model = generate_random_model(
        ["gas_index", "price_lag_24", "target", "wind_forecast"], model_id=7
    )
    last_row = to_sorted_arrow(
        scoring.align(rows, {model.model_id: model.feature_names})
    ).to_pylist()[-1]
    assert (last_row["features"], last_row["n_absent"]) == ([0, 3, 0, 0], 3)
    assert caplog.messages == [
        "model 7: absent features are filled with 0: gas_index, target, wind_forecast"
    ]


def test_null_feature_yields_null_prediction(spark):
    df = make_df(spark, "price_lag_24 DOUBLE", (None,))
    assert collect_sorted_tuples(
        scoring.score(df, generate_random_model(["price_lag_24"]))
    ) == [(None, None, None)]


def test_loss_curve_matches_rmse_of_each_truncated_ensemble(rows):
    model = generate_random_model(FEATURE_NAMES)
    labelled = [row for row in rows.toArrow().to_pylist() if row["target"] > -51]
    expected = [
        rmse(
            [
                predict_row(model.first_trees(n_trees), row)
                - math.log(row["target"] + 51)
                for row in labelled
            ]
        )
        for n_trees in range(1, model.n_trees + 1)
    ]
    assert [
        loss for _, _, loss in collect_sorted_tuples(scoring.loss_curves(rows, [model]))
    ] == pytest.approx(expected)


def test_model_round_trip_preserves_trees_feature_order_and_offset(spark, tmp_path):
    model = generate_random_model(FEATURE_NAMES, target_offset=500.0)
    store.save_model(
        spark,
        generate_random_model(FEATURE_NAMES[:1], seed=1, model_id=9),
        f"{tmp_path}/model",
    )
    store.save_model(spark, model, f"{tmp_path}/model")
    assert store.load_model(spark, f"{tmp_path}/model") == model


def test_load_model_returns_latest_published_model(spark, tmp_path):
    published = [
        store.publish_model(
            spark, generate_random_model(FEATURE_NAMES, seed), f"{tmp_path}/models"
        )
        for seed in (1, 2)
    ]
    assert [model.model_id for model in published] == [1, 2]
    assert list(store.load_model_groups(spark, f"{tmp_path}/models")) == [published]
    assert store.load_model(spark, f"{tmp_path}/models") == published[1]


def test_load_model_raises_for_missing_or_oversized_model(spark, tmp_path, monkeypatch):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        store.load_model(spark, f"{tmp_path}/model")
    with pytest.raises(FileNotFoundError, match="no saved model"):
        store.load_model(spark, str(tmp_path))
    store.save_model(spark, generate_random_model(FEATURE_NAMES), f"{tmp_path}/model")
    monkeypatch.setattr(store, "MAX_NODES", 3)
    with pytest.raises(ValueError, match="too large"):
        store.load_model(spark, f"{tmp_path}/model")


def test_models_are_ranked_in_groups_when_total_nodes_exceed_limit(
    spark, rows, tmp_path, monkeypatch
):
    path = f"{tmp_path}/models"
    models = [
        store.publish_model(spark, generate_random_model(FEATURE_NAMES, seed), path)
        for seed in (1, 2, 3)
    ]
    expected_ranking = collect_sorted_tuples(rank_models(rows, [models]))
    monkeypatch.setattr(store, "MAX_NODES", len(models[0].nodes) + len(models[1].nodes))
    assert list(store.load_model_groups(spark, path)) == [models[:2], models[2:]]
    assert (
        collect_sorted_tuples(rank_models(rows, store.load_model_groups(spark, path)))
        == expected_ranking
    )
    monkeypatch.setattr(store, "MAX_NODES", 0)
    assert store.load_feature_orders(spark, path) == dict.fromkeys(
        (1, 2, 3), list(FEATURE_NAMES)
    )


def test_only_first_day_after_last_known_price_is_scored(spark):
    market = generate_market_data({"a": 200, "never-priced": 1})
    market.loc[174:, "price"] = None
    forecast = to_sorted_arrow(
        forecasting.forecast_unpriced(
            from_pandas(spark, market), generate_random_model(FEATURE_NAMES)
        )
    )
    assert forecast["status"].to_pylist() == ["scored"] * 24 + ["incomplete"] * 3
    assert forecast["n_missing"].to_pylist() == [0] * 24 + [6, 6, 12]
    assert (
        forecast["predicted_price"].is_valid().to_pylist() == [True] * 24 + [False] * 3
    )


def test_recursive_backtest_does_not_leak_holdout_prices(spark):
    model = generate_random_model(FEATURES[-5:], n_trees=9)
    market = generate_market_data({"a": 250, "short": 30})
    market["price"] /= 50
    perturbed_market = market.assign(
        price=market["price"].where(market.index < 178, -40)
    )
    baseline = to_sorted_arrow(
        forecasting.backtest_recursively(from_pandas(spark, market), model)
    )
    perturbed = to_sorted_arrow(
        forecasting.backtest_recursively(from_pandas(spark, perturbed_market), model)
    )
    assert (
        baseline["round_no"].to_pylist()
        == [1] * 24 + [2] * 24 + [3] * 24 + [2] * 6 + [3] * 24
    )
    assert (
        baseline["predicted_price"].is_valid().to_pylist() == [True] * 72 + [False] * 30
    )
    assert baseline["predicted_price"] == perturbed["predicted_price"]
