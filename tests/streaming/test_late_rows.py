"""Tests for how streaming jobs handle individual late-arriving rows."""

import json
import math
from datetime import date
from itertools import pairwise

import pytest

from spotwatt.market import FEATURES
from spotwatt.models.store import publish_model
from spotwatt.operators.features import build_feature_series
from spotwatt.queries import streams_sql
from spotwatt.sources.feeds import PRICE_FEED
from spotwatt.sources.keyed_table import ScanScope
from spotwatt.streaming.errors import DailyErrorStream
from spotwatt.streaming.feeds import FirstPriceStream
from spotwatt.streaming.live import LiveForecaster
from spotwatt.streaming.series import ForwardFilledLoadStream, PriceFeatureStream
from spotwatt.streaming.serving import RequestScorer
from tests.models.trees import generate_random_model, predict_row
from tests.plans.feeds import build_feed_rows
from tests.support import (
    START,
    assert_matches_sql,
    collect_column,
    from_pandas,
    hour,
    to_sorted_arrow,
    append_to_table,
    generate_market_data,
    make_df,
    collect_sorted_tuples,
)


def test_late_price_rewrites_only_nearby_rows(spark, tmp_path):
    dense = [
        {"seq": n, "zone": "DENSE", "ts": hour(n), "price": n % 37} for n in range(1500)
    ]
    daily = [
        {"seq": 2000 + n, "zone": "DAILY", "ts": hour(24 * n), "price": n % 11}
        for n in range(400)
    ]
    late_rows = [dense.pop(500), daily.pop(200)]
    job = PriceFeatureStream(spark, f"{tmp_path}/job")
    for batch in (dense + daily, late_rows):
        append_to_table(tmp_path, "price_feed", batch)
        job.catch_up(str(tmp_path))
    assert_matches_sql(job.result(), streams_sql.PRICE_FEATURES, tmp_path)
    rewritten_timestamps = collect_column(
        job.derived.changes(1).where("zone = 'DENSE'"), "ts"
    )
    assert rewritten_timestamps[0] == hour(500)
    assert rewritten_timestamps[-1] < hour(500 + 3 * 168)


def test_late_load_is_forward_filled_across_multi_month_gap(spark, tmp_path):
    def make_row(seq, zone, day, load):
        return {"seq": seq, "zone": zone, "ts": hour(24 * day), "load_forecast": load}

    loads = {0: 5, 40: 6, 200: 7}
    rows = [
        make_row(10 + 2 * day + n, zone, day, loads.get(day))
        for day in range(300)
        for n, zone in enumerate("AB")
    ]
    job = ForwardFilledLoadStream(spark, f"{tmp_path}/job")
    for batch in (rows, [make_row(1, "a", 100, 9), make_row(2, "B", 40, None)]):
        append_to_table(tmp_path, "load_feed", batch)
        job.catch_up(str(tmp_path))
    assert_matches_sql(job.result(), streams_sql.FORWARD_FILLED_LOAD, tmp_path)


def test_day_is_removed_from_error_metrics_when_its_only_forecast_is_retracted(
    spark, tmp_path
):
    def make_forecast(forecast_id, h, price):
        return {
            "forecast_id": forecast_id,
            "model_name": "m",
            "zone": "BE",
            "ts": hour(h),
            "predicted_price": price,
        }

    append_to_table(
        tmp_path,
        "price_feed",
        [{"seq": h, "zone": "be", "ts": hour(h), "price": 10} for h in (22, 23)],
    )
    job = DailyErrorStream(spark, f"{tmp_path}/job")
    for batch in (
        [make_forecast(1, 22, 13), make_forecast(2, 23, 14)],
        [make_forecast(3, 23, None)],
    ):
        append_to_table(tmp_path, "forecast_log", batch)
        job.catch_up(str(tmp_path))
    assert collect_sorted_tuples(job.result()) == [
        ("m", "BE", date(2024, 1, 1), 1, 3, 3)
    ]


def test_restart_fails_when_tables_exist_without_checkpoint(spark, tmp_path):
    job = FirstPriceStream(spark, f"{tmp_path}/job")
    job.readings[PRICE_FEED].put(
        make_df(spark, PRICE_FEED.schema, ("BE", hour(0), 1, 10)), commit=0
    )
    with pytest.raises(RuntimeError, match="no checkpoint"):
        job.start(str(tmp_path))


def test_running_scorer_switches_models_and_preserves_existing_predictions(
    spark, tmp_path
):
    features = dict.fromkeys(FEATURES, 1)

    def send_requests(*request_ids):
        # Synthetic scoring requests.
        rows = [
            {"request_id": req_id, "sent_at": START, "body": json.dumps(features)}
            for req_id in request_ids
        ]
        append_to_table(tmp_path, "score_requests", rows)

    old_model = publish_model(
        spark, generate_random_model(FEATURES, seed=1), f"{tmp_path}/models"
    )
    send_requests(1, 2)
    scorer = RequestScorer(
        spark, f"{tmp_path}/job", f"{tmp_path}/models", follow_models=True
    )
    query = scorer.start(str(tmp_path), every="100 milliseconds")
    try:
        query.processAllAvailable()
        new_model = publish_model(
            spark, generate_random_model(FEATURES, seed=2), f"{tmp_path}/models"
        )
        send_requests(2, 3, 3)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(
        scorer.result().select("request_id", "model_id", "predicted_price")
    ) == [
        (
            request_id,
            model.model_id,
            pytest.approx(math.exp(predict_row(model, features)) - 51),
        )
        for request_id, model in ((1, old_model), (2, old_model), (3, new_model))
    ]


def test_each_live_timestamp_is_forecast_once_or_reports_missing_inputs(
    spark, tmp_path
):
    market = generate_market_data({"BE": 700})
    market[list(market.select_dtypes("float"))] /= 30
    # These gaps are never backfilled: one hour with no rows, and weeks with no load forecast.
    market = market.drop(index=600)
    market.loc[100:680, "load_forecast"] = None
    model = publish_model(
        spark, generate_random_model(FEATURES, n_trees=9), f"{tmp_path}/models"
    )
    job = LiveForecaster(spark, f"{tmp_path}/job", f"{tmp_path}/models")
    feeds = build_feed_rows(market)
    feeds["load_feed"].append(
        {"seq": -1, "zone": "BE", "ts": hour(685), "load_forecast": -1e6}
    )

    def assign_batch(name, row):
        if name == "price_feed":
            return (
                2
                if row["ts"] >= hour(676)
                else int((row["zone"], row["ts"]) == ("FR", hour(300)))
            )
        return (
            2
            if row["seq"] == -1
            else int(name == "generation_feed" and row["ts"] >= hour(690))
        )

    states = []
    for batch_no in range(3):
        for name, rows in feeds.items():
            append_to_table(
                tmp_path,
                name,
                [row for row in rows if assign_batch(name, row) == batch_no],
            )
        states.append(
            {
                row["ts"]: row
                for row in job.catch_up(str(tmp_path)).toArrow().to_pylist()
            }
        )

    assert sorted(states[0]) == list(market["ts"])
    blocked = {
        ts: (row["status"], row["lacks"])
        for ts, row in states[0].items()
        if row["lacks"] and ts >= hour(168)
    }
    waiting = dict.fromkeys(
        map(hour, range(690, 700)), ("waiting", ["generation_feed"])
    )
    assert blocked == waiting | {
        hour(324): ("incomplete", ["price_fr_lag_24", "spread_be_fr_lag_24"])
    }
    for earlier, later in pairwise(states):
        assert all(
            later[ts] == row
            for ts, row in earlier.items()
            if row["status"] == "forecast"
        )
    for row in to_sorted_arrow(
        build_feature_series(from_pandas(spark, market)).rows()
    ).to_pylist():
        forecast = states[2][row["ts"]]
        assert forecast["predicted_price"] == pytest.approx(
            math.exp(predict_row(model, row)) - 51
        )
        assert (forecast["batch_no"], forecast["ahead_of_price"]) == (
            row["ts"] in blocked,
            row["ts"] >= hour(676),
        )
    assert {states[2][hour(h)]["status"] for h in range(700, 724)} == {"waiting"}


def test_backlog_is_forecast_without_scan_scope_filter(spark, tmp_path, monkeypatch):
    for name, rows in build_feed_rows(generate_market_data({"BE": 200})).items():
        append_to_table(tmp_path, name, rows)
    publish_model(spark, generate_random_model(FEATURES), f"{tmp_path}/models")
    monkeypatch.delattr(ScanScope, "filter")
    preds = (
        LiveForecaster(spark, f"{tmp_path}/job", f"{tmp_path}/models")
        .catch_up(str(tmp_path))
        .toArrow()
        .to_pylist()
    )
    assert sorted(row["ts"] for row in preds) == list(map(hour, range(224)))
    assert sorted(
        row["ts"] for row in preds if row["predicted_price"] is not None
    ) == list(map(hour, range(168, 200)))
