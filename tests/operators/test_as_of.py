"""Tests for point-in-time backtests with records that arrive early, exactly at midnight or weeks late."""

import random
from datetime import timedelta

from spotwatt.market import FEATURES
from spotwatt.models.store import publish_model
from spotwatt.operators import as_of
from spotwatt.plans.ingest import read_feeds_with_fetch_time
from spotwatt.queries.scoring import as_of_backtest
from spotwatt.queries.scoring_sql import AS_OF_BACKTEST
from spotwatt.sources.tables import table_path
from tests.models.trees import generate_random_model
from tests.plans.feeds import build_feed_rows
from tests.support import (
    START,
    assert_same_rows,
    append_to_table,
    generate_market_data,
    run_sql,
)


def test_backtest_ignores_late_records_and_matches_hindsight_for_on_time_records(
    spark, tmp_path
):
    market = generate_market_data({"PUNCTUAL": 1100, "LATE": 260, "SPARSE": 220})
    rng = random.Random(0)
    market[list(market.select_dtypes("float"))] /= 30
    market["load_forecast"] /= 100
    # In this zone, a 24-row lookback spans several days.
    market.loc[market["zone"] == "SPARSE", "ts"] = START + (market["ts"] - START) * 5
    feeds = build_feed_rows(market)
    offshore = {"technology": "Wind Offshore", "forecast_mw": None}
    feeds["generation_feed"] += [
        row | offshore | {"seq": -1 - row["seq"]}
        for row in feeds["generation_feed"][::7]
    ]
    for name, rows in feeds.items():
        for row in rows:
            is_late = row["zone"] in ("LATE", "SPARSE") and rng.random() < (
                0.02 if "price" in name else 0.8
            )
            delay = rng.choice([-5, 0, 30, 100, 400]) if is_late else -48
            row["fetched_at"] = row.get("ts", START) + timedelta(hours=delay)
        append_to_table(tmp_path, name, rows)
    publish_model(
        spark,
        generate_random_model(FEATURES, n_trees=9),
        table_path(str(tmp_path), "saved_models"),
    )

    actual = as_of_backtest(spark, str(tmp_path)).toArrow()
    assert_same_rows(actual, run_sql(AS_OF_BACKTEST, tmp_path))
    rows = actual.to_pandas()
    match_rate = (
        (rows["as_of_price"] == rows["hindsight_price"]).groupby(rows["zone"]).mean()
    )
    assert (
        match_rate["PUNCTUAL"] == 1
        and match_rate["LATE"] < 0.8
        and rows["n_unknown"].max() > 0
    )


def test_feeds_are_assembled_once_and_only_features_are_materialized(
    spark, tmp_path, monkeypatch
):
    for name, rows in build_feed_rows(generate_market_data({"BE": 3})).items():
        append_to_table(tmp_path, name, [row | {"fetched_at": START} for row in rows])
    assemble_calls = []
    materialized = {}
    original_assemble = as_of.assemble
    monkeypatch.setattr(
        as_of,
        "assemble",
        lambda feeds: assemble_calls.append(feeds) or original_assemble(feeds),
    )
    monkeypatch.setattr(
        as_of, "materialize", lambda df, label: materialized.setdefault(label, df)
    )
    as_of.with_known_features(read_feeds_with_fetch_time(spark, str(tmp_path)))
    assert len(assemble_calls) == 1
    assert not {"price", "price_from", "cap"} & set(materialized["features"].columns)
