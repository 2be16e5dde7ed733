"""Tests that ZoneSeries matches per-zone pandas results regardless of how zones are segmented."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from spotwatt.operators import series as series_module
from spotwatt.operators.series import ZoneSeries, split_by_zone_size
from spotwatt.settings import BROADCAST_CELLS, TASK_ROWS
from tests.support import (
    START,
    assert_same_rows,
    collect_column,
    from_pandas,
    hour,
    make_prices_df,
    settings_of,
    make_df,
)

LOOKBACK = 9


def generate_edge_case_deliveries(seed):
    """Generate dense, sparse, single-row and all-null zones, with duplicate timestamps and long outages."""
    rng = np.random.default_rng(seed)
    minutes_by_zone = {
        "hub": rng.integers(0, 1500, 600),
        "sparse": rng.integers(0, 5000, 90) * 60,
        "lone": [7],
        "blank": np.arange(70) * 15,
        "copies": [5] * 80,
    }
    zones = [
        pd.DataFrame({"zone": zone, "ts": START + pd.to_timedelta(minutes, "min")})
        for zone, minutes in minutes_by_zone.items()
    ]
    pdf = pd.concat(zones, ignore_index=True).sample(frac=1, random_state=seed)
    pdf["seq"] = rng.permutation(len(pdf))
    is_missing = (
        (rng.random(len(pdf)) < 0.1)
        | pdf["ts"].between(hour(5), hour(14))
        | (pdf["zone"] == "blank")
    )
    pdf["price"] = np.where(is_missing, np.nan, rng.normal(50, 40, len(pdf)).round())
    pdf.loc[rng.random(len(pdf)) < 0.02, "ts"] = pd.NaT
    return pdf


def compute_with_pandas(deliveries_pdf):
    pdf = deliveries_pdf.dropna(subset="ts").sort_values(["zone", "ts", "seq"])
    pdf = pdf.assign(
        copies=pdf.groupby(["zone", "ts"])["seq"].transform("size")
    ).drop_duplicates(["zone", "ts"])
    prices = pdf.groupby("zone")["price"]
    return pdf.assign(
        cap=prices.transform("quantile", 0.9),
        earlier=prices.ffill(),
        later=prices.bfill(),
        lagged=prices.transform(
            lambda zone_prices: zone_prices.ffill().shift(LOOKBACK)
        ),
        mean=prices.transform(
            lambda zone_prices: zone_prices.shift(2).rolling(4).mean()
        ),
        row_no=prices.cumcount() + 1,
        n_rows=prices.transform("size"),
    )


def compute_with_spark(deliveries_df):
    series = ZoneSeries.of(deliveries_df, lookback=LOOKBACK, count_as="copies")
    return (
        series.with_quantile({"cap": "price"}, 0.9)
        .with_nearest(before={"earlier": "price"}, after={"later": "price"})
        .with_columns(
            {
                "lagged": series.lag("earlier", LOOKBACK),
                "mean": series.rolling(avg, "price", 5, 2),
            }
        )
        .numbered()
        .rows()
    )


@pytest.mark.parametrize(
    ("seed", "settings"),
    [
        (1, {}),
        (2, {TASK_ROWS: 400}),
        (3, {TASK_ROWS: 8}),
        (4, {TASK_ROWS: 60, BROADCAST_CELLS: 0}),
    ],
    ids=[
        "whole-zones",
        "hub-in-segments",
        "segments-shorter-than-the-lookback",
        "without-broadcast",
    ],
)
def test_series_matches_pandas(spark, seed, settings):
    deliveries_pdf = generate_edge_case_deliveries(seed)
    with settings_of(spark, settings):
        actual = compute_with_spark(from_pandas(spark, deliveries_pdf)).toArrow()
    assert_same_rows(
        actual,
        pa.Table.from_pandas(compute_with_pandas(deliveries_pdf), preserve_index=False),
    )


def test_long_zone_segments_stay_within_task_row_limit(spark):
    with settings_of(spark, {TASK_ROWS: 200}):
        series = ZoneSeries.of(
            make_prices_df(spark, hub=range(3000), small=range(200)), lookback=24
        )
    assert set(collect_column(series.short, "zone")) == {"small"}
    assert series.long.groupBy("_segment").count().agg(F.max("count")).first()[0] <= 200


def test_split_falls_back_to_join_above_max_listed_zones(spark, monkeypatch):
    monkeypatch.setattr(series_module, "MAX_LISTED_ZONES", 1)
    with settings_of(spark, {TASK_ROWS: 2}):
        short_df, long_df = split_by_zone_size(
            make_prices_df(spark, a=[1, 2, 3], b=[1, 2, 3], c=[1, 2])
        )
    assert (collect_column(short_df, "zone"), collect_column(long_df, "zone")) == (
        list("cc"),
        list("aaabbb"),
    )


def test_lag_beyond_lookback_raises(spark):
    series = ZoneSeries.of(make_prices_df(spark, a=[1]), lookback=24)
    with pytest.raises(ValueError, match="25 rows back"):
        series.lag("price", 25)
    with pytest.raises(ValueError, match="1 rows back"):
        series.where(col("price") > 0).lag("price", 1)


def test_long_zone_with_only_null_timestamps_yields_no_rows(spark, layout):
    df = make_df(
        spark,
        "zone STRING, ts TIMESTAMP, seq LONG, price DOUBLE",
        *[("a", None, n, 1) for n in range(9)]
    )
    assert compute_with_spark(df).isEmpty()
