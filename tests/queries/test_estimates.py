"""Check that approximate results are within their stated error bounds of the exact results."""

import math

import numpy as np
import pytest

from spotwatt.queries import features, feeds, history
from spotwatt.queries.feeds_sql import LOCAL_TS
from spotwatt.queries.history_sql import SERIES
from spotwatt.sources.feeds import FEEDS
from tests.support import run_sql

MONTH_START = f"date_trunc('month', {LOCAL_TS})::DATE AS month_start"


def assert_near_rank(estimate, values, quantile):
    sorted_values = np.sort(values.dropna())
    if len(sorted_values) == 0:
        assert math.isnan(estimate)
        return
    min_rank = max(1, math.floor((quantile - 0.001) * len(sorted_values)))
    max_rank = min(
        len(sorted_values), math.ceil((quantile + 0.001) * len(sorted_values)) + 1
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_price_quantiles_are_within_rank_error(spark, small_data):
    zone_groups = run_sql(SERIES, small_data).to_pandas().groupby("zone")
    actual_pdf = history.approx_price_quantiles(spark, small_data).toArrow().to_pandas()
    assert len(actual_pdf) == 4 * len(zone_groups)
    for row in actual_pdf.itertuples():
        values = zone_groups.get_group(row.zone)[row.measure]
        assert row.n_values == values.count()
        assert_near_rank(row.q99, values, 0.99)
        assert_near_rank(row.q995, values, 0.995)


def test_target_is_clipped_exactly_at_approx_cap(spark, small_data):
    actual_pdf = features.approx_clip_target(spark, small_data).toArrow().to_pandas()
    assert len(actual_pdf) == len(run_sql(SERIES, small_data))
    for _, zone_pdf in actual_pdf.groupby("zone"):
        [cap] = zone_pdf["cap"].unique()
        assert_near_rank(cap, zone_pdf["price"], 0.99)
        np.testing.assert_array_equal(
            zone_pdf["target"], zone_pdf["price"].clip(*sorted([-50, cap]))
        )


def test_approx_distinct_key_counts_are_within_five_percent(spark, small_data):
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{feed.table}' AS feed, {MONTH_START}, count(*) AS n_rows,
            count(DISTINCT (upper(zone), {", ".join(feed.keys[1:])})) AS n_keys FROM {feed.table} GROUP BY ALL"""
        for feed in FEEDS
    )
    exact_counts = {
        (row["feed"], row["month_start"]): row
        for row in run_sql(counts_sql, small_data).to_pylist()
    }
    approx_counts = feeds.approx_feed_census(spark, small_data).collect()
    assert len(approx_counts) == len(exact_counts)
    for row in approx_counts:
        assert row.n_rows == exact_counts[row.feed, row.month_start]["n_rows"]
        assert row.n_keys == pytest.approx(
            exact_counts[row.feed, row.month_start]["n_keys"], rel=0.05, abs=2
        )
        assert 1 <= row.n_keys <= row.n_rows
        assert row.repeat_share == 1 - row.n_keys / row.n_rows
