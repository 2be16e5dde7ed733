"""Regression tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from spotwatt.queries import features, feeds, history
from spotwatt.settings import TASK_ROWS
from spotwatt.sources.feeds import PRICE_FEED
from tests.support import settings_of


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "lazy_query",
    [
        features.design_matrix,
        features.expanding_folds,
        features.baseline_cv,
        history.clip_report,
    ],
)
def test_short_zones_use_one_shuffle_and_no_python_udfs(
    spark, tiny_data, plan_of, lazy_query
):
    plan = plan_of(lazy_query(spark, tiny_data))
    assert count_shuffles(plan) == 1
    assert "Python" not in plan


def test_long_zones_shuffle_by_segment_and_avoid_single_partition(
    spark, tiny_data, plan_of
):
    with settings_of(spark, {TASK_ROWS: 100}):
        plan = plan_of(features.holdout_split(spark, tiny_data))
    assert re.search(r"hashpartitioning\(zone#\d+, _segment", plan)
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)


def test_scoring_rows_skip_percentile_computation(spark, tiny_data, plan_of):
    assert "percentile" in plan_of(features.feature_rows(spark, tiny_data))
    assert "percentile" not in plan_of(features.unlabelled_rows(spark, tiny_data))
    assert "percentile" not in plan_of(features.holdout_split(spark, tiny_data))


def test_partial_deduplication_runs_before_shuffle(spark, tiny_data, plan_of):
    plan = plan_of(feeds.load_feed_scan(spark, tiny_data))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    ("lazy_query", "n_shuffles"),
    [(feeds.join_load_forecast, 2), (feeds.join_generation_forecast, 3)],
)
def test_feed_joins_reuse_deduplication_partitioning(
    spark, tiny_data, plan_of, lazy_query, n_shuffles
):
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = plan_of(lazy_query(spark, tiny_data))
    assert "SortMergeJoin" in plan
    assert count_shuffles(plan) == n_shuffles


def test_year_filter_is_pushed_down_to_scan(spark, tiny_data, plan_of):
    plan = plan_of(PRICE_FEED.read(spark, tiny_data, years=[2023]), "formatted")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts.*LessThan\(ts", plan)


@pytest.mark.parametrize(
    "lazy_query", [history.missing_census, history.ordered_series, history.series_gaps]
)
def test_timestamp_strings_are_parsed_once(spark, tiny_data, plan_of, lazy_query):
    assert plan_of(lazy_query(spark, tiny_data)).count("RLIKE") == 1


def test_landed_price_scan_prunes_year_partitions_and_pushes_down_zone_filter(
    spark, tiny_data, plan_of
):
    landed_df = feeds.price_feed_landing(spark, tiny_data)
    plan = plan_of(landed_df.where("local_year = 2024 AND zone = 'FR'"), "formatted")
    assert re.search(r"PartitionFilters: .*local_year#\d+ = 2024", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(zone,FR\)", plan)
