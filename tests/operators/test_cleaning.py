import pytest

from spotwatt.operators import cleaning, grid
from spotwatt.operators.series import ZoneSeries
from tests.support import (
    collect_column,
    hour,
    make_prices_df,
    make_df,
    collect_sorted_tuples,
)

DELIVERY_SCHEMA = "zone STRING, ts TIMESTAMP, seq LONG, price DOUBLE"


def test_interpolates_gaps_linearly_and_fills_edges_with_nearest_value(spark, layout):
    series = ZoneSeries.of(
        make_prices_df(spark, a=[None, 10, None, None, 40, None], b=[None] * 5)
    )
    assert (
        collect_column(cleaning.interpolate(series).rows(), "price")
        == [10, 10, 20, 30, 40, 40] + [None] * 5
    )


def test_interpolates_by_row_position_not_timestamp(spark):
    df = make_df(
        spark,
        DELIVERY_SCHEMA,
        ("a", hour(0), 1, 0),
        ("a", hour(1), 2, None),
        ("a", hour(10), 3, 30),
    )
    assert collect_column(cleaning.interpolate(ZoneSeries.of(df)).rows(), "price") == [
        0,
        15,
        30,
    ]


def test_interpolation_report_includes_gap_type_and_length(spark, layout):
    series = ZoneSeries.of(
        make_prices_df(spark, a=[None, 10, None, None, 40, None], b=[None])
    )
    assert collect_sorted_tuples(
        cleaning.report_interpolated_cells(series).drop("measure")
    ) == [
        ("a", hour(0), "leading", 1, 10),
        ("a", hour(2), "inner", 2, 20),
        ("a", hour(3), "inner", 2, 30),
        ("a", hour(5), "trailing", 1, 40),
        ("b", hour(0), "empty", 1, None),
    ]


def test_each_zone_is_clipped_at_its_own_quantile(spark, layout):
    series = ZoneSeries.of(
        make_prices_df(
            spark, a=[-120, 10, 20, 30, 1000, None], all_below_the_floor=[-100, -60]
        )
    )
    clipped = collect_column(cleaning.clip_prices(series).rows(), "price")
    assert clipped == pytest.approx([-50, 10, 20, 30, 980.6, None, -60.2, -60])


def test_clipping_summary_counts_clipped_values(spark):
    series = ZoneSeries.of(make_prices_df(spark, a=[-120, -50, 20, 30, 1000], b=[None]))
    populated_summary, all_null_summary = collect_sorted_tuples(
        cleaning.summarize_clipping(series)
    )
    assert populated_summary == pytest.approx(("a", "price", -50, 980.6, 1, 1))
    assert all_null_summary == ("b", "price", None, None, 0, 0)


@pytest.fixture
def uneven(spark):
    observations = [
        (0.5, 1, 1),
        (1, 3, 2),
        (1, 2, None),
        (1.25, 4, 3),
        (2.25, 5, 4),
        (5, 6, 5),
        (6.5, 7, 6),
    ]
    rows = [("a", hour(offset), seq, price) for offset, seq, price in observations]
    return make_df(
        spark, DELIVERY_SCHEMA, *rows, ("a", None, 8, 7), ("mid-hour", hour(0.25), 9, 8)
    )


def test_resample_hourly_emits_every_whole_hour_in_range(uneven):
    assert collect_sorted_tuples(grid.resample_hourly(uneven)) == [
        ("a", hour(1), True, None),
        ("a", hour(2), False, None),
        ("a", hour(3), False, None),
        ("a", hour(4), False, None),
        ("a", hour(5), True, 5),
        ("a", hour(6), False, None),
    ]


def test_find_gaps_reports_intervals_longer_than_one_hour(uneven):
    assert collect_sorted_tuples(grid.find_gaps(uneven)) == [
        ("a", hour(2.25), hour(5), 2),
        ("a", hour(5), hour(6.5), 1),
    ]
