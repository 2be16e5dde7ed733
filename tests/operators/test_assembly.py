import pytest

from spotwatt.operators import assembly, quality
from spotwatt.operators.dedup import first_per_key, first_with_count
from spotwatt.sources.feeds import GENERATION_FEED, LOAD_FEED, PRICE_FEED
from tests.support import hour, make_df, collect_sorted_tuples

NAN = float("nan")


def deliveries(spark, feed, *rows):
    return feed.deliveries(make_df(spark, feed.schema, *rows))


def test_deduplication_keeps_entire_first_record_and_ignores_zone_case(spark):
    prices_df = deliveries(
        spark,
        PRICE_FEED,
        ("BE", hour(0), 2, 5),
        ("be", hour(0), 1, NAN),
        ("Be", hour(0), 3, 6),
    )
    assert collect_sorted_tuples(first_per_key(prices_df)) == [("BE", hour(0), 1, None)]
    assert collect_sorted_tuples(first_per_key(prices_df, descending=True)) == [
        ("BE", hour(0), 3, 6)
    ]
    assert collect_sorted_tuples(first_with_count(prices_df, "copies")) == [
        ("BE", hour(0), 1, None, 3)
    ]
    assert collect_sorted_tuples(quality.find_revisions(prices_df, "price")) == [
        ("BE", hour(0), 3, 3, None, 6, 5, 6)
    ]


@pytest.mark.parametrize(
    "layout", ["whole-zones", "segments-without-broadcast"], indirect=True
)
def test_neighbor_prices_join_on_exact_timestamp(spark, layout):
    home_rows = [("BE", hour(0), 1, 10), ("BE", hour(0.25), 2, None)]
    neighbor_rows = [
        ("FR", hour(0), 4, 21),
        ("fr", hour(0), 3, 20),
        ("DE_LU", hour(0.25), 5, 30),
        ("NL", hour(1), 6, 40),
    ]
    market_df = assembly.assemble(
        assembly.RawFeeds(deliveries(spark, PRICE_FEED, *home_rows, *neighbor_rows))
    )
    assert market_df.columns == [
        "zone",
        "ts",
        "price",
        "price_fr",
        "price_de",
        "price_nl",
    ]
    assert collect_sorted_tuples(market_df) == [
        ("BE", hour(0), 10, 20, None, None),
        ("BE", hour(0.25), None, None, 30, None),
    ]


def test_sub_hourly_load_is_downsampled_and_null_load_counts_as_matched(spark):
    prices_df = deliveries(
        spark, PRICE_FEED, *[("BE", hour(i), i, 10) for i in range(3)]
    )
    quarter_hour_rows = [("BE", hour(i / 4), i, i + 1) for i in range(4)]
    load_df = deliveries(
        spark,
        LOAD_FEED,
        *quarter_hour_rows,
        ("BE", hour(1), 9, None),
        ("XX", hour(2), 10, 7)
    )
    joined_df = assembly.add_load(
        assembly.exclude_neighbor_zones(prices_df), load_df
    ).drop("zone", "price")
    assert collect_sorted_tuples(joined_df) == [
        (hour(0), 1, True),
        (hour(1), None, True),
        (hour(2), None, False),
    ]


def test_generation_totals(spark):
    hourly_outputs = [
        {"Wind Onshore": 100, "Wind Offshore": 50, "Solar": 7},
        {"Wind Onshore": 100, "Wind Offshore": None, "Solar": None},
        {"Wind Onshore": None, "Wind Offshore": NAN, "Solar": 1, "Rooftop Solar": 2},
        {"Wind and Solar park": 9},
        {"small wind": 3, "Hydro River": 4},
    ]
    rows = [
        ("BE", hour(i), technology, 1, mw)
        for i, outputs in enumerate(hourly_outputs)
        for technology, mw in outputs.items()
    ]
    generation_df = deliveries(
        spark, GENERATION_FEED, *rows, ("BE", hour(0), "Wind Onshore", 2, 999)
    )
    assert collect_sorted_tuples(
        assembly.aggregate_solar_and_wind(
            assembly.deduplicate_feed(generation_df)
        ).drop("zone")
    ) == [
        (hour(0), 7, 150, 1, 2),
        (hour(1), None, 100, 1, 2),
        (hour(2), 3, 0, 2, 2),
        (hour(3), None, 9, 0, 1),
        (hour(4), None, None, 0, 0),
    ]
