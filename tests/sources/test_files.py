import pytest

from spotwatt.sources import files
from spotwatt.sources.feeds import PRICE_FEED
from tests.support import (
    hour,
    append_to_table,
    make_prices_df,
    settings_of,
    make_df,
    collect_sorted_tuples,
    parse_utc,
)


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_round_trip_is_lossless_and_write_is_idempotent(spark, tmp_path, fmt):
    rows = [
        ("", parse_utc("2024-10-27 00:00"), 0.1 + 0.2),
        (' a,"b" \\', parse_utc("2024-10-27 01:00"), None),
        ("#é", parse_utc("2024-10-27 01:00:00.000250"), -1e-300),
        ("a\nb\r\n%0A%25", parse_utc("2024-10-27 02:00"), 1),
    ]
    for _ in range(2):
        df = make_df(spark, "zone STRING, ts TIMESTAMP, price DOUBLE", *rows)
        assert files.write_rows(df, f"{tmp_path}/table", fmt) == 4
    assert (
        collect_sorted_tuples(
            files.read_rows(spark, f"{tmp_path}/table").drop("ts_text")
        )
        == rows
    )


def test_empty_table_keeps_header(spark, tmp_path):
    assert files.write_rows(make_prices_df(spark), f"{tmp_path}/table") == 0
    assert (
        collect_sorted_tuples(
            files.read_rows(spark, f"{tmp_path}/table").select("zone", "ts", "price")
        )
        == []
    )


def test_single_market_file_gets_default_zone_and_sequence_numbers(spark, tmp_path):
    path = tmp_path / "market.csv"
    path.write_text(
        "price,timestamp\n5,2024-01-01 01:00:00+01:00\nNaN,2024-01-01 00:00:00\n7,soon\n"
    )
    df = files.read_market_rows(spark, [f"{tmp_path}/newer.csv", str(path)]).select(
        "seq", "zone", "ts", "price"
    )
    assert collect_sorted_tuples(df) == [
        (0, "BE", hour(0), 5),
        (1, "BE", hour(0), None),
        (2, "BE", None, 7),
    ]


@pytest.mark.parametrize("padded", ["a", "b"])
def test_sequence_numbers_follow_file_name_order_regardless_of_size(
    spark, tmp_path, padded
):
    row_counts = {"a": 1, "b": 1} | {padded: 300}
    for name, start_price in (("a", 0), ("b", row_counts["a"])):
        lines = [
            f"2024-01-01 00:00,{start_price + offset}\n"
            for offset in range(row_counts[name])
        ]
        (tmp_path / f"{name}.csv").write_text("timestamp,price\n" + "".join(lines))
    with settings_of(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        actual = collect_sorted_tuples(
            files.read_market_rows(spark, str(tmp_path)).select("seq", "price")
        )
    assert [price for _, price in actual] == list(range(301))


def test_unknown_columns_are_strings_unless_schema_is_inferred(spark, tmp_path):
    path = tmp_path / "market.csv"
    path.write_text("price,volume\n5,3\n")
    assert files.read_csv(spark, str(path)).dtypes == [
        ("price", "double"),
        ("volume", "string"),
    ]
    assert files.read_csv(spark, str(path), infer=True).dtypes == [
        ("price", "double"),
        ("volume", "int"),
    ]
    with pytest.raises(ValueError, match="none of the time columns"):
        files.read_rows(spark, str(path))


def test_missing_input_error_lists_all_candidate_paths(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no market table at .*one or .*two"):
        files.read_market_rows(spark, [f"{tmp_path}/one", f"{tmp_path}/two"])


def test_feed_read_filters_by_zone_and_local_year(spark, tmp_path):
    rows = [("be", hour(-2)), ("be", hour(-1)), ("FR", hour(0))]
    append_to_table(
        tmp_path,
        "price_feed",
        [{"seq": seq, "zone": zone, "ts": ts} for seq, (zone, ts) in enumerate(rows)],
    )
    assert collect_sorted_tuples(
        PRICE_FEED.read(spark, str(tmp_path), years=[2024], zones=["Be"])
    ) == [("BE", hour(-1), 1, None)]
