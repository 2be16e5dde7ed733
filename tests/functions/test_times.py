from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st

from spotwatt.functions import times
from tests.support import evaluate_column_function, parse_utc


def test_supported_timestamp_formats_parse_to_same_instant(spark):
    texts = [
        "2024-10-27 00:00",
        "2024-10-27T00:00",
        "2024-10-27 00:00:00",
        "2024-10-27T00:00Z",
        "2024-10-27T00:00:00Z",
        "2024-10-27 02:00+02:00",
        "2024-10-27 02:00:00+02:00",
        "2024-10-26T20:30:00-03:30",
    ]
    assert set(
        evaluate_column_function(spark, times.parse_instant, "STRING", texts)
    ) == {parse_utc("2024-10-27 00:00")}


def test_malformed_timestamps_parse_to_null(spark):
    # Synthetic, deliberately malformed timestamps.
    texts = [
        None,
        "",
        "NaT",
        "now",
        "2024-01-01",
        "31/12/2023 23:00",
        "2024-1-1 00:00",
        "2024-01-01 00:00:00.5",
    ]
    texts += [
        "2023-02-29 00:00",
        "2024-01-01 24:00",
        "2024-01-01 00:60",
        "2024-01-01 00:00:60",
        "2024-13-01 00:00",
    ]
    texts += [
        " 2024-01-01 00:00",
        "2024-01-01 00:00\n",
        "2024-01-01 00:00+01",
        "2024-01-01 00:00+25:00",
    ]
    assert set(
        evaluate_column_function(spark, times.parse_instant, "STRING", texts)
    ) == {None}


def test_ambiguous_dst_hour_keeps_distinct_utc_offsets(spark):
    instants = [parse_utc("2024-10-27 00:00"), parse_utc("2024-10-27 01:00")]
    assert evaluate_column_function(spark, times.local_hour, "TIMESTAMP", instants) == [
        2,
        2,
    ]
    formatted = evaluate_column_function(spark, times.local_text, "TIMESTAMP", instants)
    assert formatted == ["2024-10-27 02:00:00+02:00", "2024-10-27 02:00:00+01:00"]


def test_local_year_starts_one_hour_before_utc_year(spark):
    instants = [
        parse_utc("2023-12-31 22:59:59"),
        parse_utc("2023-12-31 23:00"),
        parse_utc("2024-12-31 22:45"),
        parse_utc("2024-12-31 23:00"),
    ]
    assert evaluate_column_function(spark, times.local_year, "TIMESTAMP", instants) == [
        2023,
        2024,
        2024,
        2025,
    ]
    in_2024 = evaluate_column_function(
        spark, lambda ts: times.in_local_years(ts, [2024]), "TIMESTAMP", instants
    )
    assert in_2024 == [False, True, True, False]
    assert evaluate_column_function(
        spark, times.local_month_start, "TIMESTAMP", instants[:2]
    ) == [date(2023, 12, 1), date(2024, 1, 1)]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    instants=st.lists(
        st.datetimes(
            datetime(1980, 1, 1), datetime(2036, 1, 1), timezones=st.just(UTC)
        ),
        min_size=40,
    ),
    tz=st.sampled_from(["Europe/Brussels", "Asia/Kolkata", "America/New_York"]),
)
def test_local_text_matches_python_and_round_trips(spark, instants, tz):
    formatted = evaluate_column_function(
        spark, lambda ts: times.local_text(ts, tz), "TIMESTAMP", instants
    )
    expected = [instant.astimezone(ZoneInfo(tz)).isoformat() for instant in instants]
    assert [datetime.fromisoformat(text).isoformat() for text in formatted] == expected
    assert (
        evaluate_column_function(
            spark, times.parse_exported_instant, "STRING", formatted
        )
        == instants
    )
