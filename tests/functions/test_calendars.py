from datetime import date, timedelta

from dateutil.easter import easter

from spotwatt.functions.calendars import BELGIUM, Calendar, easter_sunday
from tests.support import evaluate_column_function


def test_easter_sunday_matches_dateutil(spark):
    years = range(1583, 4100)
    assert evaluate_column_function(spark, easter_sunday, "INT", years) == [
        easter(year) for year in years
    ]


def test_flags_belgian_holidays_in_2024(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    flags = evaluate_column_function(spark, BELGIUM.is_holiday, "DATE", days)
    holidays = " ".join(
        f"{day:%m-%d}" for day, is_holiday in zip(days, flags) if is_holiday
    )
    assert (
        holidays
        == "01-01 03-31 04-01 05-01 05-09 05-19 05-20 07-21 08-15 11-01 11-11 12-25"
    )


def test_holiday_takes_precedence_over_weekend(spark):
    days = [date(2024, 7, 19), date(2024, 7, 20), date(2024, 7, 21)]
    assert evaluate_column_function(spark, BELGIUM.day_kind, "DATE", days) == [
        "workday",
        "weekend",
        "holiday",
    ]


def test_custom_calendar_uses_only_configured_holidays(spark):
    calendar = Calendar("Europe/London", single_holidays=(date(2023, 5, 8),))
    assert evaluate_column_function(
        spark, calendar.is_holiday, "DATE", [date(2023, 5, 8), date(2023, 7, 21)]
    ) == [True, False]
