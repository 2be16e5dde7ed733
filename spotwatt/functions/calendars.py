"""Public holiday and weekend expressions, computed per row to avoid joining or maintaining a calendar table."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    datediff,
    dayofmonth,
    floor,
    lit,
    make_date,
    next_day,
    weekday,
    when,
)

from spotwatt.functions.columns import ColumnOrName, as_column
from spotwatt.market import MARKET_TZ

_SATURDAY = 5


def easter_sunday(year: Column) -> Column:
    """Compute Gregorian Easter: the Sunday after the first ecclesiastical full moon on or after 21 March."""
    metonic_year = year % 19
    century = floor(year / 100)
    century_correction = century - floor(century / 4) - floor((8 * century + 13) / 25)
    moon_offset = (century_correction + 19 * metonic_year + 15) % 30
    days_to_full_moon = moon_offset - floor(
        (moon_offset + floor(metonic_year / 11)) / 29
    )
    equinox = make_date(year, lit(3), lit(21))
    return next_day(date_add(equinox, days_to_full_moon.cast("int")), "Sunday")


def is_weekend(day: ColumnOrName) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return weekday(day) >= _SATURDAY


@dataclass(frozen=True)
class Calendar:
    """A market's time zone and its public holidays.

    Holidays are defined as annual (month, day) pairs, day offsets from Easter Sunday, or one-off dates.
    """

    tz: str
    fixed_holidays: tuple[tuple[int, int], ...] = ()
    days_after_easter: tuple[int, ...] = ()
    single_holidays: tuple[date, ...] = ()

    def is_holiday(self, day: ColumnOrName) -> Column:
        """Return whether the local date is a public holiday."""
        month_day_keys = [
            100 * month + day_of_month for month, day_of_month in self.fixed_holidays
        ]
        return (
            (100 * F.month(day) + dayofmonth(day)).isin(month_day_keys)
            | datediff(day, easter_sunday(F.year(day))).isin(
                list(self.days_after_easter)
            )
            | as_column(day).isin(list(self.single_holidays))
        )

    def day_kind(self, day: ColumnOrName) -> Column:
        """Classify the local date as ``holiday``, ``weekend`` or ``workday``, in that order of precedence."""
        return (
            when(self.is_holiday(day), "holiday")
            .when(is_weekend(day), "weekend")
            .otherwise("workday")
        )


# Belgian public holidays. Fixed: New Year, Labour Day, National Day, Assumption, All Saints, Armistice and
# Christmas. Movable: Easter Sunday and Monday, Ascension, Whit Sunday and Monday.
BELGIUM = Calendar(
    tz=MARKET_TZ,
    fixed_holidays=((1, 1), (5, 1), (7, 21), (8, 15), (11, 1), (11, 11), (12, 25)),
    days_after_easter=(0, 1, 39, 49, 50),
)
