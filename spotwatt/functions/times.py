"""Timestamp parsing and time zone conversion.

Rows are joined, ordered and deduplicated by UTC timestamp. Local time is used only for calendar fields and
formatting, because the 02:00 hour occurs twice when daylight saving time (DST) ends.
"""

from collections.abc import Iterable
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    octet_length,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from spotwatt.functions.columns import ColumnOrName, any_of, as_column
from spotwatt.market import MARKET_TZ

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
WEEK_SECONDS = 7 * DAY_SECONDS

_MICROS_PER_SECOND = 1_000_000
_TIMESTAMP_PATTERN = r"^\d\d\d\d-\d\d-\d\d[ T]\d\d:\d\d(?::\d\d)?(?:[+-]\d\d:\d\d|Z)?\z"
_SUBSECOND_TIMESTAMP_PATTERN = (
    r"^\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\.\d{1,6}[+-]\d\d:\d\d\z"
)
_FULL_TIMESTAMP_LENGTH = len("2024-10-27 02:00:00+02:00")


def parse_instant(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD[ T]HH:MM[:SS][Z|±HH:MM]`` as a timestamp, or null if invalid. No offset means UTC."""
    text = as_column(text)
    # A plain cast would accept looser formats and interpret a time without an offset in the session time zone.
    seconds = when(substring(text, 17, 1) == ":", substring(text, 17, 3)).otherwise(
        ":00"
    )
    offset = when(
        substring(text, -6, 1).isin("+", "-"), substring(text, -6, 6)
    ).otherwise("Z")
    with_defaults = concat(substring(text, 1, 16), seconds, offset)
    normalized = when(octet_length(text) == _FULL_TIMESTAMP_LENGTH, text).otherwise(
        with_defaults
    )
    return when(text.rlike(_TIMESTAMP_PATTERN), normalized.try_cast("timestamp"))


def parse_exported_instant(text: ColumnOrName) -> Column:
    """Parse like :func:`parse_instant`, but also accept the fractional seconds that :func:`local_text` writes."""
    text = as_column(text)
    return coalesce(
        parse_instant(text),
        when(text.rlike(_SUBSECOND_TIMESTAMP_PATTERN), text.try_cast("timestamp")),
    )


def time_slot(ts: ColumnOrName, slot_seconds: int) -> Column:
    """Return the index of the timestamp's time slot, counting slots of ``slot_seconds`` from the Unix epoch."""
    return floor(unix_seconds(ts) / slot_seconds)


def slot_start(slot: ColumnOrName, slot_seconds: int) -> Column:
    """Return the start timestamp for a slot index from :func:`time_slot`."""
    return timestamp_seconds(as_column(slot).cast("long") * slot_seconds)


def add_seconds(ts: ColumnOrName, seconds: int) -> Column:
    """Add elapsed seconds to the timestamp, regardless of DST transitions."""
    return timestamp_micros(unix_micros(ts) + seconds * _MICROS_PER_SECOND)


def is_whole_hour(ts: ColumnOrName) -> Column:
    """Return whether the timestamp falls on a UTC hour boundary."""
    return unix_micros(ts) % (HOUR_SECONDS * _MICROS_PER_SECOND) == 0


def local_date(ts: ColumnOrName, tz: str = MARKET_TZ) -> Column:
    """Return the timestamp's date in the given time zone."""
    return date_from_unix_date(
        time_slot(from_utc_timestamp(ts, tz), DAY_SECONDS).cast("int")
    )


def local_hour(ts: ColumnOrName, tz: str = MARKET_TZ) -> Column:
    """Return the hour of the day (0 to 23) in the given time zone."""
    return pmod(time_slot(from_utc_timestamp(ts, tz), HOUR_SECONDS), 24).cast("int")


def local_month_start(ts: ColumnOrName, tz: str = MARKET_TZ) -> Column:
    """Return the first day of the timestamp's month in the given time zone."""
    return trunc(local_date(ts, tz), "month")


def local_year(ts: ColumnOrName, tz: str = MARKET_TZ) -> Column:
    """Return the timestamp's year in the given time zone."""
    return F.year(local_date(ts, tz))


def local_text(ts: ColumnOrName, tz: str = MARKET_TZ) -> Column:
    """Local time with its offset, as in ``2024-10-27 02:00:00+02:00``; fractions of a second are kept."""
    local_micros = unix_micros(from_utc_timestamp(ts, tz))
    local_ts = timestamp_add(
        "microsecond", local_micros, lit("1970-01-01").cast("timestamp_ntz")
    )
    offset_minutes = (local_micros - unix_micros(ts)) / (60 * _MICROS_PER_SECOND)
    return concat(
        local_ts.cast("string"),
        when(offset_minutes < 0, "-").otherwise("+"),
        _pad_two_digits(F.abs(offset_minutes) / 60),
        lit(":"),
        _pad_two_digits(F.abs(offset_minutes) % 60),
    )


def _pad_two_digits(number: Column) -> Column:
    return lpad(floor(number).cast("string"), 2, "0")


def in_local_years(
    ts: ColumnOrName, years: Iterable[int], tz: str = MARKET_TZ
) -> Column:
    """Return whether the timestamp falls in one of the local years. Literal bounds allow predicate pushdown."""
    ts, tzinfo = as_column(ts), ZoneInfo(tz)
    return any_of(
        (ts >= datetime(year, 1, 1, tzinfo=tzinfo))
        & (ts < datetime(year + 1, 1, 1, tzinfo=tzinfo))
        for year in sorted(set(years))
    )
