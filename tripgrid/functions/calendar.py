"""Calendar parts read from the pickup text by character position.

The pickup clock is used exactly as written: no date parsing, no validation
and no time-zone conversion, so a session time zone never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit texts of the valid months, '01' to '12'.
MONTH_TEXTS = [f"{m:02d}" for m in range(1, 13)]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_at(text: Column | str, start: int, length: int) -> Column:
    """Int of the 1-based slice [start, start+length) if it is all ASCII digits, else NULL."""
    part = F.substring(_col(text), start, length)
    return F.when(part.rlike(f"^[0-9]{{{length}}}$"), part.cast("int"))


def year_of(text: Column | str) -> Column:
    """Characters 1-4 as an int."""
    return digits_at(text, 1, 4)


def month_of(text: Column | str) -> Column:
    """Characters 6-7 as an int (any two digits, so '13' gives 13)."""
    return digits_at(text, 6, 2)


def hour_of(text: Column | str) -> Column:
    """Characters 12-13 as an int; NULL for a bare date."""
    return digits_at(text, 12, 2)


def starts_with_year(text: Column | str, year: int | str) -> Column:
    """True when the text starts with the four-character year.

    Written as a prefix test on the raw column so that Parquet can use it as a
    pushed-down filter.
    """
    return _col(text).startswith(str(year))


def has_valid_month(text: Column | str) -> Column:
    """Characters 6-7 are one of '01' .. '12'."""
    return F.substring(_col(text), 6, 2).isin(MONTH_TEXTS)


def hour_in_window(text: Column | str, first: int, last: int) -> Column:
    """Characters 12-13 form an hour between first and last inclusive.

    When first > last the window wraps midnight (20 .. 2 means 20-23 and 0-2).
    """
    hours = list(range(first, last + 1)) if first <= last else list(range(first, 24)) + list(range(0, last + 1))
    return F.substring(_col(text), 12, 2).isin([f"{h:02d}" for h in hours])


def _calendar_year(text: Column | str) -> Column:
    """The year as an int, NULL for 0000, which the calendar lacks."""
    return F.nullif(year_of(text), F.lit(0))


def clock_time(text: Column | str) -> Column:
    """The pickup clock as a time without zone; NULL unless its digits form a valid date and time.

    Only the digits' places count: years at 1-4, then months, days, hours,
    minutes and seconds at 6, 9, 12, 15 and 18.
    """
    second = digits_at(text, 18, 2)
    parts = [_calendar_year(text), *(digits_at(text, at, 2) for at in (6, 9, 12, 15))]
    # A leap second would roll over into the next minute.
    return F.try_make_timestamp_ntz(*parts, F.when(second < 60, second))


def clock_day(text: Column | str) -> Column:
    """The day of the pickup clock; NULL unless the digits at 1-4, 6-7 and 9-10 form a valid date."""
    return F.try_make_timestamp_ntz(_calendar_year(text), digits_at(text, 6, 2), digits_at(text, 9, 2), F.lit(0), F.lit(0), F.lit(0)).cast("date")


def in_zone(utc_text: Column | str, zone: str) -> Column:
    """A UTC clock text as the clock of another zone shows it, with daylight saving; NULL if it is not a valid time.

    Independent of the session's time zone.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), clock_time(utc_text)).cast("string")
