"""Calendar helpers that do not depend on the session time zone."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import ColumnOrName

# Maps a year to its holiday dates, keyed by holiday name.
HolidayCalendar = Callable[[int], Mapping[str, Iterable[date]]]

EPOCH = date(1970, 1, 1)
MONDAY, THURSDAY = 0, 3

# US federal holidays on a fixed date, as (month, day).
_FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1),
    "Juneteenth": (6, 19),
    "Independence Day": (7, 4),
    "Veterans Day": (11, 11),
    "Christmas Day": (12, 25),
}

# US federal holidays on a given weekday, as (month, earliest day, weekday).
_MOVING_HOLIDAYS = {
    "Martin Luther King Jr. Day": (1, 15, MONDAY),
    "Washington's Birthday": (2, 15, MONDAY),
    "Memorial Day": (5, 25, MONDAY),
    "Labor Day": (9, 1, MONDAY),
    "Columbus Day": (10, 8, MONDAY),
    "Thanksgiving Day": (11, 22, THURSDAY),
}


def us_federal_holidays(year: int) -> dict[str, list[date]]:
    """Return the eleven US federal holidays for a year, using the current rules."""
    holidays = {
        name: [date(year, *month_day)] for name, month_day in _FIXED_HOLIDAYS.items()
    }
    for name, (month, day, weekday) in _MOVING_HOLIDAYS.items():
        earliest = date(year, month, day)
        holidays[name] = [earliest + timedelta((weekday - earliest.weekday()) % 7)]
    return holidays


def us_trading_calendar(year: int) -> dict[str, list[date]]:
    """Return the federal holidays plus the peak trading days: Black Friday and quarter ends."""
    holidays = us_federal_holidays(year)
    return holidays | {
        "Black Friday": [day + timedelta(1) for day in holidays["Thanksgiving Day"]],
        "Quarter end": [
            date(year, *day) for day in ((3, 31), (6, 30), (9, 30), (12, 31))
        ],
    }


CALENDARS: Mapping[str, HolidayCalendar] = {
    calendar.__name__: calendar
    for calendar in (us_federal_holidays, us_trading_calendar)
}


def holiday_days(
    calendar: HolidayCalendar, start_day: int, end_day: int
) -> list[list[int]]:
    """Return each holiday's epoch days for all years spanned by the given range of epoch days."""
    days_by_holiday = defaultdict(list)
    for year in range(
        (EPOCH + timedelta(start_day)).year, (EPOCH + timedelta(end_day)).year + 1
    ):
        for name, dates in calendar(year).items():
            days_by_holiday[name] += [(day - EPOCH).days for day in dates]
    return [days_by_holiday[name] for name in sorted(days_by_holiday)]


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with exactly the given wall-clock date and time."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential calendar month index, for enumerating months and use as a join key."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(index: ColumnOrName) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return F.add_months(F.make_date(F.lit(0), F.lit(1), F.lit(1)), index)
