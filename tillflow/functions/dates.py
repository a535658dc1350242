"""Parse point-of-sale date formats and derive calendar attributes."""

import datetime
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_part,
    dayofmonth,
    expr,
    format_string,
    get,
    lit,
    month,
    quarter,
    regexp_replace,
    translate,
    trunc,
    weekday,
    weekofyear,
    when,
)

from tillflow.functions import ColumnOrName, as_column

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# One- or two-digit day and month, in either order, then a four-digit year. Year 0000 is invalid.
_NUMERIC_DATE_PATTERN = r"\A([0-9]{1,2})-([0-9]{1,2})-((?!0000)[0-9]{4})\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def normalize_date_separators(text: ColumnOrName) -> Column:
    """Replace each ``.`` and ``/`` in a date string with ``-``."""
    return translate(text, "./", "--")


def parse_date(text: ColumnOrName, day_first: bool = True) -> Column:
    """Parse a date such as ``5/3/2021``, ``05-03-2021`` or ``5.3.2021``; return null otherwise."""
    text = normalize_date_separators(text)
    year_first = regexp_replace(
        text, _NUMERIC_DATE_PATTERN, "$3-$2-$1" if day_first else "$3-$1-$2"
    )
    return when(text.rlike(_NUMERIC_DATE_PATTERN), year_first.try_cast("date"))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; return null otherwise."""
    return when(
        as_column(text).rlike(_ISO_DATE_PATTERN), as_column(text).try_cast("date")
    )


DATE_PARSERS = {
    "day_first": parse_date,
    "month_first": partial(parse_date, day_first=False),
    "iso": parse_iso_date,
}


def parse_any_date(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Try the ``DATE_PARSERS`` named in ``formats`` in order and return the first non-null date."""
    return coalesce(*(DATE_PARSERS[fmt](text) for fmt in formats))


def format_iso_date(date: ColumnOrName) -> Column:
    """Format the date as ``yyyy-MM-dd``."""
    return as_column(date).cast("string")


def as_date(value: ColumnOrName) -> Column:
    """Cast a date, timestamp or ISO string to a date."""
    return as_column(value).try_cast("date")


def start_of_day(date: ColumnOrName) -> Column:
    """Return the start of the day as a ``timestamp_ntz``."""
    return as_column(date).cast("timestamp_ntz")


def date_key(date: ColumnOrName) -> Column:
    """Return the integer ``yyyyMMdd`` date key."""
    return F.year(date) * 10000 + month(date) * 100 + dayofmonth(date)


def calendar_parts(date: ColumnOrName) -> dict[str, Column]:
    """Return day, month, year and quarter expressions, keyed by column name."""
    return {
        "day": dayofmonth(date),
        "month": month(date),
        "year": F.year(date),
        "quarter": quarter(date),
    }


def weekday_number(date: ColumnOrName) -> Column:
    """Return the ISO weekday number (Monday = 1, Sunday = 7)."""
    return weekday(date) + 1


def weekday_name(date: ColumnOrName) -> Column:
    """Return the full English weekday name."""
    return get(lit(list(WEEKDAY_NAMES)), weekday(date))


def month_start(value: ColumnOrName) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return trunc(as_date(value), "month")


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date, "week")


def is_in_dates(column: str, dates: Collection[datetime.date]) -> Column:
    """Build an ``isin`` predicate as a single SQL expression to avoid one Py4J call per date."""
    literals = ", ".join(f"DATE '{date}'" for date in dates)
    return expr(f"`{column}` IN ({literals})" if dates else "false")


def period_labels(date: ColumnOrName) -> dict[str, Column]:
    """Return the date's period label at each calendar grain. Labels are null for a null date.

    5 March 2024 gives ``2024-03-05``, ``2024-W10``, ``2024-03``, ``2024-Q1``, ``2024`` and
    ``Tuesday``. Week labels use the ISO week number and ISO week-year.
    """
    date = as_column(date)
    year, has_date = F.year(date), date.isNotNull()
    week_year = date_part(lit("yearofweek"), date)
    return {
        "day": format_iso_date(date),
        "week": when(
            has_date, format_string("%04d-W%02d", week_year, weekofyear(date))
        ),
        "month": when(has_date, format_string("%04d-%02d", year, month(date))),
        "quarter": when(has_date, format_string("%04d-Q%d", year, quarter(date))),
        "year": when(has_date, format_string("%04d", year)),
        "weekday": weekday_name(date),
    }
