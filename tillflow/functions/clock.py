"""Time-of-day parsing, meal slots and ``timestamp_ntz`` arithmetic."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    replace,
    substring,
    substring_index,
    when,
)

from tillflow.functions import ColumnOrName, as_column
from tillflow.functions.dates import start_of_day

SECONDS_PER_DAY = 86_400

# Meal slots as (name, start hour, end hour), inclusive. All other hours map to LATE_NIGHT,
# which is spelled with a non-breaking hyphen (U+2011) to match stored tables.
MEAL_SLOTS = (("Breakfast", 5, 10), ("Lunch", 11, 15), ("Dinner", 16, 21))
LATE_NIGHT = "Late‑night"

_TIME_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def is_valid_time(text: ColumnOrName) -> Column:
    """Return whether the string is exactly ``H:mm:ss`` or ``HH:mm:ss``, up to 23:59:59."""
    return as_column(text).rlike(_TIME_PATTERN)


def second_of_day(text: ColumnOrName) -> Column:
    """Parse a time string into seconds since midnight, or null if it is invalid."""
    hour = substring_index(text, ":", 1).try_cast("int")
    minute = substring(text, -5, 2).try_cast("int")
    second = substring(text, -2, 2).try_cast("int")
    return when(is_valid_time(text), hour * 3600 + minute * 60 + second)


def hour_of_day(text: ColumnOrName) -> Column:
    """Return the hour of a time string, or null if it is invalid."""
    return when(is_valid_time(text), substring_index(text, ":", 1).try_cast("int"))


def time_key(text: ColumnOrName) -> Column:
    """Return the integer ``HHmm`` time key (905 for 9:05:07), or null for an invalid time."""
    digits = replace(substring_index(text, ":", 2), lit(":"))
    return when(is_valid_time(text), digits.try_cast("int"))


def clock_second(timestamp: ColumnOrName) -> Column:
    """Return the whole seconds since midnight for a timestamp."""
    return F.hour(timestamp) * 3600 + F.minute(timestamp) * 60 + F.second(timestamp)


def timestamp_from_second_of_day(
    second: ColumnOrName, date: ColumnOrName | None = None
) -> Column:
    """Build a ``timestamp_ntz`` from seconds since midnight on ``date`` (default 1970-01-01)."""
    midnight = expr(_EPOCH) if date is None else start_of_day(date)
    return midnight + expr("INTERVAL 1 SECOND") * as_column(second)


def meal_slot(
    hour: ColumnOrName,
    slots: Sequence[tuple[str, int, int]] = MEAL_SLOTS,
    default: str = LATE_NIGHT,
) -> Column:
    """Return the name of the first slot containing the hour, or ``default`` if none matches."""
    hour = as_column(hour)
    slot_exprs = [when(hour.between(start, end), name) for name, start, end in slots]
    return coalesce(*slot_exprs, lit(default))


def floor_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round the timestamp down to a multiple of ``interval`` (in whole seconds) since midnight.

    Unlike ``date_trunc``, this never converts through the session time zone.
    """
    timestamp = as_column(timestamp)
    second = clock_second(timestamp)
    return timestamp_from_second_of_day(
        second - second % int(interval.total_seconds()), timestamp.cast("date")
    )
