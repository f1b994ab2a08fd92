"""Parse local date and time strings entered by agents, and format them for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    instr,
    lit,
    lpad,
    regexp_replace,
    substring,
    substring_index,
    when,
)

from plumbline.functions.logic import ColumnOrName, column
from plumbline.functions.parsing import cast_if_matches

_YEAR_FIRST_PATTERN = r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?)?"
_MONTH_FIRST_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4})\z"
_TIME_24H_PATTERN = r"\A([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?\z"
_TIME_12H_PATTERN = r"\A(0?[1-9]|1[0-2]):[0-5]\d ?[AaPp][Mm]\z"

_NOON_MINUTES = 12 * 60


def parse_local_timestamp(text: ColumnOrName) -> Column:
    """Parse a string as ``timestamp_ntz``; return null if it is malformed or not a valid date and time.

    Accepts ``2024-02-03 13:00:00`` (also with ``T`` or fractional seconds). The date-only formats
    ``2024-02-03`` and ``02/03/2024`` (month first) are parsed as midnight.
    """
    text = column(text)
    month_first_ts = regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2").try_cast(
        "timestamp_ntz"
    )
    return coalesce(
        cast_if_matches(text, _YEAR_FIRST_PATTERN, "timestamp_ntz"),
        when(text.rlike(_MONTH_FIRST_PATTERN), month_first_ts),
    )


def parse_time_of_day(text: ColumnOrName) -> Column:
    """Parse ``13:00``, ``13:00:00``, ``1:00PM`` or ``1:00 pm`` as minutes since midnight; null otherwise."""
    text = column(text)
    hour = substring_index(text, ":", 1).try_cast("int")
    minute = substring(text, instr(text, ":") + 1, 2).try_cast("int")
    pm_offset = when(text.contains("P") | text.contains("p"), _NOON_MINUTES).otherwise(
        0
    )
    return when(text.rlike(_TIME_24H_PATTERN), hour * 60 + minute).when(
        text.rlike(_TIME_12H_PATTERN), hour % 12 * 60 + minute + pm_offset
    )


def minute_of_day(local_time: ColumnOrName) -> Column:
    """Return the minutes since midnight for a ``timestamp_ntz``."""
    return F.hour(local_time) * 60 + F.minute(local_time)


def format_local_timestamp(local_time: ColumnOrName) -> Column:
    """A zone-less timestamp written like ``2024-02-03 13:00``."""
    return substring(column(local_time).cast("string"), 1, len("yyyy-MM-dd HH:mm"))


def time_label(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``1:00-4:00PM`` or ``11:00AM-2:00PM`` for two minutes of the day; null if either is."""
    start, end = column(start), column(end)
    start_suffix = when(
        _format_am_pm(start) != _format_am_pm(end), _format_am_pm(start)
    ).otherwise("")
    return concat(
        _format_12_hour(start),
        start_suffix,
        lit("-"),
        _format_12_hour(end),
        _format_am_pm(end),
    )


def _format_am_pm(minutes: Column) -> Column:
    return when(minutes < _NOON_MINUTES, "AM").otherwise("PM")


def _format_12_hour(minutes: Column) -> Column:
    hour = (floor(minutes / 60) + 11) % 12 + 1
    return concat(
        hour.cast("string"), lit(":"), lpad((minutes % 60).cast("string"), 2, "0")
    )
