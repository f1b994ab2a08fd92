"""UTC timestamp, date and time window helpers that do not depend on the session time zone."""

from datetime import UTC, datetime, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_date,
    unix_millis,
    when,
)

from plumbline.functions.logic import ColumnOrName, column

Closed = Literal["both", "left", "right", "neither"]

_MILLIS_PER_DAY = 86_400_000


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC; a naive datetime is assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def start_of_day(dt: datetime) -> datetime:
    """Truncate a datetime to midnight of its UTC date."""
    return as_utc(dt).replace(hour=0, minute=0, second=0, microsecond=0)


def to_epoch_seconds(dt: datetime) -> int:
    """Convert a datetime to whole seconds since the Unix epoch."""
    return int(as_utc(dt).timestamp())


def format_iso_timestamp(dt: datetime) -> str:
    """The instant as feeds write it, like ``2024-01-30T08:15:00Z``."""
    return as_utc(dt).strftime("%Y-%m-%dT%H:%M:%SZ")


def in_window(
    timestamp: ColumnOrName,
    start: datetime | None = None,
    end: datetime | None = None,
    closed: Closed = "neither",
) -> Column:
    """Check whether a timestamp lies between two optional bounds; false for a null timestamp.

    ``closed`` specifies which bounds are inclusive. The bounds are literals, so the predicate is
    pushed down to the scan.
    """
    timestamp = column(timestamp)
    condition = timestamp.isNotNull()
    if start is not None:
        lower = lit(as_utc(start))
        condition &= (
            (timestamp >= lower) if closed in ("both", "left") else (timestamp > lower)
        )
    if end is not None:
        upper = lit(as_utc(end))
        condition &= (
            (timestamp <= upper) if closed in ("both", "right") else (timestamp < upper)
        )
    return condition


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp; null for values outside the years 1 to 9999."""
    in_range = column(seconds).between(
        to_epoch_seconds(datetime.min), to_epoch_seconds(datetime.max) - 1
    )
    return when(in_range, timestamp_seconds(seconds))


def epoch_millis_to_date(
    millis: ColumnOrName, utc_offset: timedelta = timedelta(0)
) -> Column:
    """Convert epoch milliseconds to a date at a fixed UTC offset, ignoring daylight saving time."""
    local_millis = column(millis).cast("double") + utc_offset / timedelta(
        milliseconds=1
    )
    return date_from_unix_date(floor(local_millis / _MILLIS_PER_DAY).try_cast("int"))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_millis_to_date(unix_millis(timestamp))


def date_to_epoch_millis(day: ColumnOrName) -> Column:
    """Convert a date to epoch milliseconds at midnight UTC."""
    return unix_date(day).cast("long") * _MILLIS_PER_DAY
