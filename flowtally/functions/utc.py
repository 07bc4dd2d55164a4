"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration // _MICROSECOND} microseconds"


def to_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the epoch."""
    return (timestamp - EPOCH) // _MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the epoch to a UTC datetime."""
    return EPOCH + micros * _MICROSECOND


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period of the given duration."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(duration // _MICROSECOND)))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.unix_seconds(period_start(timestamp, DAY)) / DAY.total_seconds()
    return F.date_from_unix_date(epoch_days.cast("int"))


def hour_label(timestamp: Column | str) -> Column:
    """Format a timestamp's UTC hour as a directory name, such as `2025-03-05T23`."""
    hour = F.pmod(
        F.unix_seconds(period_start(timestamp, HOUR)) / HOUR.total_seconds(), F.lit(24)
    )
    padded_hour = F.lpad(hour.cast("int").cast("string"), 2, "0")
    return F.concat(utc_day(timestamp).cast("string"), F.lit("T"), padded_hour)


def format_hour_label(hour: datetime) -> str:
    """Format a Python datetime the same way as `hour_label`."""
    return hour.astimezone(UTC).replace(tzinfo=None).isoformat(timespec="hours")
