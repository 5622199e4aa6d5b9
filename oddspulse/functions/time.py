"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def dates_between(start: date, end: date) -> list[date]:
    """Return all dates from `start` to `end`, inclusive."""
    return [start + offset * DAY for offset in range((end - start).days + 1)]


def expand_dates(dates: Iterable[date], before: int = 0, after: int = 0) -> set[date]:
    """Return each date plus `before` preceding and `after` following days, within the supported date range."""
    ordinals = {
        day.toordinal() + offset
        for day in dates
        for offset in range(-before, after + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def to_micros(moment: datetime) -> int:
    """Convert a datetime to epoch microseconds."""
    return micros(as_utc(moment) - EPOCH)


def from_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + epoch_micros * MICROSECOND


def timestamp_literal(moment: datetime) -> Column:
    """Build a timestamp literal that is independent of the process time zone."""
    return F.timestamp_micros(F.lit(to_micros(moment)))


def shift_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, ignoring daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(duration))


def floor_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of length `duration`."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, micros(duration)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def is_on_dates(timestamp: Column | str, dates: Iterable[date]) -> Column:
    """Check whether a timestamp falls on one of the given UTC dates."""
    return F.unix_date(utc_date(timestamp)).isin(
        [(day - EPOCH.date()).days for day in dates]
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from `start` to `end`, negative if `end` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6 / 3600.0


def steps_to_reach(start: Column | str, end: Column | str, step: timedelta) -> Column:
    """Return the number of steps from `start` to `end`, rounded up to an integer."""
    elapsed_micros = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function(
        "div",
        elapsed_micros + F.pmod(-elapsed_micros, micros(step)),
        F.lit(micros(step)),
    )


def grid_time(start: datetime, step: timedelta, index: Column) -> Column:
    """Return the timestamp `index` steps after `start`."""
    return F.timestamp_micros(index.cast("long") * micros(step) + to_micros(start))
