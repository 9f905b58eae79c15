"""Time helpers: explicit `now`, spans, grid flooring and exact differences.

All arithmetic is on epoch microseconds, so results do not depend on the
session time zone; calendar functions (hour, date) still need the UTC session
set by `marketlake.configure`.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTC = dt.timezone.utc
SLOT = dt.timedelta(minutes=5)
MICROS_PER_SECOND = 1_000_000

_SPAN_UNITS = {
    "s": 1, "sec": 1, "second": 1, "seconds": 1,
    "m": 60, "min": 60, "minute": 60, "minutes": 60,
    "h": 3600, "hour": 3600, "hours": 3600,
    "d": 86400, "day": 86400, "days": 86400,
    "w": 604800, "week": 604800, "weeks": 604800,
}


def to_utc(value) -> dt.datetime | None:
    """A timezone-aware UTC datetime from a datetime, ISO text or epoch seconds.

    Naive datetimes and zone-less text are taken to be UTC.
    """
    if value is None:
        return None
    if isinstance(value, (int, float)):
        return dt.datetime.fromtimestamp(value, UTC)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def collect_times(rows: DataFrame, *columns: Column) -> tuple[dt.datetime | None, ...]:
    """The timestamps in the first of `rows` in UTC, whatever time zone this process runs in."""
    micros = rows.select(*[F.unix_micros(c).alias(f"t{i}") for i, c in enumerate(columns)]).first()
    epoch = dt.datetime.fromtimestamp(0, UTC)
    return tuple(None if m is None else epoch + dt.timedelta(microseconds=m) for m in micros)


def collect_days(rows: DataFrame, column: Column | str) -> list[dt.date]:
    """The UTC days that a timestamp column touches, oldest first."""
    days = rows.select(F.to_date(column).alias("day")).filter("day is not null").distinct().collect()
    return sorted(row.day for row in days)


def to_span(value) -> dt.timedelta:
    """A timedelta from a timedelta, seconds, or text such as '24 hours' or '10m'."""
    if isinstance(value, dt.timedelta):
        return value
    if isinstance(value, (int, float)):
        return dt.timedelta(seconds=value)
    match = re.fullmatch(r"\s*(\d+(?:\.\d+)?)\s*([a-zA-Z]+)\s*", value)
    if not match or match.group(2).lower() not in _SPAN_UNITS:
        raise ValueError(f"cannot read span {value!r}")
    return dt.timedelta(seconds=float(match.group(1)) * _SPAN_UNITS[match.group(2).lower()])


def span_micros(value) -> int:
    span = to_span(value)
    return (span.days * 86400 + span.seconds) * MICROS_PER_SECOND + span.microseconds


def ts(value) -> Column:
    """A timestamp literal for `value` (see `to_utc`)."""
    return F.lit(to_utc(value)).cast("timestamp")


def floor_to(col: Column | str, width) -> Column:
    """Largest multiple of `width` since 1970-01-01 00:00 UTC that is <= col."""
    w = span_micros(width)
    micros = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(w)))


def floor_value(value: dt.datetime, width) -> dt.datetime:
    """Python counterpart of `floor_to` for a single value."""
    value = to_utc(value)
    w = span_micros(width)
    micros = int(value.timestamp()) * MICROS_PER_SECOND + value.microsecond
    return dt.datetime.fromtimestamp(0, UTC) + dt.timedelta(microseconds=micros - micros % w)


def ceil_value(value: dt.datetime, width) -> dt.datetime:
    floored = floor_value(value, width)
    return floored if floored == to_utc(value) else floored + to_span(width)


# Largest epoch seconds whose microseconds still fit a bigint (about year 294,000).
MAX_EPOCH_SECONDS = 9_223_372_036_854


def from_epoch_seconds(col: Column) -> Column:
    """Epoch seconds as a timestamp; null (instead of an overflow error) when out of range."""
    return F.when(F.abs(col) <= F.lit(MAX_EPOCH_SECONDS), F.timestamp_seconds(col))


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def seconds_between(later: Column, earlier: Column) -> Column:
    return micros_between(later, earlier) / F.lit(1e6)


def minutes_between(later: Column, earlier: Column) -> Column:
    return micros_between(later, earlier) / F.lit(6e7)


def hours_between(later: Column, earlier: Column) -> Column:
    return micros_between(later, earlier) / F.lit(3.6e9)


def plus(col: Column, span) -> Column:
    return F.timestamp_micros(F.unix_micros(col) + F.lit(span_micros(span)))


def on_grid(col: Column, width=SLOT) -> Column:
    return F.pmod(F.unix_micros(col), F.lit(span_micros(width))) == 0


def minus_months(value: dt.datetime, months: int) -> dt.datetime:
    """Calendar month subtraction with the day clamped to the month's end; time kept."""
    value = to_utc(value)
    month_index = value.year * 12 + (value.month - 1) - months
    year, month = divmod(month_index, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return value.replace(year=year, month=month, day=min(value.day, last_day))
