"""The run clock: one ``as_of`` instant per run, and the date tests built from it.

Every report is computed for a fixed ``as_of`` (a UTC instant) instead of the database
clock, so reruns are repeatable and all parts of a run agree across midnight. ``D`` is the
UTC date of ``as_of``. Date and instant literals are built so that they do not depend on the
session time zone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000

# The reports' usual run instant.
DEFAULT_AS_OF = "2024-03-15 10:00:00"

# Groups count as started only from this day on.
DEFAULT_SINCE = dt.date(2024, 1, 1)


def parse_instant(value) -> dt.datetime:
    """A timezone-aware UTC datetime from a string, date or datetime (naive means UTC)."""
    if value is None:
        value = DEFAULT_AS_OF
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def parse_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return parse_instant(value).date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def parse_time_of_day(value) -> dt.time:
    if value is None:
        return dt.time(10, 0, 0)
    if isinstance(value, dt.time):
        return value
    return dt.time.fromisoformat(str(value).strip())


@dataclass(frozen=True)
class RunClock:
    """The instant a run is computed for, and its UTC date."""

    as_of: dt.datetime

    @classmethod
    def at(cls, as_of=None) -> "RunClock":
        return cls(parse_instant(as_of))

    @classmethod
    def on_day(cls, day, time_of_day=None) -> "RunClock":
        day = parse_date(day)
        return cls(dt.datetime.combine(day, parse_time_of_day(time_of_day), dt.timezone.utc))

    @property
    def day(self) -> dt.date:
        return self.as_of.date()

    def minus_days(self, days: int) -> "RunClock":
        return RunClock(self.as_of - dt.timedelta(days=days))

    @property
    def micros(self) -> int:
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        delta = self.as_of - epoch
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds

    def instant(self) -> Column:
        """The run instant as a timestamp literal."""
        return F.timestamp_micros(F.lit(self.micros))

    def date(self, minus_days: int = 0) -> Column:
        """``D`` (or ``D - minus_days``) as a date literal."""
        return F.lit(self.day - dt.timedelta(days=minus_days))


def day_range(first_day, last_day) -> list[dt.date]:
    first, last = parse_date(first_day), parse_date(last_day)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)
    return F.date_from_unix_date(days.cast("int"))


def started_between(start_date: Column, since: dt.date, clock: RunClock) -> Column:
    """Start date from ``since`` through ``D``, both inclusive; NULL is out."""
    return start_date.between(F.lit(since), clock.date())


def not_expired(expired_at: Column, clock: RunClock) -> Column:
    """Expiry at or after the run instant; NULL is out."""
    return expired_at >= clock.instant()


def dated_through(date_col: Column, clock: RunClock, minus_days: int = 0) -> Column:
    """Dated on or before ``D - minus_days``."""
    return date_col <= clock.date(minus_days)


def in_lookback(date_col: Column, clock: RunClock, lookback_days: int, lag_days: int) -> Column:
    """Dated from ``D - lookback_days`` through the anchor day ``D - lag_days``."""
    return date_col.between(clock.date(lookback_days), clock.date(lag_days))
