"""Epoch timestamp helpers. All arithmetic is on integers, so results are independent of the session time zone."""

import math
from collections.abc import Collection, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Bar intervals by name, in milliseconds.
INTERVALS = {
    "250ms": 250,
    "500ms": 500,
    "1s": SECOND_MS,
    "1m": MINUTE_MS,
    "1h": HOUR_MS,
    "1d": DAY_MS,
}

# Units per millisecond for each supported timestamp unit.
TIME_UNITS = {"ms": 1, "us": 1_000}

# Threshold for detecting the timestamp unit: the year 5138 in milliseconds, but 1973 in microseconds.
MIN_MICROSECOND_TIMESTAMP = 10**14


class Intervals:
    """A set of bar intervals, named as in ``INTERVALS``, for timestamps in ``time_unit``.

    Raises ``ValueError`` if a name is not in ``allowed`` or the time unit is unsupported.
    """

    def __init__(
        self,
        names: str | Sequence[str],
        allowed: Collection[str] = tuple(INTERVALS),
        time_unit: str = "ms",
    ):
        requested = {names} if isinstance(names, str) else set(names)
        if not requested or not requested.issubset(allowed):
            raise ValueError(
                f"Unsupported interval {names!r}; choose from {', '.join(allowed)}"
            )
        if time_unit not in TIME_UNITS:
            raise ValueError(
                f"Unsupported time unit {time_unit!r}; choose from {', '.join(TIME_UNITS)}"
            )
        self.lengths_ms = tuple(sorted(INTERVALS[name] for name in requested))
        self.units_per_ms = TIME_UNITS[time_unit]

    @property
    def common_width(self) -> int:
        """The largest bucket width that evenly divides every interval (their GCD), in timestamp units."""
        return math.gcd(*self.lengths_ms) * self.units_per_ms

    @property
    def common_span(self) -> int:
        """The smallest bucket width that is a multiple of every interval (their LCM), in timestamp units."""
        return math.lcm(*self.lengths_ms) * self.units_per_ms


def datetime_to_millis(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def time_bucket(timestamp: Column | str, width: Column | int) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned bucket, including timestamps before 1970."""
    timestamp = as_column(timestamp)
    return timestamp - F.pmod(timestamp, width)


def utc_day(timestamp_ms: Column | str) -> Column:
    """Return the UTC date of a timestamp in epoch milliseconds."""
    return F.date_from_unix_date(
        (time_bucket(timestamp_ms, DAY_MS) / DAY_MS).cast("int")
    )


def utc_hour(timestamp_ms: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (F.pmod(timestamp_ms, DAY_MS) / HOUR_MS).cast("int")


def normalize_epoch_millis(timestamp: Column | str) -> Column:
    """Normalize an epoch timestamp in milliseconds or microseconds to milliseconds."""
    timestamp = as_column(timestamp)
    millis_from_micros = F.call_function("div", timestamp, F.lit(TIME_UNITS["us"]))
    return F.when(timestamp >= MIN_MICROSECOND_TIMESTAMP, millis_from_micros).otherwise(
        timestamp
    )
