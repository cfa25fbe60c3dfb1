"""Column expressions for the reporting calendar.

All calculations use epoch arithmetic, so results are in UTC regardless of the session time zone.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from terracetalk.functions.numbers import floor_divide
from terracetalk.windows import (
    CUTOFF_HOUR,
    DAY,
    FRIDAY_OFFSET,
    HOUR,
    MATCH_WEEK_START_TIME,
    MICROSECOND,
    TRAILING_24H,
    WEEK,
    as_utc,
)


def to_micros(duration: timedelta) -> Column:
    """Convert a duration to a literal number of microseconds."""
    return F.lit(duration // MICROSECOND).cast("long")


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def floor_time(
    timestamp: Column | str, period: timedelta, offset: timedelta = timedelta(0)
) -> Column:
    """Round ``timestamp`` down to a ``period`` boundary, aligned to the epoch plus ``offset``."""
    return _floor(timestamp, to_micros(period), to_micros(offset))


def _floor(timestamp: Column | str, period: Column, offset: Column) -> Column:
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros - offset, period))


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods since the epoch."""
    return floor_divide(F.unix_micros(timestamp), to_micros(period))


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return F.pmod(period_number(timestamp, HOUR), 24).cast("int")


def calendar_week(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def week_of(timestamp: Column | str) -> Column:
    """Return the Monday on or before a timestamp's UTC date."""
    return calendar_week(utc_date(timestamp))


def match_week(timestamp: Column | str) -> Column:
    """Return the start (Friday evening) of the match week containing ``timestamp``."""
    return floor_time(timestamp, WEEK, FRIDAY_OFFSET + MATCH_WEEK_START_TIME)


def latest_cutoff(as_of: Column | str, hour: Column) -> Column:
    """Return the latest ``hour``:00 at or before ``as_of``, or null if ``hour`` is not 0 to 23."""
    return F.when(
        hour.between(0, 23), _floor(as_of, to_micros(DAY), hour * to_micros(HOUR))
    )


def next_cutoff(timestamp: Column | str, hour: int = CUTOFF_HOUR) -> Column:
    """Return the first cutoff strictly after ``timestamp``, which ends its reporting day."""
    return shift_timestamp(floor_time(timestamp, DAY, hour * HOUR), DAY)


def window_start(window_kind: Column, end: Column | str) -> Column:
    """Return the start of a report window. All kinds except ``TRAILING_24H`` are cumulative."""
    cumulative_start = shift_timestamp(
        floor_time(end, WEEK, FRIDAY_OFFSET), MATCH_WEEK_START_TIME - WEEK
    )
    return F.when(window_kind == TRAILING_24H, shift_timestamp(end, -DAY)).otherwise(
        cumulative_start
    )


def window_midpoint(start: Column | str, end: Column | str) -> Column:
    """Return the timestamp halfway between ``start`` and ``end``."""
    return F.timestamp_micros(
        F.shiftright(F.unix_micros(start) + F.unix_micros(end), 1)
    )


def time_slice_index(timestamp: Column, boundaries: Sequence[datetime]) -> Column:
    """Binary search ascending ``boundaries`` for the index of the last one <= ``timestamp``."""

    def search(low: int, high: int) -> Column:
        if high - low <= 1:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(timestamp < F.lit(boundaries[mid]), search(low, mid)).otherwise(
            search(mid, high)
        )

    return search(0, len(boundaries))


def time_range_filters(column: str, boundaries: Sequence[datetime]) -> list[Column]:
    """Build a filter for each half-open range split at ``boundaries``, including unbounded ends."""
    bounds = [F.lit(boundary) for boundary in sorted(map(as_utc, boundaries))]
    lower_filters = [F.lit(True), *(F.col(column) >= bound for bound in bounds)]
    upper_filters = [*(F.col(column) < bound for bound in bounds), F.lit(True)]
    return [
        lower & upper for lower, upper in zip(lower_filters, upper_filters, strict=True)
    ]
