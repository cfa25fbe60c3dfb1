"""Reporting windows as plain Python values that are pushed down to scans as literal filters.

:mod:`terracetalk.functions.calendar` applies the same calendar to columns.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Weekly periods are aligned by their offset from the Unix epoch, which was a Thursday.
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
FRIDAY_OFFSET = 1 * DAY

# Reporting days end at 09:00 UTC, and match weeks start on Fridays at 19:30 UTC.
CUTOFF_HOUR = 9
MATCH_WEEK_START_TIME = timedelta(hours=19, minutes=30)

CUMULATIVE = "cumulative"
TRAILING_24H = "trailing_24h"


def as_utc(time: datetime) -> datetime:
    """Convert to UTC. A naive datetime is assumed to be in UTC already."""
    return time.astimezone(UTC) if time.tzinfo else time.replace(tzinfo=UTC)


def to_micros(time: datetime) -> int:
    """Convert a datetime to microseconds since the epoch."""
    return (as_utc(time) - EPOCH) // MICROSECOND


def from_micros(micros: int) -> datetime:
    """Invert :func:`to_micros`. Unlike a collected timestamp, the result is timezone-aware."""
    return EPOCH + micros * MICROSECOND


def floor_timestamp(time: datetime, period: timedelta, offset: timedelta) -> datetime:
    """Round ``time`` down to a ``period`` boundary, aligned to the epoch plus ``offset``."""
    time = as_utc(time)
    return time - (time - EPOCH - offset) % period


@dataclass(frozen=True, order=True)
class TimeWindow:
    """The half-open time interval ``[start, end)``."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", as_utc(self.start))
        object.__setattr__(self, "end", as_utc(self.end))
        if self.start >= self.end:
            raise ValueError(
                f"a window must start before it ends: {self.start} to {self.end}"
            )

    @property
    def midpoint(self) -> datetime:
        """The boundary between the historic and recent halves of the window."""
        return self.start + (self.end - self.start) / 2

    def covers(self, column: str) -> Column:
        """Return a predicate that is true when the timestamp in ``column`` is in the window."""
        return (F.col(column) >= F.lit(self.start)) & (F.col(column) < F.lit(self.end))


def daily_cutoff(as_of: datetime, hour: int = CUTOFF_HOUR) -> datetime:
    """Return a run's window end: the latest ``hour`` o'clock UTC at or before ``as_of``."""
    if hour not in range(24):
        raise ValueError(f"the cutoff hour must lie between 0 and 23, not {hour}")
    return floor_timestamp(as_of, DAY, hour * HOUR)


def cumulative_window(end: datetime) -> TimeWindow:
    """Return the window from the start of the match week before the latest Friday to ``end``."""
    return TimeWindow(
        floor_timestamp(end, WEEK, FRIDAY_OFFSET) - WEEK + MATCH_WEEK_START_TIME, end
    )


def trailing_24h_window(end: datetime) -> TimeWindow:
    """Return the 24-hour window ending at ``end``."""
    return TimeWindow(end - DAY, end)


def calendar_days_window(first_day: date, last_day: date) -> TimeWindow:
    """Return the window covering the UTC days from ``first_day`` to ``last_day``, inclusive."""
    return TimeWindow(
        EPOCH + (first_day - EPOCH.date()), EPOCH + (last_day - EPOCH.date()) + DAY
    )


WINDOW_KINDS = {CUMULATIVE: cumulative_window, TRAILING_24H: trailing_24h_window}
