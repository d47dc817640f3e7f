"""Wall-clock arithmetic on ``timestamp_ntz`` values, independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the session time
zone and are off by an hour around DST transitions. ``unix_timestamp`` and interval addition
apply no conversion, so this module is built on those two.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 1440


@dataclass(frozen=True)
class Period:
    """A half-open wall-clock interval ``[start, end)``. Dates are treated as midnight."""

    start: date | datetime
    end: date | datetime

    def __post_init__(self) -> None:
        if _to_datetime(self.end) < _to_datetime(self.start):
            raise ValueError(
                f"a period cannot end at {self.end}, before its start at {self.start}"
            )

    @property
    def previous(self) -> Period:
        """The immediately preceding period of the same length."""
        start = _to_datetime(self.start)
        return Period(start - (_to_datetime(self.end) - start), start)

    def holds(self, timestamp_expr: str) -> str:
        return f"({timestamp_expr} >= {wall_time(self.start)} AND {timestamp_expr} < {wall_time(self.end)})"

    def touches(self, date_expr: str) -> str:
        """Build a predicate that checks whether the date overlaps this period."""
        inclusive_end = _to_datetime(self.end) - datetime.resolution
        return f"({date_expr} >= DATE '{_to_datetime(self.start).date()}' AND {date_expr} <= DATE '{inclusive_end.date()}')"


def _to_datetime(moment: date | datetime) -> datetime:
    return datetime.fromisoformat(moment.isoformat())


def current_run_time() -> datetime:
    """Return the default run time for a job: the current local time, truncated to seconds."""
    return datetime.now().replace(microsecond=0)


def wall_time(moment: date | datetime) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal. Dates are treated as midnight."""
    return f"TIMESTAMP_NTZ '{moment.isoformat()}'"


def elapsed_minutes(start: str, end: str) -> str:
    """Return the whole minutes from ``start`` to ``end``, truncated toward zero."""
    return f"((unix_timestamp({end}) - unix_timestamp({start})) DIV 60)"


def period_number(timestamp_expr: str, bucket_minutes: int) -> str:
    """Return the timestamp's bucket index, counting buckets of ``bucket_minutes`` from the Unix epoch."""
    return f"floor(unix_timestamp({timestamp_expr}) / {60 * bucket_minutes})"


def minute_number(timestamp_expr: str) -> str:
    """Convert a timestamp to minutes since the epoch, a compact key for joins and ranges."""
    return period_number(timestamp_expr, 1)


def day_number(timestamp_expr: str) -> str:
    """Convert a timestamp to days since the epoch, matching ``unix_date``."""
    return period_number(timestamp_expr, MINUTES_PER_DAY)


def minute_start(epoch_minute: str) -> str:
    """Convert minutes since the epoch to a timestamp."""
    return f"({EPOCH} + CAST({epoch_minute} AS INTERVAL MINUTE))"


def hour_start(timestamp_expr: str) -> str:
    """Floor a timestamp to the hour."""
    return minute_start(
        f"{period_number(timestamp_expr, MINUTES_PER_HOUR)} * {MINUTES_PER_HOUR}"
    )


def first_minute_of(day: date) -> int:
    """Return the start of ``day`` in minutes since the epoch."""
    return (day - date(1970, 1, 1)).days * MINUTES_PER_DAY


def week_in_year(date_expr: str) -> str:
    """Return the week number (0 to 53) within the date's calendar year, with weeks starting on Monday.

    Week 1 is the first with four or more days in the year. Unlike the ISO week, the number never
    rolls over into the previous or next year.
    """
    return f"CAST((dayofyear({date_expr}) - weekday({date_expr}) + 9) DIV 7 AS INT)"
