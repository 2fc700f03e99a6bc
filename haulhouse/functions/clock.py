"""Wall-clock date and time functions that are independent of the session time zone.

``date_format``, ``date_trunc`` and ``timestampdiff`` first convert a TIMESTAMP_NTZ to the session time
zone, which shifts timestamps that fall in a daylight-saving gap. This module avoids them.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulhouse.functions import ColumnOrName, as_column
from haulhouse.model.vocabulary import MONTH_NAMES, WEEKDAY_NAMES

SECONDS_PER_HOUR = 3600
MINUTE_FORMAT = "yyyy-MM-dd HH:mm"

_MINUTE_REGEX = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"
_EPOCH = date(1970, 1, 1)

# The initial watermark is the Unix epoch and rows at or before it are dropped, so use a much earlier origin.
_EVENT_TIME_ORIGIN = "TIMESTAMP_NTZ '-0030-01-01'"


def date_literal(day: date) -> Column:
    return F.expr(f"DATE '{day.isoformat()}'")


def start_of_day(day: date | ColumnOrName) -> Column:
    """Return midnight at the start of ``day`` as a TIMESTAMP_NTZ."""
    return (
        F.expr(f"TIMESTAMP_NTZ '{day}'")
        if isinstance(day, date)
        else as_column(day).cast("timestamp_ntz")
    )


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.expr(f"INTERVAL {count:d} HOURS")


def parse_minute(column: str) -> Column:
    """Strictly parse a string column as ``yyyy-MM-dd HH:mm``, returning null for malformed or invalid timestamps."""
    return F.expr(
        f"if(`{column}` RLIKE r'{_MINUTE_REGEX}', try_cast(`{column}` AS TIMESTAMP_NTZ), NULL)"
    )


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed seconds from ``start`` to ``end``, as a decimal so that sums are exact in any order."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def to_hours(seconds: ColumnOrName) -> Column:
    return as_column(seconds).cast("double") / SECONDS_PER_HOUR


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed, unrounded hours from ``start`` to ``end``."""
    return to_hours(elapsed_seconds(start, end))


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole wall-clock seconds since the Unix epoch. Monotonically non-decreasing in ``timestamp``."""
    return (as_column(timestamp) - start_of_day(_EPOCH)).cast("long")


def to_event_time(timestamp: ColumnOrName) -> Column:
    """Shift a wall-clock time forward 2,000 years to get the post-epoch, zoned timestamp that watermarks require."""
    return F.timestamp_micros(
        (elapsed_seconds(F.expr(_EVENT_TIME_ORIGIN), timestamp) * 1_000_000).cast(
            "long"
        )
    )


def from_event_time(event_time: ColumnOrName) -> Column:
    """Convert an event time back to wall-clock time. Inverse of :func:`to_event_time`."""
    return F.expr(_EVENT_TIME_ORIGIN) + F.expr(
        "INTERVAL '0.000001' SECOND"
    ) * F.unix_micros(event_time)


def to_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month, a four-byte grouping key that sorts chronologically."""
    return F.trunc(to_date(timestamp), "month")


def month_index(timestamp: ColumnOrName) -> Column:
    """Return an index that increments by one each calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def format_year(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy``."""
    return F.substring(to_date(timestamp).cast("string"), 1, 4)


def year_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.substring(to_date(timestamp).cast("string"), 1, 7)


def month_name(timestamp: ColumnOrName) -> Column:
    """Return the Spanish month name, capitalised and unpadded."""
    return _lookup_name(MONTH_NAMES, F.month(timestamp))


def weekday_name(timestamp: ColumnOrName) -> Column:
    """Return the Spanish weekday name, capitalised and unpadded."""
    return _lookup_name(WEEKDAY_NAMES, F.weekday(timestamp) + 1)


def day_bitmask(timestamp: ColumnOrName) -> Column:
    """Return a bitmask with one bit set for the day of the month.

    Aggregating with ``bit_or`` stores a month's set of days in eight bytes. This gives an exact distinct
    count with one map-side combine, whereas ``count_distinct`` would shuffle twice.
    """
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth(timestamp))


def count_distinct_days(timestamp: ColumnOrName) -> Column:
    """Count the distinct days in a group. All timestamps in the group must fall in the same month."""
    return F.bit_count(F.bit_or(day_bitmask(timestamp))).cast("long")


def _lookup_name(names: Sequence[str], position: Column) -> Column:
    return F.element_at(F.expr(f"array({', '.join(map(repr, names))})"), position)
