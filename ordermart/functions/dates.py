"""Calendar arithmetic on zoneless timestamps.

Everything goes through DATE so that results do not depend on the session time
zone: truncating with date_trunc would return a zoned timestamp, and a
daylight-saving change could move midnight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed calendar days from the date of start to the date of end."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date")).cast("long")


def day_start(ts: Column | str) -> Column:
    """Midnight of the timestamp's day, as a zoneless timestamp."""
    return _col(ts).cast("date").cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month at midnight, as a zoneless timestamp."""
    return F.trunc(_col(ts).cast("date"), "month").cast("timestamp_ntz")


def months_between_starts(start: Column | str, end: Column | str) -> Column:
    """Whole calendar months from the month of start to the month of end."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("long")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Exact, fractional hours from start to end (zoneless, so no clock changes)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(3_600_000_000.0)
