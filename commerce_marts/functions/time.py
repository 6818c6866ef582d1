"""Calendar expressions in UTC that do not depend on the session time zone.

Timestamps are instants; their UTC day, month and hour are derived from epoch seconds, so
the results are the same whatever ``spark.sql.session.timeZone`` a session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_SECONDS = 86400
_MICROS_PER_DAY = 86400 * 1_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _DAY_SECONDS).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of an instant, as a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def days_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in days as a fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_MICROS_PER_DAY))


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours as a fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3600.0 * 1_000_000)


def months_between_starts(later_month: Column, earlier_month: Column) -> Column:
    """Whole months between two month-start dates."""
    return ((F.year(later_month) - F.year(earlier_month)) * 12
            + (F.month(later_month) - F.month(earlier_month))).cast("bigint")
