"""Calendar arithmetic in UTC, independent of the session time zone.

All times of the workload are UTC instants. Deriving the day, hour or month
from epoch arithmetic instead of ``to_date``/``date_trunc`` keeps results the
same whatever ``spark.sql.session.timeZone`` a caller runs with, and the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar day (UTC) of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC clock hour holding a timestamp."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR
    )


def yyyymm(d: Column | str) -> Column:
    """``yyyyMM`` of a date as an int (202401 for January 2024)."""
    d = _col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def utc_month(ts: Column | str) -> Column:
    """``yyyyMM`` (UTC) of a timestamp as an int."""
    return yyyymm(utc_date(ts))


def epoch_days_to_date(days: Column | str) -> Column:
    """Date that lies ``days`` days after 1970-01-01; null stays null."""
    return F.date_from_unix_date(_col(days))


def utc_text(ts: Column | str) -> Column:
    """A timestamp as UTC text (``yyyy-MM-dd HH:mm:ss``) whatever the session zone.

    Built on a timestamp without a zone, as a session's zone may skip hours.
    """
    seconds = F.floor(F.unix_micros(_col(ts)) / 1_000_000)
    since = F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since).cast("string")
