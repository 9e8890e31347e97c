"""Time buckets and renderings that do not depend on the session time zone.

Buckets are computed on epoch microseconds, so a minute, hour or day is the
UTC one whatever ``spark.sql.session.timeZone`` says, and the expressions stay
simple arithmetic that whole-stage code generation handles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ts: Column | str, unit_micros: int) -> Column:
    """Floor a timestamp to a whole multiple of ``unit_micros`` since the epoch."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def second_bucket(ts: Column | str) -> Column:
    """Truncate to the whole second."""
    return floor_to(ts, SECOND)


def minute_bucket(ts: Column | str) -> Column:
    """Floor to the minute."""
    return floor_to(ts, MINUTE)


def hour_bucket(ts: Column | str) -> Column:
    """Floor to the hour."""
    return floor_to(ts, HOUR)


def day_bucket(ts: Column | str) -> Column:
    """Midnight UTC of the timestamp's day, as a timestamp."""
    return floor_to(ts, DAY)


def month_key(ts: Column | str) -> Column:
    """Month partition key such as 202401, from the UTC calendar date."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(DAY)).cast("int"))
    return (F.year(day) * 100 + F.month(day)).cast("int")


def utc_wallclock(ts: Column | str) -> Column:
    """The timestamp shifted so that rendering it in the session zone shows UTC."""
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def format_utc(ts: Column | str, pattern: str) -> Column:
    """Render a timestamp in UTC with a datetime pattern."""
    return F.date_format(utc_wallclock(ts), pattern)
