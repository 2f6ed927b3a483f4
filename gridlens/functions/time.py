"""Calendar expressions that do not depend on the session time zone.

Event instants are epoch milliseconds.  Converting them through Spark's session-zone
aware ``timestamp`` type would make local dates depend on whoever runs the job, so
the instant is first written as a UTC wall clock in ``timestamp_ntz`` and then moved
to the market's zone with the three-argument ``convert_timezone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_instant(ms: Column | str) -> Column:
    """Epoch milliseconds to a ``timestamp`` instant."""
    return F.timestamp_millis(_col(ms))


def utc_wall_clock(ms: Column | str) -> Column:
    """Epoch milliseconds to the UTC wall clock as ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr(_NTZ_EPOCH))


def local_wall_clock(ms: Column | str, tz: str) -> Column:
    """Epoch milliseconds to the wall clock in ``tz`` (daylight saving aware)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ms))


def local_date(ms: Column | str, tz: str) -> Column:
    """Calendar date of the instant in ``tz``."""
    return F.to_date(local_wall_clock(ms, tz))


def local_hour(ms: Column | str, tz: str) -> Column:
    """Wall-clock hour 0-23 of the instant in ``tz``."""
    return F.hour(local_wall_clock(ms, tz))


def _minutes_between(a: Column, b: Column) -> Column:
    """Minutes from wall clock ``a`` to wall clock ``b`` (both ``timestamp_ntz``).

    Built from calendar fields only; Spark's ``timestamp_diff`` consults the session
    zone even for ``timestamp_ntz`` and is off by an hour on its clock-change days.
    """
    return (F.datediff(F.to_date(b), F.to_date(a)) * 1440
            + (F.hour(b) * 60 + F.minute(b)) - (F.hour(a) * 60 + F.minute(a)))


def utc_offset_minutes(ms: Column | str, tz: str) -> Column:
    """Offset of ``tz`` from UTC at the instant, in minutes."""
    return _minutes_between(utc_wall_clock(ms), local_wall_clock(ms, tz)).cast("int")


def local_midnight_utc(d: Column | str, tz: str) -> Column:
    """UTC wall clock (``timestamp_ntz``) of local midnight starting date ``d``."""
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(d).cast("timestamp_ntz"))


def day_hours(d: Column | str, tz: str) -> Column:
    """Length of local day ``d`` in hours: 23, 24 or 25 around clock changes."""
    d = _col(d)
    minutes = _minutes_between(local_midnight_utc(d, tz), local_midnight_utc(F.date_add(d, 1), tz))
    return (minutes / 60).cast("long")


def date_to_epoch_ms(d: Column | str) -> Column:
    """Epoch milliseconds of 00:00 UTC on date ``d``."""
    return F.unix_date(_col(d)).cast("long") * F.lit(86_400_000)


def utc_wall_to_epoch_ms(ntz: Column) -> Column:
    """Epoch milliseconds of a UTC wall clock held as ``timestamp_ntz``."""
    seconds = (F.unix_date(F.to_date(ntz)).cast("long") * 86_400
               + F.hour(ntz) * 3_600 + F.minute(ntz) * 60 + F.second(ntz))
    return seconds * F.lit(1000)


def local_midnight_ms(d: Column | str, tz: str) -> Column:
    """Epoch milliseconds of local midnight starting date ``d`` in ``tz``."""
    return utc_wall_to_epoch_ms(local_midnight_utc(d, tz))
