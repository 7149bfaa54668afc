"""Time arithmetic on epoch milliseconds, independent of the session time zone.

Every encoder that writes an instant or a time of day goes through these
helpers. They use integer arithmetic on epoch values instead of
``date_format``, so a session zone with daylight-saving gaps or overlaps can
never shift the text, and they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MS_PER_DAY = 86_400_000


def _div(a: Column, b: int) -> Column:
    """Integer division rounding toward negative infinity."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def epoch_micros(c: Column, dtype: T.DataType) -> Column:
    """Microseconds since 1970-01-01T00:00:00Z of a timestamp column.

    A ``TimestampNTZType`` value is read as a UTC wall-clock time: its
    fields are taken apart without any zone conversion.
    """
    if isinstance(dtype, T.TimestampNTZType):
        days = F.unix_date(c.cast("date")).cast("long")
        micros_of_day = (
            F.hour(c).cast("long") * 3_600_000_000
            + F.minute(c).cast("long") * 60_000_000
            + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
        )
        return days * MS_PER_DAY * 1000 + micros_of_day
    return F.unix_micros(c)


def ntz_from_micros(us: Column) -> Column:
    """The zone-free timestamp that many microseconds after 1970-01-01, whatever the session time zone."""
    days, rest = _div(us, MS_PER_DAY * 1000), F.pmod(us, F.lit(MS_PER_DAY * 1000))
    seconds = (rest.cast("decimal(12,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), seconds)


def epoch_millis(c: Column, dtype: T.DataType) -> Column:
    """Epoch milliseconds of a date or timestamp, floored toward the past."""
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("long") * MS_PER_DAY
    return _div(epoch_micros(c, dtype), 1000)


def _clock(ms_of_day: Column) -> tuple[Column, Column, Column, Column]:
    hours = F.call_function("div", ms_of_day, F.lit(3_600_000))
    minutes = F.pmod(F.call_function("div", ms_of_day, F.lit(60_000)), F.lit(60))
    seconds = F.pmod(F.call_function("div", ms_of_day, F.lit(1000)), F.lit(60))
    millis = F.pmod(ms_of_day, F.lit(1000))
    return hours, minutes, seconds, millis


def iso_instant(ms: Column, always_fraction: bool = False) -> Column:
    """ISO-8601 UTC text of epoch milliseconds, e.g. ``2022-08-22T03:14:15Z``.

    Three fraction digits are written when the milliseconds are non-zero, or
    always when ``always_fraction`` is set.
    """
    days = _div(ms, MS_PER_DAY)
    ms_of_day = F.pmod(ms, F.lit(MS_PER_DAY))
    hours, minutes, seconds, millis = _clock(ms_of_day)
    day_text = F.date_from_unix_date(days.cast("int")).cast("string")
    clock = F.format_string("%02d:%02d:%02d", hours, minutes, seconds)
    if always_fraction:
        fraction = F.format_string(".%03d", millis)
    else:
        fraction = F.when(millis != 0, F.format_string(".%03d", millis)).otherwise(F.lit(""))
    return F.concat(day_text, F.lit("T"), clock, fraction, F.lit("Z"))


def time_of_day(ms: Column) -> Column:
    """Local time text of milliseconds after midnight, as ISO local times print.

    ``HH:MM`` on a whole minute, ``HH:MM:SS`` on a whole second and
    ``HH:MM:SS.fff`` otherwise. Values outside one day wrap around it.
    """
    ms_of_day = F.pmod(ms.cast("long"), F.lit(MS_PER_DAY))
    hours, minutes, seconds, millis = _clock(ms_of_day)
    return (
        F.when(ms.isNull(), F.lit(None).cast("string"))
        .when(millis != 0, F.format_string("%02d:%02d:%02d.%03d", hours, minutes, seconds, millis))
        .when(seconds != 0, F.format_string("%02d:%02d:%02d", hours, minutes, seconds))
        .otherwise(F.format_string("%02d:%02d", hours, minutes))
    )
