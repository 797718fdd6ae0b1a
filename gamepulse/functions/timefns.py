"""Time arithmetic done on epoch microseconds, so results never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000
US_PER_HOUR = 3_600 * US_PER_SECOND
US_PER_DAY = 86_400 * US_PER_SECOND
US_PER_WEEK = 7 * US_PER_DAY


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding toward minus infinity (for instants before 1970)."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(floor_div(micros(ts), US_PER_DAY).cast("int"))


def truncate(ts: Column, unit_us: int) -> Column:
    """Instant truncated to a multiple of ``unit_us`` since the epoch (hour, week, ...)."""
    return F.timestamp_micros(floor_div(micros(ts), unit_us) * F.lit(unit_us))


def week_start(ts: Column) -> Column:
    """Start of the seven-day window aligned to 1970-01-01 00:00 UTC (a Thursday)."""
    return truncate(ts, US_PER_WEEK)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """(end - start) in whole seconds, floored toward minus infinity."""
    return floor_div(micros(end) - micros(start), US_PER_SECOND)


def chunk_of(ts: Column, chunk_us: int) -> Column:
    """Coarse time bucket used to split ordered per-key scans into parallel pieces."""
    return floor_div(micros(ts), chunk_us)


def iso_instant(ts: Column) -> Column:
    """ISO-8601 UTC text ending in 'Z', with no fraction when it is zero, else 3 or 6 digits.

    Built from epoch arithmetic so the text is UTC whatever the session zone is.
    """
    us = micros(ts)
    day_us = F.pmod(us, F.lit(US_PER_DAY))
    date_txt = F.date_format(F.date_from_unix_date(floor_div(us, US_PER_DAY).cast("int")), "yyyy-MM-dd")
    secs = floor_div(day_us, US_PER_SECOND)
    frac = F.pmod(us, F.lit(US_PER_SECOND))
    hh = F.lpad((secs / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(((secs % 3600) / 60).cast("int").cast("string"), 2, "0")
    ss = F.lpad((secs % 60).cast("string"), 2, "0")
    frac_txt = (F.when(frac == 0, F.lit(""))
                .when(frac % 1000 == 0, F.concat(F.lit("."), F.lpad((frac / 1000).cast("long").cast("string"), 3, "0")))
                .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))))
    return F.when(ts.isNotNull(), F.concat(date_txt, F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss, frac_txt, F.lit("Z")))
