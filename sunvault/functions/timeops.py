"""Column expressions for archive time keys.

All expressions assume a UTC session (see :func:`sunvault.session.ensure_utc`);
every job sets it before building a plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sunvault import specs

NAIVE_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
FIVE_MINUTES_US = 300_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_naive_utc(date: str | Column) -> Column:
    """Naive ``yyyy-MM-dd HH:mm:ss`` (or with ``T``) read as UTC wall-clock time.

    Null when the text carries a zone suffix, fractional seconds or anything else,
    or names no real calendar time.  Spark's own parser would silently honour a
    zone suffix, so the form is checked first.
    """
    d = _col(date)
    parsed = F.try_to_timestamp(
        F.concat(F.regexp_replace(d, "T", " "), F.lit(" +0000")),
        F.lit("yyyy-MM-dd HH:mm:ss Z"),
    )
    return F.when(d.rlike(NAIVE_DATE_PATTERN), parsed)


def month_start(ts: str | Column, offset_hours: int = specs.PV_MONTH_OFFSET_HOURS) -> Column:
    """Latest 1st-of-month at ``offset_hours`` at or before ``ts``."""
    shift = F.make_dt_interval(F.lit(0), F.lit(offset_hours))
    return F.date_trunc("month", _col(ts) - shift) + shift


def week_start_sunday(ts: str | Column) -> Column:
    """Latest Sunday 00:00 at or before ``ts`` (Spark weeks start on Monday)."""
    day = F.make_dt_interval(F.lit(1))
    return F.date_trunc("week", _col(ts) + day) - day


def year_start(ts: str | Column, offset_hours: int = specs.PV_YEAR_OFFSET_HOURS) -> Column:
    """Latest 1 January + ``offset_hours`` (2 January 12:00 by default) at or before ``ts``."""
    shift = F.make_dt_interval(F.lit(0), F.lit(offset_hours))
    return F.date_trunc("year", _col(ts) - shift) + shift


def calendar_month(ts: str | Column) -> Column:
    """Start of the calendar month (UTC) holding ``ts``."""
    return F.date_trunc("month", _col(ts))


def round_to_five_minutes(ts: str | Column) -> Column:
    """Round to the nearest multiple of five minutes since the epoch, ties to even.

    Integer arithmetic on microseconds keeps the tie test exact.
    """
    us = F.unix_micros(_col(ts))
    q = F.floor(us / F.lit(FIVE_MINUTES_US)).cast("long")
    r = us - q * F.lit(FIVE_MINUTES_US)
    half = FIVE_MINUTES_US // 2
    up = (r > half) | ((r == half) & (F.pmod(q, F.lit(2)) == 1))
    rounded = q + F.when(up, 1).otherwise(0)
    return F.timestamp_micros(rounded * F.lit(FIVE_MINUTES_US))


def scan_time_from_name(name: str | Column) -> Column:
    """UTC time in the last 14 characters before the first dot, as ``yyyyMMddHHmmss``."""
    stem = F.substring_index(_col(name), ".", 1)
    digits = F.substring(stem, -14, 14)
    return F.when(
        (F.length(stem) >= 14) & digits.rlike(r"^\d{14}$"),
        F.try_to_timestamp(F.concat(digits, F.lit("+0000")), F.lit("yyyyMMddHHmmssZ")),
    )


def ceil_to_period(ts: str | Column, period_mins: str | Column) -> Column:
    """Round a time up to a multiple of ``period_mins`` counted from midnight (the epoch)."""
    us = F.unix_micros(_col(ts))
    p = _col(period_mins).cast("long") * F.lit(60_000_000)
    return F.timestamp_micros(us + F.pmod(-us, p))


def minutes(n: str | Column | int) -> Column:
    """An interval of ``n`` minutes."""
    n = F.lit(n) if isinstance(n, int) else _col(n)
    return F.make_dt_interval(F.lit(0), F.lit(0), n)
