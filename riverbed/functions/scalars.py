"""Column expressions shared by the jobs.

All time conversions here are arithmetic on epoch numbers, so results are the
same whatever the session time zone is: a "UTC date" is computed from whole
days since the epoch, not through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
SECONDS_PER_DAY = 86_400


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date_from_micros(c: Column | str) -> Column:
    """UTC calendar date of an epoch-microsecond number."""
    return F.date_from_unix_date(F.floor(_c(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date_from_seconds(c: Column | str) -> Column:
    """UTC calendar date of an epoch-second number (fraction ignored)."""
    return F.date_from_unix_date(F.floor(_c(c) / F.lit(SECONDS_PER_DAY)).cast("int"))


def timestamp_from_whole_seconds(c: Column | str) -> Column:
    """Timestamp of the whole seconds of an epoch-second number (fraction dropped)."""
    return F.timestamp_seconds(F.floor(_c(c)).cast("bigint"))


def utc_midnight_from_seconds(c: Column | str) -> Column:
    """Timestamp of 00:00 UTC of the day holding epoch second ``c``."""
    return F.timestamp_seconds(F.floor(_c(c) / F.lit(SECONDS_PER_DAY)).cast("bigint") * SECONDS_PER_DAY)


def utc_midnight(ts: Column | str) -> Column:
    """A timestamp truncated to midnight UTC, still a timestamp."""
    return utc_midnight_from_seconds(F.unix_seconds(_c(ts)))


def utc_clock_time(micros: Column | str) -> Column:
    """'HH:mm:ss' (24-hour) of an epoch-microsecond number, in UTC."""
    m = _c(micros)
    secs = F.pmod(F.floor(m / F.lit(1_000_000)), F.lit(SECONDS_PER_DAY))
    text = F.format_string("%02d:%02d:%02d", F.floor(secs / 3600).cast("int"),
                           F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"),
                           F.pmod(secs, F.lit(60)).cast("int"))
    return F.when(m.isNotNull(), text)


def readable_date(d: Column | str) -> Column:
    """A date as 'MMM d, yyyy' in English, e.g. 'Jul 4, 2023'."""
    return F.date_format(_c(d), "MMM d, yyyy")


def integer_text(c: Column | str, kind: str = "bigint") -> Column:
    """Integer value of text written in decimal digits only, else NULL; ``kind`` may be a wider decimal."""
    s = _c(c)
    return F.when(s.rlike(r"^[0-9]+\z"), s.try_cast(kind))


def signed_integer_text(c: Column | str) -> Column:
    """Integer value of text such as '42' or '-7', else NULL."""
    s = _c(c)
    return F.when(s.rlike(r"^-?[0-9]+$"), s.try_cast("bigint"))


def text_after_first(c: Column | str, sep: str) -> Column:
    """Text after the first ``sep``; '' when absent; NULL for NULL."""
    s = _c(c)
    pos = F.instr(s, sep)
    return F.when(pos > 0, F.substring(s, pos + F.lit(len(sep)), F.lit(1 << 30))).otherwise(
        F.when(s.isNotNull(), F.lit("")))


def email_domain(c: Column | str) -> Column:
    """The part of an e-mail after its first '@' ('' without '@', NULL for NULL)."""
    return text_after_first(c, "@")
