"""Time expressions. All results are UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The first and the last second of the TIMESTAMP type.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_second(epoch_ms: Column | str) -> Column:
    """Epoch milliseconds to a TIMESTAMP cut to the whole second.

    Integer division truncating toward zero, so milliseconds are dropped and
    never rounded up. NULL outside the years 1 to 9999.
    """
    seconds = epoch_seconds(epoch_ms)
    return F.timestamp_seconds(F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds))


def epoch_seconds(epoch_ms: Column | str) -> Column:
    """Epoch milliseconds integer-divided by 1000, as BIGINT."""
    return F.call_function("div", _col(epoch_ms), F.lit(1000))


def wall_clock(text: str) -> Column:
    """A TIMESTAMP_NTZ literal, for columns that store UTC wall-clock times."""
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def as_utc_wall_clock(ts: Column | str) -> Column:
    """A TIMESTAMP shifted so that formatting it in the session zone shows UTC."""
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(as_utc_wall_clock(ts))


def utc_minute_path(ts: Column | str) -> Column:
    """yyyy/MM/dd/HHmm of an instant in UTC, the minute part of a bronze key."""
    return F.date_format(as_utc_wall_clock(ts), "yyyy/MM/dd/HHmm")


def epoch_ms_date(epoch_ms: Column | str) -> Column:
    """The UTC date of an epoch-millisecond time."""
    return utc_date(epoch_to_second(epoch_ms))


def minus_interval(ts: Column | str, seconds: int) -> Column:
    """An instant minus a fixed number of seconds, with no zone or DST shift."""
    return F.timestamp_seconds(F.unix_seconds(_col(ts)) - F.lit(seconds))
