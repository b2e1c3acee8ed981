"""Column expressions for event times, durations and epoch-aligned windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_MINUTE = 60_000


def ride_event_time() -> Column:
    """Event time of a ride row: pickup time for START rows, drop-off time for END rows."""
    return F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole milliseconds."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.unix_millis(e) - F.unix_millis(s)


def whole_minutes(millis: Column) -> Column:
    """Milliseconds to minutes, truncated toward zero (negative stays negative)."""
    return (millis.cast("double") / F.lit(float(MILLIS_PER_MINUTE))).cast("long")


def fractional_minutes(millis: Column) -> Column:
    return millis.cast("double") / F.lit(float(MILLIS_PER_MINUTE))


def window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(t)
    size = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def utc_hour(ts: Column | str) -> Column:
    """Hour of the day 0-23 in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return (F.pmod(F.unix_seconds(t), F.lit(86400)) / F.lit(3600)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar day in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / F.lit(86400)).cast("int"))


def plus_seconds(ts: Column, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(round(seconds * 1_000_000))))
