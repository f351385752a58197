"""Time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Requests at most this far apart share a session, so one can be attributed to the other.
SESSION_GAP_MS = 30 * MINUTE_MS
# Lines whose arrival delay exceeds this threshold are late.
LATE_AFTER_MS = 10 * MINUTE_MS


def time_bucket(timestamp: Column | str, width_ms: int) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``, from the Unix epoch."""
    return F.floor(F.unix_millis(timestamp) / width_ms)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY_MS).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.timestamp_millis(time_bucket(timestamp, HOUR_MS) * HOUR_MS)


def elapsed_ms(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000
