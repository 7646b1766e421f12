"""Event time: epoch seconds to instants, minute alignment and the default as_of."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
# Largest magnitude, in seconds, that timestamps and dates hold (9999-12-31 23:59:59 UTC).
# Values beyond it (a millisecond or microsecond epoch sent by mistake) have no usable
# event time: they read as NULL instead of failing the whole job on an overflow.
MAX_EVENT_SECONDS = 253402300799


def representable(seconds: Column | str) -> Column:
    """``seconds`` when a timestamp can hold it, else NULL."""
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.when(F.abs(col) <= MAX_EVENT_SECONDS, col)


def event_time(seconds: Column | str = "timestamp") -> Column:
    """Epoch seconds as a TIMESTAMP instant, independent of session zone and daylight saving.

    ``timestamp_seconds`` never goes through a local-time string, so the repeated hour of a
    daylight-saving change cannot shift it. Unrepresentable seconds give NULL.
    """
    return F.timestamp_seconds(representable(seconds))


def epoch_seconds(ts: Column | str) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(col)


def next_minute_after(seconds: Column) -> Column:
    """The first minute boundary strictly after ``seconds``."""
    return (F.floor(seconds / MINUTE) + 1) * MINUTE


def minute_floor(seconds: Column) -> Column:
    """The largest minute boundary not after ``seconds``."""
    return F.floor(seconds / MINUTE) * MINUTE
