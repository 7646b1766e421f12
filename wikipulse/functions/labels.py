"""Display text for report rows: grouped counts, layer labels, local time stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the page's local time stamp, e.g. '01 Jul 2024 13:00'.
STAMP_PATTERN = "dd MMM yyyy HH:mm"


def grouped_count(n: Column | str) -> Column:
    """A count with ',' between groups of three digits: 1234567 -> '1,234,567'."""
    col = F.col(n) if isinstance(n, str) else n
    return F.format_number(col, 0)


def local_stamp(ts: Column | str, zone: str) -> Column:
    """An instant shown in ``zone`` with daylight saving applied (session zone is UTC)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.from_utc_timestamp(col, zone), STAMP_PATTERN)


def text_or_empty(c: Column | str) -> Column:
    """A value as text, '' for NULL: the serving API's string encoding."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))
