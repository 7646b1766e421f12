"""Editor activity sessions: runs of edits separated by more than a gap of inactivity.

A session closes when an editor's next event comes more than ``gap`` seconds after the
previous one, as with Spark's ``session_window`` (windows that touch are merged). Events are first reduced
to one row per (editor, minute) holding the minute's first and last event time and its
count; the gap between consecutive minutes is then exact, since no gap inside a minute
reaches a 30-minute threshold. A bot editing all day therefore contributes at most one row
per minute to the ordered per-editor window, however many events it sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikipulse.functions.time import representable
from wikipulse.operators.editors import known_user

GAP = 1800


def editor_sessions(events: DataFrame, gap: int = GAP) -> DataFrame:
    """One row per (editor, session): start, end, events and length in seconds."""
    if gap < 60:
        raise ValueError("gap must be at least one minute")
    ts = representable("timestamp")
    timed = events.where(known_user().isNotNull() & (ts > 0))
    per_minute = timed.groupBy("user", F.floor(ts / 60).alias("minute")).agg(
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"), F.count(F.lit(1)).cast("long").alias("n"))
    order = Window.partitionBy("user").orderBy("minute")
    starts = per_minute.withColumn(
        "new_session",
        F.coalesce((F.col("first_ts") - F.lag("last_ts").over(order)) > gap, F.lit(True)).cast("int"))
    numbered = starts.withColumn(
        "session", F.sum("new_session").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sessions = numbered.groupBy("user", "session").agg(
        F.min("first_ts").alias("start_ts"), F.max("last_ts").alias("end_ts"), F.sum("n").cast("long").alias("edits"))
    return sessions.select("user", F.timestamp_seconds("start_ts").alias("session_start"),
                           F.timestamp_seconds("end_ts").alias("session_end"), "edits",
                           (F.col("end_ts") - F.col("start_ts")).alias("duration_seconds"))
