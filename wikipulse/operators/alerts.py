"""Velocity alerts: pages whose five-minute edit count stays well above their historical
rate for several consecutive sliding windows.

Over the last ``lookback`` seconds before ``as_of`` (windows of ``size`` seconds sliding by
``slide`` and ending no later than ``as_of``), a window qualifies when it holds at least
``min_edits`` events and at least ``threshold`` times the pair's historical rate, where
history is ``[lo, as_of - lookback)`` scaled to ``size`` seconds. Runs of at least
``min_windows`` consecutive qualifying windows become one alert.

Only the lookback period is expanded into windows (its range filter reaches the scan),
and history is counted only for pairs active in it, through the same null-safe semi-join
as edit velocity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikipulse.functions.time import event_time
from wikipulse.operators.trends import PAIR, time_bound, history_counts, default_as_of, first_minute, usable, with_bounds

LOOKBACK = 3600
THRESHOLD = 4.0
MIN_EDITS = 3
MIN_WINDOWS = 3


def velocity_alerts(events: DataFrame, as_of=None, size: int = 300, slide: int = 60, lookback: int = LOOKBACK,
                    threshold: float = THRESHOLD, min_edits: int = MIN_EDITS,
                    min_windows: int = MIN_WINDOWS) -> DataFrame:
    """One row per alert: the pair, first window start, last window end, windows in the
    run, and the run's peak count and peak ratio."""
    end = time_bound(as_of, default_as_of(events))
    ts = F.col("timestamp")
    recent = usable(events).where((ts >= end - lookback - size) & (ts < end))
    per_bucket = recent.groupBy(*PAIR, (F.floor(ts / slide) * slide).alias("bucket")).agg(
        F.count(F.lit(1)).cast("long").alias("n"))
    steps = F.explode(F.sequence(F.lit(0), F.lit(size // slide - 1))).alias("i")
    windows = (per_bucket.select(*PAIR, "n", "bucket", steps)
                         .select(*PAIR, "n", (F.col("bucket") - F.col("i") * slide).alias("w"))
                         .where((F.col("w") + size <= end) & (F.col("w") + size > end - lookback))
                         .groupBy(*PAIR, "w").agg(F.sum("n").cast("long").alias("edits")))
    windows, start, end = with_bounds(windows, first_minute(events), end)
    history = history_counts(windows, events, start, end - lookback)
    h = history.select(F.col("wiki").alias("h_wiki"), F.col("title").alias("h_title"), "history_edits")
    joined = windows.join(h, windows["wiki"].eqNullSafe(h["h_wiki"]) & windows["title"].eqNullSafe(h["h_title"]), "left")
    span = end - lookback - start
    # A page without history counts as one with a single event: a burst on a new page is news.
    known = F.greatest(F.coalesce("history_edits", F.lit(0)), F.lit(1))
    ratio = (F.col("edits").cast("double") * span.cast("double")) / (known.cast("double") * size)
    hot = (joined.where(span > 0)
                 .select(*PAIR, "w", "edits", ratio.alias("ratio"))
                 .where((F.col("edits") >= min_edits) & (F.col("ratio") >= threshold)))
    order = Window.partitionBy(*PAIR).orderBy("w")
    runs = hot.withColumn("run", F.floor(F.col("w") / slide) - F.row_number().over(order))
    alerts = runs.groupBy(*PAIR, "run").agg(
        F.min("w").alias("first_w"), F.max("w").alias("last_w"), F.count(F.lit(1)).cast("long").alias("windows"),
        F.max("edits").alias("peak_edits"), F.max("ratio").alias("peak_ratio"))
    return (alerts.where(F.col("windows") >= min_windows)
                  .select(*PAIR, event_time("first_w").alias("alert_start"),
                          event_time(F.col("last_w") + size).alias("alert_end"),
                          "windows", "peak_edits", "peak_ratio"))
