"""The late-data rule per arrival minute, whatever the size of a micro-batch.

Spark's watermark moves once per micro-batch. After a restart a backlog of many arrival
minutes is one batch with one watermark, so fewer late records are dropped than in an
uninterrupted run. The stream here only counts, per arrival minute, event minute and wiki,
in Spark's own state with a watermark on the arrival time. The late rule is applied to
those counts when they are read:

* the watermark before an arrival minute is the latest event time of all earlier arrival
  minutes, less the delay;
* a record counts in each of its windows that end after that watermark.

So restarts and backlogs give the same rows as one trigger a minute would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wikipulse.functions.time import minute_floor, representable
from wikipulse.sources.records import decode_payload
from wikipulse.sources.snapshots import flatten_window
from wikipulse.streaming.speed_layer import TRIGGER, SpeedLayout, read_state, start_snapshots

#: How far the shards of the record stream may lag behind each other.
ARRIVAL_DELAY = "10 minutes"
KEYS = ("event_minute", "wiki")
VALUES = ("edit_count", "latest")


def arrival_counts(records: DataFrame, delay: str = ARRIVAL_DELAY) -> DataFrame:
    """Per arrival minute (``window_start``), event minute and wiki: the number of timed
    events and their latest event time."""
    events = (decode_payload(records, keep=("arrived_at",))
              .select("arrived_at", "wiki", representable("timestamp").alias("timestamp"))
              .where(F.col("timestamp").isNotNull()).withWatermark("arrived_at", delay))
    counts = (events.groupBy(F.window("arrived_at", "1 minute"), minute_floor(F.col("timestamp")).alias("event_minute"), "wiki")
              .agg(F.count(F.lit(1)).alias("edit_count"), F.max("timestamp").alias("latest")))
    return flatten_window(counts)


def start_arrival_counts(records: DataFrame, layout: SpeedLayout, trigger: str = TRIGGER) -> StreamingQuery:
    """Start counting the record stream by arrival minute; :func:`read_updates` reads the result."""
    return start_snapshots(arrival_counts(records), layout, trigger)


def _watermarks(counts: DataFrame, delay: int) -> DataFrame:
    """Per arrival minute, the watermark before it; null before the first.

    Minutes are ordered within their day, and days by one row each."""
    minutes = counts.groupBy("window_start").agg(F.max("latest").alias("latest")).withColumn("day", F.to_date("window_start"))
    within = Window.partitionBy("day").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = minutes.groupBy("day").agg(F.max("latest").alias("latest")).select("day", F.max("latest").over(across).alias("days_before"))
    return (minutes.withColumn("before", F.max("latest").over(within)).join(days, "day")
            .select("window_start", (F.greatest("before", "days_before") - delay).alias("watermark")))


def window_updates(counts: DataFrame, size: int = 300, slide: int = 60, delay: int = 30) -> DataFrame:
    """The (window, wiki) rows that each arrival minute changes, with cumulative counts.

    ``counts`` has the columns of :func:`arrival_counts`. Windows last ``size`` seconds and
    start every ``slide`` seconds, a multiple of a minute."""
    steps = F.explode(F.sequence(F.lit(0), F.lit(size // slide - 1))).alias("i")
    start = F.floor(F.col("event_minute") / slide) * slide - F.col("i") * slide
    counted = (counts.join(_watermarks(counts, delay), "window_start")
               .select(F.col("window_start").alias("chunk_minute"), "watermark", "wiki", "edit_count", "event_minute", steps)
               .withColumn("start", start)
               .where(F.col("watermark").isNull() | (F.col("start") + size > F.col("watermark")))
               .groupBy("chunk_minute", "start", "wiki").agg(F.sum("edit_count").alias("n")))
    so_far = Window.partitionBy("start", "wiki").orderBy("chunk_minute").rowsBetween(Window.unboundedPreceding, 0)
    return counted.select("chunk_minute", F.timestamp_seconds("start").alias("window_start"),
                          F.timestamp_seconds(F.col("start") + size).alias("window_end"), "wiki",
                          F.sum("n").over(so_far).cast("long").alias("edit_count"))


def final_counts(updates: DataFrame) -> DataFrame:
    """Per (window, wiki), the count after the last arrival minute that changed it."""
    return updates.groupBy("window_start", "window_end", "wiki").agg(F.max_by("edit_count", "chunk_minute").alias("edit_count"))


def read_updates(spark: SparkSession, layout: SpeedLayout) -> DataFrame:
    """:func:`window_updates` of everything that the stream under ``layout`` has counted."""
    schema = "window_start timestamp, window_end timestamp, event_minute long, wiki string, edit_count long, latest long"
    return window_updates(read_state(spark, layout, KEYS, VALUES, schema=schema))
