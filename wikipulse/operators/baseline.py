"""Expected edit rate per wiki by weekday and hour of day, to tell whether current velocity is unusual.

For each wiki and (ISO weekday, UTC hour) slot: how many such hours the archive spans,
the events in them, and the mean and standard deviation of events per hour, counting
hours without events as zero. The slot hours come from the span of the archive itself
(one generated row per hour, a size set by time, not by data volume).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.functions.joins import measured
from wikipulse.functions.time import event_time, representable

HOUR = 3600
WEEK_HOURS = 168


def _iso_weekday(ts: F.Column) -> F.Column:
    return ((F.dayofweek(ts) + 5) % 7 + 1).cast("int")


def expected_rate_baseline(spark: SparkSession, events: DataFrame) -> DataFrame:
    hour_no = F.floor(representable("timestamp") / HOUR)
    timed = events.where(F.col("timestamp") > 0).select("wiki", hour_no.alias("h")).where(F.col("h").isNotNull())
    hourly = timed.groupBy("h", "wiki").agg(F.count(F.lit(1)).cast("long").alias("n"))
    # Position of an hour in the weekly cycle: 1970-01-01 was a Thursday, so hour h of the
    # epoch falls in slot (h + 72) mod 168, with ISO weekday slot // 24 + 1.
    slot = F.pmod(F.col("h") + 72, F.lit(WEEK_HOURS))
    per_slot = (hourly.groupBy("wiki", slot.alias("slot"))
                      .agg(F.sum("n").cast("long").alias("total_edits"),
                           F.sum(F.col("n").cast("decimal(38,0)") * F.col("n")).alias("sum_sq")))
    span = timed.agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    # Hours of each slot between the first and last event hour, counted arithmetically over
    # the 168 slots, so an archive spanning years never enumerates its hours.
    k = F.col("id")
    slot_hours = F.floor((hi + 72 - k) / WEEK_HOURS) - F.floor((lo + 72 - 1 - k) / WEEK_HOURS)
    slots = spark.range(WEEK_HOURS).select(k.alias("slot"), slot_hours.cast("long").alias("slot_hours"))
    joined = per_slot.join(F.broadcast(slots), "slot")
    mean = F.col("total_edits") / F.col("slot_hours")
    # n * sum(x^2) - (sum x)^2 in exact decimal arithmetic: zero for a constant slot.
    big = "decimal(38,0)"
    spread = (F.col("slot_hours").cast(big) * F.col("sum_sq")
              - F.col("total_edits").cast(big) * F.col("total_edits").cast(big))
    var = spread.cast("double") / (F.col("slot_hours").cast("double") * F.col("slot_hours").cast("double"))
    return joined.select("wiki", (F.floor(F.col("slot") / 24) + 1).cast("int").alias("weekday"),
                         (F.col("slot") % 24).cast("int").alias("hour_of_day"), "slot_hours", "total_edits",
                         mean.alias("expected_edits_per_hour"), F.sqrt(var).alias("stddev_edits_per_hour"))


def rate_deviation(current: DataFrame, baseline: DataFrame, known_from: F.Column) -> DataFrame:
    """Score hourly counts (wiki, hour_start, total_edits) against the baseline, which has at
    most one row per wiki and slot.

    z = (observed - expected) / spread. A slot without events in the hours since ``known_from``
    has an expected rate of 0; one that those hours don't reach has neither expectation nor
    score. The spread is the slot's standard deviation, but at least that of random arrivals at
    the expected rate and at least 1, so that two weeks of history give scores too."""
    ts = F.col("hour_start")
    cur = current.select(F.col("wiki").alias("c_wiki"), "hour_start", F.col("total_edits").alias("observed"),
                         _iso_weekday(ts).alias("c_weekday"), F.hour(ts).alias("c_hour"))
    cond = (F.col("c_wiki").eqNullSafe(F.col("wiki")) & (F.col("c_weekday") == F.col("weekday"))
            & (F.col("c_hour") == F.col("hour_of_day")))
    joined = cur.join(measured(baseline), cond, "left")
    quiet = F.when(ts - F.expr("INTERVAL 7 DAYS") >= known_from, F.lit(0.0))
    expected = F.coalesce("expected_edits_per_hour", quiet)
    spread = F.greatest(F.coalesce("stddev_edits_per_hour", F.lit(0.0)), F.sqrt(expected), F.lit(1.0))
    return joined.select(F.col("c_wiki").alias("wiki"), "hour_start", "observed", expected.alias("expected_edits_per_hour"),
                         ((F.col("observed") - expected) / spread).alias("z_score"))


def recent_rate_deviation(spark: SparkSession, events: DataFrame, hours: int = 24) -> DataFrame:
    """Each wiki's hourly counts over the last ``hours`` event hours of the archive, scored
    against the weekday-and-hour baseline of the hours before them, so that a spike doesn't
    raise its own expectation: which wikis are unusually busy right now."""
    ts = F.col("timestamp")
    hourly = (events.where(ts > 0)
                    .groupBy(event_time(F.floor(ts / HOUR) * HOUR).alias("hour_start"), "wiki")
                    .agg(F.count(F.lit(1)).cast("long").alias("total_edits")))
    bounds = hourly.agg(F.max("hour_start").alias("last"), F.min("hour_start").alias("first"))
    scored = F.col("hour_start") > bounds.select("last").scalar() - F.expr(f"INTERVAL {int(hours)} HOURS")
    last_hour = events.where(ts > 0).agg(F.max(F.floor(representable(ts) / HOUR))).scalar()
    earlier = events.where(ts < (last_hour - hours + 1) * HOUR)
    return rate_deviation(hourly.where(scored), expected_rate_baseline(spark, earlier), bounds.select("first").scalar())
